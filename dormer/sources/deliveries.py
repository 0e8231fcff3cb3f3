"""Parse CSV deliveries line by line into a declared schema without losing rows or failing a load.

Spark's CSV reader cannot guarantee this: it skips lines of tabs or control characters, treats the
first non-blank line as the header, and fails the job on a line with too many fields.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormer import schemas
from dormer.operators.lookup import lookup
from dormer.operators.stacking import with_pushdown_barrier
from dormer.sources.files import UNLIMITED_FILE_AGE_OPTIONS, glob_status

# Matches a field and its trailing comma. Possessive quantifiers keep matching linear on any line.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_UNQUOTE = (
    """f -> IF(f LIKE '"%"', replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
)

# Metadata entries that Hadoop and Spark create in output folders.
_SPARK_METADATA_NAMES = ("_SUCCESS", "_temporary", "_spark_metadata")


@dataclass(frozen=True)
class Landing:
    """The landing folder for deliveries. The first line of every file is its header.

    By default each file is one delivery, with the file's name and its modification time as the
    received time. An upload service may instead store a delivery as part files in a subfolder with
    a generated name. `register` maps each such `subfolder` to its `file_name` and `received_at`.
    """

    folder: str
    register: DataFrame | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the lines of all delivered files as input for `parse`."""
        return _with_source_file(spark.read.text(self.folder, recursiveFileLookup=True))

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the lines of new files. Pass each micro-batch to `parse`."""
        reader = spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return _with_source_file(reader.text(self.folder, recursiveFileLookup=True))

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse lines into the 16 delivered fields, corrupt_line, file_name and received_at."""
        lines_df = _drop_headers(lines_df)
        metadata = {"file_name": _path_part(-1), "received_at": "modified_at"}
        if self.register is not None:
            with_subfolder_df = lines_df.selectExpr(
                "*", f"{_path_part(-2)} AS subfolder"
            )
            lines_df = lookup(with_subfolder_df, self.register, ["subfolder"])
            metadata = {
                name: f"coalesce({name}, {expr})" for name, expr in metadata.items()
            }
        metadata_exprs = (f"{expr} AS {name}" for name, expr in metadata.items())
        return _parse_fields(lines_df.selectExpr("line", *metadata_exprs))

    def hidden_files(self, spark: SparkSession) -> list[str]:
        """List the files and folders that Spark skips because their names start with _ or a dot."""
        hidden_paths = []
        for depth in count():
            if not len(glob_status(spark, self.folder, "*/" * depth + "*")):
                return hidden_paths
            for entry in glob_status(spark, self.folder, "[^_.]*/" * depth + "[_.]*"):
                if entry.getPath().getName() not in _SPARK_METADATA_NAMES:
                    hidden_paths.append(entry.getPath().toString())


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Parse deliveries stored as a table of lines, with the same result as parsing the files."""
    return _parse_fields(lines_df.filter("line_no != 1"))


def _parse_fields(lines_df: DataFrame) -> DataFrame:
    """Split each non-blank `line` into fields; a wrong field count sends it to `corrupt_line`."""
    num_fields = len(schemas.DELIVERED_FIELDS)
    quoted_expr = f"transform(regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}'), {_UNQUOTE})"
    split_expr = f"""IF(contains(line, '"'), {quoted_expr}, split(line, ',', {num_fields + 1}))"""
    df = lines_df.filter("trim(line) != ''").selectExpr(
        f"{split_expr} AS written", "line", "file_name", "received_at"
    )
    validated = F.expr(f"IF(size(written) = {num_fields}, written, NULL)")
    fields = (
        f"nullif(get(written, {position}), '') AS {name}"
        for position, name in enumerate(schemas.DELIVERED_FIELDS)
    )
    metadata = (
        "IF(written IS NULL, line, NULL) AS corrupt_line",
        "file_name",
        "received_at",
    )
    return (
        with_pushdown_barrier(df)
        .withColumn("written", validated)
        .selectExpr(*fields, *metadata)
    )


def _with_source_file(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "value AS line",
        "_metadata.file_path AS source_path",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start = 0 AS in_first_split",
    )


def _drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop each file's first line. There are no line numbers, but a task reads a split in order.

    Headers must be detected and dropped in the same scan. Splits depend on the number of cores, so
    row positions are not stable across scans when executors are added or removed.
    """

    def filter_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_path = ""
        for batch in filter(len, batches):
            paths = batch["source_path"]
            previous_paths = pa.concat_arrays(
                [pa.array([last_path], paths.type), paths[:-1]]
            )
            is_header = pc.and_(
                batch["in_first_split"], pc.not_equal(paths, previous_paths)
            )
            yield batch.filter(pc.invert(is_header))
            last_path = paths[-1].as_py()

    return lines_df.mapInArrow(filter_headers, lines_df.schema)


def _path_part(position: int) -> str:
    """Return SQL for the decoded path segment at `position`, counted from the end.

    Spark reports the path as a URL in which '+' is a literal plus sign.
    """
    segment_expr = (
        f"substring_index(substring_index(source_path, '/', {position}), '/', 1)"
    )
    return f"url_decode(replace({segment_expr}, '+', '%2B'))"
