"""Helpers for folders and small JSON files on any file system Spark is configured for."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# By default a file stream ignores a file that is a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_LISTING_TASKS_PER_CORE = 2


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location wherever it is used."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def glob_status(spark: SparkSession, folder: str, pattern: str) -> Any:
    """Return the Hadoop `FileStatus` of each glob match under `folder`, sorted by name."""
    escaped_folder = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", folder)
    file_system, glob = hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return file_system.globStatus(glob)


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's file listing parallelism at a few tasks per core.

    By default each path gets its own task, which takes far longer to start than to run.
    """
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_SETTING)
    max_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(
        _LISTING_PARALLELISM_SETTING, min(int(original_parallelism), max_tasks)
    )
    try:
        yield
    finally:
        spark.conf.set(_LISTING_PARALLELISM_SETTING, original_parallelism)


def write_new(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write `df` as Parquet to a folder that must not exist yet.

    No success marker is needed because readers only get the path after the write completes.
    """
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)


def write_partitions(
    df: DataFrame, column: str, num_partitions: int, path: str
) -> list[list[str]]:
    """Write `df` in one pass, partitioned by a column that holds an index below `num_partitions`.

    Returns one list per partition, containing its subfolder name or nothing if it has no rows.
    """
    write_new(df, path, column)
    file_system, jvm_path = hadoop_path(df.sparkSession, path)
    names = [f"{column}={partition_id}" for partition_id in range(num_partitions)]
    return [
        [name] if file_system.exists(jvm_path.suffix(f"/{name}")) else []
        for name in names
    ]


class JsonFolder:
    """A folder of write-once JSON documents, each created atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._fs, self._folder = hadoop_path(spark, path)

    def create(self, name: str, document: Any) -> None:
        """Write a new document, raising FileExistsError if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(bytearray(json.dumps(document).encode()))
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def read(self, name: str) -> Any:
        with closing(self._fs.open(self._child(name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def names(self) -> list[str]:
        """Return the names of all documents in ascending order."""
        return [entry.getPath().getName() for entry in self._entries()]

    def last_name(self) -> str | None:
        """Return the last name in sort order without fetching the whole listing from the JVM."""
        entries = self._entries()
        return entries[-1].getPath().getName() if len(entries) else None

    def _entries(self) -> Any:
        return glob_status(self._spark, self.path, "*.json")

    def _child(self, name: str) -> Any:
        return self._folder.suffix(f"/{name}")
