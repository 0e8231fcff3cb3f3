"""A warehouse layer: a set of Parquet tables that are updated atomically.

Overwriting a folder in place leaves it empty or partially written if a job fails, and a star schema
whose dimensions are newer than its fact table silently returns wrong results. Data is therefore
only written to new folders, and a numbered JSON manifest lists the folders of each table:

    <layer>/_releases/0000000007.json
    <layer>/fact_listing/<random>/part-*.parquet

Readers use the latest manifest. Superseded folders are retained for running queries and time
travel; `Layer.stale_folders` lists those that can be deleted. A layer has one writer at a time.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dormer.sources.files import (
    JsonFolder,
    hadoop_path,
    glob_status,
    write_new,
    write_partitions,
)

# Manifests store the layer's own folders as relative paths, so the layer can be copied elsewhere.
_LAYER_ROOT_PLACEHOLDER = "<layer>"

# Matches every path that `Layer.new_folder` can generate.
_DATA_FOLDER_GLOB = "[^_]*/" + "[0-9a-f]" * 32

_BUCKET_COLUMN = "bucket"


class Snapshot:
    """A layer's tables as of one release, and the job metadata (`marks`) published with them."""

    def __init__(self, layer: "Layer", number: int, manifest: dict[str, Any]) -> None:
        self.layer = layer
        self.number = number
        self.tables: dict[str, dict[str, Any]] = manifest["tables"]
        self.marks: dict[str, Any] = manifest["marks"]

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders, or an empty list if the table does not exist."""
        return [
            folder.replace(_LAYER_ROOT_PLACEHOLDER, self.layer.root, 1)
            for folder in self._listed(table)
        ]

    def read(self, table: str, missing: StructType | None = None) -> DataFrame:
        """Read a table. If `missing` is given, an absent table reads as empty with that schema."""
        if table in self.tables:
            schema = StructType.fromJson(self.tables[table]["schema"])
        elif missing is not None:
            schema = missing
        else:
            raise LookupError(
                f"no table {table} has been published in {self.layer.root}"
            )
        return self.layer.spark.read.schema(schema).parquet(*self.folders(table))

    def read_buckets(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets that the single column of `keys_df` hashes to.

        An unbucketed table is read in full.
        """
        if (num_buckets := self.tables[table].get("buckets")) is None:
            return self.read(table)
        bucket_ids = (
            keys_df.select(_bucket_id(*keys_df.columns, num_buckets))
            .distinct()
            .collect()
        )
        names = {f"{_BUCKET_COLUMN}={bucket_id}" for (bucket_id,) in bucket_ids}
        folders = [
            folder
            for folder in self.folders(table)
            if folder.rpartition("/")[2] in names
        ]
        schema = StructType.fromJson(self.tables[table]["schema"])
        return self.layer.spark.read.schema(schema).parquet(*folders)

    def _listed(self, table: str) -> list[str]:
        return self.tables[table]["folders"] if table in self.tables else []


class Release(Snapshot):
    """An uncommitted release. It reads its own writes, which are not visible to other readers."""

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return the stored table."""
        self._list(table, df.schema, [self.layer.write_folder(table, df)])
        return self.read(table)

    def replace_split(
        self, tables: Mapping[str, Sequence[str]], df: DataFrame, column: str
    ) -> None:
        """Replace several tables, each with the given columns, in one pass over `df`.

        `column` holds the index in `tables` of each row's target table.
        """
        folder = self.layer.new_folder(next(iter(tables)))
        partitions = write_partitions(
            df, column, len(tables), f"{self.layer.root}/{folder}"
        )
        for (table, columns), subfolders in zip(tables.items(), partitions):
            folders = [
                f"{_LAYER_ROOT_PLACEHOLDER}/{folder}/{name}" for name in subfolders
            ]
            self._list(table, df.select(*columns).schema, folders)

    def replace_bucketed(
        self, table: str, df: DataFrame, key: str, num_buckets: int
    ) -> DataFrame:
        """Like `replace`, but write one subfolder per hash bucket of `key` for `read_buckets`.

        Bucketing uses Spark's shuffle hash, so data already shuffled by `key` into `num_buckets`
        partitions is written as one file per bucket without another shuffle.
        """
        bucketed_df = df.withColumn(_BUCKET_COLUMN, _bucket_id(key, num_buckets))
        folder = self.layer.new_folder(table)
        partitions = write_partitions(
            bucketed_df, _BUCKET_COLUMN, num_buckets, f"{self.layer.root}/{folder}"
        )
        self._list(
            table,
            df.schema,
            [
                f"{_LAYER_ROOT_PLACEHOLDER}/{folder}/{name}"
                for name in chain(*partitions)
            ],
        )
        self.tables[table]["buckets"] = num_buckets
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table without rewriting it and return the newly stored rows."""
        self._check_columns(table, df.schema)
        self.adopt(table, self.layer.write_folder(table, df), df.schema)
        return self.layer.spark.read.schema(df.schema).parquet(self.folders(table)[-1])

    def adopt(self, table: str, folder: str, schema: StructType) -> None:
        """Register existing Parquet data as part of the table without copying it."""
        self._check_columns(table, schema)
        if folder not in self._listed(table):
            self._list(table, schema, [*self._listed(table), folder])

    def drop(self, table: str) -> None:
        """Remove the table from the manifest, if present. Its files remain for earlier releases."""
        self.tables.pop(table, None)

    def _list(self, table: str, schema: StructType, folders: list[str]) -> None:
        self.tables[table] = {"schema": schema.jsonValue(), "folders": folders}

    def _check_columns(self, table: str, schema: StructType) -> None:
        if table in self.tables:
            expected = StructType.fromJson(self.tables[table]["schema"]).simpleString()
            if expected != schema.simpleString():
                raise ValueError(
                    f"cannot add {schema.simpleString()} to {table}: it is {expected}"
                )


class Layer:
    """A set of versioned tables stored under one root folder.

    Streaming jobs supersede folders with every batch. If `keep_releases` is set, folders written by
    this instance are deleted once none of the latest `keep_releases` releases references them.
    Files registered with `adopt` and folders from earlier runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, root: str, *, keep_releases: int | None = None
    ) -> None:
        if keep_releases is not None and keep_releases < 1:
            raise ValueError("at least the latest release must be kept")
        self.spark = spark
        self.root = root.rstrip("/")
        self._releases = JsonFolder(spark, f"{self.root}/_releases")
        self._keep_releases = keep_releases
        self._own_drafts: set[str] = set()
        self._own_published: set[str] = set()

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Return a snapshot of release `number`, defaulting to the latest release."""
        if number is None:
            latest_file = self._releases.last_name()
            number = int(latest_file.removesuffix(".json")) if latest_file else 0
        if number == 0:
            return Snapshot(self, 0, {"tables": {}, "marks": {}})
        return Snapshot(self, number, self._releases.read(_file_name(number)))

    def read(self, table: str, missing: StructType | None = None) -> DataFrame:
        """Read the table as of the latest release."""
        return self.snapshot().read(table, missing)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Stage changes and commit them atomically when the block exits without an error."""
        base = self.snapshot()
        old_manifest = {"tables": base.tables, "marks": base.marks}
        new_manifest = {
            section: dict(entries) for section, entries in old_manifest.items()
        }
        yield Release(self, base.number + 1, new_manifest)
        if new_manifest != old_manifest:
            self._releases.create(_file_name(base.number + 1), new_manifest)
            if self._keep_releases:
                self._remove_own_superseded(self._keep_releases)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` in a new release and return the stored table."""
        with self.release() as release:
            return release.replace(table, df)

    def new_folder(self, table: str) -> str:
        """Generate a unique data folder path, relative to the layer root."""
        folder = f"{table}/{uuid.uuid4().hex}"
        if self._keep_releases:
            self._own_drafts.add(folder)
        return folder

    def write_folder(self, table: str, df: DataFrame) -> str:
        """Write `df` to a new, unpublished folder and return its path in manifest format."""
        folder = self.new_folder(table)
        write_new(df, f"{self.root}/{folder}")
        return f"{_LAYER_ROOT_PLACEHOLDER}/{folder}"

    def stale_folders(self, keep: int) -> list[str]:
        """List the data folders not referenced by any of the latest `keep` releases.

        This includes orphaned output of failed jobs, but also uncommitted output of a running job.
        """
        in_use = self._names_in_use(keep)
        paths = (
            entry.getPath()
            for entry in glob_status(self.spark, self.root, _DATA_FOLDER_GLOB)
        )
        return [path.toString() for path in paths if path.getName() not in in_use]

    def _remove_own_superseded(self, keep: int) -> None:
        """Delete folders published by this instance that the latest `keep` releases no longer use.

        Unpublished folders are retained because they may belong to a release that is still open.
        """
        in_use = self._names_in_use(keep)
        owned_folders = self._own_drafts | self._own_published
        referenced = {
            folder for folder in owned_folders if folder.rpartition("/")[2] in in_use
        }
        for folder in self._own_published - referenced:
            file_system, jvm_path = hadoop_path(self.spark, f"{self.root}/{folder}")
            file_system.delete(jvm_path, True)
        self._own_drafts -= referenced
        self._own_published = referenced

    def _names_in_use(self, keep: int) -> set[str]:
        latest = self.snapshot()
        earlier = map(
            self.snapshot, range(max(latest.number - keep + 1, 1), latest.number)
        )
        return {
            name
            for snapshot in (latest, *earlier)
            for table in snapshot.tables
            for folder in snapshot.folders(table)
            for name in folder.split("/")
        }


def _bucket_id(key: str, num_buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(num_buckets))


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
