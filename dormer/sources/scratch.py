"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss and has a known size, which the join
and median operators use to choose a plan.
"""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from dormer.sources.files import hadoop_path, write_new, write_partitions

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_process_folders: dict[str, str] = {}
_process_folders_lock = threading.Lock()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is deleted when the Spark application ends."""
    return f"{_get_process_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it as Parquet and return the stored table."""
    path = scratch_path(df.sparkSession, "table")
    write_new(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_partitions(
    df: DataFrame, column: str, num_partitions: int
) -> list[DataFrame]:
    """Materialize `df` in one pass as one table per `column` value in `range(num_partitions)`."""
    path = scratch_path(df.sparkSession, "tables")
    reader = df.sparkSession.read.schema(df.drop(column).schema)
    return [
        reader.parquet(*(f"{path}/{name}" for name in subfolders))
        for subfolders in write_partitions(df, column, num_partitions, path)
    ]


def _get_process_folder(spark: SparkSession) -> str:
    """Return this process's subfolder. Nothing else in the checkpoint folder is ever deleted."""
    checkpoint_dir = _get_checkpoint_dir(spark).rstrip("/")
    with _process_folders_lock:
        if checkpoint_dir not in _process_folders:
            folder = f"{checkpoint_dir}/dormer-{uuid.uuid4().hex}"
            file_system, jvm_path = hadoop_path(spark, folder)
            file_system.mkdirs(jvm_path)
            file_system.deleteOnExit(jvm_path)
            _process_folders[checkpoint_dir] = folder
        return _process_folders[checkpoint_dir]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dormer-"))
    return sc.getCheckpointDir()
