"""Tests for storage layers, scratch tables and catalog views."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from dormer.sources.layer import Layer
from dormer.sources.scratch import materialize, scratch_path
from dormer.sources.warehouse import register_views
from tests.support import collect_sorted_rows


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path / "a layer"))


def test_replace_overwrites_table_and_preserves_previous_snapshot(spark, layer):
    original_df = layer.replace("numbers", spark.range(3))
    layer.replace("numbers", spark.range(10, 11))
    assert collect_sorted_rows(layer.read("numbers")) == [(10,)]
    assert (
        collect_sorted_rows(original_df)
        == collect_sorted_rows(layer.snapshot(1).read("numbers"))
        == [(0,), (1,), (2,)]
    )


def test_failed_release_publishes_no_tables(spark, layer):
    layer.replace("numbers", spark.range(1))
    with pytest.raises(PySparkException, match="lost"), layer.release() as release:
        release.replace("numbers", spark.range(5))
        release.replace(
            "others", spark.range(5).filter("id < 4 OR raise_error('lost')")
        )
    assert list(layer.snapshot().tables) == ["numbers"]
    assert collect_sorted_rows(layer.read("numbers")) == [(0,)]


def test_conflicting_release_fails_without_overwriting_concurrent_commit(spark, layer):
    with pytest.raises(FileExistsError), layer.release() as conflicting_release:
        conflicting_release.replace("numbers", spark.range(1))
        layer.replace("numbers", spark.range(7, 8))
    assert collect_sorted_rows(layer.read("numbers")) == [(7,)]


def test_append_rejects_schema_mismatch(spark, layer):
    layer.replace("numbers", spark.range(1))
    with pytest.raises(ValueError, match="cannot add"), layer.release() as release:
        release.append("numbers", spark.range(1).selectExpr("string(id) AS id"))


def test_reading_missing_table_raises_without_fallback_schema(spark, layer):
    with pytest.raises(LookupError, match="no table numbers"):
        layer.read("numbers")
    assert layer.read("numbers", missing=spark.range(1).schema).count() == 0


def test_only_folders_unreferenced_by_retained_releases_are_stale(spark, layer):
    replaced_df = layer.replace("numbers", spark.range(1).coalesce(1))
    layer.replace("untouched", spark.range(1))
    layer.replace("numbers", spark.range(2))
    assert layer.stale_folders(keep=2) == []
    (stale_folder,) = layer.stale_folders(keep=1)
    assert Path(stale_folder).name == Path(replaced_df.inputFiles()[0]).parent.name


def test_retention_deletes_folders_of_expired_releases(spark, layer):
    layer_with_retention = Layer(spark, layer.root, keep_releases=2)
    layer_with_retention.replace("untouched", spark.range(1))
    with layer_with_retention.release() as release:
        release.replace_bucketed("numbers", spark.range(9), "id", 3)
    for i in range(3):
        layer_with_retention.replace("numbers", spark.range(i, i + 1))
    assert len(list(Path(layer.root, "numbers").iterdir())) == 2
    assert [collect_sorted_rows(layer.snapshot(n).read("numbers")) for n in (4, 5)] == [
        [(1,)],
        [(2,)],
    ]
    assert collect_sorted_rows(layer.read("untouched")) == [(0,)]
    with pytest.raises(ValueError, match="must be kept"):
        Layer(spark, layer.root, keep_releases=0)


def test_retention_preserves_external_staged_and_previous_run_folders(spark, layer):
    previous_df = layer.replace("numbers", spark.range(1))
    # Mimic the name and location of a folder managed by the layer.
    external_folder = f"{layer.root}/numbers/{'a' * 32}"
    spark.range(5, 6).write.parquet(external_folder)
    layer_with_retention = Layer(spark, layer.root, keep_releases=1)
    staged_folder = layer_with_retention.write_folder("later", spark.range(7, 8))
    with layer_with_retention.release() as release:
        release.adopt("numbers", external_folder, previous_df.schema)
    layer_with_retention.replace("numbers", spark.range(2))
    with layer_with_retention.release() as release:
        release.adopt("later", staged_folder, previous_df.schema)
    assert collect_sorted_rows(layer.snapshot(2).read("numbers")) == [(0,), (5,)]
    assert collect_sorted_rows(layer.read("later")) == [(7,)]


def test_views_include_all_folders_of_latest_release(spark, layer):
    with layer.release() as release:
        release.replace("numbers", spark.range(1))
        release.append("numbers", spark.range(5, 6))
    assert register_views(layer, "GOLD") == ["GOLD.numbers"]
    assert collect_sorted_rows(spark.table("GOLD.numbers")) == [(0,), (5,)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "table")
