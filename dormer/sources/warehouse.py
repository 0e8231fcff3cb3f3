"""The bronze, silver and gold warehouse layers, and their views in the Spark catalog."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from dormer.descriptions import TABLE_DESCRIPTIONS, describe_column
from dormer.sources.files import qualify_path
from dormer.sources.layer import Layer, Snapshot
from dormer.sources.scratch import scratch_path

_VIEW_SCHEMAS = "view_schemas"


@dataclass(frozen=True)
class Warehouse:
    """The layers of a warehouse, which may be stored in different folders, buckets or accounts."""

    bronze: Layer
    silver: Layer
    gold: Layer
    run_logs: str

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        *,
        bronze: str | None = None,
        silver: str | None = None,
        gold: str | None = None,
    ) -> Self:
        """Return a warehouse under `root`, with an optional path override for each layer."""
        return cls(
            bronze=Layer(spark, bronze or f"{root}/bronze"),
            silver=Layer(spark, silver or f"{root}/silver"),
            gold=Layer(spark, gold or f"{root}/gold"),
            run_logs=f"{root}/runs",
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse on shared storage, deleted when the Spark application ends."""
        return cls.at(spark, scratch_path(spark, "warehouse"))


def layer_at(spark: SparkSession, root: str | None) -> Layer:
    """Return the layer under `root`, or an empty temporary layer if no root is given."""
    return Layer(spark, root or scratch_path(spark, "layer"))


def register_views(layer: Layer, schema_name: str) -> list[str]:
    """Register the layer's tables as views named `<schema_name>.<table>`, with descriptions.

    The schema name is saved in the layer's metadata so rebuilds and daily runs refresh the views.
    """
    with layer.release() as release:
        release.marks[_VIEW_SCHEMAS] = sorted(
            {*release.marks.get(_VIEW_SCHEMAS, ()), schema_name}
        )
    refresh_views(layer)
    return [f"{schema_name}.{table}" for table in sorted(release.tables)]


def refresh_views(layer: Layer) -> None:
    """Point any views registered for the layer at its latest release."""
    snapshot = layer.snapshot()
    for schema_name in snapshot.marks.get(_VIEW_SCHEMAS, ()):
        layer.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema_name)}")
        for table in snapshot.tables:
            view = f"{_quote_identifier(schema_name)}.{_quote_identifier(table)}"
            layer.spark.sql(
                f"CREATE OR REPLACE VIEW {view} {_view_definition(snapshot, table)}"
            )


def _view_definition(snapshot: Snapshot, table: str) -> str:
    dtypes = dict(snapshot.read(table).dtypes)
    columns = ", ".join(map(_quote_identifier, dtypes))
    column_defs = ", ".join(
        _quote_identifier(name) + _comment_clause(describe_column(table, name))
        for name in dtypes
    )
    typed_nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS {_quote_identifier(name)}"
        for name, dtype in dtypes.items()
    )
    selects = [f"SELECT {typed_nulls} WHERE false"] + [
        f"SELECT {columns} FROM parquet.{_quote_identifier(qualify_path(snapshot.layer.spark, folder))}"
        for folder in snapshot.folders(table)
    ]
    return f"({column_defs}){_comment_clause(TABLE_DESCRIPTIONS.get(table))} AS {' UNION ALL '.join(selects)}"


def _comment_clause(text: str | None) -> str:
    return " COMMENT '" + text.replace("'", r"\'") + "'" if text else ""


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
