"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dormer import schemas
from dormer.sources.exports import EXPORTED_SCHEMAS, export_path

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

HEADER = ",".join(schemas.DELIVERED_FIELDS)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from mappings, filling omitted columns with nulls."""
    rows = list(rows)
    assert {name for row in rows for name in row} <= set(schema.names)
    return pa.Table.from_pylist(rows, schema=to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Build a DataFrame from mappings or from tuples in column order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def make_raw_rows(rows: Iterable[Mapping]) -> list[dict]:
    """Build raw rows, defaulting to sequential listing IDs from 1 and a fixed load timestamp."""
    defaults = {"load_timestamp": utc(2025, 1, 1)}
    return [
        {"listing_id": listing_id, **defaults, **row}
        for listing_id, row in enumerate(rows, 1)
    ]


def make_bronze_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, schemas.RAW_LISTINGS, make_raw_rows(rows))


def make_silver_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    rows_with_ids = (
        {"listing_id": listing_id, **row} for listing_id, row in enumerate(rows, 1)
    )
    return table(spark, schemas.SILVER, rows_with_ids)


def write_export(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write a Parquet export and return its path. Omitted tables are written empty."""
    for name, schema in EXPORTED_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            export_path(str(folder), name),
        )
    return str(folder)


def make_csv_line(**fields: object) -> str:
    return ",".join(str(fields.get(name, "")) for name in schemas.DELIVERED_FIELDS)


def make_valid_csv_line(listing_id: int, **overrides: object) -> str:
    """Build a CSV line whose default values pass all data quality tests after cleaning."""
    base_fields = {"listing_id": listing_id, "property_type": "House", "city": "Graz"}
    size_fields = {"surface_m2": 100, "num_rooms": 4, "num_bathrooms": 1, "floor": 0}
    other_fields = {"year_built": 2000, "price": 300_000, "energy_rating": "c"}
    return make_csv_line(**base_fields | size_fields | other_fields | overrides)


def write_delivery(path: Path, lines: Iterable[str], header: str = HEADER) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in [header, *lines]), encoding="utf-8")


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the exported tables and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in EXPORTED_SCHEMAS:
            connection.read_parquet(export_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls last."""
    rows = zip(*(column.to_pylist() for column in _to_arrow(result).columns))
    return sorted(
        rows, key=lambda row: [(value is None, _to_sort_key(value)) for value in row]
    )


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by listing ID."""
    return [value for _, value in collect_sorted_rows(df.select("listing_id", column))]


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual_table = _to_arrow(actual)
    expected_table = _to_arrow(expected)
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{_get_column_types(actual_table)} != {_get_column_types(expected_table)}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for row, expected_row in zip(
        collect_sorted_rows(actual_table), collect_sorted_rows(expected_table)
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Return the query's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run the query and count the records written by shuffles that include `column`."""

    def count_records_written(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        num_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        children = node.children()
        return num_written + sum(
            count_records_written(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in arrow_table.schema]


def _to_sort_key(value: object) -> object:
    return float(f"{value:.9g}") if isinstance(value, float) else value


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
