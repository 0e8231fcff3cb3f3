"""Helpers that embed small Python collections in the query plan as literals to avoid joins."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def constant(value: Sequence | Mapping, sql_type: str) -> Column:
    """Build an array or map literal, sent to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def map_lookup(
    key: Column | str, mapping: Mapping[str, object], value_type: str
) -> Column:
    """Look up `key` in `mapping`, returning null if it is missing."""
    return F.try_element_at(constant(mapping, f"map<string,{value_type}>"), key)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike createDataFrame, needs no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    records_array = constant(records, f"array<{schema.simpleString()}>")
    return spark.range(1, numPartitions=1).select(F.inline(records_array))
