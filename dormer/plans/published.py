"""Reports that read the warehouse only through catalog names, as a SQL client would."""

from pyspark.sql import DataFrame, SparkSession

from dormer.dashboard import figures
from dormer.dashboard.market import SLICER_SUMMARY_TABLE
from dormer.functions.constants import create_literal_df
from dormer.gold.dimensions import DIMENSIONS
from dormer.gold.star import FACT_TABLE, Star
from dormer.operators.stacking import stack, union_all
from dormer.quality.suite import SILVER_SUITE, Suite
from dormer.silver.build import SILVER_TABLE


def build_data_dictionary(
    spark: SparkSession, silver_schema: str, gold_schema: str
) -> DataFrame:
    """Return the metadata, tests, row count and null count of each silver and star column."""
    silver = _describe_columns(
        spark, "silver", f"{silver_schema}.{SILVER_TABLE}", SILVER_SUITE
    )
    tables = (*(dimension.table for dimension in DIMENSIONS), FACT_TABLE)
    star = (
        _describe_columns(spark, table, f"{gold_schema}.{table}", Suite())
        for table in tables
    )
    return union_all([silver, *star])


def build_dashboard_metrics(
    spark: SparkSession, gold_schema: str, checks: DataFrame
) -> DataFrame:
    """Return dashboard and data quality metrics as (source, label, measure, value).

    Each country's KPIs are reported from both the 'star' and the stored 'summary', and should
    match. Rows with source 'check' hold each dimension's metrics from `checks`.
    """
    star = Star.in_catalog(spark, gold_schema)
    summary_df = spark.table(f"{gold_schema}.{SLICER_SUMMARY_TABLE}")
    sources = {
        "star": figures.summarize(star, ["country"], figures.PRICE_AND_SURFACE),
        "summary": summary_df.filter("by_country AND NOT by_type AND NOT by_condition"),
    }
    exprs = [
        [f"'{name}'", f"double({name})"]
        for name in ("listings", *figures.PRICE_AND_SURFACE)
    ]
    unpivot_expr = stack(exprs, ["measure", "value"])
    kpi_dfs = (
        country_df.selectExpr(f"'{source}' AS source", "country AS label", unpivot_expr)
        for source, country_df in sources.items()
    )
    quality_df = checks.filter(
        checks["subject"].isin([d.name for d in DIMENSIONS])
    ).selectExpr(
        "'check' AS source", "subject AS label", "measure", "double(value) AS value"
    )
    return union_all([*kpi_dfs, quality_df])


def _describe_columns(
    spark: SparkSession, table_name: str, view: str, suite: Suite
) -> DataFrame:
    def get_tests(column: str) -> str | None:
        return (
            ",".join(
                sorted(test for test, cols in vars(suite).items() if column in cols)
            )
            or None
        )

    df = spark.table(view)
    entries = (
        (
            f.name,
            position,
            f.dataType.simpleString(),
            f.metadata.get("comment"),
            get_tests(f.name),
        )
        for position, f in enumerate(df.schema, 1)
    )
    schema = "column_name string, position int, data_type string, description string, tests string"
    metadata_df = create_literal_df(spark, entries, schema)
    counts_df = df.selectExpr(
        f"array({', '.join(f'count({c})' for c in ('*', *df.columns))})"
    )
    return metadata_df.withColumn("counts", counts_df.scalar()).selectExpr(
        f"'{table_name}' AS table_name",
        *metadata_df.columns,
        "counts[0] AS row_count",
        "counts[0] - counts[position] AS null_rows",
    )
