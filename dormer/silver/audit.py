"""Audit reports for silver cleaning: imputation rates, bias, accuracy and changes between loads."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from dormer import schemas
from dormer.operators.concurrency import run_in_parallel
from dormer.operators.stacking import unpivot_column_metrics
from dormer.silver import fills
from dormer.silver.build import clean
from dormer.silver.dedup import drop_null_ids, get_latest_versions

# Values within this tolerance count as unchanged, since floating-point means vary between runs.
_NUMERIC_TOLERANCE = 0.001


def compute_imputation_rates(bronze: DataFrame) -> DataFrame:
    """Count the listings whose raw value was `kept`, `missing` or `rejected`, per imputed column."""
    fill_rules = fills.build_fill_rules()
    counts = fills.with_groups(get_latest_versions(bronze)).agg(
        F.expr("count(*) AS listings"),
        *(F.count(rule.given).alias(f"{rule.column}_kept") for rule in fill_rules),
        *(
            F.expr(f"count_if({_missing(rule.column)}) AS {rule.column}_missing")
            for rule in fill_rules
        ),
    )
    columns = [rule.column for rule in fill_rules]
    return unpivot_column_metrics(
        counts, columns, ["kept", "missing"], keep=["listings"]
    ).selectExpr(
        "column_name",
        "kept",
        "missing",
        "listings - kept - missing AS rejected",
        "try_divide(listings - kept, listings) AS filled_share",
    )


def price_bias(bronze: DataFrame) -> DataFrame:
    """Compare the mean price with and without imputed prices for each country in silver."""
    price_rule = fills.price()
    enriched = fills.with_statistics(
        fills.with_groups(get_latest_versions(bronze)), [price_rule], bronze
    )
    prices = enriched.select(
        fills.country().value().alias("country"),
        price_rule.value().alias("price"),
        price_rule.given.alias("given_price"),
    )
    means = prices.groupBy("country").agg(
        F.expr("count(*) AS listings"),
        F.expr("count(*) - count(given_price) AS filled_listings"),
        F.expr("avg(price) AS avg_price"),
        F.expr("avg(given_price) AS avg_given_price"),
    )
    return means.selectExpr("*", "avg_price / avg_given_price AS bias_ratio")


def backtest(bronze: DataFrame, since: datetime) -> DataFrame:
    """Measure each column's imputation accuracy against observed values.

    Fill statistics are computed from rows loaded before `since` and evaluated on the later rows.
    `hit_share` is the exact match rate; `mean_error` is the mean absolute error of numeric columns.
    """
    fill_rules = fills.build_fill_rules()
    grouped = fills.with_groups(bronze)
    is_recent = F.col("load_timestamp") >= F.lit(since)
    masked_rules = [replace(rule, given=F.lit(None)) for rule in fill_rules]
    holdout = drop_null_ids(grouped).filter(is_recent)
    enriched = fills.with_statistics(holdout, masked_rules, grouped.filter(~is_recent))
    predictions = enriched.select(
        *(rule.given.alias(rule.column) for rule in fill_rules),
        *(rule.value().alias(f"{rule.column}_guess") for rule in masked_rules),
    )
    columns = [rule.column for rule in fill_rules]
    metrics = predictions.selectExpr(
        *(expr for column in columns for expr in _backtest_metrics_sql(column))
    )
    return unpivot_column_metrics(
        metrics, columns, ["compared", "hit_share", "mean_error"]
    )


def changes_since(bronze: DataFrame, since: datetime, year: int) -> DataFrame:
    """Compare silver built from the rows loaded before `since` with silver built from all rows.

    Counts the listings whose value `changed`, per `status` and column. Unlike a 'resent' or 'new'
    listing, an 'untouched' one can only change because the imputation statistics changed.
    """
    is_recent = F.col("load_timestamp") >= F.lit(since)
    fields = [field for field in schemas.SILVER if field.name != "listing_id"]
    previous, current = run_in_parallel(
        bronze.sparkSession,
        lambda df: clean(df, year),
        [bronze.filter(~is_recent), bronze],
    )
    previous = previous.selectExpr(
        "listing_id",
        "true AS known",
        *(f"{field.name} AS old_{field.name}" for field in fields),
    )
    recent_ids = (
        drop_null_ids(bronze).filter(is_recent).selectExpr("listing_id").distinct()
    )

    # All three inputs have one row per id, so there is no skew. Both joins share one partitioning.
    joined = current.join(previous.hint("merge"), "listing_id", "left")
    joined = joined.join(
        recent_ids.selectExpr("*", "true AS sent").hint("merge"), "listing_id", "left"
    )
    status = "CASE WHEN known IS NULL THEN 'new' WHEN sent THEN 'resent' ELSE 'untouched' END"
    counts = joined.groupBy(F.expr(f"{status} AS status")).agg(
        F.expr("count(*) AS listings"),
        *(
            F.expr(f"count_if(known AND {_field_changed_sql(f)}) AS {f.name}_changed")
            for f in fields
        ),
    )
    columns = [field.name for field in fields]
    report = unpivot_column_metrics(
        counts, columns, ["changed"], keep=["status", "listings"]
    )
    return report.select("status", "column_name", "listings", "changed")


def _missing(column: str) -> str:
    is_string = schemas.RAW_LISTINGS[column].dataType == StringType()
    return f"coalesce(trim({column}), '') = ''" if is_string else f"{column} IS NULL"


def _backtest_metrics_sql(column: str) -> list[str]:
    is_numeric = schemas.SILVER[column].dataType == DoubleType()
    error_sql = f"avg(abs({column} - {column}_guess))" if is_numeric else "double(NULL)"
    return [
        f"count({column}, {column}_guess) AS {column}_compared",
        f"avg(int({column} = {column}_guess)) AS {column}_hit_share",
        f"{error_sql} AS {column}_mean_error",
    ]


def _field_changed_sql(field: StructField) -> str:
    not_equal_sql = f"NOT {field.name} <=> old_{field.name}"
    if field.dataType == DoubleType():
        return f"coalesce(abs({field.name} - old_{field.name}) > {_NUMERIC_TOLERANCE}, {not_equal_sql})"
    return not_equal_sql
