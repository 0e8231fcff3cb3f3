"""Data quality checks for a built warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.bronze.load import raw_listings
from dormer.gold.star import Star
from dormer.operators.stacking import union_all
from dormer.quality import integrity
from dormer.quality.suite import SILVER_SUITE, run_suite
from dormer.silver.build import SILVER_TABLE
from dormer.sources.scratch import materialize
from dormer.sources.warehouse import Warehouse

GOLD_CHECKS_TABLE = "gold_checks"


def check_warehouse(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Run all checks and return their materialized results by name, each with a `passed` column.

    Gold checks run only if gold has been built. Each listing must then appear exactly once in both
    silver and gold. It may be missing from bronze, since raw rows can be removed after a build.
    """
    silver = warehouse.silver.read(SILVER_TABLE)
    results = {
        "silver tests": run_suite(silver, SILVER_SUITE, warehouse.silver).results
    }
    if warehouse.gold.snapshot().tables:
        star = Star.published(warehouse.gold)
        counts_df = integrity.reconcile_layers(
            raw_listings(warehouse.bronze), silver, star.fact
        )
        passed_expr = "in_silver AND in_gold AND multiplied = 0 AS passed"
        results["key integrity"] = materialize(integrity.key_integrity(star))
        results["dimension validity"] = materialize(integrity.dimension_validity(star))
        results["reconciliation"] = materialize(counts_df.selectExpr("*", passed_expr))
    return results


def check_gold(warehouse: Warehouse) -> list[str]:
    """Validate gold keys, dimensions and row count, publish the metrics and list failed checks."""
    star = Star.published(warehouse.gold)
    silver = warehouse.silver.read(SILVER_TABLE)
    silver_count = silver.selectExpr("count(*)").scalar()
    counts = star.fact.selectExpr("count(*) AS fact_rows").withColumn(
        "silver_rows", silver_count
    )
    check_df = counts.selectExpr(
        "'listings' AS subject", "*", "fact_rows = silver_rows AS passed"
    )
    metrics_df = run_star_checks(star).union(
        _unpivot_check_result("row_count", check_df)
    )
    failed_df = warehouse.gold.replace(GOLD_CHECKS_TABLE, metrics_df).filter(
        "NOT passed"
    )
    return sorted({f"{row.check_name} of {row.subject}" for row in failed_df.collect()})


def run_star_checks(star: Star) -> DataFrame:
    """Return key and dimension check results as (check_name, subject, passed, measure, value)."""
    checks = (integrity.key_integrity, integrity.dimension_validity)
    return union_all(
        _unpivot_check_result(check.__name__, check(star)) for check in checks
    )


def _unpivot_check_result(check_name: str, result_df: DataFrame) -> DataFrame:
    subject_col, *metric_cols, passed_col = result_df.columns
    ids = [
        F.lit(check_name).alias("check_name"),
        F.col(subject_col).alias("subject"),
        passed_col,
    ]
    return result_df.unpivot(ids, metric_cols, "measure", "value")
