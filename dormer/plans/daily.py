"""Daily pipeline: ingest new files, rebuild and validate silver and gold, and report the status."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from dormer.bronze.load import load_new_files, raw_listings, parse_new_loads
from dormer.gold.dimensions import DIMENSIONS
from dormer.gold.star import FACT_TABLE, Star
from dormer.operators.stacking import union_all
from dormer.plans.checks import check_gold
from dormer.plans.rebuild import rebuild
from dormer.plans.run_log import RunLog, StepFailed
from dormer.quality.suite import RESULTS_TABLE, SILVER_SUITE, run_suite
from dormer.silver.build import SILVER_TABLE
from dormer.sources.deliveries import Landing
from dormer.sources.warehouse import Warehouse, refresh_views

RETRIES = 2
RETRY_DELAY = timedelta(minutes=5)


@dataclass(frozen=True)
class RunResult:
    """Result of a run that completed every step. `succeeded` is true only if `problem` is None."""

    failed_tests: int
    failed_gold_checks: Sequence[str]
    skipped_files: Sequence[str]
    log: RunLog

    @property
    def problem(self) -> str | None:
        problems = (
            [f"{self.failed_tests} data tests failed"] if self.failed_tests else []
        )
        problems += [f"gold fails the {check}" for check in self.failed_gold_checks]
        problems += [
            f"{path} must be renamed to be loaded" for path in self.skipped_files
        ]
        return "; ".join(problems) or None

    @property
    def succeeded(self) -> bool:
        return self.problem is None


def run_day(
    landing: Landing,
    warehouse: Warehouse,
    run_time: datetime,
    *,
    cleaning: Mapping[str, bool] | None = None,
    retries: int = RETRIES,
    retry_delay: timedelta = RETRY_DELAY,
    notify: Callable[[dict[str, Any]], object] | None = None,
) -> RunResult:
    """Run the daily pipeline for `run_time`, resuming it if it was already started.

    Each step starts only after the previous one succeeds, and raises `StepFailed` once its retries
    are exhausted. Failed tests and checks mark the run as failed but do not roll anything back. In
    either case, a final status event is written to the run log and passed to `notify`.

    Silver reuses the cleaning options from its last build, overridden by `cleaning`. The slicer
    summary is replaced along with the star schema, and registered views are refreshed.
    """
    if run_time.tzinfo is None:
        raise ValueError("the run time needs a time zone")
    log = RunLog(warehouse.bronze.spark, warehouse.run_logs, run_time)
    run_step = partial(log.complete, retries=retries, retry_delay=retry_delay)

    def load_bronze() -> list[str]:
        skipped = load_new_files(landing, warehouse.bronze, run_time)
        parse_new_loads(warehouse.bronze)
        return skipped

    def build_layer(layer: str) -> None:
        year = run_time.astimezone(UTC).year
        rebuild(
            raw_listings(warehouse.bronze), warehouse, year, [layer], **cleaning or {}
        )

    def run_silver_tests() -> int:
        return run_suite(
            warehouse.silver.read(SILVER_TABLE), SILVER_SUITE, warehouse.silver
        ).failed

    def refresh_all_views() -> None:
        for layer in (warehouse.bronze, warehouse.silver, warehouse.gold):
            refresh_views(layer)

    def report_status(problem: str | None) -> None:
        event = log.record(
            "notice", outcome="failed" if problem else "succeeded", problem=problem
        )
        if notify:
            notify(event)

    try:
        skipped_files = run_step("load_bronze", load_bronze) or []
        run_step("build_silver", partial(build_layer, "silver"))
        run_step("build_gold", partial(build_layer, "gold"))
        failed_tests = run_step("test_silver", run_silver_tests)
        failed_gold_checks = run_step("check_gold", partial(check_gold, warehouse))
        run_step("refresh_views", refresh_all_views)
    except StepFailed as error:
        report_status(str(error))
        raise
    result = RunResult(failed_tests, failed_gold_checks, skipped_files, log)
    report_status(result.problem)
    return result


def build_run_report(warehouse: Warehouse) -> DataFrame:
    """Return row counts per published table and violations per test as (kind, name, value)."""
    row_count_dfs = (
        df.selectExpr("'rows' AS kind", f"'{name}' AS name", "count(*) AS value")
        for name, df in _published_tables(warehouse).items()
    )
    violations_df = warehouse.silver.read(RESULTS_TABLE).selectExpr(
        "test_name AS kind", "column_name AS name", "violations AS value"
    )
    return union_all([*row_count_dfs, violations_df])


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return row count, distinct ID count and price sum per table to detect duplicate loads."""
    totals = []
    for name, df in _published_tables(warehouse).items():
        has_prices = ("price", "double") in df.dtypes
        totals.append(
            df.selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS row_count",
                f"count(DISTINCT {df.columns[0]}) AS distinct_ids",
                f"{'sum(price)' if has_prices else 'double(NULL)'} AS price_sum",
            )
        )
    return union_all(totals)


def _published_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the six published tables by name. The first column of each is its ID or key."""
    star = Star.published(warehouse.gold)
    return {
        "bronze": raw_listings(warehouse.bronze),
        "silver": warehouse.silver.read(SILVER_TABLE),
        **{dimension.table: star.members(dimension) for dimension in DIMENSIONS},
        FACT_TABLE: star.fact,
    }
