"""Declarative column tests: count violations or quarantine failing rows."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from dormer import rules, schemas
from dormer.functions.constants import constant
from dormer.operators.lookup import lookup
from dormer.operators.sizing import materialize_unless_small
from dormer.operators.stacking import union_all
from dormer.sources.layer import Layer

RESULTS_TABLE = "test_results"
PASSING_TABLE = "passing_listings"
QUARANTINE_TABLE = "quarantined_listings"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Suite:
    """Not-null, uniqueness and accepted-values constraints on a table's columns.

    Nulls pass `unique` and `accepted_values`. Comparisons are case- and whitespace-sensitive.
    """

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)


SILVER_SUITE = Suite(
    not_null=schemas.SILVER.names,
    unique=["listing_id"],
    accepted_values={
        "property_type": rules.PROPERTY_TYPES,
        "condition": rules.CONDITIONS,
        "parking": rules.PARKING_VALUES,
        "energy_rating": rules.ENERGY_RATINGS,
    },
)


class SuiteFailed(RuntimeError):
    """Raised when a table fails required data tests."""


@dataclass(frozen=True)
class SuiteResult:
    """The stored `results` of a suite run and the number of `failed` tests."""

    results: DataFrame
    failed: int

    @property
    def passed(self) -> bool:
        return self.failed == 0


def run_suite(df: DataFrame, suite: Suite, layer: Layer) -> SuiteResult:
    """Run all tests without stopping on failure, and publish the results to `layer`."""
    observation = Observation()
    results = count_violations(df, suite).observe(
        observation, F.expr("count_if(NOT passed) failed")
    )
    suite_result = SuiteResult(
        layer.replace(RESULTS_TABLE, results), observation.get["failed"]
    )
    if suite_result.passed:
        _log.info("all data tests passed")
    else:
        _log.warning("%d data tests failed", suite_result.failed)
    return suite_result


def count_violations(df: DataFrame, suite: Suite) -> DataFrame:
    """Return one row per test with its `violations` and `failing_rows` counts and `passed` flag.

    A violation is a row with a null, a duplicated value, or a distinct unaccepted value.
    """
    invalid_dfs = [
        find_duplicate_values(df, column).drop(column) for column in suite.unique
    ]
    if suite.accepted_values:
        invalid_dfs.append(find_unaccepted_values(df, suite).drop("value"))
    violation_dfs = (
        invalid_df.selectExpr("*", "1 AS violations") for invalid_df in invalid_dfs
    )
    combined_df = union_all([_count_nulls(df, suite), *violation_dfs])
    return combined_df.groupBy("test_name", "column_name").agg(
        F.expr("sum(violations) AS violations"),
        F.expr("sum(failing_rows) AS failing_rows"),
        F.expr("sum(violations) = 0 AS passed"),
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value in `column` with its `failing_rows` count."""
    duplicates_df = (
        df.filter(F.isnotnull(column)).groupBy(column).count().filter("count > 1")
    )
    return duplicates_df.selectExpr(
        "'unique' AS test_name",
        f"'{column}' AS column_name",
        column,
        "count AS failing_rows",
    )


def find_unaccepted_values(df: DataFrame, suite: Suite) -> DataFrame:
    """Return each `value` that fails an 'accepted_values' test with its `failing_rows` count."""
    invalid_df = df.select(
        *(_unaccepted_value(suite, c).alias(c) for c in suite.accepted_values)
    )
    unpivoted_df = invalid_df.unpivot(
        [], invalid_df.columns, "column_name", "value"
    ).dropna()
    return (
        unpivoted_df.groupBy("column_name", "value")
        .count()
        .selectExpr(
            "'accepted_values' AS test_name",
            "column_name",
            "value",
            "count AS failing_rows",
        )
    )


def quarantine(df: DataFrame, suite: Suite, layer: Layer) -> DataFrame:
    """Split rows into passing and quarantine tables in one pass, and return the quarantined rows.

    Rows that pass every test are written unchanged. Quarantined rows include their `failures`.
    """
    flagged_df = with_failures(df, suite).selectExpr(
        "*", "int(failures IS NOT NULL) AS failed"
    )
    columns_by_table = {
        PASSING_TABLE: df.columns,
        QUARANTINE_TABLE: [*df.columns, "failures"],
    }
    with layer.release() as release:
        release.replace_split(columns_by_table, flagged_df, "failed")
    return release.read(QUARANTINE_TABLE)


def with_failures(df: DataFrame, suite: Suite) -> DataFrame:
    """Add a `failures` array of (test_name, column_name, bad_value), or null for passing rows."""
    flagged_df = df
    for column in suite.unique:
        duplicates = find_duplicate_values(df, column).selectExpr(
            column, f"true AS _repeated_{column}"
        )
        flagged_df = lookup(
            flagged_df, materialize_unless_small(duplicates), [column], profile=df
        )
    flagged_df = flagged_df.withColumns(
        {f"_stray_{c}": _unaccepted_value(suite, c) for c in suite.accepted_values}
    )

    checks = {
        **{f"{c} IS NULL": _failure_struct_sql("not_null", c) for c in suite.not_null},
        **{f"_repeated_{c}": _failure_struct_sql("unique", c) for c in suite.unique},
        **{
            f"_stray_{c} IS NOT NULL": _failure_struct_sql(
                "accepted_values", c, f"_stray_{c}"
            )
            for c in suite.accepted_values
        },
    }
    elements = ", ".join(
        f"IF({condition}, {struct}, NULL)" for condition, struct in checks.items()
    )
    failures_expr = f"IF({' OR '.join(checks)}, array_compact(array({elements})), NULL)"
    return flagged_df.selectExpr(*df.columns, f"{failures_expr} AS failures")


def _count_nulls(df: DataFrame, suite: Suite) -> DataFrame:
    """Count 'not_null' violations, adding zero counts for other tests so passing ones appear."""
    count_exprs = [
        *(
            f"'not_null', '{column}', count_if({column} IS NULL)"
            for column in suite.not_null
        ),
        *(f"'unique', '{column}', 0L" for column in suite.unique),
        *(f"'accepted_values', '{column}', 0L" for column in suite.accepted_values),
    ]
    structs = ", ".join(f"struct({expr})" for expr in count_exprs)
    tests_df = df.agg(F.expr(f"array({structs}) AS tests"))
    exploded_df = tests_df.selectExpr(
        "inline(tests) AS (test_name, column_name, violations)"
    )
    return exploded_df.selectExpr("*", "violations AS failing_rows")


def _unaccepted_value(suite: Suite, column: str) -> Column:
    accepted = constant(list(suite.accepted_values[column]), "array<string>")
    value = F.expr(column)
    return F.when(~F.array_contains(accepted, value), value)


def _failure_struct_sql(test: str, column: str, value: str = "string(NULL)") -> str:
    return f"struct('{test}' AS test_name, '{column}' AS column_name, {value} AS bad_value)"
