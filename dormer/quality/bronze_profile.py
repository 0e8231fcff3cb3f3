"""Profile raw bronze data for missing values, outliers, spelling variants and duplicate IDs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormer import rules, schemas
from dormer.functions import listing
from dormer.functions.constants import create_literal_df
from dormer.functions.fingerprints import fingerprint
from dormer.functions.parsing import listing_date, stated_price
from dormer.functions.text import first_match, lowered, recode
from dormer.operators.modes import modes_from_counts
from dormer.operators.stacking import stack, union_all
from dormer.silver.dedup import drop_null_ids

FREE_TEXT_COLUMNS = (
    "property_type",
    "city",
    "neighborhood",
    "heating_type",
    "parking",
    "energy_rating",
)


def profile_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count, blank count, missing ratio and exact distinct count per column.

    All columns share one scan and one count per value. Values are unpivoted into one column per
    data type to avoid casting numbers to strings.
    """
    column_types = {name: dtype for name, dtype in df.dtypes if name in columns}
    distinct_types = list(dict.fromkeys(["string", *column_types.values()]))
    value_cols = ["text", *(f"slot_{index}" for index in range(1, len(distinct_types)))]
    exprs = (
        [
            f"'{name}'",
            *(name if dtype == column_type else "NULL" for dtype in distinct_types),
        ]
        for name, column_type in column_types.items()
    )
    unpivoted_df = df.selectExpr(stack(exprs, ["column_name", *value_cols]))
    column_names_df = create_literal_df(
        df.sparkSession, zip(column_types), "column_name string"
    )
    counts_df = union_all(
        [unpivoted_df.groupBy(*unpivoted_df.columns).count(), column_names_df]
    )

    is_null = " AND ".join(f"{column} IS NULL" for column in value_cols)
    profile_df = counts_df.groupBy("column_name").agg(
        F.expr(f"coalesce(sum(count) FILTER (WHERE {is_null}), 0) AS null_rows"),
        F.expr("coalesce(sum(count) FILTER (WHERE trim(text) = ''), 0) AS blank_rows"),
        F.expr("sum(count) AS all_rows"),
        F.expr(f"count_if(NOT ({is_null})) AS distinct_values"),
    )
    return profile_df.selectExpr(
        "column_name",
        "null_rows",
        "blank_rows",
        "(null_rows + blank_rows) / all_rows AS missing_share",
        "distinct_values",
    )


def outliers_by_type(bronze: DataFrame) -> DataFrame:
    """Count the values rejected by each plausibility rule, per raw property type."""
    surface = listing.nullify_unknown_surface("surface_m2")
    outlier_conditions = {
        "surface_sentinel": F.expr(f"surface_m2 = {rules.UNKNOWN_SURFACE}"),
        "surface_too_small": surface < listing.get_min_surface("property_type"),
        "surface_too_large": surface > listing.get_max_surface("property_type"),
        "too_many_rooms": F.expr("num_rooms") > listing.get_max_rooms("property_type"),
        "price_too_low": stated_price("price") < rules.MIN_PRICE,
    }
    normalized_df = bronze.withColumn("property_type", lowered("property_type"))
    return normalized_df.groupBy("property_type").agg(
        F.expr("count(*) AS row_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in outlier_conditions.items()
        ),
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values with multiple spellings that differ only in case or surrounding spaces."""
    spellings_df = df.unpivot([], list(columns), "column_name", "spelling")
    counts_df = spellings_df.groupBy("column_name", "spelling").count()
    # Normalize after aggregating so each spelling is processed once rather than once per row.
    normalized_df = counts_df.withColumn("folded", lowered("spelling"))
    variants_df = modes_from_counts(
        normalized_df, ["column_name", "folded"], "spelling"
    )
    return variants_df.filter("candidates > 1 AND trim(mode) != ''").selectExpr(
        "column_name",
        "folded",
        "candidates AS spellings",
        "total_votes AS row_count",
        "mode AS commonest",
    )


def find_duplicate_ids(bronze: DataFrame) -> DataFrame:
    """Return duplicate IDs with distinct `versions` and `loads` counts and an `ambiguous` flag.

    An ID is ambiguous if its latest load contains multiple versions. To reduce shuffle size, every
    step uses partial aggregation, and versions are grouped by fingerprint instead of by full row.
    """
    df = drop_null_ids(bronze)
    by_version = df.groupBy("listing_id", *fingerprint(schemas.LISTING_FIELDS))
    versions = by_version.agg(F.expr("max(load_timestamp) AS loaded"))
    # Attribute each version to the latest load that contains it.
    events_df = versions.selectExpr(
        "listing_id", "loaded", "0 AS copies", "1 AS versions"
    ).union(df.selectExpr("listing_id", "load_timestamp", "1", "0"))
    load_stats_df = events_df.groupBy("listing_id", "loaded").agg(
        F.expr("sum(copies) AS copies"), F.expr("sum(versions) AS versions")
    )
    id_stats_df = load_stats_df.groupBy("listing_id").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(versions) AS versions"),
        F.expr("count(*) AS loads"),
        F.expr("min(loaded) AS first_loaded"),
        F.expr("max(loaded) AS last_loaded"),
        F.expr("max(loaded) FILTER (WHERE versions > 1) <=> max(loaded) AS ambiguous"),
    )
    return id_stats_df.filter("row_count > 1")


def country_conflicts(bronze: DataFrame) -> DataFrame:
    """Count rows whose stated country differs from the expected country of a known city.

    Cleaning keeps the stated country, so the city would appear under two countries in gold.
    """
    locations_df = bronze.selectExpr(
        "trim(city) AS city", "nullif(trim(country), '') AS stated"
    )
    known_cities = [city for cities in rules.COUNTRY_CITIES.values() for city in cities]
    counts = (
        locations_df.filter(F.col("city").isin(known_cities))
        .groupBy("city", "stated")
        .count()
    )
    comparison_df = counts.withColumn("expected", recode("city", rules.COUNTRY_CITIES))
    return comparison_df.filter("lower(stated) != lower(expected)").selectExpr(
        "city",
        "stated AS stated_country",
        "expected AS expected_country",
        "count AS row_count",
    )


def find_unparseable_formats(bronze: DataFrame) -> DataFrame:
    """Count unparseable price and date strings by `reason` and `shape`, with an example of each.

    `shape` is a format mask in which 9 replaces each digit of a date or each digit sequence of a
    price. A date is 'month first', 'year first' or 'unpadded' if it is valid in that format, and
    'impossible day' if it matches one of those patterns but is never valid. Other strings are
    'no digits' or 'other format'. Frequent, recognizable formats are worth adding to the parser.
    """
    parsers = {"price": stated_price, "listing_date": listing_date}
    unparsed_df = bronze.select(
        *(F.when(F.isnull(parse(c)), F.col(c)).alias(c) for c, parse in parsers.items())
    )
    values = unparsed_df.unpivot([], list(parsers), "column_name", "text").filter(
        "trim(text) != ''"
    )
    mask = F.expr(
        "regexp_replace(text, IF(column_name = 'price', '[0-9]+', '[0-9]'), '9') shape"
    )
    counts_df = values.groupBy("column_name", "text").count()
    return counts_df.groupBy(
        "column_name", _parse_failure_reason().alias("reason"), mask
    ).agg(F.expr("sum(count) AS row_count"), F.expr("min(text) AS example"))


def _parse_failure_reason() -> Column:
    def is_valid_date(pattern: str, *ymd_groups: int) -> Column:
        parts = [
            F.regexp_extract("text", pattern, group).try_cast("int")
            for group in ymd_groups
        ]
        return (parts[0] > 0) & F.format_string("%04d-%d-%d", *parts).try_cast(
            "date"
        ).isNotNull()

    year_last_pattern = r"\A([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{4})\z"
    year_first_pattern = r"\A([0-9]{4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})\z"
    text = F.col("text")
    is_day_first = is_valid_date(year_last_pattern, 3, 2, 1)
    reasons = [
        (~text.rlike("[0-9]"), "no digits"),
        (F.col("column_name") == "price", "other format"),
        (is_day_first & (F.length(text) < len("DD/MM/YYYY")), "unpadded"),
        (is_day_first, "other format"),
        (is_valid_date(year_last_pattern, 3, 1, 2), "month first"),
        (is_valid_date(year_first_pattern, 1, 2, 3), "year first"),
        (text.rlike(f"{year_last_pattern}|{year_first_pattern}"), "impossible day"),
    ]
    return first_match(reasons).otherwise("other format")
