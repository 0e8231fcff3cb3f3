"""Resolve case, encoding and spelling variants of each city to one canonical name.

Spellings that differ only in case, accents, encoding, punctuation or spacing are always merged.
Typo correction needs more evidence, because distinct towns can also differ by one letter. The
candidate correction must be more frequent, one edit away and in the same country. In addition,
either the same listings appear under both names, or the rare name's listing count is consistent
with the typo rate and its neighborhoods do not indicate a distinct town.

All evidence is based on distinct listing counts, so reloading the same rows is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer import rules, schemas
from dormer.functions.text import (
    lowered,
    build_match_key,
    nullify_empty,
    recode,
    clean_text,
)
from dormer.operators.lookup import lookup
from dormer.operators.ordering import number_rows
from dormer.operators.sizing import materialize_unless_small, get_shuffle_partitions
from dormer.operators.stacking import stack
from dormer.sources.scratch import materialize

# Fraction of a name's listings that one specific typo may account for, before sampling noise.
_TYPO_RATE = 0.02

# Allowance for sampling noise, in standard deviations. A letter has one possible deletion but
# dozens of substitutions or insertions, so each of those is proportionally less likely by chance.
_NUM_STDDEVS = 4
_NUM_TYPO_VARIANTS = 40

# Neighborhoods missing from the more frequent name indicate a distinct town below this p-value.
_SIGNIFICANCE = 0.01

_MIN_LETTERS = 4


def resolve_city_names(bronze: DataFrame) -> DataFrame:
    """Map each non-blank `raw_city` to its canonical `city`, with the match type and row count.

    `matched` is 'same' if only trimming is needed, 'variant' for a different form of the same
    letters, and 'typo' for a misspelling.
    """
    locations = _extract_listing_locations(bronze)
    spellings = materialize(_count_spellings(locations)).filter("name != ''")
    names = materialize(
        number_rows(_select_canonical_names(spellings), ["listings", "key"], "rank")
    )
    typos = materialize_unless_small(_detect_typos(names, spellings, locations))

    raw_counts = spellings.groupBy("raw_city", "key").agg(
        F.expr("sum(count) AS row_count")
    )
    mapping = lookup(
        raw_counts, names.select("key", "name"), ["key"], "inner", profile=spellings
    )
    return lookup(mapping, typos, ["key"], profile=spellings).selectExpr(
        "raw_city",
        "coalesce(intended, name) AS city",
        "CASE WHEN intended IS NOT NULL THEN 'typo' WHEN name = trim(raw_city) THEN 'same'"
        " ELSE 'variant' END AS matched",
        "row_count",
    )


def with_resolved_cities(bronze: DataFrame) -> DataFrame:
    """Canonicalize bronze city names so imputation and dimensions treat each city as one group."""
    changes = resolve_city_names(bronze).filter("matched != 'same'")
    mapping = materialize(changes.selectExpr("raw_city AS city", "city AS resolved"))
    joined = lookup(bronze, mapping, ["city"])
    return joined.withColumn("city", F.coalesce("resolved", "city")).drop("resolved")


def _extract_listing_locations(bronze: DataFrame) -> DataFrame:
    """Select each row's location and `listing` key, using a content hash if the ID is null."""
    return bronze.select(
        F.expr("city AS raw_city"),
        *(
            nullify_empty(lowered(name)).alias(name)
            for name in ("country", "neighborhood")
        ),
        F.coalesce("listing_id", F.xxhash64(*schemas.LISTING_FIELDS)).alias("listing"),
    )


def _count_spellings(locations: DataFrame) -> DataFrame:
    """Count rows and listings per raw city and country; add the cleaned `name` and match `key`."""
    counts = locations.groupBy("raw_city", "country").agg(
        F.expr("count(*) AS count"), F.expr("count(DISTINCT listing) AS listings")
    )
    cleaned = counts.withColumn("name", clean_text(F.col("raw_city")))
    keyed = cleaned.withColumn("key", build_match_key("name"))
    # A punctuation-only name has an empty match key, so fall back to the name itself.
    return keyed.withColumn("key", F.expr("IF(key = '', name, key)"))


def _select_canonical_names(spellings: DataFrame) -> DataFrame:
    """Return the canonical `name`, `country` and total `listings` for each match key.

    Names are ranked by proper casing, then precomposed accents, then frequency. The country is
    the one with the most listings under a single spelling.
    """
    names = spellings.groupBy("key", "name").agg(
        F.expr("sum(listings) AS listings"),
        F.expr(
            "min(struct(-listings, country)) FILTER (WHERE country IS NOT NULL) AS home"
        ),
    )
    penalties = r"name IN (lower(name), upper(name)), name RLIKE r'\p{InCombiningDiacriticalMarks}'"
    return names.groupBy("key").agg(
        F.expr(f"min(struct({penalties}, -listings, name)).name AS name"),
        F.expr("min(home).country AS country"),
        F.expr("sum(listings) AS listings"),
    )


def _detect_typos(
    names: DataFrame, spellings: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the keys classified as typos, each with its `intended` name."""
    unknown_names = names.filter(F.isnull(recode("name", rules.COUNTRY_CITIES)))
    candidates = names.filter(f"length(key) >= {_MIN_LETTERS}").selectExpr(
        "rank AS rival",
        "key AS rival_key",
        "name AS intended",
        "listings AS rival_listings",
    )
    # The alphabet size bounds the number of names one edit apart, so these joins have no hot keys.
    pairs = (
        _find_top_candidates(names)
        .join(unknown_names, "rank")
        .join(candidates, "rival")
    )
    pairs = materialize(pairs.filter("levenshtein(key, rival_key, 2) > 0"))

    expected = f"{_TYPO_RATE} * rival_listings"
    n_variants = f"IF(length(key) < length(rival_key), 1, {_NUM_TYPO_VARIANTS})"
    is_rare = (
        f"listings <= {expected} + {_NUM_STDDEVS} * sqrt({expected} / {n_variants})"
    )
    is_distinct_town = f"strange > familiar AND pow(novelty, strange) < {_SIGNIFICANCE}"
    shares_listings = "2 * resent >= listings AND listings < rival_listings"
    matches = pairs.join(
        _compute_match_evidence(pairs, spellings, locations), "key"
    ).filter(f"({shares_listings}) OR ({is_rare} AND NOT ({is_distinct_town}))")
    corrections = materialize(matches.select("key", "rival_key", "intended"))
    # Skip corrections whose target is itself a typo: those names are two edits from a real name.
    typo_keys = corrections.selectExpr("key AS rival_key")
    return lookup(corrections, typo_keys, ["rival_key"], "left_anti").drop("rival_key")


def _compute_match_evidence(
    pairs: DataFrame, spellings: DataFrame, locations: DataFrame
) -> DataFrame:
    """Measure the overlap between each suspected typo `key` and its candidate correction.

    `resent` counts listings that also appear under the candidate (`rival_key`). `familiar` and
    `strange` count listings whose neighborhood the candidate has or lacks, respectively. `novelty`
    is the smoothed fraction of the candidate's listings that are the only one in their
    neighborhood, which estimates how often a true typo would have an unseen neighborhood.
    """
    pair_keys = pairs.selectExpr("explode(array(key, rival_key)) AS key").distinct()
    city_keys = materialize(
        spellings.join(pair_keys, "key").select("raw_city", "key").distinct()
    )
    keyed = lookup(locations, city_keys, ["raw_city"], "inner")
    deduplicated = materialize(
        keyed.select("key", "listing", "neighborhood").distinct()
    )

    candidates = deduplicated.withColumnRenamed("key", "rival_key")
    ids = materialize(
        candidates.selectExpr("rival_key", "listing", "true AS resent").distinct()
    )
    neighborhoods = materialize(
        candidates.dropna().groupBy("rival_key", "neighborhood").count()
    )
    novelty = neighborhoods.groupBy("rival_key").agg(
        F.expr("(count_if(count = 1) + 1) / (sum(count) + 1) AS novelty")
    )
    joined = lookup(deduplicated, pairs.select("key", "rival_key"), ["key"], "inner")
    joined = lookup(
        lookup(joined, ids, ["rival_key", "listing"]),
        neighborhoods,
        ["rival_key", "neighborhood"],
    )
    listing_flags = joined.groupBy("key", "rival_key", "listing").agg(
        F.expr("any(resent) AS resent"),
        F.expr("any(nvl2(neighborhood, count IS NOT NULL, NULL)) AS familiar"),
    )
    counts = listing_flags.groupBy("key", "rival_key").agg(
        F.expr("count_if(resent) AS resent"),
        F.expr("count_if(familiar) AS familiar"),
        F.expr("count_if(NOT familiar) AS strange"),
    )
    return (
        counts.join(novelty, "rival_key", "left")
        .fillna({"novelty": 1.0})
        .drop("rival_key")
    )


def _find_top_candidates(names: DataFrame) -> DataFrame:
    """For each `rank`, find the top higher-ranked name (`rival`) one edit away in the same country.

    Edit patterns serve as blocking keys to avoid pairwise comparison. Names that share a pattern
    are one edit apart, so only the most frequent name per pattern needs to be considered. A name
    with a null country is matched against all countries.
    """
    max_rank_expr = (
        "IF(home IS NULL, max(rank) OVER (PARTITION BY pattern),"
        " max(rank) OVER (PARTITION BY pattern, home)) AS leader"
    )
    patterns = (
        _patterns(names).repartition("pattern").sortWithinPartitions("pattern", "home")
    )
    candidates = patterns.selectExpr("rank", max_rank_expr).filter("leader > rank")
    return candidates.groupBy("rank").agg(F.expr("max(leader) AS rival"))


def _patterns(names: DataFrame) -> DataFrame:
    """Hash each name's single-edit patterns: substitution, insertion and adjacent transposition.

    Every hash includes the name's digits, because 'Paris 11' is not a typo of 'Paris 12'.
    """
    # Repartition even if the input fits in one task, as the row count grows about 50x here.
    partitioned = names.repartition(get_shuffle_partitions(names), "rank")
    positions = partitioned.selectExpr(
        "rank",
        "key",
        "IF(country IS NULL, NULL, xxhash64(country)) AS home",
        "regexp_replace(key, '[^0-9]+', '') AS digits",
    ).selectExpr("*", "explode(sequence(0, length(key))) AS at")
    parts = positions.selectExpr(
        "rank",
        "home",
        "xxhash64(digits, left(key, at)) AS head",
        "substr(key, at + 1, 1) AS one",
        "substr(key, at + 2, 1) AS other",
        "substr(key, at + 3) AS tail",
    )
    substitution = "xxhash64(head, concat(other, tail))"
    insertion = "xxhash64(head, concat(one, other, tail))"
    transposition = "xxhash64(head, least(one, other), greatest(one, other), tail)"
    return parts.selectExpr(
        "rank",
        "home",
        stack([[substitution], [insertion], [transposition]], ["pattern"]),
    )
