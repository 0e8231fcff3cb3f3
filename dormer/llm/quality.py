"""A quality filter that applies two fixed rules, then a decision list learned from labelled texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormer.llm.decision_list import DecisionList, learn_decision_list
from dormer.llm.sampling import sample_labelled_texts, assign_fold_by_text
from dormer.llm.tasks import get_unique_column_name, expand_struct
from dormer.llm.text_statistics import compute_text_statistics

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Ratio features as (numerator, denominator). Rules can use these and n_words.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
}


def build_features(statistics: Column | DataFrame) -> dict[str, Column]:
    """Build named features from a struct or DataFrame of text statistics. 0 / 0 evaluates to 0."""
    ratios = {
        name: statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {**ratios, "n_words": statistics["n_words"]}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    min_precision: float = 0.8,
    max_examples: int = 20_000,
) -> DecisionList:
    """Learn rejection rules from the texts of up to `max_examples` ids in `labels` (1 is good).

    Null labels and texts that already fail the fixed rules are ignored. Unless both good and bad
    examples are present, the decision list is empty and rejects nothing.
    """
    examples_df = sample_labelled_texts(docs, labels, label, max_examples)
    stats_df = expand_struct(examples_df, compute_text_statistics("text"))
    features = build_features(stats_df)
    training_df = stats_df.where(~_fails_fixed_rules(stats_df)).select(
        (~F.col("label")).alias("bad"),
        (assign_fold_by_text(3) == 0).alias("for_pruning"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    training_pdf = training_df.toArrow().to_pandas().sort_values(training_df.columns)
    is_bad, pruning_mask = (
        training_pdf.pop(name).to_numpy(bool) for name in ("bad", "for_pruning")
    )
    return learn_decision_list(
        training_pdf, is_bad, pruning_mask, min_precision=min_precision
    )


def evaluate_quality(
    docs: DataFrame, rules: DecisionList, *, text: str = "text"
) -> DataFrame:
    """Add the `compute_text_statistics` fields, `base_failed`, `rejected_by` and `kept`.

    `base_failed` is true if the text has fewer than 20 words (including null or empty text) or more
    than 30% of its words are in repeated runs. `rejected_by` is the first matching learned rule.
    `kept` is true if the fixed rules pass and no learned rule matches. Rows are evaluated
    independently, without a shuffle, so duplicates are preserved.
    """
    stats_df = expand_struct(docs, compute_text_statistics(text))
    base_failed = _fails_fixed_rules(stats_df)
    rejected_by = rules.first_match(build_features(stats_df))
    evaluated_df = stats_df.withColumns(
        {"base_failed": base_failed, "rejected_by": rejected_by}
    )
    return evaluated_df.withColumn(
        "kept", F.expr("NOT base_failed AND rejected_by IS NULL")
    )


def drop_low_quality(
    docs: DataFrame, rules: DecisionList, *, text: str = "text"
) -> DataFrame:
    """Drop the rows that `evaluate_quality` would reject, preserving the input schema."""
    stats_col = get_unique_column_name(docs, "statistics")
    base_failed = _fails_fixed_rules(F.col(stats_col))
    rejected_by = rules.first_match(build_features(F.col(stats_col)))
    return (
        docs.withColumn(stats_col, compute_text_statistics(text))
        .where(~base_failed & rejected_by.isNull())
        .drop(stats_col)
    )


def _fails_fixed_rules(statistics: Column | DataFrame) -> Column:
    n_words = statistics["n_words"]
    n_repeat_words = statistics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
