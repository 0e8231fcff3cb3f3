"""Predict prices and energy ratings from a listing's other features.

Both models train only on rows loaded before `held_out_from` and score every row with an id. The
later rows form a holdout set for evaluating how well the predictions would impute missing values.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer import rules
from dormer.functions.numbers import to_utc_date
from dormer.models import traits
from dormer.models.additive import Factor, fit_additive
from dormer.models.places import with_location_effect
from dormer.silver.dedup import drop_null_ids

_TYPE = Factor("type_code", len(rules.PROPERTY_TYPES))
_CONDITION = Factor("condition_code", len(rules.CONDITIONS))
_HEATING = Factor("heating_code", len(traits.HEATING_TYPES))

# Fallback surface area used to normalise the price when the actual area is missing. These rows get
# separate factor levels for type and room count, which compensate for the fallback.
_NOMINAL_SURFACE = 100

# Log-price residuals are clipped to this magnitude when computing location means.
_MAX_RESIDUAL = 1.5

# Predictions are clamped between the minimum realistic price and this value.
_MAX_PRICE = 1e12


def predict_prices(bronze: DataFrame, held_out_from: datetime) -> DataFrame:
    """Return the `given_price` and `predicted_price` for each row.

    Log price per square metre is modelled as additive effects of type, size, condition, age and
    time, plus a location effect estimated from the residuals by country, city and neighborhood.
    """
    cutoff_sql = f"DATE '{held_out_from.date()}'"
    factors = [
        _TYPE.crossed(Factor("int(surface_m2 IS NULL)", 1)),
        Factor("coalesce(log2(surface_m2) + 4, least(num_rooms, 6))", 14),
        _CONDITION,
        Factor(f"1 + ({held_out_from.year} - year_built) / 30", 4),
        # Count half-years back from the training cutoff so holdout rows get the latest known level.
        Factor(f"datediff({cutoff_sql}, load_day) / 183", 5),
    ]
    df = _with_holdout_flag(bronze, held_out_from).withColumns(
        {
            "load_day": to_utc_date("load_timestamp"),
            "log_surface": F.expr(f"ln(coalesce(surface_m2, {_NOMINAL_SURFACE}))"),
        }
    )
    df = df.selectExpr("*", "IF(held_out, NULL, ln(price) - log_surface) AS target")
    expected = fit_additive(df, "target", factors, default=math.log(rules.MIN_PRICE))

    df = df.withColumn("expected", expected).selectExpr(
        "*", "target - expected AS surprise"
    )
    location_keys = [["country"], ["city"], ["city", "neighborhood"]]
    df = with_location_effect(df, "surprise", location_keys, limit=_MAX_RESIDUAL)
    price_sql = "exp(log_surface + expected + place_effect)"
    return drop_null_ids(df).selectExpr(
        "listing_id",
        "held_out",
        "price AS given_price",
        f"least(greatest({price_sql}, {rules.MIN_PRICE}), {_MAX_PRICE}D) AS predicted_price",
    )


def predict_energy_ratings(bronze: DataFrame, held_out_from: datetime) -> DataFrame:
    """Return the `given_rating` and `predicted_rating` (A to G) for each row.

    Ratings are ordinal, so the model fits their numeric code as additive effects of age, heating,
    condition and type, then rounds to the nearest rating.
    """
    # Binning by sqrt(age) gives the finest bins for new buildings, where standards change most.
    # Condition and heating effects vary by era, and matter most when the age is unknown.
    sqrt_age_sql = f"sqrt({held_out_from.year} - year_built)"
    age = Factor(f"1 + {sqrt_age_sql} * 2", 24)
    era = Factor(f"1 + {sqrt_age_sql} / 2", 5)
    factors = [age, _CONDITION.crossed(era), _HEATING.crossed(era), _TYPE]
    num_classes = len(rules.ENERGY_RATINGS)
    df = _with_holdout_flag(bronze, held_out_from).selectExpr(
        "*", "IF(held_out, NULL, nullif(rating_code, 0)) AS target"
    )
    score = fit_additive(df, "target", factors, default=(1 + num_classes) / 2)

    letters = "".join(rules.ENERGY_RATINGS)
    nearest_code_sql = f"int(least(greatest(position + 0.5, 1), {num_classes}))"
    scored_df = drop_null_ids(df).withColumn("position", score)
    return scored_df.selectExpr(
        "listing_id",
        "held_out",
        f"substr('{letters}', nullif(rating_code, 0), 1) AS given_rating",
        f"substr('{letters}', {nearest_code_sql}, 1) AS predicted_rating",
    )


def _with_holdout_flag(bronze: DataFrame, held_out_from: datetime) -> DataFrame:
    is_holdout = F.col("load_timestamp") >= F.lit(held_out_from)
    return traits.with_features(bronze, held_out_from.year).withColumn(
        "held_out", is_holdout
    )
