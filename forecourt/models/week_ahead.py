"""Predict which offers will drop in price or be delisted within a week.

Point-in-time features are built for the offers active on the cutoff date and on the same weekday of
several earlier weeks. The earlier weeks' labels are all known by the cutoff date and are used to
train a logistic regression. To avoid leakage, features only use rows up to their as-of date.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.offers import (
    OBSERVATION_ORDER,
    has_url,
    is_priced_listing,
    price_or_null,
)
from forecourt.functions.times import load_day
from forecourt.operators.recency import get_max_timestamp
from forecourt.operators.relational import skew_aware_join
from forecourt.schemas import SEGMENT
from forecourt.session import materialize

DAYS_PER_WEEK = 7

# Default number of weeks before the cutoff date to train on. Each week adds the offers active on
# one as-of date. Features use the full history regardless of this setting.
TRAINING_WEEKS = 4

# An offer counts as delisted if it has no rows in this many days at the end of the week.
_INACTIVE_DAYS = 3

# Pseudo-count that smooths dealer and car model event rates towards the market rate.
_PRIOR_EVENTS = 3.0


def default_cutoff(offers: DataFrame) -> date:
    """Return the latest date followed by a full week of data, so predictions can be evaluated."""
    max_timestamp = get_max_timestamp(offers)
    return (max_timestamp.date() if max_timestamp else date.today()) - timedelta(
        days=DAYS_PER_WEEK
    )


def predict_price_drops(
    offers: DataFrame, cutoff: date | None = None, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Predict the probability of a price drop within a week per offer active on the cutoff date.

    The observed label is `dropped`. Trains on the `training_weeks` weeks before the cutoff.
    """
    return _predict(offers, "dropped", cutoff or default_cutoff(offers), training_weeks)


def predict_delistings(
    offers: DataFrame, cutoff: date | None = None, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Predict the probability of delisting within a week per offer active on the cutoff date.

    The observed label is `gone`. Trains on the `training_weeks` weeks before the cutoff.
    """
    return _predict(offers, "gone", cutoff or default_cutoff(offers), training_weeks)


def _predict(
    offers: DataFrame, label_col: str, cutoff: date, training_weeks: int
) -> DataFrame:
    as_of_dates = [
        cutoff - timedelta(days=DAYS_PER_WEEK * weeks)
        for weeks in range(training_weeks + 1)
    ]
    examples = materialize(
        _with_features(
            materialize(
                _build_as_of_examples(_aggregate_offer_days(offers), as_of_dates)
            )
        )
    )
    probability = _fit_outcome_model(
        examples.filter(F.col("as_of") < cutoff), label_col
    )
    return examples.filter(F.col("as_of") == cutoff).select(
        "offer_url",
        F.col("price").alias("cutoff_price"),
        label_col,
        F.round(probability, 6).alias("probability"),
    )


def _aggregate_offer_days(offers: DataFrame) -> DataFrame:
    """Return the closing price (if listed) and the lowest price in any row, per offer and day.

    Dealer, model and segment are only used as grouping keys, so they are replaced by hashes.
    """
    closing = F.struct(
        *OBSERVATION_ORDER,
        F.xxhash64("creator_name").alias("dealer"),
        F.xxhash64("brand", "model").alias("model"),
        F.xxhash64(*SEGMENT).alias("segment"),
    )
    observations = offers.filter(has_url()).withColumn("day", load_day())
    observations = observations.withColumn(
        "closing", F.when(is_priced_listing(), closing)
    )
    offer_days = observations.groupBy("offer_url", "day").agg(
        F.max("closing").alias("closing"), F.min(price_or_null()).alias("lowest_price")
    )
    offer_window = Window.partitionBy("offer_url").orderBy("day")
    previous_price = F.last("offer_price", ignorenulls=True).over(
        offer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return offer_days.select(
        "offer_url", "day", "lowest_price", "closing.*"
    ).withColumn("is_cut", F.col("offer_price") < previous_price)


def _build_as_of_examples(offer_days: DataFrame, as_of_dates: list[date]) -> DataFrame:
    """Aggregate history and next-week labels per offer and `as_of` date by which it was listed."""
    days_ahead = F.col("days_ahead")
    listed_offset = F.when(
        (days_ahead <= 0) & F.col("offer_price").isNotNull(), days_ahead
    )
    cut_offset = F.when(F.col("is_cut"), listed_offset)
    return (
        offer_days.withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .withColumn("days_ahead", F.datediff("day", "as_of"))
        .filter(days_ahead <= DAYS_PER_WEEK)
        .groupBy("offer_url", "as_of")
        .agg(
            F.max_by("offer_price", listed_offset).alias("price"),
            *[
                F.max_by(group_key, listed_offset).alias(group_key)
                for group_key in ("dealer", "model", "segment")
            ],
            (-F.min(listed_offset)).alias("age"),
            (-F.max(listed_offset)).alias("days_unseen"),
            (-F.coalesce(F.max(cut_offset), F.min(listed_offset))).alias(
                "days_at_price"
            ),
            F.count(listed_offset).alias("days_on_sale"),
            F.count(cut_offset).alias("cuts"),
            F.min(F.when(days_ahead > 0, F.col("lowest_price"))).alias("lowest_ahead"),
            (F.max(days_ahead) <= DAYS_PER_WEEK - _INACTIVE_DAYS).alias("gone"),
        )
        .filter(F.col("price").isNotNull())
        .withColumn(
            "dropped", F.coalesce(F.col("lowest_ahead") < F.col("price"), F.lit(False))
        )
        .withColumn("exits", (F.col("days_unseen") >= _INACTIVE_DAYS).cast("int"))
    )


def _relative_event_rates(examples: DataFrame, group_key: str) -> DataFrame:
    """Return log ratios of each dealer's or model's price cut and delisting rates to the market's."""
    event_cols = ("cuts", "exits")
    totals = [F.sum(name).alias(name) for name in (*event_cols, "days_on_sale")]
    market_rates = examples.groupBy("as_of").agg(
        *[
            (F.sum(name) / F.sum("days_on_sale")).alias(f"daily_{name}")
            for name in event_cols
        ]
    )

    def log_rate_ratio(name: str) -> Column:
        expected = F.col(f"daily_{name}") * F.col("days_on_sale")
        return F.log((F.col(name) + _PRIOR_EVENTS) / (expected + _PRIOR_EVENTS))

    return skew_aware_join(
        examples.groupBy("as_of", group_key).agg(*totals), market_rates, ["as_of"]
    ).select(
        "as_of",
        group_key,
        *[log_rate_ratio(name).alias(f"{group_key}_{name}") for name in event_cols],
    )


def _with_features(examples: DataFrame) -> DataFrame:
    active_offers = examples.filter(F.col("days_unseen") == 0)
    segment_medians = active_offers.groupBy("as_of", "segment").agg(
        F.median(F.round(F.log("price"), 2)).alias("usual_log_price")
    )
    enriched = skew_aware_join(active_offers, segment_medians, ["as_of", "segment"])
    for group_key in ("dealer", "model"):
        enriched = skew_aware_join(
            enriched, _relative_event_rates(examples, group_key), ["as_of", group_key]
        )
    features = F.array(
        "dealer_cuts",
        "dealer_exits",
        "model_cuts",
        "model_exits",
        F.log1p("age"),
        F.log1p("cuts"),
        F.log1p("days_at_price"),
        F.col("days_at_price") / DAYS_PER_WEEK,
        F.tanh(3 * (F.log("price") - F.col("usual_log_price"))),
    )
    return enriched.select(
        "offer_url", "as_of", "price", "dropped", "gone", features.alias("x")
    )


def _fit_outcome_model(examples: DataFrame, label_col: str) -> Column:
    """Fit a logistic regression and return its probability as an expression over features `x`."""
    num_examples, num_positive = examples.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if num_positive in (0, num_examples):
        return F.lit((num_positive + 1) / (num_examples + 2))
    training_df = examples.select(
        array_to_vector(F.col("x")).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=10 / num_examples
    ).fit(training_df)
    terms = [
        F.col("x")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
