"""Estimate a car's fair price as its segment baseline times a trim factor and a dealer factor.

All parameters are medians of log prices, so the model is robust to outliers such as prices of 1 or
ten times too high. They are stored as DataFrames to scale to any number of segments and dealers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.offers import OBSERVATION_ORDER, is_priced_listing
from forecourt.functions.times import load_day
from forecourt.operators.recency import newest_time
from forecourt.operators.relational import skew_aware_join, min_row_per_key
from forecourt.schemas import SEGMENT
from forecourt.session import materialize

# Quantize log prices to steps of 0.2% to bound the distinct values the median aggregate buffers.
_STEPS_PER_LOG_UNIT = 500

# An effect estimated from n offers is shrunk by a factor of n / (n + _SHRINKAGE_STRENGTH).
_SHRINKAGE_STRENGTH = 3


def _quantized_median(value: Column) -> Column:
    return F.median(F.rint(value * _STEPS_PER_LOG_UNIT)) / _STEPS_PER_LOG_UNIT


def _estimate_effects(cars: DataFrame, key: str, residual: Column) -> DataFrame:
    weight = F.count("*") / (F.count("*") + _SHRINKAGE_STRENGTH)
    return materialize(
        cars.groupBy(key).agg(
            (_quantized_median(residual) * weight).alias(f"{key}_effect")
        )
    )


def _with_trim(cars: DataFrame) -> DataFrame:
    """Add `trim`, the photo caption's tokens excluding those of the brand and model."""

    def tokenize(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)

    trim_tokens = F.array_except(
        tokenize(F.col("image_name")), tokenize(F.concat_ws(" ", "brand", "model"))
    )
    return cars.withColumn("trim", F.array_join(trim_tokens, " "))


@dataclass(frozen=True)
class FairPriceModel:
    """Log-price baselines (`levels`) per segment, model, brand and market, plus trim and dealer effects."""

    levels: DataFrame
    trims: DataFrame
    dealers: DataFrame

    @classmethod
    def fit(cls, cars: DataFrame) -> "FairPriceModel":
        """Fit the model on a DataFrame with one row per offer."""
        y = F.col("y")
        level = F.col("level")
        trim_effect = F.col("trim_effect")
        cars = _with_trim(cars).withColumn("y", F.log("offer_price"))
        initial_levels = cars.groupBy(*SEGMENT).agg(_quantized_median(y).alias("level"))
        trims = _estimate_effects(
            skew_aware_join(cars, initial_levels, SEGMENT), "trim", y - level
        )

        trim_adjusted = cars.join(trims, "trim").withColumn("y", y - trim_effect)
        levels = materialize(
            trim_adjusted.rollup(*SEGMENT).agg(
                _quantized_median(y).alias("level"),
                F.bit_count(F.grouping_id()).alias("open_keys"),
            )
        )
        residuals = trim_adjusted.join(
            levels.filter(F.col("open_keys") == 0), list(SEGMENT)
        )
        return cls(
            levels, trims, _estimate_effects(residuals, "creator_name", y - level)
        )

    def predict(self, cars: DataFrame) -> DataFrame:
        """Add `predicted_price`. Unseen segments fall back to the model, brand or market level."""
        scored = _with_trim(cars).join(self.trims, "trim", "left")
        scored = scored.join(self.dealers, "creator_name", "left")
        fallback_cols = []
        for rollup_depth in range(len(SEGMENT)):
            join_keys = list(SEGMENT[: len(SEGMENT) - rollup_depth])
            level_col = f"level_{rollup_depth}"
            rollup_levels = self.levels.filter(F.col("open_keys") == rollup_depth)
            scored = scored.join(
                rollup_levels.select(*join_keys, F.col("level").alias(level_col)),
                join_keys,
                "left",
            )
            fallback_cols.append(level_col)
        market_level = (
            self.levels.filter(F.col("open_keys") == len(SEGMENT))
            .select("level")
            .scalar()
        )
        terms = (
            [*fallback_cols, market_level],
            ["trim_effect"],
            ["creator_name_effect"],
        )
        log_price = sum(F.coalesce(*candidates, F.lit(0.0)) for candidates in terms)
        return scored.select(*cars.columns, F.exp(log_price).alias("predicted_price"))


def predict_new_offer_prices(offers: DataFrame, scored_days: int = 14) -> DataFrame:
    """Predict prices for offers first listed in the last `scored_days`, training on older offers."""
    first_scored_day = F.date_sub(newest_time(offers), scored_days - 1)
    first_observations = min_row_per_key(
        offers.filter(is_priced_listing()),
        ["offer_url"],
        [*OBSERVATION_ORDER, *SEGMENT, "image_name", "creator_name"],
    )
    cars = materialize(
        first_observations.withColumn("is_new", load_day() >= first_scored_day)
    )
    model = FairPriceModel.fit(cars.filter(~F.col("is_new")))
    return model.predict(cars.filter("is_new")).select(
        "offer_url", F.col("offer_price").alias("actual_price"), "predicted_price"
    )
