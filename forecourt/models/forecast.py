"""Forecast each segment's median price one week ahead.

Daily medians behave like a random walk with rare jumps, so the forecast is the last value adjusted
by the median historical change at that horizon. The prediction interval spans the middle 80% of
historical changes. Changes are pooled across segments of similar size, because medians of small
samples are more volatile.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.offers import is_priced_listing
from forecourt.functions.times import load_day
from forecourt.models.week_ahead import DAYS_PER_WEEK, default_cutoff
from forecourt.operators.medians import compute_exact_medians
from forecourt.operators.relational import skew_aware_join
from forecourt.schemas import SEGMENT
from forecourt.session import materialize, sortable_splits

# Maps each output column to its quantile of historical price changes.
_QUANTILES = {"forecast": 0.5, "range_low": 0.1, "range_high": 0.9}

# Prior weight, in observed changes, for shrinking size-class quantiles towards the overall ones.
_PRIOR_CHANGES = 50


def forecast_prices(offers: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Return seven days of forecasts, intervals and actuals per segment priced on the cutoff date."""
    cutoff = cutoff or default_cutoff(offers)
    prices = offers.filter(is_priced_listing()).withColumn("day", load_day())
    medians = compute_exact_medians(prices, [*SEGMENT, "day"], "offer_price")
    with sortable_splits(offers.sparkSession):
        daily_medians = materialize(
            medians.withColumn("size_class", F.floor(F.log2("size")))
        )
        change_quantiles = materialize(
            _price_change_quantiles(daily_medians.filter(F.col("day") <= cutoff))
        )
    class_quantiles = change_quantiles.filter(F.col("size_class").isNotNull())
    overall_quantiles = change_quantiles.filter(F.col("size_class").isNull()).select(
        "horizon", F.col("quantiles").alias("overall_quantiles")
    )

    baselines = daily_medians.filter(F.col("day") == cutoff).withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(DAYS_PER_WEEK)))
    )
    baselines = skew_aware_join(
        baselines, class_quantiles, ["horizon", "size_class"], "left"
    )
    baselines = skew_aware_join(baselines, overall_quantiles, ["horizon"], "left")
    weight = F.col("count") / (F.col("count") + _PRIOR_CHANGES)
    shrunk_quantiles = F.zip_with(
        "quantiles",
        "overall_quantiles",
        lambda estimate, prior: weight * estimate + (1 - weight) * prior,
    )
    quantiles = F.coalesce(
        shrunk_quantiles, "overall_quantiles", F.lit([0.0] * len(_QUANTILES))
    )
    forecasts = baselines.select(
        *SEGMENT,
        F.date_add("day", "horizon").alias("day"),
        *[
            (F.col("median") * F.exp(quantiles[index])).alias(name)
            for index, name in enumerate(_QUANTILES)
        ],
    )
    actuals = daily_medians.filter(F.col("day") > cutoff).withColumnRenamed(
        "median", "actual"
    )
    with_actuals = forecasts.join(actuals, [*SEGMENT, "day"], "left")
    return with_actuals.select(*SEGMENT, "day", "actual", *_QUANTILES)


def _price_change_quantiles(daily_medians: DataFrame) -> DataFrame:
    """Return log-price change quantiles per horizon, by size class and overall (null class)."""
    segment_window = Window.partitionBy(*SEGMENT).orderBy("day")
    leads = [
        F.lead(F.struct("day", "median"), n).over(segment_window)
        for n in range(1, DAYS_PER_WEEK + 1)
    ]
    # Round to 0.1% to bound the distinct values the percentile aggregate buffers.
    log_change = F.rint(F.log(F.col("later.median") / F.col("median")) * 1000) / 1000
    return (
        daily_medians.withColumn("following", F.array(*leads))
        .withColumn("later", F.explode("following"))
        .select(
            "size_class",
            F.datediff("later.day", "day").alias("horizon"),
            log_change.alias("x"),
        )
        .filter(F.col("horizon") <= DAYS_PER_WEEK)
        .withColumn("size_class", F.explode(F.array("size_class", F.lit(None))))
        .groupBy("horizon", "size_class", "x")
        .count()
        .groupBy("horizon", "size_class")
        .agg(
            F.percentile("x", list(_QUANTILES.values()), F.col("count")).alias(
                "quantiles"
            ),
            F.sum("count").alias("count"),
        )
    )
