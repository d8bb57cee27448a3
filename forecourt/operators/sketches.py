"""Approximate distinct counts and quantiles with mergeable sketches, where exact is too costly."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.offers import has_url, is_priced_listing
from forecourt.functions.times import load_day, month_key
from forecourt.operators.guide import with_region
from forecourt.operators.relational import expand_rollup_levels

# 2^14 registers give a sketch of at most 8 KB with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A KLL sketch of this size has a rank error of about 0.15%.
_KLL_K = 2000

_ROLLUP_LEVELS = {"model": ("brand", "model"), "brand": ("brand",), "total": ()}
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def build_daily_car_sketches(offers: DataFrame, dealers: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of offer URLs per region and day."""
    offers_with_region = with_region(offers.filter(has_url()), dealers)
    return offers_with_region.groupBy("iso_code", load_day().alias("day")).agg(
        F.hll_sketch_agg("offer_url", _HLL_LG_CONFIG_K).alias("sketch")
    )


def merge_car_sketches(
    existing_sketches: DataFrame, new_sketches: DataFrame
) -> DataFrame:
    """Merge two sets of sketches per region and day. An offer present in both counts once."""
    combined = existing_sketches.unionByName(new_sketches)
    return combined.groupBy("iso_code", "day").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_unique_cars_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct offers per region over an inclusive date range."""
    in_range = sketches.filter(F.col("day").between(first_day, last_day))
    distinct_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return in_range.groupBy("iso_code").agg(distinct_count.alias("cars"))


def estimate_rolling_unique_cars(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct offers per region for each day and its trailing window of `days` days."""
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("age")
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        sketches.select(
            "iso_code", F.col("day").alias("seen_on"), "sketch", day_offsets
        )
        .groupBy("iso_code", F.date_add("seen_on", "age").alias("day"))
        .agg(
            F.max(daily_estimate).alias("cars_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(f"cars_{days}d"),
        )
        .filter(F.col("cars_day").isNotNull())
    )


def approx_price_quantiles(offers: DataFrame) -> DataFrame:
    """Estimate monthly price quantiles per model, per brand and overall, counting every observation.

    Rows are sketched once, per model. The brand and total levels merge those sketches.
    """
    model_sketches = (
        offers.filter(is_priced_listing())
        .groupBy(month_key(F.col("query_dttm")).alias("ym"), "brand", "model")
        .agg(F.kll_sketch_agg_bigint("offer_price", _KLL_K).alias("sketch"))
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", _KLL_K)
    quantile_cols = [
        F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(probability)).alias(name)
        for name, probability in _QUANTILES.items()
    ]
    return (
        expand_rollup_levels(model_sketches, _ROLLUP_LEVELS)
        .groupBy("ym", "level", "brand", "model")
        .agg(
            F.kll_sketch_get_n_bigint(merged_sketch).alias("observations"),
            *quantile_cols,
        )
    )
