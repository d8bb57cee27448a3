"""Current market metrics: rollups, regional distribution, bargains and new vs. used prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.offers import (
    OBSERVATION_ORDER,
    has_dealer,
    has_url,
    is_priced_listing,
    price_or_null,
)
from forecourt.operators.guide import with_region
from forecourt.operators.medians import compute_exact_medians
from forecourt.operators.recency import newest_snapshots
from forecourt.operators.relational import (
    expand_rollup_levels,
    skew_aware_join,
    greatest_row,
    min_row_per_key,
)
from forecourt.schemas import SEGMENT
from forecourt.session import materialize

ROLLUP_LEVELS = {
    "segment": SEGMENT,
    "model": SEGMENT[:2],
    "brand": SEGMENT[:1],
    "total": (),
}


def get_current_offers(offers: DataFrame) -> DataFrame:
    """Return the priced offers in each segment's latest snapshot, deduplicated by URL."""
    priced_offers = newest_snapshots(offers).filter(is_priced_listing())
    return greatest_row(
        priced_offers, ["offer_url"], [*OBSERVATION_ORDER, *SEGMENT, "creator_name"]
    )


def _dealer_count() -> Column:
    return F.count_distinct(F.when(has_dealer(), F.col("creator_name"))).alias(
        "dealer_count"
    )


def offers_by_region(offers: DataFrame, dealers: DataFrame) -> DataFrame:
    """Aggregate current offers by region. Unknown dealers are grouped under the region ''."""
    current_offers = with_region(newest_snapshots(offers).filter(has_url()), dealers)
    region_stats = current_offers.groupBy("iso_code").agg(
        F.count_distinct("offer_url").alias("offers"),
        _dealer_count(),
        F.min(price_or_null()).alias("min_price"),
    )
    region_stats = materialize(region_stats)
    return region_stats.withColumn(
        "share", F.col("offers") / region_stats.agg(F.sum("offers")).scalar()
    )


def market_rollup(current_offers: DataFrame) -> DataFrame:
    """Roll up offer counts, dealer counts and price statistics by segment, model, brand and overall."""
    group_keys = ["level", *SEGMENT]
    prices = materialize(current_offers.select(*SEGMENT, "creator_name", "offer_price"))
    expanded = expand_rollup_levels(prices, ROLLUP_LEVELS)
    stats = expanded.groupBy(*group_keys).agg(
        _dealer_count(),
        F.min("offer_price").alias("min_price"),
        F.avg("offer_price").alias("mean_price"),
        F.max("offer_price").alias("max_price"),
    )
    return stats.join(
        compute_exact_medians(expanded, group_keys, "offer_price"), group_keys
    ).select(
        *group_keys,
        F.col("size").alias("offers"),
        "dealer_count",
        "min_price",
        "mean_price",
        F.col("median").alias("median_price"),
        "max_price",
    )


def bargain_offers(
    current_offers: DataFrame,
    min_discount: int = 10,
    max_discount: int = 50,
    min_offers: int = 5,
) -> DataFrame:
    """Return offers priced at least `min_discount` percent below their segment's median.

    Discounts above `max_discount` are excluded as likely data entry errors. Segments with fewer
    than `min_offers` offers are skipped because their median is unreliable.
    """
    offers = materialize(
        current_offers.select("offer_url", *SEGMENT, "creator_name", "offer_price")
    )
    medians = compute_exact_medians(offers, SEGMENT, "offer_price").filter(
        F.col("size") >= min_offers
    )
    price = F.col("offer_price").cast("double")
    median = F.col("median")
    is_bargain = (100 * price).between(
        (100 - max_discount) * median, (100 - min_discount) * median
    )
    bargains = skew_aware_join(offers, medians, SEGMENT).filter(is_bargain)
    return bargains.select(
        *offers.columns,
        median.alias("median_price"),
        F.col("size").alias("segment_offers"),
        (100 * (median - price) / median).alias("discount_percent"),
    )


def new_vs_used_prices(current_offers: DataFrame, headers: DataFrame) -> DataFrame:
    """Compare median new and used prices per model.

    Offer rows have no `condition` column, so it is joined from the snapshot `headers`.
    """
    snapshot_keys = [*SEGMENT, "query_dttm"]
    prices = materialize(
        skew_aware_join(
            current_offers,
            min_row_per_key(headers, snapshot_keys, ["condition"]),
            snapshot_keys,
        )
        .filter(F.col("condition").isin("new", "used"))
        .select("brand", "model", "condition", "offer_price")
    )

    def pivot_metric(condition: str, metric: str) -> Column:
        return F.max(F.when(F.col("condition") == condition, F.col(metric)))

    return (
        compute_exact_medians(prices, ["brand", "model", "condition"], "offer_price")
        .groupBy("brand", "model")
        .agg(
            F.coalesce(pivot_metric("new", "size"), F.lit(0)).alias("new_offers"),
            F.coalesce(pivot_metric("used", "size"), F.lit(0)).alias("used_offers"),
            pivot_metric("new", "median").alias("new_median"),
            pivot_metric("used", "median").alias("used_median"),
        )
        .withColumn("used_to_new", F.col("used_median") / F.col("new_median"))
    )
