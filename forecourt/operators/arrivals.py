"""Per-batch transformations that depend on snapshot arrival order."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.offers import has_price, has_url
from forecourt.functions.times import timestamp_literal
from forecourt.operators.relational import (
    skew_aware_join,
    greatest_row,
    min_row_per_key,
    bloom_prefilter,
)
from forecourt.session import checkpoint

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def flag_stale(snapshots: DataFrame, high_watermark: datetime | None) -> DataFrame:
    """Flag snapshots older than `newest_before`, the latest timestamp among those with a lower ID.

    This is a running maximum over the whole batch, seeded with `high_watermark`. Each ID range
    computes its own and combines it with the maximum of the preceding ranges, so no task processes
    more than one range.
    """
    timestamps = snapshots.select("snapshot_id", "query_dttm").repartitionByRange(
        "snapshot_id"
    )
    partitioned = checkpoint(timestamps.withColumn("id_range", F.spark_partition_id()))
    preceding_ranges_window = Window.orderBy("id_range").rowsBetween(*_PRECEDING_ROWS)
    prefix_maxima = partitioned.groupBy("id_range").agg(
        F.max(F.max("query_dttm")).over(preceding_ranges_window).alias("carried")
    )
    within_range_window = (
        Window.partitionBy("id_range")
        .orderBy("snapshot_id")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    candidates = [F.max("query_dttm").over(within_range_window), F.col("carried")]
    if high_watermark is not None:
        candidates.append(timestamp_literal(high_watermark))
    is_stale = F.coalesce(F.col("query_dttm") < F.col("newest_before"), F.lit(False))
    return (
        skew_aware_join(partitioned, prefix_maxima, ["id_range"])
        .select(
            "snapshot_id", "query_dttm", F.greatest(*candidates).alias("newest_before")
        )
        .withColumn("is_stale", is_stale)
    )


def price_observations(offers: DataFrame) -> DataFrame:
    """Deduplicate prices per offer and load time, keeping the first snapshot's last position."""
    priced_offers = offers.filter(has_url() & has_price()).withColumn(
        "from_end", -F.col("offer_number")
    )
    order_by = ["snapshot_id", "from_end", "offer_price"]
    return min_row_per_key(priced_offers, ["offer_url", "query_dttm"], order_by).drop(
        "from_end"
    )


def last_prices(prices: DataFrame) -> DataFrame:
    """Return the latest timestamp and price for each offer."""
    return greatest_row(prices, ["offer_url"], ["query_dttm", "offer_price"])


def filter_in_order_prices(
    known_prices: DataFrame, observations: DataFrame
) -> DataFrame:
    """Keep observations newer than all of their offer's earlier arrivals and `known_prices`.

    Adds `previous_price` and `is_last`, which marks the last accepted observation of each offer.
    """
    prior_prices = bloom_prefilter(known_prices, observations, ["offer_url"])
    # Known prices have a null snapshot_id, so they sort first.
    arrival_window = Window.partitionBy("offer_url").orderBy(
        "snapshot_id", "query_dttm"
    )
    newest_before = F.col("newest_before")
    return (
        observations.unionByName(prior_prices, allowMissingColumns=True)
        .withColumn(
            "newest_before",
            F.max("query_dttm").over(arrival_window.rowsBetween(*_PRECEDING_ROWS)),
        )
        .filter(newest_before.isNull() | (F.col("query_dttm") > newest_before))
        .select(
            *observations.columns,
            F.lag("offer_price").over(arrival_window).alias("previous_price"),
            F.lead("query_dttm").over(arrival_window).isNull().alias("is_last"),
        )
        .filter(F.col("snapshot_id").isNotNull())
    )


def live_alerts(prices: DataFrame) -> DataFrame:
    """Return new-offer and price-drop alerts from the output of `filter_in_order_prices`."""
    previous_price = F.col("previous_price")
    current_price = F.col("offer_price")
    alert_type = F.when(previous_price.isNull(), "new_offer").when(
        current_price < previous_price, "price_drop"
    )
    return prices.filter(alert_type.isNotNull()).select(
        "snapshot_id",
        "offer_url",
        alert_type.alias("alert"),
        F.col("query_dttm").alias("seen_at"),
        previous_price,
        current_price.alias("current_price"),
    )
