"""Buyer alerts generated after each load: new offers, price cuts and the daily report."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.offers import OBSERVATION_ORDER, has_price, has_url
from forecourt.operators import datasets
from forecourt.operators.cleaning import (
    link_offers_by_photo,
    materialize_photo_first_seen,
)
from forecourt.operators.recency import LOAD_TOLERANCE
from forecourt.operators.relational import skew_aware_join, greatest_row
from forecourt.schemas import SEGMENT
from forecourt.session import materialize


def new_offer_alerts(lifecycle: DataFrame) -> DataFrame:
    """Filter the offer-age dataset to offers first seen on the latest day."""
    is_new = has_url() & (F.col("days_since_first") == 0)
    return lifecycle.filter(is_new).drop("days_since_first", "is_active", "updated_at")


def reposted_offers(new_offers: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the new-offer alerts for cars previously listed under another URL.

    A repost can hide a price change, so each row includes the original offer's last known price.
    """
    repost_links = link_offers_by_photo(materialize_photo_first_seen(offers)).filter(
        "is_repost"
    )
    alerts = new_offers.select(
        "offer_url", *SEGMENT, "first_seen_date", "current_price"
    )
    reposts = materialize(
        skew_aware_join(alerts, repost_links, ["offer_url"]).drop(
            "group_size", "is_repost"
        )
    )
    original_urls = reposts.select(F.col("original_url").alias("offer_url"))
    prices = skew_aware_join(
        offers.filter(has_price()), original_urls, ["offer_url"], "left_semi"
    )
    last_prices = greatest_row(prices, ["offer_url"], OBSERVATION_ORDER).select(
        F.col("offer_url").alias("original_url"),
        F.col("offer_price").alias("original_price"),
    )
    return skew_aware_join(reposts, last_prices, ["original_url"], "left")


def price_cuts(price_changes: DataFrame, min_percent: float = 0.0) -> DataFrame:
    """Filter the price dataset to drops of at least `min_percent` that leave a positive price."""
    current_price = F.col("current_price")
    is_cut = has_url() & (current_price > 0) & (current_price < F.col("previous_price"))
    meets_threshold = -F.col("price_change_percent") >= min_percent
    return price_changes.filter(is_cut & meets_threshold).drop(
        "is_price_drop", "updated_at"
    )


def price_drop_alerts(
    offers: DataFrame, min_percent: float = 0.0, tolerance: timedelta = LOAD_TOLERANCE
) -> DataFrame:
    """Return the price cuts in the latest load without building the full price dataset."""
    latest_prices = datasets.latest_with_previous_price(offers, tolerance).filter(
        has_url() & has_price()
    )
    return price_cuts(datasets.format_price_changes(latest_prices), min_percent)


def build_alert_feed(new_offers: DataFrame, cuts: DataFrame) -> DataFrame:
    """Union new-offer and price-drop alerts into a common schema for a single outbox."""

    def to_alert_schema(
        df: DataFrame, alert_type: str, timestamp_col: str
    ) -> DataFrame:
        return df.select(
            F.lit(alert_type).alias("alert"),
            "offer_url",
            *SEGMENT,
            F.col(timestamp_col).alias("seen_at"),
            "previous_price",
            "current_price",
        )

    with_null_previous_price = new_offers.withColumn(
        "previous_price", F.lit(None).cast("bigint")
    )
    new_alerts = to_alert_schema(
        with_null_previous_price, "new_offer", "last_seen_date"
    )
    return new_alerts.unionByName(to_alert_schema(cuts, "price_drop", "check_date"))


def build_daily_report(lifecycle: DataFrame, cuts: DataFrame) -> DataFrame:
    """Return the latest day's active, new and reduced offer counts and price stats per segment."""
    valid_price = F.when(F.col("current_price") > 0, F.col("current_price"))
    new_url = F.when(F.col("days_since_first") == 0, F.col("offer_url"))
    active_stats = (
        lifecycle.filter(has_url())
        .groupBy(F.col("last_seen_date").cast("date").alias("report_date"), *SEGMENT)
        .agg(
            F.count_distinct("offer_url").alias("active_offers"),
            F.count_distinct(new_url).alias("new_offers"),
            F.min(valid_price).alias("min_price"),
            F.avg(valid_price).alias("mean_price"),
        )
    )
    drop_counts = cuts.groupBy(*SEGMENT).agg(
        F.count_distinct("offer_url").alias("dropped_offers")
    )
    return active_stats.join(drop_counts, list(SEGMENT), "left").select(
        "report_date",
        *SEGMENT,
        "active_offers",
        "new_offers",
        F.coalesce("dropped_offers", F.lit(0)).alias("dropped_offers"),
        "min_price",
        "mean_price",
    )
