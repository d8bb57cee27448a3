"""Build the four dashboard datasets.

A job that builds several datasets can pass in the latest timestamp (`newest`) and the materialized
output of `summarize_offer_history` (`pasts`), computed from the same offers and tolerance. Each
function computes these values itself if they are omitted.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.offers import OBSERVATION_ORDER, percent_change
from forecourt.functions.times import calendar_days_between
from forecourt.operators import recency
from forecourt.operators.recency import LOAD_TOLERANCE
from forecourt.operators.relational import (
    skew_aware_join,
    greatest_row,
    replicate_rows,
    split_hot_keys,
)
from forecourt.schemas import OFFER_HISTORY, SEGMENT

# Columns that describe an offer in the dashboard and in alerts.
OFFER_DISPLAY_COLUMNS = ("offer_url", "image_url", *SEGMENT, "product_name")

# An offer's rows are sorted in observation order, with the detail columns as tie-breakers.
_OBSERVATION_KEYS = ("offer_url", *OBSERVATION_ORDER)
_DETAIL_COLUMNS = (*SEGMENT, "product_name", "image_url", "creator_name")


def apply_dashboard_filters(
    offers: DataFrame,
    brands: Sequence[str] = (),
    models: Sequence[str] = (),
    body_ids: Sequence[str] = (),
) -> DataFrame:
    """Filter offers by brand, model and body ID. An empty list disables that filter."""
    for column, allowed_values in zip(SEGMENT, (brands, models, body_ids)):
        if allowed_values:
            offers = offers.filter(F.col(column).isin(*allowed_values))
    return offers


def latest_offers(
    offers: DataFrame,
    brands: Sequence[str] = (),
    models: Sequence[str] = (),
    body_ids: Sequence[str] = (),
) -> DataFrame:
    """Return all rows of each segment's latest snapshot, including padding rows.

    An empty filter list disables that filter.
    """
    offers = apply_dashboard_filters(offers, brands, models, body_ids)
    columns = [name for name in OFFER_HISTORY.names if name != "site"]
    return recency.newest_snapshots(offers).select(
        *columns, F.lit(1).cast("bigint").alias("rn")
    )


def _is_before_latest_load(
    offers: DataFrame, tolerance: timedelta, newest: datetime | None
) -> Column:
    return F.col("query_dttm") < recency.newest_time(offers, newest) - F.lit(tolerance)


def summarize_offer_history(
    offers: DataFrame,
    tolerance: timedelta = LOAD_TOLERANCE,
    newest: datetime | None = None,
) -> DataFrame:
    """Return each offer's `first_seen_date` and last observation before the latest load (`earlier`)."""
    prior_observation = F.when(
        _is_before_latest_load(offers, tolerance, newest), F.struct(*OBSERVATION_ORDER)
    )
    return offers.groupBy("offer_url").agg(
        F.min("query_dttm").alias("first_seen_date"),
        F.max(prior_observation).alias("earlier"),
    )


def latest_with_previous_price(
    offers: DataFrame,
    tolerance: timedelta = LOAD_TOLERANCE,
    newest: datetime | None = None,
    pasts: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct rows of the latest load with their `count` and `previous_price`.

    Each offer's earlier history is reduced to its last row, which sorts before the latest load.
    """
    latest = (
        recency.filter_latest_load(offers, tolerance, newest)
        .groupBy(*_OBSERVATION_KEYS, *_DETAIL_COLUMNS)
        .count()
    )
    if pasts is None:
        history = offers.filter(_is_before_latest_load(offers, tolerance, newest))
        prior_rows = greatest_row(history, ["offer_url"], OBSERVATION_ORDER)
    else:
        prior_rows = pasts.filter(F.col("earlier").isNotNull()).select(
            "offer_url", "earlier.*"
        )
    lagged = _with_previous_price(latest, prior_rows)
    return lagged.filter(F.col("count").isNotNull()).select(
        *latest.columns, "previous_price"
    )


def history_with_previous_price(
    offers: DataFrame, detail_columns: Sequence[str] = _DETAIL_COLUMNS
) -> DataFrame:
    """Return the full history with each row's `previous_price` and its offer's `first_seen`.

    `detail_columns` break ties within an observation, and all other non-key columns are pruned
    before the shuffle. Duplicate rows cannot change the price, so they may be dropped.
    """
    regular_rows, hot_key_rows = split_hot_keys(
        offers.select(*_OBSERVATION_KEYS, *detail_columns), ["offer_url"]
    )
    offer_window = Window.partitionBy("key_hash", "offer_url").orderBy(
        *OBSERVATION_ORDER, *detail_columns
    )
    cumulative_window = offer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    regular_history = regular_rows.select(
        *_OBSERVATION_KEYS,
        *detail_columns,
        F.lag("offer_price", default=0).over(offer_window).alias("previous_price"),
        F.min("query_dttm").over(cumulative_window).alias("first_seen"),
    )
    deduplicated = hot_key_rows.drop("key_hash").distinct()
    first_seen = hot_key_rows.groupBy("offer_url").agg(
        F.min("query_dttm").alias("first_seen")
    )
    hot_key_history = _with_previous_price(
        deduplicated, deduplicated.limit(0), detail_columns
    )
    return regular_history.union(
        skew_aware_join(hot_key_history, first_seen, ["offer_url"]).select(
            regular_history.columns
        )
    )


def _with_previous_price(
    latest: DataFrame,
    prior_rows: DataFrame,
    detail_columns: Sequence[str] = _DETAIL_COLUMNS,
) -> DataFrame:
    """Add the offer's `previous_price` (0 if none) without sending a hot URL to a single task.

    All rows without a URL count as one offer, which skews the key. Rows are therefore sorted within
    each (URL, timestamp, position) group first. Interior rows are then salted, so only the first
    and last row of each group share a partition with the offer's other groups.
    """
    sort_columns = [*OBSERVATION_ORDER, *detail_columns]
    group_window = Window.partitionBy(
        "offer_url", "query_dttm", "offer_number"
    ).orderBy(*sort_columns)
    lag_price = F.lag("offer_price").over(group_window)
    lead_price = F.lead("offer_price").over(group_window)
    salt = F.when(
        lag_price.isNotNull() & lead_price.isNotNull(), F.xxhash64(*sort_columns)
    )
    boundary_window = Window.partitionBy("offer_url", "scatter").orderBy(*sort_columns)
    salted = latest.withColumns({"below": lag_price, "scatter": salt})
    return salted.unionByName(prior_rows, allowMissingColumns=True).withColumn(
        "previous_price",
        F.coalesce("below", F.lag("offer_price", default=0).over(boundary_window)),
    )


def format_price_changes(offers: DataFrame) -> DataFrame:
    """Format offer rows that have a `previous_price` column for the dashboard and alerts."""
    previous_price = F.col("previous_price")
    current_price = F.col("offer_price")
    return offers.select(
        *OFFER_DISPLAY_COLUMNS,
        F.col("query_dttm").alias("check_date"),
        previous_price,
        current_price.alias("current_price"),
        (current_price - previous_price).alias("price_change"),
        percent_change(previous_price, current_price).alias("price_change_percent"),
        "creator_name",
    )


def price_changes(
    offers: DataFrame,
    tolerance: timedelta = LOAD_TOLERANCE,
    as_of: datetime | None = None,
    newest: datetime | None = None,
    pasts: DataFrame | None = None,
) -> DataFrame:
    """Compare the price of each row in the latest load with the offer's preceding row.

    A first observation has a previous price of 0, and a price that goes missing counts as a drop.
    """
    replicated = replicate_rows(
        latest_with_previous_price(offers, tolerance, newest, pasts), "count"
    )
    previous_price = F.col("previous_price")
    adjusted_previous_price = F.when(F.col("copy") == 0, previous_price).otherwise(
        F.col("offer_price")
    )
    is_drop = (previous_price > 0) & (F.col("current_price") < previous_price)
    return format_price_changes(
        replicated.withColumn("previous_price", adjusted_previous_price)
    ).withColumns(
        {
            "is_price_drop": is_drop.cast("int"),
            "updated_at": recency.resolve_as_of(offers, as_of),
        }
    )


def offer_lifecycle(
    offers: DataFrame,
    as_of: datetime | None = None,
    newest: datetime | None = None,
    pasts: DataFrame | None = None,
) -> DataFrame:
    """Return offers seen on the latest day with their first-seen date and latest price and dealer.

    An offer whose image or page changed during that day has one row per version.
    """
    latest_day = recency.newest_day(offers, newest)
    active_offers = greatest_row(
        latest_day, OFFER_DISPLAY_COLUMNS, [*OBSERVATION_ORDER, "creator_name"]
    )
    first_seen = (summarize_offer_history(offers) if pasts is None else pasts).select(
        "offer_url", "first_seen_date"
    )
    return skew_aware_join(active_offers, first_seen, ["offer_url"]).select(
        *OFFER_DISPLAY_COLUMNS,
        "first_seen_date",
        F.col("query_dttm").alias("last_seen_date"),
        calendar_days_between("first_seen_date", "query_dttm").alias(
            "days_since_first"
        ),
        F.col("offer_price").alias("current_price"),
        F.col("creator_name").alias("current_creator_name"),
        F.lit(1).alias("is_active"),
        recency.resolve_as_of(offers, as_of).alias("updated_at"),
    )


def dealer_geo(
    offers: DataFrame,
    dealers: DataFrame,
    model: str = "m3",
    tolerance: timedelta = LOAD_TOLERANCE,
    newest: datetime | None = None,
) -> DataFrame:
    """Aggregate one model's offers in the latest load by dealer, segment and location.

    Rows are sorted by offer count, descending. If the dealer guide lists a dealer twice in a
    region, its offers are counted twice there. Dealers missing from the guide get the region ''.
    `min_price` is the minimum for the region and segment, not for the dealer.
    """
    is_within_tolerance = F.col("query_dttm") > recency.newest_time(
        offers, newest
    ) - F.lit(tolerance)
    inventory = (
        recency.filter_latest_load(offers, tolerance, newest)
        .filter(is_within_tolerance & (F.col("model") == model))
        .groupBy("creator_name", *SEGMENT)
        .agg(
            F.count("*").alias("offer_rows"),
            F.count_distinct("offer_url").alias("unique_cars"),
            F.min("offer_price").alias("lowest_price"),
        )
    )
    locations = (
        dealers.groupBy(
            F.col("dealer_name").alias("creator_name"), "iso_code", "city", "lon"
        )
        .count()
        .withColumn(
            "entries",
            F.sum("count").over(Window.partitionBy("creator_name", "iso_code")),
        )
    )
    unmatched_defaults = {"iso_code": "", "city": "", "lon": 0.0, "entries": 1}
    enriched = skew_aware_join(
        inventory, locations, ["creator_name"], "left"
    ).withColumns(
        {
            name: F.coalesce(name, F.lit(default))
            for name, default in unmatched_defaults.items()
        }
    )
    return enriched.select(
        "creator_name",
        F.octet_length("creator_name").cast("bigint").alias("creator_name_length"),
        *SEGMENT,
        (F.col("offer_rows") * F.col("entries")).alias("total_offers"),
        "unique_cars",
        F.min("lowest_price")
        .over(Window.partitionBy("iso_code", *SEGMENT))
        .alias("min_price"),
        "iso_code",
        "city",
        "lon",
    ).orderBy(F.desc("total_offers"))
