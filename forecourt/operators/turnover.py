"""Offer turnover metrics, between snapshots and over each offer's lifetime.

An offer is delisted when a snapshot of its segment no longer contains it. A missed load does not
count as a delisting.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.offers import has_price, has_segment, has_url, price_or_null
from forecourt.functions.times import calendar_days_between
from forecourt.operators.relational import skew_aware_join, greatest_row
from forecourt.schemas import SEGMENT

LISTING_KEYS = (*SEGMENT, "offer_url")


def compare_with_previous(
    prices: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Compare each period with the previous period of the same group, without a self-join.

    `prices` has one row per group, period and `offer_url`; an empty URL is a placeholder that only
    records that the period exists. Returns one row per group and period with `offers`,
    `previous_period`, `previous_offers`, `kept` (the number of offers in both periods) and the
    `metrics`. These aggregate `price` and `previous_price` over the retained offers and are 0 if
    there are none.
    """
    offer_window = Window.partitionBy(*group_cols, "offer_url").orderBy(period_col)
    group_window = Window.partitionBy(*group_cols).orderBy(period_col)
    cohorts = (
        prices.withColumn("seen_before", F.lag(period_col).over(offer_window))
        .withColumn("previous_price", F.lag("price").over(offer_window))
        .groupBy(*group_cols, period_col, "seen_before")
        .agg(
            F.count_if(has_url()).alias("kept"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
    )
    # Only the cohort with the latest `seen_before` can have appeared in the previous period.
    periods = greatest_row(
        cohorts,
        [*group_cols, period_col],
        ["seen_before", "kept", *metrics],
        F.sum("kept").alias("offers"),
    ).withColumns(
        {
            "previous_period": F.lag(period_col).over(group_window),
            "previous_offers": F.lag("offers").over(group_window),
        }
    )
    is_retained = F.col("seen_before") == F.col("previous_period")
    return periods.withColumns(
        {
            name: F.coalesce(F.when(is_retained, F.col(name)), F.lit(0))
            for name in ("kept", *metrics)
        }
    )


def snapshot_diff(offers: DataFrame) -> DataFrame:
    """Count the offers added, removed and repriced between consecutive snapshots of a segment."""
    prices = (
        offers.filter(has_segment())
        .groupBy(*LISTING_KEYS, "query_dttm")
        .agg(F.min(F.when(has_url(), price_or_null())).alias("price"))
    )
    price_change_counts = {
        "cheaper": F.count_if(F.col("price") < F.col("previous_price")),
        "dearer": F.count_if(F.col("price") > F.col("previous_price")),
    }
    snapshots = compare_with_previous(
        prices, SEGMENT, "query_dttm", price_change_counts
    )
    return snapshots.filter(F.col("previous_period").isNotNull()).select(
        *SEGMENT,
        "query_dttm",
        F.col("previous_period").alias("previous_dttm"),
        (F.col("offers") - F.col("kept")).alias("added"),
        (F.col("previous_offers") - F.col("kept")).alias("removed"),
        "kept",
        *price_change_counts,
    )


def listing_spells(offers: DataFrame) -> DataFrame:
    """Return each spell (consecutive segment snapshots containing an offer) and its end time."""
    segmented_offers = offers.filter(has_segment())
    segment_window = Window.partitionBy(*SEGMENT).orderBy("query_dttm")
    snapshots = (
        segmented_offers.select(*SEGMENT, "query_dttm")
        .distinct()
        .withColumn("snapshot_number", F.row_number().over(segment_window))
        .withColumn("next_dttm", F.lead("query_dttm").over(segment_window))
    )
    observations = greatest_row(
        segmented_offers.filter(has_url()).withColumn("is_priced", has_price()),
        [*LISTING_KEYS, "query_dttm"],
        ["is_priced", "offer_number", "offer_price"],
    )
    # Gaps and islands: the number of snapshots an offer has missed is constant within a spell.
    listing_window = Window.partitionBy(*LISTING_KEYS)
    missed_count = F.col("snapshot_number") - F.row_number().over(
        listing_window.orderBy("query_dttm")
    )
    priced_at = F.when(F.col("is_priced"), F.col("query_dttm"))
    spells = (
        skew_aware_join(observations, snapshots, [*SEGMENT, "query_dttm"])
        .withColumn("missed", missed_count)
        .groupBy(*LISTING_KEYS, "missed")
        .agg(
            F.min("query_dttm").alias("first_seen"),
            F.max("query_dttm").alias("last_seen"),
            F.max_by("next_dttm", "query_dttm").alias("gone_at"),
            F.count("*").alias("snapshots"),
            F.max_by("offer_price", priced_at).alias("last_price"),
        )
    )
    spell_number = (
        F.row_number().over(listing_window.orderBy("first_seen")).alias("spell")
    )
    return spells.select(
        *LISTING_KEYS,
        spell_number,
        "first_seen",
        "last_seen",
        "gone_at",
        "snapshots",
        "last_price",
    )


def _get_listing_durations(offers: DataFrame) -> DataFrame:
    """Return `days_listed` per segment and offer, and whether its start and end were observed."""
    segmented_offers = offers.filter(has_segment())

    def time_bounds(min_alias: str, max_alias: str) -> tuple[Column, Column]:
        return F.min("query_dttm").alias(min_alias), F.max("query_dttm").alias(
            max_alias
        )

    listings = (
        segmented_offers.filter(has_url())
        .groupBy(*LISTING_KEYS)
        .agg(*time_bounds("first_seen", "last_seen"))
    )
    segments = segmented_offers.groupBy(*SEGMENT).agg(
        *time_bounds("first_load", "last_load")
    )
    return skew_aware_join(listings, segments, SEGMENT).select(
        "brand",
        "model",
        calendar_days_between("first_seen", "last_seen").alias("days_listed"),
        (F.col("first_seen") > F.col("first_load")).alias("has_known_start"),
        (F.col("last_seen") < F.col("last_load")).alias("has_ended"),
    )


def top_models_by_liquidity(offers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top models by share of delisted offers; ties go to the lower mean days listed."""
    model_stats = (
        _get_listing_durations(offers)
        .groupBy("brand", "model")
        .agg(
            F.count("*").alias("offers"),
            F.count_if("has_ended").alias("delisted"),
            (F.count_if("has_ended") / F.count("*")).alias("delisted_share"),
            F.avg("days_listed").alias("mean_days_listed"),
        )
    )
    sort_cols = (F.desc("delisted_share"), "mean_days_listed", "brand", "model")
    rank = F.row_number().over(Window.orderBy(*sort_cols)).alias("place")
    return model_stats.orderBy(*sort_cols).limit(top_n).select(rank, "*")


def offer_survival(offers: DataFrame) -> DataFrame:
    """Compute each model's Kaplan-Meier curve: the share of offers still listed after N days.

    Offers present in their segment's first load are excluded because their age is unknown.
    """
    durations = (
        _get_listing_durations(offers)
        .filter("has_known_start")
        .groupBy("brand", "model", "days_listed")
        .agg(F.count("*").alias("listings"), F.count_if("has_ended").alias("ended"))
    )
    model_window = Window.partitionBy("brand", "model")
    at_risk = F.sum("listings").over(model_window.orderBy(F.desc("days_listed")))
    conditional_survival = 1 - F.col("ended") / F.col("at_risk")
    return durations.withColumn("at_risk", at_risk).select(
        "brand",
        "model",
        "days_listed",
        "at_risk",
        "ended",
        (F.col("listings") - F.col("ended")).alias("still_listed"),
        F.product(conditional_survival)
        .over(model_window.orderBy("days_listed"))
        .alias("survival"),
    )
