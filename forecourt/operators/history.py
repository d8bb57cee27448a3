"""Derive each offer's price periods, availability changes and current state.

Rows are first deduplicated by offer and load time, so an offer's window partition never has more
rows than there are loads, however many duplicates were stored.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.functions.offers import has_price, has_url, price_or_null
from forecourt.functions.times import calendar_days_between
from forecourt.operators.relational import max_row_per_key_partitioned
from forecourt.schemas import OFFER_STATE


def _offer_window(time_column: str) -> WindowSpec:
    return Window.partitionBy("offer_url").orderBy(time_column)


def _collapse_consecutive_runs(
    observations: DataFrame, value_column: str, *aggregations: Column
) -> DataFrame:
    """Collapse an offer's consecutive observations with the same value (gaps and islands).

    Returns one row per run, with its start time in `began`.
    """
    window = _offer_window("query_dttm")
    run_id = F.count_if(F.col(value_column) != F.col("before")).over(window)
    return (
        observations.withColumn("before", F.lag(value_column).over(window))
        .withColumn("run", run_id)
        .groupBy("offer_url", "run", value_column)
        .agg(F.min("query_dttm").alias("began"), *aggregations)
    )


def price_periods(offers: DataFrame) -> DataFrame:
    """Return each offer's price history as contiguous periods of constant price (SCD Type 2)."""
    observations = max_row_per_key_partitioned(
        offers.filter(has_url() & has_price()),
        ["offer_url", "query_dttm"],
        ["offer_number", "offer_price"],
    )
    aggregations = (
        F.max("query_dttm").alias("last_seen"),
        F.count("*").alias("sightings"),
    )
    return _collapse_consecutive_runs(
        observations, "offer_price", *aggregations
    ).select(
        "offer_url",
        F.col("began").alias("valid_from"),
        F.lead("began").over(_offer_window("began")).alias("valid_to"),
        "last_seen",
        F.col("offer_price").alias("price"),
        F.lag("offer_price").over(_offer_window("began")).alias("previous_price"),
        "sightings",
    )


def availability_changes(offers: DataFrame) -> DataFrame:
    """Return each offer's availability transitions, with the days spent in the previous state."""
    observations = max_row_per_key_partitioned(
        offers.filter(has_url() & (F.col("availability") != "")),
        ["offer_url", "query_dttm"],
        ["offer_number", "offer_price", "availability"],
    )
    first_price = F.min_by("offer_price", "query_dttm").alias("offer_price")
    periods = _collapse_consecutive_runs(
        observations, "availability", first_price
    ).withColumns(
        {
            "from_state": F.lag("availability").over(_offer_window("began")),
            "held_since": F.lag("began").over(_offer_window("began")),
        }
    )
    return periods.filter(F.col("from_state").isNotNull()).select(
        "offer_url",
        F.col("began").alias("changed_at"),
        "from_state",
        F.col("availability").alias("to_state"),
        calendar_days_between("held_since", "began").alias("days_in_state"),
        "offer_price",
    )


def merge_offer_state(state: DataFrame, offers: DataFrame) -> DataFrame:
    """Upsert `offers` into `state` in a single shuffle, returning one row per offer.

    The merge is order-independent: a late-arriving row can move `first_seen` earlier, but never
    overwrites newer values. `offers` is scanned more than once, so materialize it first if it is
    expensive to compute.
    """
    updates = offers.filter(has_url()).withColumns(
        {
            "first_seen": F.col("query_dttm"),
            "last_seen": F.col("query_dttm"),
            "sightings": F.lit(1),
            "lowest_price": price_or_null(),
            "current_price": F.col("offer_price"),
        }
    )
    return max_row_per_key_partitioned(
        state.unionByName(updates.select(OFFER_STATE.names)),
        ["offer_url"],
        ["last_seen", "offer_number", "current_price", "creator_name", "availability"],
        F.min("first_seen").alias("first_seen"),
        F.sum("sightings").alias("sightings"),
        F.min("lowest_price").alias("lowest_price"),
    )
