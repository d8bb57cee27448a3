"""Backfill the dashboard's KPIs as of each historical daily run."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.offers import has_price, has_url, price_or_null
from forecourt.operators.datasets import history_with_previous_price
from forecourt.operators.recency import newest_time
from forecourt.operators.relational import skew_aware_join
from forecourt.schemas import SEGMENT

# The time of day at which the dashboard is published.
PUBLISH_TIME = timedelta(hours=14)

_MODEL_KEYS = ["brand", "model"]
_MODEL_RUN_KEYS = ["run_date", *_MODEL_KEYS]


def daily_key_figures(
    offers: DataFrame, publish_time: timedelta = PUBLISH_TIME
) -> DataFrame:
    """Return inventory, new-offer and price-drop metrics per day and model as of `publish_time`.

    Days without a load are included, and later rows never change an earlier day's metrics.
    """
    first_run = _first_run_date("query_dttm", publish_time)
    last_run = newest_time(offers).cast("date")
    inventory = _inventory_by_run(offers.withColumn("run_date", first_run), last_run)
    price_history = history_with_previous_price(
        offers.filter(has_url()), _MODEL_KEYS
    ).withColumn("run_date", first_run)
    event_counts = _count_offer_events(
        price_history.withColumn("debut", _first_run_date("first_seen", publish_time))
    )
    return inventory.join(event_counts, _MODEL_RUN_KEYS, "left").select(
        (F.col("run_date").cast("timestamp_ntz") + F.lit(publish_time)).alias(
            "updated_at"
        ),
        *inventory.drop("run_date").columns,
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("price_drops", "new_offers")
        ],
        "run_date",
    )


def _first_run_date(timestamp_col: str, publish_time: timedelta) -> Column:
    """Return the date of the first run at or after the time in `timestamp_col`."""
    previous_run_date = (
        F.col(timestamp_col) - F.lit(publish_time + timedelta.resolution)
    ).cast("date")
    return F.date_add(previous_run_date, 1)


def _inventory_by_run(offers: DataFrame, last_run: Column) -> DataFrame:
    """Aggregate inventory per run and model, forward-filling each segment's latest snapshot."""
    next_run = F.lead("run_date").over(Window.partitionBy(*SEGMENT).orderBy("run_date"))
    validity_ranges = (
        offers.groupBy(*SEGMENT, "run_date")
        .agg(F.max("query_dttm").alias("query_dttm"))
        .withColumn("until", F.date_sub(next_run, 1))
        .withColumn("until", F.least("until", last_run))
        .filter(F.col("run_date") <= F.col("until"))
        .drop("run_date")
    )
    return (
        skew_aware_join(
            offers, validity_ranges.hint("shuffle_hash"), [*SEGMENT, "query_dttm"]
        )
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.datediff("until", "run_date")))
        )
        .withColumn("run_date", F.date_add("run_date", "age"))
        .groupBy(_MODEL_RUN_KEYS)
        .agg(
            F.max("query_dttm").alias("data_as_of"),
            F.count_distinct(F.when(has_url(), F.col("offer_url"))).alias("on_sale"),
            F.min(price_or_null()).alias("min_price"),
        )
    )


def _count_offer_events(price_history: DataFrame) -> DataFrame:
    is_cut = has_price() & (F.col("offer_price") < F.col("previous_price"))
    is_new = F.col("run_date") == F.col("debut")
    return (
        price_history.filter(is_cut | is_new)
        .groupBy(*_MODEL_RUN_KEYS, "offer_url")
        .agg(F.bool_or(is_cut).alias("is_cut"), F.bool_or(is_new).alias("is_new"))
        .groupBy(_MODEL_RUN_KEYS)
        .agg(
            F.count_if("is_cut").alias("price_drops"),
            F.count_if("is_new").alias("new_offers"),
        )
    )
