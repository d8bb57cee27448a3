"""Streaming jobs that emit alerts for new offers, price drops and delistings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forecourt import schemas
from forecourt.functions.offers import has_url
from forecourt.functions.times import to_epoch_micros
from forecourt.operators import arrivals, documents
from forecourt.session import cached, checkpoint
from forecourt.sources.tables import ChangeLog, StateTable
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.landing import (
    foreach_batch_writer,
    read_landing_stream,
    read_parsed_snapshots,
)

# Number of URL hash buckets that partition the last prices. Changing it invalidates stored state.
_NUM_URL_BUCKETS = 256


def offer_alerts(
    warehouse: Warehouse, landing: str, max_pending: int = 20
) -> DataStreamWriter:
    """Emit alerts for new offers and price drops. Snapshots must arrive in ID order.

    Offer state never expires, and each load touches most active offers. Last prices are therefore
    kept in a narrow table queried in the JVM rather than in per-key Python state. Each batch reads
    only the buckets containing its offers, and shuffles and writes only those offers. Up to
    `max_pending` batches accumulate between compactions.
    """
    bucket = F.pmod(F.xxhash64("offer_url"), F.lit(_NUM_URL_BUCKETS))
    schema = schemas.build_schema(schemas.LAST_PRICES, bucket=schemas.LONG)
    table = StateTable(
        warehouse.spark, warehouse.path("state/last_prices"), schema, ("bucket",)
    )
    changelog = ChangeLog(
        table,
        lambda df: arrivals.last_prices(df).withColumn("bucket", bucket),
        max_pending,
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        if changelog.has(batch):
            return
        with cached(arrivals.price_observations(batch_df)) as observations_df:
            affected_buckets = observations_df.agg(F.collect_set(bucket)).first()[0]
            state_df = changelog.read().filter(F.col("bucket").isin(affected_buckets))
            in_order_df = checkpoint(
                arrivals.filter_in_order_prices(state_df, observations_df)
            )
        warehouse.live_alerts.put(arrivals.live_alerts(in_order_df), batch)
        changes_df = in_order_df.filter("is_last").withColumn("bucket", bucket)
        changelog.add(changes_df.sortWithinPartitions("bucket"), batch)

    offers_df = documents.explode_offers(
        read_parsed_snapshots(warehouse.spark, landing)
    )
    prices_df = offers_df.select(
        "snapshot_id", "offer_number", *schemas.LAST_PRICES.names
    )
    return foreach_batch_writer(prices_df, warehouse, "offer_alerts", process_batch)


def _to_scaled_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(microseconds=1)} milliseconds"


def delistings(
    warehouse: Warehouse,
    landing: str,
    session_gap: timedelta = timedelta(hours=72),
    lateness: timedelta = timedelta(0),
) -> DataStreamWriter:
    """Emit a delisting once an offer has not been observed for more than `session_gap`.

    Listing periods are session windows, so only open sessions are kept in state. Rows must arrive
    in event-time order, within a tolerance of `lateness`, which also delays every delisting. Rows
    that arrive later are dropped; `run_stream` reports them.
    """
    # Watermarks have millisecond precision. Scaling each microsecond of event time to a millisecond
    # keeps "more than" exact; one extra tick of delay keeps a session open at exactly the gap.
    scaled_event_time = F.timestamp_millis(to_epoch_micros(F.col("query_dttm")))
    sessions_df = (
        read_landing_stream(warehouse.spark, landing, schemas.OFFER_HISTORY)
        .select("offer_url", "query_dttm", scaled_event_time.alias("tick"))
        .withWatermark(
            "tick", _to_scaled_interval(lateness + timedelta(microseconds=1))
        )
        # Rows without a URL still advance the watermark. Referencing `tick` prevents this filter
        # from being pushed down below the watermark.
        .filter(has_url() | F.col("tick").isNull())
        # Unlike dropDuplicates, an aggregation deduplicates map-side, before the shuffle.
        .groupBy("offer_url", "tick")
        .agg(F.min("query_dttm").alias("seen_at"))
        .groupBy(
            "offer_url", F.session_window("tick", _to_scaled_interval(session_gap))
        )
        .agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.count("*").alias("sightings"),
        )
        .withColumn("gone_at", F.col("last_seen") + F.lit(session_gap))
    )
    return foreach_batch_writer(
        sessions_df, warehouse, "delistings", warehouse.delistings.put
    )
