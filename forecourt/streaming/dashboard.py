"""Streaming jobs that keep the dashboard tables up to date. Rows may arrive in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forecourt import schemas
from forecourt.functions.offers import is_priced_listing
from forecourt.functions.times import load_day, month_key
from forecourt.operators.guide import with_region
from forecourt.operators.recency import newest_snapshots
from forecourt.sources.tables import BatchedTable, ChangeLog, StateTable
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.landing import (
    foreach_batch_writer,
    is_batch_committed,
    read_landing_stream,
)


def on_sale_table(
    warehouse: Warehouse, landing: str, max_pending: int = 20
) -> DataStreamWriter:
    """Maintain the latest snapshot of each segment.

    Newer rows replace the snapshot, and rows with the same timestamp are added to it. A batch
    reads no stored rows and writes only the latest rows of its own segments. Superseded rows are
    removed at the next compaction, after `max_pending` batches.
    """
    changelog = _current_offers_changelog(warehouse, max_pending)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        if not changelog.has(batch):
            changelog.add(newest_snapshots(batch_df), batch)

    offers_df = read_landing_stream(warehouse.spark, landing, schemas.OFFER_HISTORY)
    return foreach_batch_writer(offers_df, warehouse, "on_sale", process_batch)


def on_sale(warehouse: Warehouse) -> DataFrame:
    """Return the current offers maintained by `on_sale_table`."""
    return newest_snapshots(_current_offers_changelog(warehouse).read())


def _current_offers_changelog(warehouse: Warehouse, max_pending: int = 0) -> ChangeLog:
    table = StateTable(
        warehouse.spark, warehouse.path("on_sale"), schemas.OFFER_HISTORY
    )
    return ChangeLog(table, newest_snapshots, max_pending)


def region_price_table(
    warehouse: Warehouse, landing: str, dealers: DataFrame
) -> DataStreamWriter:
    """Maintain price aggregates by day, region and brand over deduplicated observations.

    Rows may be arbitrarily late, so deduplication needs every past observation, which is too much
    for a state store. They are kept in a table instead, and each batch reads only the affected days.
    """
    totals_table = warehouse.region_prices
    seen_table = BatchedTable(
        warehouse.spark,
        warehouse.path("state/observations"),
        schemas.PRICE_OBSERVATIONS,
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        if is_batch_committed(totals_table, batch):
            return
        days, months = batch_df.agg(
            F.collect_set(load_day()), F.collect_set(month_key(load_day()))
        ).first()
        pruning_filter = F.col("ym").isin(months) & F.col("load_date").isin(days)
        seen_df = seen_table.read().filter(pruning_filter & (F.col("batch") != batch))
        new_df = seen_table.put(
            batch_df.distinct().join(seen_df, seen_table.schema.names, "left_anti"),
            batch,
        )
        totals_table.commit(
            _merge_totals(totals_table.read(), with_region(new_df, dealers)),
            batch=batch,
        )

    offers_df = read_landing_stream(warehouse.spark, landing, schemas.OFFER_HISTORY)
    observations_df = offers_df.filter(is_priced_listing()).select(
        seen_table.schema.names
    )
    return foreach_batch_writer(
        observations_df, warehouse, "region_prices", process_batch
    )


def _merge_totals(totals_df: DataFrame, observations_df: DataFrame) -> DataFrame:
    price = F.col("offer_price")
    increments_df = observations_df.select(
        load_day().alias("day"),
        "iso_code",
        "brand",
        F.lit(1).alias("observations"),
        price.alias("min_price"),
        price.cast("double").alias("price_sum"),
        price.alias("max_price"),
    )
    return (
        increments_df.unionByName(totals_df)
        .groupBy("day", "iso_code", "brand")
        .agg(
            F.sum("observations").alias("observations"),
            F.min("min_price").alias("min_price"),
            F.sum("price_sum").alias("price_sum"),
            F.max("max_price").alias("max_price"),
        )
    )


def region_daily_prices(warehouse: Warehouse) -> DataFrame:
    """Return the aggregates maintained by `region_price_table`, with the mean price."""
    mean_price = (F.col("price_sum") / F.col("observations")).alias("mean_price")
    return warehouse.region_prices.read().select(
        "day", "iso_code", "brand", "observations", "min_price", mean_price, "max_price"
    )
