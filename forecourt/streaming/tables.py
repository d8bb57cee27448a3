"""Streaming jobs that load the raw, offer and header tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forecourt import schemas
from forecourt.jobs import raw_table
from forecourt.operators import arrivals, documents, loads, pages
from forecourt.operators.relational import min_row_per_key
from forecourt.session import cached, run_concurrently
from forecourt.sources.tables import StateTable, store
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.landing import (
    foreach_batch_writer,
    is_batch_committed,
    read_landing_stream,
    read_parsed_snapshots,
)

STREAM_LOADER = "stream"


def page_ingest(
    warehouse: Warehouse, landing: str, source: str = schemas.DEFAULT_SOURCE
) -> DataStreamWriter:
    """Ingest the first fetch that contains a document for each page and run date.

    Fetches without a document are logged under `logs/empty_fetches`.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        has_document = F.col("document").isNotNull()
        with cached(pages.extract_documents(batch_df)) as extracted_df:
            empty_fetches_df = extracted_df.filter(~has_document).drop(
                *pages.DOCUMENT_COLUMNS
            )
            store(
                empty_fetches_df,
                warehouse.path(f"logs/empty_fetches/batch={batch_name}"),
            )

            dedup_keys = ["source_url", "run_date"]
            valid_df = extracted_df.filter(has_document).withColumnRenamed(
                "url", "source_url"
            )
            deduped_df = min_row_per_key(
                valid_df, dedup_keys, ["fetch_id", "fetched_at", "document"]
            )
            snapshots_df = pages.to_raw_snapshots(
                deduped_df, source, F.col("fetched_at")
            )
            raw_table.insert(
                warehouse,
                snapshots_df,
                STREAM_LOADER,
                dedup_keys,
                loads.collect_run_dates(extracted_df),
            )

    fetches_df = read_landing_stream(warehouse.spark, landing, schemas.PAGE_FETCHES)
    return foreach_batch_writer(fetches_df, warehouse, "page_ingest", process_batch)


def offer_table(warehouse: Warehouse, landing: str) -> DataStreamWriter:
    """Append the offers of every snapshot, including late arrivals, to the offer table."""
    parsed_df = read_parsed_snapshots(warehouse.spark, landing)
    return foreach_batch_writer(
        documents.explode_offers(parsed_df), warehouse, "offers", warehouse.offers.put
    )


def header_table(warehouse: Warehouse, landing: str) -> DataStreamWriter:
    """Append the header of every snapshot, including late arrivals, to the header table."""
    parsed_df = read_parsed_snapshots(warehouse.spark, landing)
    return foreach_batch_writer(
        documents.listing_stats(parsed_df), warehouse, "headers", warehouse.headers.put
    )


def fresh_tables(warehouse: Warehouse, landing: str) -> DataStreamWriter:
    """Load the offer and header tables, skipping stale snapshots.

    A snapshot is stale if it is older than one that arrived before it. Use this job instead of
    `offer_table` and `header_table`. Snapshots must land in ID order. Each snapshot's staleness
    flag is stored in the arrivals table, and fresh snapshots that fail to parse are logged under
    `logs/unparsed`.
    """
    high_watermark_state = StateTable(
        warehouse.spark, warehouse.path("state/newest_time"), schemas.NEWEST_TIME
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if is_batch_committed(high_watermark_state, batch_name):
            return
        high_watermark: datetime | None = (
            high_watermark_state.read().agg(F.max("query_dttm")).first()[0]
        )
        arrivals_df = warehouse.arrivals.put(
            arrivals.flag_stale(batch_df, high_watermark), batch_name
        )
        fresh_df = batch_df.join(
            arrivals_df.filter("is_stale"), "snapshot_id", "left_anti"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: warehouse.offers.put(
                documents.explode_offers(fresh_df), batch_name
            ),
            lambda: warehouse.headers.put(
                documents.listing_stats(fresh_df), batch_name
            ),
            lambda: warehouse.unparsed.put(documents.unparsed(fresh_df), batch_name),
        )
        timestamps_df = arrivals_df.select("query_dttm").union(
            high_watermark_state.read()
        )
        high_watermark_state.commit(
            timestamps_df.agg(F.max("query_dttm").alias("query_dttm")), batch=batch_name
        )

    raw_df = read_landing_stream(warehouse.spark, landing, schemas.RAW_SNAPSHOTS)
    return foreach_batch_writer(raw_df, warehouse, "fresh", process_batch)


def arrival_report(warehouse: Warehouse) -> DataFrame:
    """Return each snapshot's staleness flag from `fresh_tables` and its stored row counts."""
    report_df = warehouse.arrivals.rows()
    for count_col, table in (
        ("offer_rows", warehouse.offers),
        ("header_rows", warehouse.headers),
    ):
        counts_df = (
            table.read().groupBy("snapshot_id").agg(F.count("*").alias(count_col))
        )
        report_df = report_df.join(counts_df, "snapshot_id", "left").fillna(
            {count_col: 0}
        )
    return report_df
