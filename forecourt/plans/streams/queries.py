"""Queries that replay an input table through a streaming job and return its stored output."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.times import to_epoch_micros
from forecourt.schemas import PRICE_OBSERVATIONS
from forecourt.sources.inputs import InputTables
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import alerts, dashboard, tables
from forecourt.streaming.landing import StreamJob, replay_table


def _replay_into_warehouse(
    job: StreamJob, df: DataFrame, order_col: Column
) -> Warehouse:
    warehouse = Warehouse.scratch(df.sparkSession)
    replay_table(warehouse, job, df, order_col)
    return warehouse


def _replay_snapshots(job: StreamJob, inputs: InputTables) -> Warehouse:
    return _replay_into_warehouse(job, inputs.raw_snapshots(), F.col("snapshot_id"))


def _replay_offer_history(job: StreamJob, offers: DataFrame) -> Warehouse:
    return _replay_into_warehouse(job, offers, to_epoch_micros(F.col("query_dttm")))


def stream_page_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the downloads and return the stored raw rows, one per page and daily run."""
    fetches = InputTables(spark, sf_dir).page_fetches()
    raw = _replay_into_warehouse(
        tables.page_ingest, fetches, F.col("fetch_id")
    ).raw.read()
    return raw.select(
        F.col("source_url").alias("url"),
        "run_date",
        F.col("origin_id").alias("fetch_id"),
        "source",
        "query_dttm",
        "raw_json",
    )


def stream_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the snapshots and return the resulting offer table."""
    return _replay_snapshots(
        tables.offer_table, InputTables(spark, sf_dir)
    ).offers.rows()


def stream_listing_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the snapshots and return the resulting header table."""
    return _replay_snapshots(
        tables.header_table, InputTables(spark, sf_dir)
    ).headers.rows()


def stream_drop_stale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the snapshots and report whether each was stale and how many rows were stored."""
    return tables.arrival_report(
        _replay_snapshots(tables.fresh_tables, InputTables(spark, sf_dir))
    )


def stream_offer_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the snapshots and return the resulting new-offer and price-drop alerts."""
    return _replay_snapshots(
        alerts.offer_alerts, InputTables(spark, sf_dir)
    ).live_alerts.rows()


def stream_latest_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the offer history and return the resulting table of current offers."""
    warehouse = _replay_offer_history(
        dashboard.on_sale_table, InputTables(spark, sf_dir).offer_history()
    )
    return dashboard.on_sale(warehouse).drop("site")


def stream_region_daily_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the offer history and return daily supply and prices per region and brand."""
    inputs = InputTables(spark, sf_dir)
    job = partial(dashboard.region_price_table, dealers=inputs.dealers())
    offers = inputs.offer_history().select(PRICE_OBSERVATIONS.names)
    return dashboard.region_daily_prices(_replay_offer_history(job, offers))


def stream_delistings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the offer history and return the delistings emitted after three days of inactivity."""
    observations = (
        InputTables(spark, sf_dir).offer_history().select("offer_url", "query_dttm")
    )
    return _replay_offer_history(alerts.delistings, observations).delistings.rows()
