"""End-to-end warehouse refresh."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from forecourt.jobs import flatten, ingest, publish, raw_table
from forecourt.operators import alerts
from forecourt.session import run_concurrently
from forecourt.sources import files
from forecourt.sources.inputs import InputTables
from forecourt.sources.warehouse import Warehouse


def refresh(
    warehouse: Warehouse,
    inputs: InputTables,
    run_date: date | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Load raw snapshots, flatten them into offers and headers, and publish datasets and alerts.

    Raw snapshots and history tables in the inputs are imported once. Every stage is idempotent, so
    an interrupted refresh can be resumed by rerunning it. The datasets are timestamped with
    `as_of`, which defaults to the current time. Returns the generated alerts.
    """
    run_concurrently(
        warehouse.spark,
        lambda: _bootstrap_history_tables(warehouse, inputs),
        lambda: _load_snapshots(warehouse, inputs, run_date),
    )
    flatten.extend_tables(warehouse)

    offers = warehouse.offers.read()
    published = publish.publish_datasets(warehouse, offers, inputs.dealers(), as_of)
    feed = alerts.build_alert_feed(
        alerts.new_offer_alerts(published["offer_lifecycle"]),
        alerts.price_cuts(published["price_changes"]),
    )
    return publish.send_alert_feed(warehouse, feed, published["latest_offers"])


def _is_external_table(
    inputs: InputTables, name: str, warehouse_table_path: str
) -> bool:
    """Return whether the input table exists at a different location from the warehouse table."""
    location = inputs.location(name)
    return location is not None and not files.is_same_location(
        inputs.spark, location, warehouse_table_path
    )


def _bootstrap_history_tables(warehouse: Warehouse, inputs: InputTables) -> None:
    if _is_external_table(inputs, "offer_history", warehouse.offers.path):
        flatten.bootstrap_table(warehouse.offers, inputs.offer_history())
    if _is_external_table(inputs, "header_history", warehouse.headers.path):
        flatten.bootstrap_table(warehouse.headers, inputs.header_history())


def _load_snapshots(
    warehouse: Warehouse, inputs: InputTables, run_date: date | None
) -> None:
    if _is_external_table(inputs, "raw_snapshots", warehouse.raw.path):
        raw_table.import_snapshots(warehouse, inputs.raw_snapshots())
    ingest.daily_load(warehouse, inputs.listing_urls(), inputs.page_fetches(), run_date)
