"""Queries that generate alerts and write the daily report."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import publish
from forecourt.operators import alerts, datasets, saved_filters
from forecourt.sources.inputs import InputTables
from forecourt.sources.warehouse import Warehouse


def new_offer_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write alerts for offers first seen on the latest day to the outbox and return them."""
    offers = InputTables(spark, sf_dir).offer_history()
    return publish.send_new_offer_alerts(Warehouse.scratch(spark), offers)


def reposted_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest day's new offers that are reposts, with the original posting's price."""
    offers = InputTables(spark, sf_dir).offer_history()
    return alerts.reposted_offers(
        alerts.new_offer_alerts(datasets.offer_lifecycle(offers)), offers
    )


def price_drop_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write alerts for price drops in the latest load to the outbox and return them."""
    offers = InputTables(spark, sf_dir).offer_history()
    return publish.send_price_drop_alerts(Warehouse.scratch(spark), offers)


def daily_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the daily CSV report of active, new and reduced-price offers per segment."""
    offers = InputTables(spark, sf_dir).offer_history()
    return publish.write_daily_report(Warehouse.scratch(spark), offers)


def saved_filter_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a digest of the five largest price drops matching each saved filter."""
    inputs = InputTables(spark, sf_dir)
    price_drops = alerts.price_drop_alerts(inputs.offer_history())
    return saved_filters.saved_filter_alerts(inputs.saved_filters(), price_drops)
