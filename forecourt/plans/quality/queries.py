"""Data quality queries over the offer and header history."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import mart, upkeep
from forecourt.operators import cleaning, guide, quality
from forecourt.sources.inputs import InputTables
from forecourt.sources.warehouse import Warehouse


def dedupe_daily_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the history to one row per offer and day, and return the stored rows."""
    return upkeep.clean_history(
        Warehouse.scratch(spark), InputTables(spark, sf_dir).offer_history()
    )


def fill_missing_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute each missing segment from the nearest observation that has one."""
    return cleaning.fill_missing_segments(InputTables(spark, sf_dir).offer_history())


def same_car_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link each offer to the first posting of its car so that reposts are not counted as new."""
    return cleaning.group_offers_by_car(InputTables(spark, sf_dir).offer_history())


def load_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date ranges in which a segment has no load."""
    return quality.load_gaps(InputTables(spark, sf_dir).header_history())


def declared_vs_listed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each snapshot's declared values with its stored offers."""
    inputs = InputTables(spark, sf_dir)
    return quality.declared_vs_listed(inputs.header_history(), inputs.offer_history())


def expired_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how often each dealer's prices are expired or lack a parseable expiry date."""
    return quality.expired_prices(InputTables(spark, sf_dir).offer_history())


def unknown_dealer_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each seller missing from the dealer guide to its most likely entry."""
    inputs = InputTables(spark, sf_dir)
    return guide.unknown_dealer_matches(inputs.offer_history(), inputs.dealers())


def mistyped_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find outlier prices: over twice or under half the same offer's price around that time."""
    return cleaning.mistyped_prices(InputTables(spark, sf_dir).offer_history())


def build_offer_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the data mart for BI tools and return its stored daily facts and quarantined rows."""
    inputs = InputTables(spark, sf_dir)
    return mart.build_mart(
        Warehouse.scratch(spark), inputs.offer_history(), inputs.dealers()
    )
