"""Queries over the stored documents."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import flatten, upkeep
from forecourt.operators import documents, validation
from forecourt.sources.inputs import InputTables
from forecourt.sources.warehouse import Warehouse


def explode_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the offer table from the raw snapshots and return its rows."""
    warehouse = Warehouse.scratch(spark)
    flatten.rebuild_offers(warehouse, InputTables(spark, sf_dir).raw_snapshots())
    return warehouse.offers.rows()


def listing_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the header table from the raw snapshots and return its rows."""
    warehouse = Warehouse.scratch(spark)
    flatten.rebuild_headers(warehouse, InputTables(spark, sf_dir).raw_snapshots())
    return warehouse.headers.rows()


def flatten_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per offer actually listed in the documents."""
    return documents.flatten_offers(InputTables(spark, sf_dir).raw_snapshots())


def product_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's declared offer count, price range, currency and rating."""
    return documents.product_summary(InputTables(spark, sf_dir).raw_snapshots())


def price_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return summary statistics for the prices actually listed in each document."""
    return documents.price_summary(InputTables(spark, sf_dir).raw_snapshots())


def preview_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's first ten offers and the number of remaining offers."""
    return documents.preview_offers(InputTables(spark, sf_dir).raw_snapshots())


def validate_raw_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's validation result from the validated and quarantine tables."""
    raw = InputTables(spark, sf_dir).raw_snapshots()
    validation_results = upkeep.validate_documents(Warehouse.scratch(spark), raw)
    return validation_results.select("snapshot_id", "verdict", "listed", "bad_offers")


def offer_key_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and first/last seen times per source, offer key and value type."""
    return validation.offer_key_drift(InputTables(spark, sf_dir).raw_snapshots())
