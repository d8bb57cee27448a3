"""Queries that run warehouse maintenance jobs and return the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.jobs import exchange, flatten, raw_table
from forecourt.jobs.refresh import refresh
from forecourt.operators import documents, loads
from forecourt.operators.recency import get_max_timestamp
from forecourt.schemas import DEFAULT_SOURCE, RAW_SNAPSHOTS
from forecourt.session import materialize
from forecourt.sources.inputs import InputTables
from forecourt.sources.text_files import write_csv
from forecourt.sources.warehouse import Warehouse


def raw_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw table's row count, time range and document sizes."""
    return loads.raw_profile(InputTables(spark, sf_dir).raw_snapshots())


def verify_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the default source's raw row count and its latest document's timestamp and size."""
    return loads.verify_load(InputTables(spark, sf_dir).raw_snapshots(), DEFAULT_SOURCE)


def apply_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retain the 30 days up to the latest row in a copy of the raw table and return those rows."""
    raw = InputTables(spark, sf_dir).raw_snapshots()
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.replace(raw)
    raw_table.apply_retention(warehouse, days=30, clock=get_max_timestamp(raw))
    json_bytes = F.octet_length("raw_json").cast("bigint").alias("json_bytes")
    return warehouse.raw.read().select(
        "snapshot_id", "source", "query_dttm", "ym", json_bytes
    )


def raw_backup_restore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Back up the raw table to JSON, restore it and return it with each document hashed."""
    warehouse = Warehouse.scratch(spark)
    exchange.back_up_raw(
        InputTables(spark, sf_dir).raw_snapshots(), warehouse.path("backup")
    )
    exchange.restore(warehouse, warehouse.path("backup"))
    restored = warehouse.raw.read().select(RAW_SNAPSHOTS.names)
    return restored.withColumn("json_sha256", F.sha2("raw_json", 256)).drop("raw_json")


def import_saved_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import manually saved files into a copy of the raw table and return each file's outcome."""
    inputs = InputTables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.replace(inputs.raw_snapshots())
    return exchange.import_saved(warehouse, inputs.saved_files()).drop("path")


def append_offer_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the snapshot backlog to the offer table in two runs; return daily control totals."""
    inputs = InputTables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    flatten.bootstrap_table(warehouse.offers, inputs.offer_history())
    raw = inputs.raw_snapshots()
    median_id = raw.agg(F.percentile_approx("snapshot_id", 0.5, 100)).first()[0]
    flatten.append_new_offers(warehouse, raw.filter(F.col("snapshot_id") <= median_id))
    flatten.append_new_offers(warehouse, raw)
    return flatten.compute_control_totals(warehouse)


def offer_state_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the history and then the raw snapshots, and return one current row per offer."""
    inputs = InputTables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    flatten.upsert_offer_state(warehouse, inputs.offer_history(), "history")
    flattened_offers = materialize(documents.explode_offers(inputs.raw_snapshots()))
    flatten.upsert_offer_state(warehouse, flattened_offers, "raw")
    return warehouse.offer_state.read().drop("offer_number")


def load_dealer_guide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the dealer guide via CSV and return the validation result for each distinct row."""
    warehouse = Warehouse.scratch(spark)
    write_csv(InputTables(spark, sf_dir).dealers(), warehouse.path("landing/dealers"))
    return exchange.load_dealer_guide(warehouse, warehouse.path("landing/dealers"))


def warehouse_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a full warehouse refresh and return the alerts it generates."""
    return refresh(Warehouse.scratch(spark), InputTables(spark, sf_dir))
