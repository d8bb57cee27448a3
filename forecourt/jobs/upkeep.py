"""Data quality and summary jobs that persist their results in the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators import cleaning, pages, sketches, validation
from forecourt.sources.tables import store, store_by_month
from forecourt.sources.warehouse import Warehouse


def audit_pages(
    warehouse: Warehouse, fetches: DataFrame, model_terms: Sequence[str]
) -> DataFrame:
    """Audit the fetches and write an HTML sample of each HTTP 200 response to `page_samples`."""
    audit = pages.audit_pages(fetches, model_terms)
    samples = audit.filter("is_ok").select("fetch_id", "url", "html_sample")
    store(samples, warehouse.path("page_samples"))
    return audit


def validate_documents(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Sort raw rows into `validated/table=checked` and `validated/table=quarantine`.

    One write fills both folders, so every row lands in exactly one, unchanged and with its verdict.
    Returns the rows of both.
    """
    target_table = F.when(F.col("verdict") == "ok", "checked").otherwise("quarantine")
    validated_df = validation.with_verdicts(raw_df).withColumn("table", target_table)
    return store(
        validated_df, warehouse.path("validated"), partition_by=["table"]
    ).drop("table")


def clean_history(warehouse: Warehouse, offers: DataFrame) -> DataFrame:
    """Deduplicate to one row per offer and day, write to `daily_offers`, and return the result."""
    return store_by_month(
        cleaning.dedupe_daily_offers(offers), warehouse.path("daily_offers")
    )


def summarize_days(
    warehouse: Warehouse, offers: DataFrame, dealers: DataFrame
) -> DataFrame:
    """Merge offer rows into the stored sketches per region and day, and return all sketches.

    The merge is incremental and idempotent, so late-arriving and replayed rows are both safe.
    """
    table = warehouse.car_sketches
    new_sketches = sketches.build_daily_car_sketches(offers, dealers)
    table.commit(sketches.merge_car_sketches(table.read(), new_sketches))
    return table.read()
