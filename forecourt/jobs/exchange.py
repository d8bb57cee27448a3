"""File import and export jobs: offer exports, saved files, backups and dealer reference data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.functions.jsonld import product_name
from forecourt.functions.times import load_day
from forecourt.jobs import raw_table
from forecourt.operators import documents, guide, pages, saved_files
from forecourt.schemas import DATE, DEALERS, DEFAULT_SOURCE, LONG, build_schema
from forecourt.session import materialize, run_concurrently
from forecourt.sources import files, text_files
from forecourt.sources.tables import StateTable, partition_overwrite_writer, store
from forecourt.sources.warehouse import Warehouse


class BackupError(RuntimeError):
    """Raised when a backup's row counts differ from those recorded when it was written."""


def export_offers(fetches: DataFrame, output_dir: str) -> DataFrame:
    """Export the pages' Product documents, their offers and a price summary as JSON Lines.

    Writes to `products`, `offers` and `prices` under `output_dir`, overwriting any previous export.
    Returns the offers read back from the export.
    """
    files.mark_managed_dir(fetches.sparkSession, output_dir)
    products = materialize(
        pages.select_product(fetches, fallback=False).select(
            "fetch_id", F.col("document").alias("raw_json")
        )
    )
    # Valid JSON has line breaks only between tokens, so replacing them with spaces is safe.
    single_line_json = F.regexp_replace("raw_json", r"[\r\n]", " ")
    json_lines = products.select(
        F.format_string('{"fetch_id":%d,"product":%s}', "fetch_id", single_line_json)
    )
    offers = documents.flatten_offers(products, key="fetch_id")
    prices = documents.price_summary(products, key="fetch_id")
    run_concurrently(
        fetches.sparkSession,
        lambda: json_lines.write.mode("overwrite").text(f"{output_dir}/products"),
        lambda: text_files.write_json(
            offers.write.mode("overwrite"), f"{output_dir}/offers"
        ),
        lambda: text_files.write_json(
            prices.write.mode("overwrite"), f"{output_dir}/prices"
        ),
    )
    return text_files.read_json(
        fetches.sparkSession, f"{output_dir}/offers", offers.schema
    )


def import_files(
    warehouse: Warehouse, input_dir: str, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Read the files under `input_dir` recursively and import them with `import_saved`."""
    return import_saved(
        warehouse, text_files.read_whole_files(warehouse.spark, input_dir), source
    )


def import_saved(
    warehouse: Warehouse, files_df: DataFrame, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Insert new documents from saved files into the raw table and return each file's outcome."""
    extracted_df = materialize(saved_files.extract_file_documents(files_df))
    load_dates = extracted_df.agg(F.collect_set(load_day())).first()[0]
    outcomes_df = materialize(
        saved_files.with_import_outcomes(extracted_df, warehouse.raw.read(), load_dates)
    )
    is_stored = F.col("outcome") == "stored"
    new_docs_df = outcomes_df.filter(is_stored).withColumns(
        {
            "document": F.col("raw_json"),
            "origin_id": F.xxhash64(saved_files.document_dedup_key()),
        }
    )
    snapshots = pages.to_raw_snapshots(new_docs_df, source, F.col("query_dttm"))
    raw_table.insert(warehouse, snapshots, "files", ["origin_id"])

    report_df = outcomes_df.withColumn("raw_json", F.when(is_stored, F.col("raw_json")))
    return documents.with_parsed_json(report_df).select(
        "file_id",
        "path",
        "outcome",
        "query_dttm",
        F.when(is_stored, product_name(F.col("parsed"))).alias("product_name"),
        F.when(is_stored, documents.get_declared_text("offerCount")).alias(
            "offer_count"
        ),
        "raw_json",
    )


def _day_counts_table(spark: SparkSession, backup_dir: str) -> StateTable:
    return StateTable(
        spark, f"{backup_dir}/day_counts", build_schema(day=DATE, count=LONG)
    )


def back_up_raw(raw_df: DataFrame, backup_dir: str) -> None:
    """Write raw rows as JSON Lines partitioned by day, and record each day's row count.

    Overwrites only the partitions present in `raw_df`; the backup's other days are preserved.
    """
    files.mark_managed_dir(raw_df.sparkSession, backup_dir)
    backup_df = raw_df.drop(*schemas.PRUNING_KEYS.names).withColumn("day", load_day())
    text_files.write_json(
        partition_overwrite_writer(backup_df, "day"), f"{backup_dir}/raw"
    )
    counts_table = _day_counts_table(raw_df.sparkSession, backup_dir)
    new_counts = backup_df.groupBy("day").count()
    counts_table.commit(
        new_counts.union(counts_table.read().join(new_counts, "day", "left_anti"))
    )


def restore(warehouse: Warehouse, backup_dir: str) -> None:
    """Overwrite the raw table from a backup after verifying every day's row count."""
    spark = warehouse.spark
    schema = build_schema(schemas.STORED_SNAPSHOTS, day=DATE)
    backup_df = text_files.read_json(spark, f"{backup_dir}/raw", schema)
    expected_counts = dict(_day_counts_table(spark, backup_dir).read().collect())
    actual_counts = dict(backup_df.groupBy("day").agg(F.count("snapshot_id")).collect())
    if mismatched_days := sorted(
        {str(day) for day, _ in expected_counts.items() ^ actual_counts.items()}
    ):
        raise BackupError(
            f"The row counts in {backup_dir} are wrong for {', '.join(mismatched_days)}"
        )
    warehouse.raw.replace(backup_df)
    if (restored_count := warehouse.raw.read().count()) != sum(
        expected_counts.values()
    ):
        raise BackupError(
            f"Restored {restored_count} rows of {sum(expected_counts.values())}"
        )


def load_dealer_guide(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Overwrite the dealer table with the accepted CSV rows and quarantine the rest.

    Returns every distinct row with its validation verdict.
    """
    validated_df = materialize(
        guide.validate_dealer_guide(
            text_files.read_csv(warehouse.spark, csv_path, DEALERS)
        )
    )
    is_accepted = F.col("verdict") == "accepted"
    store(validated_df.filter(~is_accepted), warehouse.path("quarantine/dealers"))
    store(
        validated_df.filter(is_accepted).select(DEALERS.names),
        warehouse.path("dealers"),
    )
    return validated_df
