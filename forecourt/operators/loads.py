"""Select the fetch attempt to load for each page, and report load metrics.

`attempts` is the output of `pages.extract_documents`: fetches with their documents already
extracted, so the page bodies are never shuffled.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators import pages
from forecourt.operators.relational import (
    skew_aware_join,
    greatest_row,
    min_row_per_key,
)

# Composite key that identifies a page within a daily run.
PAGE_RUN_KEYS = ("url", "run_date")

# Scheduled time of day for the daily run, used to timestamp all of its rows.
RUN_TIME = timedelta(hours=13)


def filter_by_run_date(fetches: DataFrame, run_date: date | None) -> DataFrame:
    """Return the fetches for `run_date`, or all fetches if it is None."""
    return (
        fetches if run_date is None else fetches.filter(F.col("run_date") == run_date)
    )


def collect_run_dates(fetches: DataFrame) -> list[date]:
    """Collect the distinct run dates in ascending order. There is at most one run per day."""
    return sorted(fetches.agg(F.collect_set("run_date")).first()[0])


def _explode_run_dates(runs: Sequence[date]) -> Column:
    return F.explode(F.lit(list(runs)).cast("array<date>")).alias("run_date")


def get_last_attempts(attempts: DataFrame) -> DataFrame:
    """Return the last attempt per page and run, even if it failed and an earlier one succeeded."""
    return greatest_row(
        attempts,
        PAGE_RUN_KEYS,
        ["fetch_id", *attempts.drop("fetch_id", *PAGE_RUN_KEYS).columns],
    )


def build_daily_snapshots(
    urls: DataFrame, last_attempts: DataFrame, source: str
) -> DataFrame:
    """Build a raw snapshot for each URL list entry and run whose last attempt has a document.

    Duplicate entries for the same URL are numbered in `occurrence`.
    """
    occurrence = F.row_number().over(Window.partitionBy("url").orderBy("url_index"))
    url_entries = pages.with_url_labels(urls.withColumn("occurrence", occurrence))
    fetched_entries = skew_aware_join(
        url_entries, last_attempts.filter(F.col("document").isNotNull()), ["url"]
    )
    documents = pages.enrich_product(fetched_entries).withColumnRenamed(
        "url", "source_url"
    )
    run_timestamp = F.col("run_date").cast("timestamp_ntz") + F.lit(RUN_TIME)
    return pages.to_raw_snapshots(documents, source, run_timestamp)


def run_details(
    urls: DataFrame, last_attempts: DataFrame, runs: Sequence[date]
) -> DataFrame:
    """Return the loaded product or the failure reason for each URL list entry and run."""
    expected_entries = pages.with_url_labels(urls).select("*", _explode_run_dates(runs))
    outcome = (
        F.when(F.col("fetch_id").isNull(), "not_fetched")
        .when(~pages.is_ok(), "fetch_failed")
        .when(F.col("json_size").isNull(), "no_data")
        .when(F.coalesce("product_name", F.lit("")) == "", "no_name")
        .otherwise("ok")
    )
    return skew_aware_join(
        expected_entries, last_attempts, PAGE_RUN_KEYS, "left"
    ).select(
        "url_index",
        "run_date",
        "brand",
        "model",
        "status",
        outcome.alias("outcome"),
        F.when(outcome == "ok", F.col("product_name")).alias("product_name"),
        F.when(outcome == "ok", F.col("json_size")).alias("json_size"),
    )


def count_stored_entries(urls: DataFrame, stored_snapshots: DataFrame) -> DataFrame:
    """Count the URL list entries that have a stored raw snapshot in each run, as `stored_urls`."""
    entry_counts = urls.groupBy(F.col("url").alias("source_url")).agg(
        F.count("*").alias("entries")
    )
    matched_counts = skew_aware_join(
        stored_snapshots.groupBy("run_date", "source_url").count(),
        entry_counts,
        ["source_url"],
    )
    return matched_counts.groupBy("run_date").agg(
        F.sum(F.least("count", "entries")).alias("stored_urls")
    )


def run_report(details: DataFrame, found: DataFrame, runs: Sequence[date]) -> DataFrame:
    """Report how many URL list entries were parsed and stored in each run.

    `found` is the output of `count_stored_entries`.
    """
    url_counts = details.groupBy("run_date").agg(
        F.count("*").alias("total_urls"),
        F.count_if(F.col("outcome").isin("ok", "no_name")).alias("parsed_urls"),
    )

    def percent_of_total(count_column: str) -> Column:
        return F.bround(F.try_divide(F.col(count_column) * 100, F.col("total_urls")), 1)

    warning = F.when(F.col("parsed_urls") == 0, "none_parsed").when(
        F.col("stored_urls") == 0, "none_stored"
    )
    run_dates = details.sparkSession.range(1).select(_explode_run_dates(runs))
    counts = (
        run_dates.join(url_counts, "run_date", "left")
        .join(found, "run_date", "left")
        .fillna(0)
    )
    return counts.withColumns(
        {
            "parsed_percent": percent_of_total("parsed_urls"),
            "stored_percent": percent_of_total("stored_urls"),
            "warning": warning,
        }
    )


def get_strict_load_outcomes(attempts: DataFrame, max_attempts: int = 4) -> DataFrame:
    """Return the outcome per page and run of retrying until the first HTTP 200 response.

    The outcome is `stored` if that response has a document, `no_data` if it has none, and
    `fetch_failed` if none of the first `max_attempts` attempts returned HTTP 200.
    """
    # Spark pushes the row_number limit down into each task before the shuffle.
    attempt_window = Window.partitionBy(*PAGE_RUN_KEYS).orderBy("fetch_id")
    ranked_attempts = attempts.withColumn(
        "try_number", F.row_number().over(attempt_window)
    )
    ranked_attempts = ranked_attempts.filter(
        F.col("try_number") <= max_attempts
    ).withColumn("failed", ~pages.is_ok())
    selected_attempts = min_row_per_key(
        ranked_attempts,
        PAGE_RUN_KEYS,
        [
            "failed",
            "try_number",
            "fetch_id",
            "fetched_at",
            "product_name",
            "json_size",
            "document",
        ],
        F.max("try_number").alias("tries"),
    )
    failed = F.col("failed")
    has_document = F.col("document").isNotNull()
    outcome = (
        F.when(failed, "fetch_failed").when(has_document, "stored").otherwise("no_data")
    )
    return selected_attempts.select(
        *PAGE_RUN_KEYS,
        outcome.alias("outcome"),
        F.when(failed, F.col("tries")).otherwise(F.col("try_number")).alias("attempts"),
        F.when(has_document, F.col("fetched_at")).alias("query_dttm"),
        "product_name",
        "json_size",
        "fetch_id",
        "document",
    )


def download_health(fetches: DataFrame) -> DataFrame:
    """Return fetch success and retry counts per run, to show whether retries are effective.

    `lost_again` counts pages whose last attempt failed after an earlier success. The daily load
    skips these pages.
    """
    first_ok = F.col("first_ok")
    last_ok = F.col("last_ok")
    ok_fetch_id = F.when(pages.is_ok(), F.col("fetch_id"))
    page_stats = fetches.groupBy(*PAGE_RUN_KEYS).agg(
        F.count("*").alias("attempts"),
        F.min("fetch_id").alias("first"),
        F.max("fetch_id").alias("last"),
        F.min(ok_fetch_id).alias("first_ok"),
        F.max(ok_fetch_id).alias("last_ok"),
    )
    return page_stats.groupBy("run_date").agg(
        F.count("*").alias("pages"),
        F.sum("attempts").alias("attempts"),
        F.count_if(first_ok == F.col("first")).alias("ok_at_once"),
        F.count_if(first_ok > F.col("first")).alias("ok_after_retry"),
        F.count_if(first_ok.isNull()).alias("never_ok"),
        F.count_if(last_ok < F.col("last")).alias("lost_again"),
    )


def raw_profile(raw: DataFrame) -> DataFrame:
    """Profile the raw table in one row: row count, time range and document sizes in bytes."""
    json_bytes = F.octet_length("raw_json").cast("bigint")
    return raw.agg(
        F.count("*").alias("total_rows"),
        F.min("query_dttm").alias("first_record"),
        F.max("query_dttm").alias("last_record"),
        F.avg(json_bytes).alias("avg_json_size"),
        F.max(json_bytes).alias("max_json_size"),
    )


def verify_load(raw: DataFrame, source: str) -> DataFrame:
    """Summarize a source in one row: row count and latest document's timestamp and size in bytes."""
    json_bytes = F.octet_length("raw_json").cast("bigint")
    return raw.filter(F.col("source") == source).agg(
        F.count("*").alias("total_rows"),
        F.max("query_dttm").alias("last_insert_time"),
        F.max_by(json_bytes, F.struct("query_dttm", json_bytes)).alias(
            "last_json_size"
        ),
    )
