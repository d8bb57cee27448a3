"""Page downloads and the daily, strict and manual loads into the raw table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import utc_now
from forecourt.jobs import raw_table
from forecourt.operators import loads, pages
from forecourt.operators.recency import get_max_timestamp
from forecourt.schemas import DEFAULT_SOURCE
from forecourt.session import materialize, run_concurrently, sortable_splits
from forecourt.sources.downloads import Downloader
from forecourt.sources.tables import partition_overwrite_writer
from forecourt.sources.warehouse import Warehouse

DAILY_LOADER = "daily"
STRICT_LOADER = "strict"
MANUAL_LOADER = "manual"

# Deduplication keys for the loaders. A page's list position may change, but its URL is stable.
_LIST_ENTRY = ("run_date", "source_url")
_DOWNLOAD = ("origin_id",)


class LoadError(RuntimeError):
    """Raised when a load is incomplete, after all loadable data has been written."""


def fetch_pages(
    warehouse: Warehouse,
    urls: DataFrame,
    run_date: date,
    downloader: Downloader = Downloader(),
    raise_on_failure: bool = False,
) -> DataFrame:
    """Download each listed page and store every attempt with its status and body, or its error.

    Returns the stored attempts. Their ids are higher than all existing ids, so refetching a run's
    pages supersedes the earlier attempts.
    """
    first_id = (warehouse.pages.read().agg(F.max("fetch_id")).first()[0] or 0) + 1
    attempts = downloader.download(urls).withColumns(
        {
            "fetch_id": F.monotonically_increasing_id() + first_id,
            "run_date": F.lit(run_date),
        }
    )
    stored_df = warehouse.pages.put(attempts, f"{run_date}-from-{first_id}")
    if raise_on_failure:
        num_failed = stored_df.agg(
            F.count_distinct("url") - F.count_if(pages.is_ok())
        ).first()[0]
        if num_failed:
            raise LoadError(
                f"{num_failed} pages could not be downloaded; see {warehouse.pages.path}"
            )
    return stored_df


def daily_load(
    warehouse: Warehouse,
    urls: DataFrame,
    fetches: DataFrame,
    run_date: date | None = None,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Store a snapshot for each listed page whose latest fetch has a document, skipping the rest.

    Loads the run for `run_date`, or every run in `fetches` if omitted. Writes each run's report and
    details, and returns the reports. A rerun inserts only pages that are not yet stored, even if
    the URL list has changed.
    """
    attempts = pages.extract_documents(loads.filter_by_run_date(fetches, run_date))
    with sortable_splits(warehouse.spark):
        last_attempts = materialize(loads.get_last_attempts(attempts))
    runs = [run_date] if run_date else loads.collect_run_dates(last_attempts)

    snapshots = loads.build_daily_snapshots(urls, last_attempts, source)
    details = loads.run_details(urls, last_attempts, runs)
    run_concurrently(
        warehouse.spark,
        lambda: raw_table.insert(warehouse, snapshots, DAILY_LOADER, _LIST_ENTRY, runs),
        lambda: _write_by_run(details, warehouse.path("reports/run_details")),
    )
    stored_df = raw_table.read_loaded_rows(warehouse, DAILY_LOADER, runs).filter(
        F.col("load_date").isin(runs)
    )
    report = loads.run_report(
        details, loads.count_stored_entries(urls, stored_df), runs
    )
    return _write_by_run(report, warehouse.path("reports/runs")).filter(
        F.col("run_date").isin(runs)
    )


def strict_load(
    warehouse: Warehouse,
    fetches: DataFrame,
    source: str = DEFAULT_SOURCE,
    retention_days: int = 30,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Store each page's first successful response, verify the insert, and apply retention.

    Writes a notice for every load to `notices/failures` or `notices/successes`. A failed load
    stores nothing and does not block other loads. Retention is measured from the latest stored
    timestamp, capped at the current time. Returns the outcome of each load.
    """
    results = materialize(
        loads.get_strict_load_outcomes(pages.extract_documents(fetches))
    )
    outcomes = results.drop("fetch_id", "document")
    succeeded = F.col("outcome") == "stored"
    _write_by_run(outcomes.filter(~succeeded), warehouse.path("notices/failures"))

    snapshots = pages.to_raw_snapshots(
        results.filter(succeeded), source, F.col("query_dttm")
    )
    runs = loads.collect_run_dates(results)
    raw_table.insert(warehouse, snapshots, STRICT_LOADER, _DOWNLOAD, runs)
    _verify_insert(warehouse, snapshots, source, runs)
    if max_timestamp := get_max_timestamp(warehouse.raw.read()):
        raw_table.apply_retention(
            warehouse, retention_days, min(max_timestamp, utc_now())
        )
    _write_by_run(outcomes.filter(succeeded), warehouse.path("notices/successes"))

    if raise_on_failure and (num_failed := outcomes.filter(~succeeded).count()):
        raise LoadError(
            f"{num_failed} pages gave no data; see {warehouse.path('notices/failures')}"
        )
    return outcomes


def _verify_insert(
    warehouse: Warehouse, snapshots: DataFrame, source: str, runs: raw_table.RunDates
) -> None:
    """Reconcile stored rows with the input on row count and the latest row's timestamp and size."""
    expired_keys = raw_table.read_expired_keys(warehouse, STRICT_LOADER, runs)
    expected_df = snapshots.join(expired_keys, "origin_id", "left_anti")
    stored_df = raw_table.read_loaded_rows(warehouse, STRICT_LOADER, runs)
    expected = loads.verify_load(expected_df, source).first()
    actual = loads.verify_load(
        stored_df.join(expected_df, "origin_id", "left_semi"), source
    ).first()
    if expected != actual:
        raise LoadError(
            f"The raw table holds {actual.asDict()} instead of {expected.asDict()}"
        )


def manual_load(
    warehouse: Warehouse, fetches: DataFrame, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Store the document from every fetch, including duplicates, and profile the raw table."""
    snapshots = pages.to_raw_snapshots(
        pages.select_product(fetches), source, F.col("fetched_at")
    )
    raw_table.insert(
        warehouse, snapshots, MANUAL_LOADER, _DOWNLOAD, loads.collect_run_dates(fetches)
    )
    return loads.raw_profile(warehouse.raw.read())


def _write_by_run(df: DataFrame, path: str) -> DataFrame:
    partition_overwrite_writer(df, "run_date").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
