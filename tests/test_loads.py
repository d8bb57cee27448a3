"""Raw table ingestion and retention, including reruns and interrupted jobs."""

import shutil
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest

from forecourt.functions.times import utc_now
from forecourt.jobs import flatten, ingest, raw_table
from forecourt.sources import tables
from forecourt.sources.tables import MonthlyTable
from forecourt.sources.warehouse import Warehouse
from tests.builders import (
    RUN_DATE,
    at,
    fetch,
    make_fetches_df,
    page,
    product,
    make_snapshot,
    snapshots,
    stopping,
    urls,
)
from tests.compare import assert_same_rows

VALID_PAGE = page(product({"url": "u", "price": 5}))


def get_stored_ids(warehouse) -> list[int]:
    return sorted(row.snapshot_id for row in warehouse.raw.read().collect())


def list_parquet_files(path: str) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


def test_daily_load_resumes_and_picks_up_retried_pages(spark, warehouse):
    urls_df = urls(spark, "a", "b", "a")
    next_day_fetch = fetch(9, VALID_PAGE, "a", run_date=RUN_DATE + timedelta(days=1))
    initial_fetches = [
        fetch(1, VALID_PAGE, "a"),
        fetch(2, None, "b", status=None),
        next_day_fetch,
    ]
    with stopping(ingest, "_write_by_run"):
        ingest.daily_load(
            warehouse, urls_df, make_fetches_df(spark, *initial_fetches), RUN_DATE
        )
    first_ids = get_stored_ids(warehouse)
    assert len(first_ids) == 2

    retry_fetches_df = make_fetches_df(
        spark, *initial_fetches, fetch(3, VALID_PAGE, "b")
    )
    report = ingest.daily_load(warehouse, urls_df, retry_fetches_df, RUN_DATE)
    assert_same_rows(report, [(RUN_DATE, 3, 3, 3, 100.0, 100.0, None)])
    assert (
        get_stored_ids(warehouse)[:2] == first_ids
        and len(set(get_stored_ids(warehouse))) == 3
    )
    assert {
        path.parent.parent.name for path in list_parquet_files(warehouse.raw.path)
    } == {"ym=202503"}
    assert spark.read.parquet(warehouse.path("reports/run_details")).count() == 3


def test_daily_load_returns_report_without_fetches_or_urls(spark, warehouse):
    report = ingest.daily_load(
        warehouse, urls(spark, "a"), make_fetches_df(spark), RUN_DATE
    )
    assert_same_rows(report, [(RUN_DATE, 1, 0, 0, 0.0, 0.0, "none_parsed")])
    report = ingest.daily_load(
        warehouse, urls(spark), make_fetches_df(spark, fetch(1, VALID_PAGE))
    )
    assert_same_rows(report, [(RUN_DATE, 0, 0, 0, None, None, "none_parsed")])


def test_strict_load_stores_notifies_and_applies_retention_before_raising(
    spark, warehouse
):
    warehouse.raw.replace(
        snapshots(spark, make_snapshot(1, time=at(-31)), make_snapshot(2, time=at(-29)))
    )
    fetches_df = make_fetches_df(
        spark, fetch(1, VALID_PAGE, "good"), fetch(2, "Please sign in", "empty")
    )
    for _ in range(2):
        with pytest.raises(ingest.LoadError, match="1 pages gave no data"):
            ingest.strict_load(warehouse, fetches_df, raise_on_failure=True)
        assert_same_rows(
            warehouse.raw.read().select(
                "query_dttm", "raw_json", "brand", "source_url"
            ),
            [
                (at(-29), "{}", "velmora", None),
                (at(seconds=1), product({"url": "u", "price": 5}), "", None),
            ],
        )
    for kind, notice in (("failures", ("empty", None)), ("successes", ("good", "Car"))):
        notices_df = spark.read.parquet(warehouse.path(f"notices/{kind}"))
        assert_same_rows(notices_df.select("url", "product_name"), [notice])


def test_strict_load_detects_lost_insert(spark, warehouse):
    with mock.patch.object(MonthlyTable, "append"):
        with pytest.raises(ingest.LoadError, match="The raw table holds"):
            ingest.strict_load(warehouse, make_fetches_df(spark, fetch(1, VALID_PAGE)))


def test_manual_load_is_idempotent(spark, warehouse):
    fetches_df = make_fetches_df(spark, fetch(1, VALID_PAGE), fetch(2, VALID_PAGE))
    assert [
        ingest.manual_load(warehouse, fetches_df).first().total_rows for _ in "ab"
    ] == [2, 2]


@pytest.fixture
def aged(spark, warehouse):
    """Return a warehouse with raw rows in January, around a 10-day cutoff in February, and in March."""
    timestamps = [at(-40), at(-10, microseconds=-1), at(-10), at(-10, seconds=1), at()]
    warehouse.raw.replace(
        snapshots(spark, *[make_snapshot(n, time=t) for n, t in enumerate(timestamps)])
    )
    return warehouse


def test_retention_keeps_boundary_row_and_preserves_unaffected_files(spark, aged):
    flatten.append_new_headers(aged, aged.raw.read())
    unaffected_files = list_parquet_files(
        f"{aged.raw.path}/ym=202503"
    ) | list_parquet_files(aged.headers.path)
    raw_table.apply_retention(aged, days=10, clock=at())
    assert get_stored_ids(aged) == [2, 3, 4]
    assert unaffected_files <= list_parquet_files(aged.root)
    assert list_parquet_files(aged.root) == list_parquet_files(
        aged.raw.path
    ) | list_parquet_files(aged.headers.path)

    files_before_rerun = list_parquet_files(aged.root)
    raw_table.apply_retention(aged, days=10, clock=at())
    assert list_parquet_files(aged.root) == files_before_rerun
    raw_table.apply_retention(aged, days=1, clock=at(1))
    assert get_stored_ids(aged) == [4]


@pytest.mark.parametrize("rows_left_on_day", [None, 0, 1, 2])
def test_interrupted_retention_preserves_unexpired_rows(aged, rows_left_on_day):
    write_day = MonthlyTable._write_day

    def simulate_partial_write(table, day, df):
        if rows_left_on_day is not None:
            write_day(table, day, df.limit(rows_left_on_day))
        return True

    with stopping(MonthlyTable, "_write_day", when=simulate_partial_write):
        raw_table.apply_retention(aged, days=10, clock=at())
    assert get_stored_ids(aged) in ([1, 2, 3, 4], [2, 3, 4])
    raw_table.apply_retention(aged, days=10, clock=at())
    assert get_stored_ids(aged) == [2, 3, 4]


def test_expired_snapshot_ids_are_not_reused(spark, warehouse):
    warehouse.raw.replace(
        snapshots(spark, make_snapshot(1), make_snapshot(10**15, time=at(-90)))
    )
    flatten.append_new_headers(warehouse, warehouse.raw.read())
    raw_table.apply_retention(warehouse, clock=at())
    ingest.manual_load(warehouse, make_fetches_df(spark, fetch(1, VALID_PAGE)))
    flatten.append_new_headers(warehouse, warehouse.raw.read())
    assert warehouse.headers.read().count() == 3


def test_rerunning_old_load_does_not_reinsert_expired_rows(spark, warehouse):
    fetches_df = make_fetches_df(
        spark,
        fetch(1, VALID_PAGE, "old", fetched_at=at(-40)),
        fetch(2, VALID_PAGE, "new"),
    )
    for _ in range(2):
        ingest.strict_load(warehouse, fetches_df)
        assert_same_rows(warehouse.expired_keys.read().select("origin_id"), [(1,)])
    ingest.manual_load(warehouse, fetches_df)
    raw_table.apply_retention(warehouse, clock=at())
    assert ingest.manual_load(warehouse, fetches_df).first().first_record == at(
        seconds=2
    )


def test_load_does_not_commit_leftover_task_output_from_killed_job(
    spark, warehouse, tmp_path
):
    killed_warehouse = Warehouse(spark, str(tmp_path / "killed"))
    ingest.manual_load(killed_warehouse, make_fetches_df(spark, fetch(1, VALID_PAGE)))
    shutil.copytree(
        killed_warehouse.raw.path,
        f"{warehouse.raw.path}/_temporary/0/task_1_0001_m_000000",
    )
    assert (
        ingest.manual_load(warehouse, make_fetches_df(spark, fetch(1, VALID_PAGE)))
        .first()
        .total_rows
        == 1
    )


def test_daily_load_matches_pages_by_url_after_url_list_changes(spark, warehouse):
    fetches_df = make_fetches_df(
        spark, *[fetch(n, VALID_PAGE, url) for n, url in enumerate(["a", "b", "new"])]
    )
    for input_urls, expected_urls in (
        ("a b", "a b"),
        ("new a b", "a b new"),
        ("b new", "a b new"),
        ("b b a", "a b b new"),
    ):
        report = ingest.daily_load(
            warehouse, urls(spark, *input_urls.split()), fetches_df
        ).first()
        assert report.stored_urls == report.total_urls == len(input_urls.split())
        assert_same_rows(
            warehouse.raw.read().select("source_url"), zip(expected_urls.split())
        )
    assert get_stored_ids(warehouse) == [1, 2, 3, 4]


def test_report_flags_page_that_was_not_stored(spark, warehouse):
    fetches_df = make_fetches_df(
        spark, fetch(1, VALID_PAGE, "a"), fetch(2, VALID_PAGE, "b")
    )
    ingest.daily_load(warehouse, urls(spark, "a"), fetches_df)
    with mock.patch.object(MonthlyTable, "append"):
        report = ingest.daily_load(warehouse, urls(spark, "b"), fetches_df)
    assert_same_rows(report, [(RUN_DATE, 1, 1, 0, 100.0, 0.0, "none_stored")])


def test_insert_does_not_read_raw_table(spark, warehouse):
    raw_table.import_snapshots(warehouse, snapshots(spark, "{}"))
    with mock.patch.object(MonthlyTable, "read", side_effect=AssertionError):
        raw_table.import_snapshots(
            warehouse, snapshots(spark, *["{}"] * 9).repartition(20)
        )
    assert get_stored_ids(warehouse) == list(range(1, 10))


@pytest.mark.parametrize("unwritten", ["raw", "raw_keys"])
def test_insert_recovers_from_interruption_between_table_and_index_writes(
    spark, warehouse, unwritten
):
    snapshots_df = snapshots(spark, "{}", "[]")
    with stopping(
        tables, "append", when=lambda _, path, *partition_cols: path.endswith(unwritten)
    ):
        raw_table.import_snapshots(warehouse, snapshots_df)
    raw_table.import_snapshots(warehouse, snapshots_df)
    assert_same_rows(warehouse.raw.read().select("raw_json"), [("{}",), ("[]",)])


def test_future_timestamp_does_not_expire_current_rows(spark, warehouse):
    timestamps = [utc_now() + timedelta(days=days) for days in (-31, -1, 0, 3650)]
    snapshots_df = snapshots(
        spark, *[make_snapshot(n, time=time) for n, time in enumerate(timestamps)]
    )
    for run_retention in (
        raw_table.apply_retention,
        lambda w: ingest.strict_load(w, make_fetches_df(spark)),
    ):
        warehouse.raw.replace(snapshots_df)
        run_retention(warehouse)
        assert get_stored_ids(warehouse) == [1, 2, 3]


def test_retention_does_not_read_or_write_partitions_after_cutoff(spark, warehouse):
    timestamps = [at(-12), at(-10, seconds=-1), at(-10), at(-9), at()]
    warehouse.raw.replace(
        snapshots(spark, *[make_snapshot(n, time=t) for n, t in enumerate(timestamps)])
    )
    newer_files = [
        path
        for path in list_parquet_files(warehouse.raw.path)
        if path.parent.name[-10:] > "2025-02-19"
    ]
    original_contents = {path: path.read_bytes() for path in newer_files}
    for path in newer_files:
        path.write_bytes(b"made-up damage, so that reading it cannot go unnoticed")
    raw_table.apply_retention(warehouse, days=10, clock=at())
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert len(newer_files) == 2 and get_stored_ids(warehouse) == [2, 3, 4]
