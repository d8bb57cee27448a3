"""Tests for the derived tables and end-to-end refresh, including reruns and failure recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt.functions.times import utc_now
from forecourt.jobs import flatten, publish
from forecourt.jobs.refresh import refresh
from forecourt.plans.definitions import load_sql_definition
from forecourt.sources import files
from forecourt.sources.inputs import InputTables
from tests.builders import (
    at,
    offer,
    offers,
    product,
    make_snapshot,
    snapshots,
    stopping,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_sql


def make_priced_snapshot(snapshot_id: int, price: int, days: int = 0) -> dict:
    return make_snapshot(snapshot_id, product({"url": "u", "price": price}), at(days))


def test_offer_files_are_partitioned_by_month_and_sorted_by_time(
    awkward_inputs, warehouse
):
    flatten.rebuild_offers(warehouse, awkward_inputs.raw_snapshots())
    paths = list(Path(warehouse.offers.path).rglob("*.parquet"))
    assert len({path.parent for path in paths}) == 3
    for path in paths:
        timestamps = pq.ParquetFile(path).read()["query_dttm"].to_pylist()
        assert timestamps == sorted(timestamps)
        assert {f"ym={timestamp:%Y%m}" for timestamp in timestamps} == {
            path.parent.name
        }


def test_incremental_append_processes_each_snapshot_once(spark, warehouse):
    first = make_priced_snapshot(1, 10)
    second = make_priced_snapshot(5, 20)
    late = make_priced_snapshot(7, 30, days=-40)
    assert flatten.append_new_offers(warehouse, snapshots(spark, first))
    with stopping(files, "create"):
        flatten.append_new_offers(warehouse, snapshots(spark, first, second))
    assert flatten.append_new_offers(warehouse, snapshots(spark, first, second, late))

    paths_before = set(Path(warehouse.root).rglob("*"))
    assert not flatten.append_new_offers(
        warehouse, snapshots(spark, first, second, late)
    )
    assert set(Path(warehouse.root).rglob("*")) == paths_before
    stored_df = warehouse.offers.read().select("snapshot_id", "ym")
    assert_same_rows(stored_df, [(1, 202503), (5, 202503), (7, 202501)])


def test_rebuild_overwrites_tables(spark, warehouse):
    flatten.bootstrap_table(warehouse.offers, offers(spark, offer()))
    for raw_df in (
        snapshots(spark, make_priced_snapshot(8, 10)),
        snapshots(spark, make_priced_snapshot(2, 20, days=-40)),
    ):
        flatten.rebuild_offers(warehouse, raw_df)
        flatten.rebuild_headers(warehouse, raw_df)
    for table in (warehouse.offers, warehouse.headers):
        assert_same_rows(table.read().select("snapshot_id"), [(2,)])


def read_offer_state(warehouse):
    return warehouse.offer_state.read().select(
        "first_seen", "sightings", "current_price"
    )


@pytest.mark.parametrize("marker", ["_note", "_version"])
def test_offer_state_upsert_is_atomic_and_idempotent(spark, warehouse, marker):
    batches = {
        "a": offer("u", 100),
        "late": offer("u", 50, at(-9)),
        "b": offer("u", 0, at(1)),
    }
    for batch_name in ("a", "late"):
        flatten.upsert_offer_state(
            warehouse, offers(spark, batches[batch_name]), batch_name
        )
    with stopping(
        files, "create", when=lambda _, path, *args: marker in Path(path).name
    ):
        flatten.upsert_offer_state(warehouse, offers(spark, batches["b"]), "b")
    assert_same_rows(read_offer_state(warehouse), [(at(-9), 2, 100)])
    for batch_name in ("b", "b", "a"):
        flatten.upsert_offer_state(
            warehouse, offers(spark, batches[batch_name]), batch_name
        )
    assert_same_rows(read_offer_state(warehouse), [(at(-9), 3, 0)])


def test_offer_state_stays_in_sync_with_offer_table_after_rebuild(spark, warehouse):
    flatten.bootstrap_table(warehouse.offers, offers(spark, offer(time=at(-3))))
    flatten.update_offer_state(warehouse)
    flatten.append_new_offers(warehouse, snapshots(spark, make_priced_snapshot(1, 10)))
    for _ in range(2):
        flatten.update_offer_state(warehouse)
        assert_same_rows(read_offer_state(warehouse), [(at(-3), 2, 10)])
    flatten.rebuild_offers(
        warehouse,
        snapshots(
            spark, make_priced_snapshot(1, 10), make_priced_snapshot(2, 20, days=1)
        ),
    )
    flatten.update_offer_state(warehouse)
    assert_same_rows(read_offer_state(warehouse), [(at(), 2, 20)])


def test_refresh_resumes_after_failure_at_each_stage(spark, awkward_inputs, warehouse):
    def fail_on_commit(batch_path: str):
        return stopping(files, "create", when=lambda _, path, *args: batch_path in path)

    for injected_failure in (
        fail_on_commit("headers/batch=history"),
        fail_on_commit("offers/batch=after"),
        stopping(publish, "send"),
    ):
        with injected_failure:
            refresh(warehouse, awkward_inputs)

    alerts_df = refresh(warehouse, awkward_inputs, as_of=at(99))
    input_dir = awkward_inputs.folder
    assert_matches_sql(alerts_df, input_dir, load_sql_definition("warehouse_refresh"))
    loaded_count = len(run_sql(input_dir, load_sql_definition("daily_documents")))
    raw_count = awkward_inputs.raw_snapshots().count() + loaded_count
    assert warehouse.raw.read().select("snapshot_id").distinct().count() == raw_count
    assert (
        warehouse.headers.read().count()
        == raw_count + awkward_inputs.header_history().count()
    )

    # Without the pruning keys, the expected datasets are computed from a full scan.
    unpruned_datasets = publish.build_dashboard_datasets(
        warehouse.offers.rows(), awkward_inputs.dealers(), at(99)
    )
    for name, expected_df in unpruned_datasets.items():
        assert_same_rows(
            spark.read.parquet(warehouse.path(f"datasets/{name}")), expected_df
        )


def test_same_day_refreshes_send_each_alert_once_and_set_updated_at(
    spark, folders, warehouse
):
    started_at = utc_now()
    for minutes, price in ((0, 100), (10, 90)):
        warehouse.offers.put(
            offers(spark, offer("a", price, at(minutes=minutes))), f"{minutes}"
        )
        refresh(warehouse, InputTables(spark, folders["empty"]))
    outbox_df = spark.read.parquet(warehouse.path("outbox/alerts"))
    assert_same_rows(outbox_df.select("alert"), [("new_offer",), ("price_drop",)])
    published_row = spark.read.parquet(warehouse.path("datasets/price_changes")).first()
    assert started_at <= published_row.updated_at <= utc_now()


def test_unparseable_documents_are_logged(spark, warehouse):
    # Synthetic data: one malformed document and three valid ones that each exceed a parser limit.
    over_limit_values = [
        "[" * 1100 + "]" * 1100,
        "9" * 1100,
        '{"%s": 1}' % ("k" * 60_000),
    ]
    warehouse.raw.replace(
        snapshots(spark, product(), "{", *[f'{{"x": {x}}}' for x in over_limit_values])
    )
    for job in (flatten.extend_tables, flatten.extend_tables, flatten.rebuild_tables):
        job(warehouse)
        assert_same_rows(
            warehouse.unparsed.read().select("snapshot_id"), zip([1, 2, 3, 4])
        )
