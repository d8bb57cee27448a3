"""Test that stream output is unaffected by batching, restarts and, where allowed, input order."""

from datetime import timedelta
from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forecourt.functions.times import to_epoch_micros
from forecourt.plans.definitions import load_sql_definition
from forecourt.sources import files
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import alerts, dashboard, tables
from forecourt.streaming.landing import BATCH_BYTES_CONF, run_stream
from tests.builders import (
    at,
    fetch,
    make_fetches_df,
    offer,
    offers,
    page,
    product,
    make_snapshot,
    snapshots,
    stopping,
)
from tests.compare import assert_same_rows, run_sql


def by_id(inputs):
    return inputs.raw_snapshots(), F.col("snapshot_id") < 200


def by_time(inputs):
    return (
        inputs.offer_history(),
        to_epoch_micros(F.col("query_dttm")) < 1_741_200_000_000_000,
    )


def by_chance(inputs):
    return inputs.offer_history(), F.col("_metadata.row_index") % 3 == 0


# SQL definition name -> (streaming job, function that splits its input in two, output reader).
STREAM_CASES = {
    "explode_offers": (tables.offer_table, by_id, lambda w: w.offers.rows()),
    "listing_stats": (tables.header_table, by_id, lambda w: w.headers.rows()),
    "stream_drop_stale": (tables.fresh_tables, by_id, tables.arrival_report),
    "stream_offer_alerts": (alerts.offer_alerts, by_id, lambda w: w.live_alerts.rows()),
    "stream_delistings": (alerts.delistings, by_time, lambda w: w.delistings.rows()),
    "stream_latest_offers": (
        dashboard.on_sale_table,
        by_chance,
        lambda w: dashboard.on_sale(w).drop("site"),
    ),
    "stream_region_daily_prices": (
        dashboard.region_price_table,
        by_chance,
        dashboard.region_daily_prices,
    ),
}


def delete_last_commit(warehouse) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after processing a batch."""
    commit_files = Path(warehouse.path("progress")).glob("*/commits/[0-9]*")
    last_commit = max(commit_files, key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAM_CASES)
def test_output_is_exactly_once_across_crashes_and_replays(
    awkward_inputs, warehouse, name
):
    job, split_input, read_output = STREAM_CASES[name]
    if job is dashboard.region_price_table:
        job = partial(job, dealers=awkward_inputs.dealers())
    landing_path = warehouse.path("landing")
    input_df, in_first_batch = split_input(awkward_inputs)

    input_df.filter(in_first_batch).write.parquet(landing_path)
    run_stream(warehouse, job, landing_path)
    input_df.filter(~in_first_batch).write.parquet(landing_path, mode="append")
    # Fail at the batch's final step: the state commit or, for stateless jobs, the marker write.
    commit_marker = (
        "_version" if any(Path(warehouse.root).rglob("_version.*")) else "_mark"
    )
    with stopping(
        files, "create", when=lambda _, path, *text: commit_marker in Path(path).name
    ):
        run_stream(warehouse, job, landing_path)
    run_stream(warehouse, job, landing_path)
    delete_last_commit(warehouse)
    run_stream(warehouse, job, landing_path)

    assert_same_rows(
        read_output(warehouse),
        run_sql(awkward_inputs.folder, load_sql_definition(name)),
    )


def test_alerts_recover_from_crashes_around_compactions(awkward_inputs, warehouse):
    job = partial(alerts.offer_alerts, max_pending=2)
    landing_path = warehouse.path("landing")
    raw_df = awkward_inputs.raw_snapshots()
    for start_id, end_id in pairwise([-1000, -500, -300, 0, 150, 300, 400, 1000]):
        batch_df = raw_df.filter(F.col("snapshot_id").between(start_id, end_id - 1))
        batch_df.write.parquet(landing_path, mode="append")
        if start_id in (-300, 0):
            with stopping(
                files, "create", when=lambda _, path, *text: "last_prices" in path
            ):
                run_stream(warehouse, job, landing_path)
            run_stream(warehouse, job, landing_path)
            delete_last_commit(warehouse)
        run_stream(warehouse, job, landing_path)
    assert Path(warehouse.path("state/last_prices/even/_version.2")).exists()
    expected = run_sql(
        awkward_inputs.folder, load_sql_definition("stream_offer_alerts")
    )
    assert_same_rows(warehouse.live_alerts.rows(), expected)


def test_page_ingest_keeps_first_document_per_run(spark, warehouse):
    landing_path = warehouse.path("landing")
    first_document = '{"@type": "Thing", "@type": "Product"}'
    batches = [
        [fetch(1, None, status=None), fetch(2, page())],
        [
            fetch(3, page("{}", first_document), fetched_at=at(40)),
            fetch(4, page(product())),
        ],
        [fetch(5, page(product()))],
    ]
    for batch in batches:
        make_fetches_df(spark, *batch).write.parquet(landing_path, mode="append")
        run_stream(warehouse, tables.page_ingest, landing_path)
        delete_last_commit(warehouse)
    run_stream(warehouse, tables.page_ingest, landing_path)
    assert_same_rows(
        warehouse.raw.read().select("origin_id", "raw_json"), [(3, first_document)]
    )
    empty_fetches_df = spark.read.parquet(warehouse.path("logs/empty_fetches"))
    assert_same_rows(empty_fetches_df.select("fetch_id"), [(1,), (2,)])


def test_offer_is_delisted_only_after_gap_exceeds_three_days(spark, warehouse):
    landing_path = warehouse.path("landing")

    def ingest_and_collect_delistings(*rows) -> list[tuple]:
        offers(spark, *rows).write.parquet(landing_path, mode="append")
        run_stream(warehouse, alerts.delistings, landing_path)
        return [tuple(row) for row in warehouse.delistings.rows().collect()]

    assert (
        ingest_and_collect_delistings(
            offer("stays"), offer("goes"), offer("", time=at(3))
        )
        == []
    )
    offer_past_timeout = offer("", time=at(3, microseconds=1))
    assert ingest_and_collect_delistings(
        offer("stays", time=at(3)), offer_past_timeout
    ) == [("goes", at(), at(), 1, at(3))]


def write_unparsable_snapshots(spark, warehouse) -> str:
    """Write synthetic valid, truncated and too deeply nested JSON; return the landing path."""
    deeply_nested_json = '{"x": ' + "[" * 1100 + "]" * 1100 + "}"
    snapshots(spark, product(), "{", deeply_nested_json).write.parquet(
        warehouse.path("landing")
    )
    return warehouse.path("landing")


@pytest.mark.parametrize(
    "job", [tables.offer_table, tables.header_table, alerts.offer_alerts]
)
def test_logs_unparsable_snapshots(spark, warehouse, caplog, job):
    run_stream(warehouse, job, write_unparsable_snapshots(spark, warehouse))
    assert caplog.text.count("could not parse 2 snapshots, with ids from 1 to 2") == 1


def test_fresh_tables_records_unparsable_snapshots(spark, warehouse):
    run_stream(
        warehouse, tables.fresh_tables, write_unparsable_snapshots(spark, warehouse)
    )
    assert_same_rows(warehouse.unparsed.read().select("snapshot_id"), zip([1, 2]))


@pytest.mark.parametrize("job", [tables.offer_table, tables.fresh_tables])
def test_stream_parses_duplicate_json_keys_like_batch(spark, warehouse, job):
    raw_json = '{"offers": {"offerCount": 0, "offerCount": 2}}'
    snapshots(spark, raw_json).write.parquet(warehouse.path("landing"))
    isolated_warehouse = Warehouse(spark.newSession(), warehouse.root)
    run_stream(isolated_warehouse, job, warehouse.path("landing"))
    assert warehouse.offers.read().count() == 2


@pytest.mark.parametrize(("days", "late_rows", "gone"), [(0, 1, 1), (3, 0, 0)])
def test_late_rows_are_processed_or_logged_as_dropped(
    spark, warehouse, caplog, days, late_rows, gone
):
    job = partial(alerts.delistings, lateness=timedelta(days))
    landing_path = warehouse.path("landing")
    offers(spark, offer("car"), offer("", time=at(4))).write.parquet(landing_path)
    assert run_stream(warehouse, job, landing_path) == 0
    offers(spark, offer("car", time=at(2)), offer("", time=at(2))).write.parquet(
        landing_path, "append"
    )
    assert (
        run_stream(warehouse, job, landing_path)
        == late_rows
        == caplog.text.count("left out 1 rows")
    )
    assert warehouse.delistings.rows().count() == gone


def test_backlog_is_processed_in_size_limited_batches(spark, warehouse):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(BATCH_BYTES_CONF, "1")
    for snapshot_id in range(3):
        snapshots(spark, make_snapshot(snapshot_id)).write.parquet(
            warehouse.path("landing"), "append"
        )
    run_stream(
        Warehouse(isolated_spark, warehouse.root),
        tables.header_table,
        warehouse.path("landing"),
    )
    header_rows = warehouse.headers.read().collect()
    assert sorted(row.snapshot_id for row in header_rows) == [0, 1, 2]
    assert len({row.batch for row in header_rows}) == 3


def test_batch_does_not_rewrite_files_of_other_segments(spark, warehouse):
    job = partial(dashboard.on_sale_table, max_pending=2)
    landing_path = warehouse.path("landing")

    def ingest_and_list_files(row: dict) -> set[Path]:
        offers(spark, row).write.parquet(landing_path, mode="append")
        run_stream(warehouse, job, landing_path)
        return set(Path(warehouse.path("on_sale")).rglob("*.parquet"))

    assert ingest_and_list_files(offer("a")) < ingest_and_list_files(
        offer("b", model="other")
    )
    compacted_files = {
        path
        for path in ingest_and_list_files(offer("c", time=at(1)))
        if "odd" in path.parts
    }
    assert compacted_files and compacted_files < ingest_and_list_files(
        offer("d", time=at(1))
    )
    assert_same_rows(dashboard.on_sale(warehouse).select("offer_url"), zip("bcd"))


def test_alert_batch_skips_state_files_of_unrelated_offers(spark, warehouse):
    landing_path = warehouse.path("landing")
    initial_document = product(*[{"url": url, "price": 10} for url in "abc"])
    snapshots(spark, initial_document).write.parquet(landing_path)
    run_stream(warehouse, partial(alerts.offer_alerts, max_pending=0), landing_path)
    state_files = Path(warehouse.path("state/last_prices")).rglob("*.parquet")
    unrelated_files = [
        path
        for path in state_files
        if spark.read.parquet(str(path)).first().offer_url != "a"
    ]
    for path in unrelated_files:
        path.write_bytes(b"made-up damage, so that reading it cannot go unnoticed")

    price_drop_snapshot = make_snapshot(1, product({"url": "a", "price": 9}), at(1))
    snapshots(spark, price_drop_snapshot).write.parquet(landing_path, mode="append")
    run_stream(warehouse, alerts.offer_alerts, landing_path)
    assert len(unrelated_files) == 2
    assert warehouse.live_alerts.rows().filter("previous_price = 10").count() == 1
