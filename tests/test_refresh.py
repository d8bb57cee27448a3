"""A refresh reuses intermediate results across its outputs without changing their rows."""

from pathlib import Path

import pytest

from forecourt.jobs import flatten, publish
from forecourt.operators import datasets
from forecourt.schemas import DEALERS
from forecourt.session import materialize
from forecourt.sources import files
from tests.builders import (
    at,
    make_df,
    offer,
    offers,
    product,
    make_snapshot,
    snapshots,
    stopping,
)
from tests.compare import assert_same_rows
from tests.scaling import get_executed_plan, find_table_scans, written_plans

DEALER_ROWS = [("Dealer", "XR-A", "Town", 1.0, 1.0)]

# The latest load ends four seconds into a month, so it begins in the month before.
EDGE_CASE_ROWS = [
    offer(url, price, time, brand=brand)
    for url, brand in (("a", "velmora"), ("", ""), (None, None))
    for price, time in (
        (500, None),
        (400, at(-40)),
        (None, at(hours=-13, seconds=-7)),
        (300, at(hours=-13, seconds=-7)),
        (200, at(hours=-13, seconds=-6)),
        (100, at(hours=-13, seconds=4)),
        (100, at(hours=-13, seconds=4)),
    )
] + [offer("new", time=at(hours=-13)), offer("gone", time=at(-9), model="m5")]


def test_datasets_reuse_latest_timestamp_and_per_offer_history(spark, warehouse):
    warehouse.offers.put(offers(spark, offer(), offer(time=at(1))), "history")
    with written_plans() as plans:
        publish.publish_datasets(
            warehouse, warehouse.offers.read(), make_df(spark, DEALERS, DEALER_ROWS)
        )
    scans = find_table_scans(warehouse.offers.path, plans)
    full_scans = [
        scan for scan in scans if "GreaterThanOrEqual(load_date,2025-03-02)" not in scan
    ]
    # The `latest_offers` plan lists the per-segment timestamp scan twice, but Spark runs it once.
    assert (len(scans), len(full_scans)) == (7, 4)
    assert "Subquery" not in "".join(plans)


def test_standalone_offer_lifecycle_does_not_aggregate_previous_prices(spark):
    plan = get_executed_plan(
        datasets.offer_lifecycle(materialize(offers(spark, offer())))
    )
    assert (
        "HashAggregate(keys=[offer_url], functions=[partial_min(query_dttm)])" in plan
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [offer(time=None)], []], ids=["odd", "untimed", "none"]
)
def test_published_datasets_match_standalone_results(spark, warehouse, rows):
    warehouse.offers.put(offers(spark, *rows), "history")
    dealers_df = make_df(spark, DEALERS, DEALER_ROWS)
    published = publish.publish_datasets(
        warehouse, warehouse.offers.read(), dealers_df, at(9)
    )
    standalone = publish.build_dashboard_datasets(
        warehouse.offers.rows(), dealers_df, at(9)
    )
    assert list(published) == list(standalone)
    for name in standalone:
        assert_same_rows(published[name], standalone[name])


def test_headers_and_unparsed_log_share_one_parse(spark, warehouse):
    warehouse.raw.replace(snapshots(spark, product({"url": "u"})))
    with written_plans() as plans:
        flatten.extend_tables(warehouse)
        flatten.extend_tables(warehouse)
    assert len(find_table_scans(warehouse.raw.path, plans)) == 2


@pytest.mark.parametrize("behind", ["offers", "headers", "unparsed"])
def test_lagging_table_catches_up_on_next_run(spark, warehouse, behind):
    # Synthetic data: a malformed, an empty and a null document among valid ones.
    documents = [product({"url": "u"}), "{", "", None, product({"url": "v"})]
    raw_rows = [make_snapshot(n, document) for n, document in enumerate(documents)]
    warehouse.raw.append(snapshots(spark, *raw_rows[:2]))
    with stopping(files, "create", when=lambda _, path: Path(path).parts[-3] == behind):
        flatten.extend_tables(warehouse)
    warehouse.raw.append(snapshots(spark, *raw_rows[2:]))
    flatten.extend_tables(warehouse)

    assert_same_rows(warehouse.offers.read().select("snapshot_id"), [(0,), (4,)])
    counts_df = warehouse.headers.read().select("snapshot_id", "offer_count")
    assert_same_rows(counts_df, enumerate(["1", "", "", "", "1"]))
    sizes_df = warehouse.unparsed.read().select("snapshot_id", "json_bytes")
    assert_same_rows(sizes_df, [(1, 1), (2, 0), (3, None)])
