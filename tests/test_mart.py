"""Scan counts, shuffles and hot key handling when building the mart from the offer history."""

import re

import pytest

from forecourt.jobs import mart
from forecourt.operators import cleaning
from forecourt.operators.relational import split_hot_keys
from forecourt.plans.definitions import load_sql_definition
from forecourt.schemas import DEALERS
from forecourt.session import materialize
from tests.builders import at, make_df, offer, offers
from tests.compare import assert_matches_sql, assert_same_rows
from tests.scaling import (
    override_hot_key_threshold,
    get_executed_plan,
    find_table_scans,
    written_plans,
)

OFFER_ROWS = [offer("a"), offer("a", time=at(1), brand=""), offer("b")]


def test_daily_offers_are_shuffled_once_for_all_lookups(spark):
    dealers_df = make_df(spark, DEALERS, [("Dealer", "XR-A", "Town", 1.0, 1.0)])
    plan = get_executed_plan(
        mart._enrich_offer_days(materialize(offers(spark, *OFFER_ROWS)), dealers_df)
    )
    daily_offers_plan = plan.partition("FileScan")[0]
    assert re.findall(r"Exchange hashpartitioning\((.*), \d+\)", daily_offers_plan) == [
        "offer_url"
    ]


def test_segment_backfill_aggregates_only_offers_with_missing_segments(spark):
    plan = get_executed_plan(
        cleaning.fill_missing_segments(materialize(offers(spark, *OFFER_ROWS)))
    )
    assert plan.index("partial_min") < plan.index("LeftSemi")


def test_dedupe_daily_offers_with_hot_keys(awkward_inputs):
    with override_hot_key_threshold(8):
        daily_offers_df = cleaning.dedupe_daily_offers(awkward_inputs.offer_history())
    assert_matches_sql(
        daily_offers_df,
        awkward_inputs.folder,
        load_sql_definition("dedupe_daily_offers"),
    )


def test_build_mart_avoids_count_only_history_scan_and_scans_facts_once(
    spark, warehouse
):
    history_df = materialize(offers(spark, *OFFER_ROWS))
    with written_plans() as plans:
        mart.build_mart(warehouse, history_df, make_df(spark, DEALERS, []))
    # One scan each for photos, sellers, segment backfill, non-hot keys and hot keys (skipped if none).
    assert len(find_table_scans(history_df.inputFiles()[0].split("/")[-2], plans)) == 5
    assert len(find_table_scans(warehouse.path("mart/facts"), plans)) == 1


def test_split_hot_keys_sums_precomputed_counts(spark):
    counts_df = make_df(
        spark, "offer_url string, count long", [("a", 1), ("a", 1), ("b", 1)]
    )
    with override_hot_key_threshold(1):
        regular_df, hot_df = split_hot_keys(
            offers(spark, *OFFER_ROWS), ["offer_url"], counts_df
        )
    assert_same_rows(regular_df.select("offer_url"), [("b",)])
    assert_same_rows(hot_df.select("offer_url"), [("a",), ("a",)])


@pytest.mark.parametrize("crowd", [2, 100])
def test_build_mart_handles_nulls_placeholders_and_duplicates(spark, warehouse, crowd):
    rows = [
        offer("a", image_url=None),
        offer("a", time=at(1), brand="", image_url="photo"),
        offer("repost", time=at(2), model=None, creator_name=None, image_url="photo"),
        offer("unbranded", time=None, brand=None),
        offer("lost", brand=""),
        offer("unpriced", 0),
        offer("", brand=""),
        offer(None),
    ]
    dealers_df = make_df(spark, DEALERS, [("Dealer", "XR-A", "Town", 1.0, 1.0)])
    with override_hot_key_threshold(crowd):
        assert (
            mart.build_mart(warehouse, offers(spark, *rows, *rows), dealers_df).count()
            == 6
        )

    day1, day2, day3 = (at(days).date() for days in range(3))
    expected = {
        "cars": [("a", day1, day3), ("unbranded", None, None)],
        "segments": [
            ("velmora", "m3", "1", day1, day2),
            ("velmora", None, "1", day3, day3),
            (None, "m3", "1", None, None),
        ],
        "dealers": [("Dealer", "XR-A", "Town", day1, day2), (None, "", "", day3, day3)],
    }
    for name, expected_rows in expected.items():
        assert_same_rows(
            spark.read.parquet(warehouse.path(f"mart/{name}")), expected_rows
        )
    quarantine_df = spark.read.parquet(warehouse.path("mart/quarantine")).select(
        "offer_url", "verdict"
    )
    assert_same_rows(quarantine_df, [("lost", "no_segment"), ("unpriced", "no_price")])
