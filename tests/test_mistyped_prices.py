"""Mistyped price detection prefilters to offers with a wide price range without missing outliers."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from forecourt.operators import cleaning
from forecourt.plans.definitions import load_sql_definition
from tests.builders import at, offer, offers
from tests.compare import assert_matches_sql, assert_same_rows


def daily(url: str | None, *prices: int | None) -> list[dict]:
    return [offer(url, price, at(day)) for day, price in enumerate(prices)]


def test_stable_offers_are_filtered_out_before_ordering_observations(spark):
    offers_df = offers(
        spark, *daily("steady", 100, 0, 200, 150), *daily("typo", 100, 1000, 100)
    )
    with mock.patch.object(
        cleaning, "greatest_row", wraps=cleaning.greatest_row
    ) as greatest_row_spy:
        outliers_df = cleaning.mistyped_prices(offers_df)
    assert_same_rows(
        greatest_row_spy.call_args.args[0].select("offer_url"), [("typo",)] * 3
    )
    assert_same_rows(outliers_df, [("typo", at(1), 1000, 100.0, 10.0, "too_high")])


@pytest.mark.parametrize(
    ("factor", "prices"), [(2.0, [201, 49]), (1.5, [200, 201, 50, 49])]
)
def test_price_range_threshold_scales_with_factor(spark, factor, prices):
    rows = [
        row
        for price in (150, 200, 201, 50, 49)
        for row in daily(f"u{price}", 100, price, 100)
    ]
    outliers_df = cleaning.mistyped_prices(offers(spark, *rows), factor=factor)
    assert_same_rows(outliers_df.select("offer_price"), zip(prices))


def test_handles_nulls_placeholders_duplicates_and_timestamp_ties(spark):
    rows = [
        *daily("", 100, 1000, 100),
        *daily(None, 100, 1000, 100),
        *daily("short", 100, None, 0, 1000),
        *daily("huge", 2**62, 2**63 - 1, 2**62),
        *daily("untimed", 100, 100),
        offer("untimed", 10, None),
        *daily("both", 100, 100, 100),
        offer("both", 1000, at(1), offer_number=None),
    ]
    expected = [
        ("untimed", None, 10, 100.0, 0.1, "too_low"),
        ("both", at(1), 1000, 100.0, 10.0, "too_high"),
    ]
    assert_same_rows(cleaning.mistyped_prices(offers(spark, *rows, *rows)), expected)
    assert cleaning.mistyped_prices(offers(spark)).isEmpty()


def test_hash_collisions_do_not_affect_results(awkward_inputs):
    with mock.patch.object(F, "xxhash64", lambda *keys: F.hash(*keys) % 2):
        outliers_df = cleaning.mistyped_prices(awkward_inputs.offer_history())
    assert assert_matches_sql(
        outliers_df, awkward_inputs.folder, load_sql_definition("mistyped_prices")
    )
