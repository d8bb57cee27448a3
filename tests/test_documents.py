"""Test document flattening against hand-computed results. Malformed documents are synthetic."""

from collections import Counter

from forecourt.operators import documents, recency, validation
from tests.builders import at, product, make_snapshot, snapshots
from tests.compare import assert_same_rows

SAMPLE_OFFER = {"url": "u", "price": 5}


def count_rows_per_snapshot(df) -> dict[int, int]:
    return Counter(row.snapshot_id for row in df.collect())


def test_declared_count_affects_only_explode_offers(spark):
    counts = [(0, 2), ("many", 2), (1, 2), (3, 2), (250, 250), (-4, 2), (2**63 - 1, 1)]
    raw_df = snapshots(
        spark,
        *[
            product(*[SAMPLE_OFFER] * actual, count=declared)
            for declared, actual in counts
        ]
    )
    assert count_rows_per_snapshot(documents.explode_offers(raw_df)) == {
        2: 1,
        3: 3,
        4: 200,
        6: 200,
    }
    assert count_rows_per_snapshot(documents.explode_offers(raw_df, pad=False)) == {
        2: 1,
        3: 2,
        4: 200,
        6: 1,
    }
    actual_counts = {n: actual for n, (_, actual) in enumerate(counts)}
    assert count_rows_per_snapshot(documents.flatten_offers(raw_df)) == actual_counts


def test_malformed_element_does_not_affect_other_elements(spark):
    elements = [
        {},
        {"price": "14"},
        {"price": "n/a", "url": 7},
        3,
        {"image": None},
        SAMPLE_OFFER,
    ]
    raw_df = snapshots(spark, product(*elements))
    assert_same_rows(
        documents.explode_offers(raw_df).select(
            "offer_number", "offer_url", "offer_price"
        ),
        [(1, "", 0), (2, "", 14), (3, "", 0), (4, "", 0), (5, "", 0), (6, "u", 5)],
    )
    assert_same_rows(
        documents.flatten_offers(raw_df).select("number", "url", "price"),
        [(1, "", 0), (2, "", 14), (3, None, None), (6, "u", 5)],
    )
    assert_same_rows(documents.price_summary(raw_df), [(0, 4, 19 / 3, 0, 14, "RUR")])


def test_duplicate_keys_use_last_value(spark):
    template = (
        '{"offers": 1, "offers": {"offerCount": 9, "offerCount": 1, "offers": [%s]}}'
    )
    raw_df = snapshots(spark, template % '{"price": 1, "url": "u", "price": 2}')
    assert_same_rows(
        documents.explode_offers(raw_df).select("total_offers", "offer_price"), [(1, 2)]
    )
    assert_same_rows(documents.listing_stats(raw_df).select("offer_count"), [("1",)])
    drift_df = validation.offer_key_drift(raw_df).select("key_name", "occurrences")
    assert_same_rows(drift_df, [("price", 1), ("url", 1)])


def test_listing_stats_preserves_number_format_and_ignores_source(spark):
    text = '{"offers": {"offerCount": 14.0, "lowPrice": 1.5e6, "highPrice": " 2 000"}}'
    raw_df = snapshots(
        spark, make_snapshot(1, text, source="other"), make_snapshot(2, text[:-1])
    )
    assert_same_rows(
        documents.listing_stats(raw_df).select("offer_count", "min_price", "max_price"),
        [("14.0", "1.5e6", " 2 000"), ("", "", "")],
    )
    assert documents.explode_offers(raw_df).isEmpty()


def test_preview_skips_malformed_elements_and_counts_remaining(spark):
    raw_df = snapshots(spark, product(3, *[{"url": "\U0001f697" * 70}] * 13))
    assert_same_rows(
        documents.preview_offers(raw_df).select("number", "short_url", "remaining"),
        [(number, "\U0001f697" * 60, 3) for number in range(2, 12)],
    )


def test_flattens_only_latest_timestamp(spark):
    raw_df = snapshots(
        spark,
        make_snapshot(1, product(SAMPLE_OFFER), at(seconds=1)),
        make_snapshot(2, product(SAMPLE_OFFER)),
    )
    latest_df = recency.filter_latest_timestamp(raw_df)
    assert count_rows_per_snapshot(documents.explode_offers(latest_df)) == {1: 1}


def test_verdict_uses_first_matching_rule(spark):
    cases = {
        "[]": ("invalid_json", None, None),
        '{"offers": {"offers": [1]}}': ("not_product", 1, 1),
        product(offers={"offers": {}}): ("no_offer_list", None, None),
        product(SAMPLE_OFFER, count="1"): ("bad_count", 1, 0),
        product(SAMPLE_OFFER, count=1.0): ("bad_count", 1, 0),
        product(SAMPLE_OFFER, count=2**64): ("count_mismatch", 1, 0),
        product(*[None] * 201): ("over_cap", 201, 201),
        product(SAMPLE_OFFER, {"url": "u", "price": "5"}, {"url": "", "price": 5}): (
            "bad_offers",
            3,
            2,
        ),
        product(): ("ok", 0, 0),
    }
    validated_df = validation.with_verdicts(snapshots(spark, *cases))
    assert {row.raw_json: row[-3:] for row in validated_df.collect()} == cases
