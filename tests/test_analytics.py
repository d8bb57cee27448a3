"""Test boundary cases of the history and market operators against hand-computed results."""

from forecourt import schemas
from forecourt.operators import (
    alerts,
    cleaning,
    history,
    market,
    quality,
    saved_filters,
    trends,
    turnover,
)
from tests.builders import at, make_df, offer, offers
from tests.compare import assert_same_rows


def placeholder_offer(day: int) -> dict:
    return offer("", 0, at(day))


def test_reverting_to_earlier_price_starts_new_period(spark):
    prices = [100, 0, 100, 90, 100]
    offers_df = offers(
        spark, *[offer(price=price, time=at(day)) for day, price in enumerate(prices)]
    )
    assert_same_rows(
        history.price_periods(offers_df).drop("offer_url"),
        [
            (at(0), at(3), at(2), 100, None, 2),
            (at(3), at(4), at(3), 90, 100, 1),
            (at(4), None, at(4), 100, 90, 1),
        ],
    )


def test_empty_snapshot_removes_offers_but_missing_snapshot_does_not(spark):
    offers_df = offers(
        spark,
        offer("u", 100),
        offer("u", 90, at(5)),
        placeholder_offer(6),
        offer("u", 0, at(7)),
    )
    assert_same_rows(
        turnover.listing_spells(offers_df).select(
            "spell", "gone_at", "snapshots", "last_price"
        ),
        [(1, at(6), 2, 90), (2, None, 1, None)],
    )
    assert_same_rows(
        turnover.snapshot_diff(offers_df).select(
            "query_dttm", "added", "removed", "kept", "cheaper"
        ),
        [(at(5), 0, 0, 1, 1), (at(6), 0, 1, 0, 0), (at(7), 1, 0, 0, 0)],
    )


def test_survival_treats_active_offers_as_censored(spark):
    days_by_url = {
        "there at first": (0, 1),
        "sold": (1, 2),
        "young": (8, 9),
        "old": (1, 9),
        "x": (1, 4),
    }
    offers_df = offers(
        spark,
        *[offer(url, time=at(day)) for url in days_by_url for day in days_by_url[url]],
    )
    assert_same_rows(
        turnover.offer_survival(offers_df).drop("brand", "model"),
        [(1, 4, 1, 1, 0.75), (3, 2, 1, 0, 0.375), (8, 1, 0, 1, 0.375)],
    )


def test_price_index_ignores_new_offers_and_outliers(spark):
    later_prices = {"doubled": 200, "mistyped": 201, "newcomer": 9000}
    offers_df = offers(
        spark,
        offer("doubled"),
        offer("mistyped"),
        *[offer(url, price, at(2)) for url, price in later_prices.items()],
    )
    index_df = trends.matched_price_index(offers_df).select(
        "matched_offers", "price_index"
    )
    assert_same_rows(index_df, [(0, 100.0), (1, 200.0)])


def test_segment_imputation_prefers_earlier_of_equidistant_rows(spark):
    complete_rows = [
        offer(time=at(-1), brand="b"),
        offer(time=at(-1), brand="c"),
        offer(time=at(1)),
    ]
    incomplete_rows = [
        offer(brand=""),
        offer(time=at(microseconds=1), brand=""),
        offer("alone", brand=""),
    ]
    filled_df = cleaning.fill_missing_segments(
        offers(spark, *complete_rows, *incomplete_rows)
    )
    assert_same_rows(
        filled_df.select("query_dttm", "brand"),
        [(at(), "b"), (at(microseconds=1), "velmora"), (at(), None)],
    )


def test_image_shared_by_more_than_twenty_offers_does_not_group_them(spark):
    rows = [
        offer(f"{size}/{n}", image_url=str(size))
        for size in (20, 21)
        for n in range(size)
    ]
    groups_df = cleaning.group_offers_by_car(offers(spark, *rows, *rows))
    assert_same_rows(
        groups_df.groupBy("group_size", "is_repost").count(),
        [(20, False, 20), (1, False, 21)],
    )


def test_price_valid_until_date_is_inclusive(spark):
    dates = ["2025-03-01", "2025-02-28", "2025-02-29", "2025-3-01", " 2025-03-01", ""]
    offers_df = offers(spark, *[offer(price_valid_until=text) for text in dates * 2])
    assert_same_rows(quality.expired_prices(offers_df), [("Dealer", 6, 1, 1, 3, 1, 1)])


def test_bargain_bounds_are_inclusive(spark):
    prices = [499, 500, 900, 901, 1000, 1000, 1000, 2000, 2000]
    offers_df = offers(
        spark, *[offer(str(number), price) for number, price in enumerate(prices)]
    )
    bargains_df = market.bargain_offers(market.get_current_offers(offers_df))
    assert_same_rows(
        bargains_df.select("offer_price", "discount_percent"),
        [(500, 50.0), (900, 10.0)],
    )


def test_filter_thresholds_are_inclusive_and_digests_count_matches_beyond_top_five(
    spark,
):
    new_prices = [9900, 9899, 9898, 9000, 8000, 7000, 6000]
    offers_df = offers(
        spark,
        *[offer(str(price), 10_000, at(-1)) for price in new_prices],
        *[offer(str(price), price, body_id=str(price % 3)) for price in new_prices],
    )
    match_counts = {None: 7, 1.0: 7, 1.004: 6, 1.01: 6, 1.016: 5, 40.0: 1, 40.001: 0}
    filters = [
        (n, None, [], ["0", "1", "2", "2"], min_drop)
        for n, min_drop in enumerate(match_counts)
    ]
    digests_df = saved_filters.saved_filter_alerts(
        make_df(spark, schemas.SAVED_FILTERS, filters),
        alerts.price_drop_alerts(offers_df),
    )
    assert_same_rows(
        digests_df.select("filter_id", "place", "current_price", "total_matches"),
        [
            (filter_id, rank, price, total)
            for filter_id, total in enumerate(match_counts.values())
            for rank, price in enumerate(sorted(new_prices)[: min(total, 5)], start=1)
        ],
    )
