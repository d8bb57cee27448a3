"""Accuracy of approximate distinct counts and quantiles compared with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from forecourt.jobs import upkeep
from forecourt.operators import sketches
from forecourt.plans.dashboard import queries
from forecourt.plans.definitions import load_sql_definition
from tests.builders import at, offer, offers
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_rolling_distinct_offers(spark, folders, tables):
    exact = run_sql(
        folders[tables],
        f"""WITH seen AS (
                SELECT DISTINCT ({load_sql_definition("seller_region")}) AS iso_code,
                       query_dttm::DATE AS day, offer_url
                FROM offer_history WHERE offer_url <> ''
            )
            SELECT d.iso_code, d.day, count(*) FILTER (s.day = d.day), count(DISTINCT offer_url)
            FROM (SELECT DISTINCT iso_code, day FROM seen) AS d
            JOIN seen AS s ON s.iso_code = d.iso_code AND d.day - s.day BETWEEN 0 AND 29
            GROUP BY ALL""",
    )
    estimates = sorted(queries.approx_unique_cars(spark, folders[tables]).collect())
    assert [row[:2] for row in estimates] == [row[:2] for row in sorted(exact)]
    for estimate, expected in zip(estimates, sorted(exact)):
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=1)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_approx_price_quantiles(spark, folders, tables):
    groups = run_sql(
        folders[tables],
        f"""SELECT year(day) * 100 + month(day) AS ym,
                   ['model', 'brand', '', 'total'][grouping(brand, model) + 1],
                   coalesce(brand, ''), coalesce(model, ''), list(offer_price ORDER BY offer_price)
            FROM ({load_sql_definition("priced_listings")})
            GROUP BY ym, ROLLUP (brand, model)""",
    )
    prices_by_group = {group[:4]: group[4] for group in groups}
    quantile_rows = queries.approx_price_quantiles(spark, folders[tables]).collect()
    assert sorted(row[:4] for row in quantile_rows) == sorted(prices_by_group)
    for row in quantile_rows:
        prices = prices_by_group[row[:4]]
        assert row.observations == len(prices) and row.p10 <= row.p50 <= row.p90
        for quantile, price in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert price in prices
            assert bisect_left(prices, price) / len(prices) <= quantile + 0.01
            assert bisect_right(prices, price) / len(prices) >= quantile - 0.01


def test_sketches_stay_accurate_on_large_group(spark, sample):
    num_rows = 300_000
    offers_df = (
        offers(spark, offer())
        .withColumn(
            "offer_price", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(num_rows)))
        )
        .withColumn("offer_url", F.col("offer_price").cast("string"))
        .repartition(8)
    )
    for row in sketches.approx_price_quantiles(offers_df).collect():
        assert row.observations == num_rows
        assert row[-3:] == pytest.approx(
            (0.1 * num_rows, 0.5 * num_rows, 0.9 * num_rows), abs=0.01 * num_rows
        )
    daily_sketches_df = sketches.build_daily_car_sketches(offers_df, sample.dealers())
    (region,) = sketches.estimate_unique_cars_between(
        daily_sketches_df, date(2025, 1, 1), date(2025, 3, 1)
    ).collect()
    assert region.cars == pytest.approx(num_rows, rel=0.05)


def test_stored_sketches_handle_late_arriving_and_duplicate_rows(
    spark, sample, warehouse
):
    for batch in (
        [offer("a"), offer("b", time=at(29))],
        [offer("a"), offer("c", time=at(-1))],
    ):
        stored_df = upkeep.summarize_days(
            warehouse, offers(spark, *batch), sample.dealers()
        )
    assert_same_rows(
        sketches.estimate_rolling_unique_cars(stored_df).select("day", "cars_30d"),
        [(at(-1).date(), 1), (at().date(), 2), (at(29).date(), 2)],
    )
