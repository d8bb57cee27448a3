"""Model accuracy on held-out days, and checks for data leakage from after the cutoff."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt.functions.times import load_day
from forecourt.models import dealer_premium, fair_price, forecast, styles, week_ahead
from forecourt.plans.definitions import load_sql_definition
from forecourt.sources.inputs import InputTables
from tests.builders import at, offer, offers
from tests.compare import assert_same_rows, run_sql

PRICED_LISTINGS_SQL = f"({load_sql_definition('priced_listings')})"
LATEST_DAY_SQL = "(SELECT max(query_dttm)::DATE FROM offer_history)"

parametrize_datasets = pytest.mark.parametrize("tables", ["sample", "awkward"])


def history(spark, folders, tables):
    return InputTables(spark, folders[tables]).offer_history()


def perturb_prices_after(df, day):
    price = F.col("offer_price")
    return df.withColumn(
        "offer_price", F.when(load_day() > day, price * 3).otherwise(price)
    )


def table(rows) -> pd.DataFrame:
    return pd.DataFrame([row.asDict() for row in rows])


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@parametrize_datasets
def test_dealer_premium_matches_closed_form_ridge_solution(spark, folders, tables):
    observations = run_sql(
        folders[tables],
        f"""SELECT [brand, model, body_id]::VARCHAR, creator_name, ln(median(offer_price))
            FROM {PRICED_LISTINGS_SQL} WHERE creator_name <> '' GROUP BY 1, 2, offer_url""",
    )
    segments, dealers, log_prices = map(pd.Series, zip(*observations))
    segment_dummies = pd.get_dummies(segments)
    dealer_dummies = pd.get_dummies(dealers)
    design = np.hstack([segment_dummies, dealer_dummies]).astype(float)
    penalty = np.diag(
        [0.0] * segment_dummies.shape[1] + [5.0] * dealer_dummies.shape[1]
    )
    coefficients = np.linalg.solve(design.T @ design + penalty, design.T @ log_prices)
    expected_factors = dict(
        zip(dealer_dummies.columns, np.exp(coefficients[segment_dummies.shape[1] :]))
    )

    fitted = dealer_premium.dealer_price_premium(
        history(spark, folders, tables)
    ).collect()
    assert {row.creator_name: row.observations for row in fitted} == dict(
        dealer_dummies.sum()
    )
    assert {row.creator_name: row.price_factor for row in fitted} == pytest.approx(
        expected_factors, 1e-9
    )


def test_dealer_without_competitors_has_no_premium(spark):
    offers_df = offers(spark, offer("a", 100), offer("b", 900))
    assert_same_rows(
        dealer_premium.dealer_price_premium(offers_df), [("Dealer", 2, 1.0)]
    )


@parametrize_datasets
def test_fair_prices(spark, folders, tables):
    first_listings = pd.DataFrame(
        run_sql(
            folders[tables],
            f"""SELECT offer_url, offer_price, [brand, model]::VARCHAR, day > {LATEST_DAY_SQL} - 14
                FROM {PRICED_LISTINGS_SQL}
                QUALIFY row_number() OVER (PARTITION BY offer_url
                    ORDER BY query_dttm, offer_number, offer_price, brand, model) = 1""",
        ),
        columns=["offer_url", "price", "model", "is_new"],
    )
    holdout = first_listings[first_listings.is_new]
    train = first_listings[~first_listings.is_new]
    scored = table(
        fair_price.predict_new_offer_prices(history(spark, folders, tables)).collect()
    )
    assert_same_rows(
        zip(scored.offer_url, scored.actual_price),
        zip(holdout.offer_url, holdout.price),
    )
    assert scored.predicted_price.between(0, math.inf, inclusive="neither").all()
    if tables == "sample":
        baseline = holdout.model.map(train.groupby("model").price.median()).fillna(
            train.price.median()
        )
        error = np.log(scored.predicted_price / scored.actual_price).abs().median()
        assert error <= 0.5 * np.log(baseline / holdout.price).abs().median()


def test_fair_price_has_no_leakage_from_holdout_period(sample):
    history_df = sample.offer_history()
    perturbed_df = perturb_prices_after(
        history_df, week_ahead.default_cutoff(history_df) - timedelta(days=7)
    )
    before, after = (
        fair_price.predict_new_offer_prices(df).drop("actual_price")
        for df in (history_df, perturbed_df)
    )
    assert_same_rows(after, before)


def test_fair_price_falls_back_to_model_brand_and_market(spark):
    training_rows = [
        offer("a", 1000, at(-20)),
        *[offer(url, 2000, at(-20), model="other") for url in "bc"],
        *[offer(url, 5000, at(-20), brand="other") for url in "defg"],
    ]
    unseen_rows = [
        offer(column, **{column: "unseen"}) for column in ("body_id", "model", "brand")
    ]
    scored = fair_price.predict_new_offer_prices(
        offers(spark, *training_rows, *unseen_rows)
    ).collect()
    expected = {"body_id": 1000, "model": 2000, "brand": 5000}
    assert {row.offer_url: row.predicted_price for row in scored} == pytest.approx(
        expected, 0.01
    )
    assert (
        fair_price.predict_new_offer_prices(offers(spark, *unseen_rows))
        .first()
        .predicted_price
        > 0
    )


WEEK_AHEAD_CASES = {
    "dropped": (
        week_ahead.predict_price_drops,
        f"query_dttm::DATE > {LATEST_DAY_SQL} - 7 AND offer_price BETWEEN 1 AND price - 1",
    ),
    "gone": (week_ahead.predict_delistings, f"query_dttm::DATE > {LATEST_DAY_SQL} - 3"),
}


@parametrize_datasets
@pytest.mark.parametrize(("outcome", "least_area"), [("dropped", 0.6), ("gone", 0.58)])
def test_week_ahead_predictions(spark, folders, tables, outcome, least_area):
    predict, label_predicate = WEEK_AHEAD_CASES[outcome]
    expected = run_sql(
        folders[tables],
        f"""SELECT *, {"NOT" if outcome == "gone" else ""} EXISTS (
                FROM offer_history WHERE offer_url = url AND {label_predicate})
            FROM (SELECT offer_url AS url,
                         last(offer_price ORDER BY query_dttm, offer_number, offer_price) AS price
                  FROM {PRICED_LISTINGS_SQL} WHERE day = {LATEST_DAY_SQL} - 7 GROUP BY 1)""",
    )
    predictions = predict(history(spark, folders, tables)).collect()
    assert_same_rows([row[:3] for row in predictions], expected)
    scored = table(predictions)
    assert scored.probability.between(0, 1).all()
    if tables == "sample":
        assert roc_auc(scored[outcome], scored.probability) >= least_area
        assert scored.probability.mean() == pytest.approx(
            scored[outcome].mean(), abs=0.1
        )


@pytest.mark.parametrize("outcome", WEEK_AHEAD_CASES)
def test_week_ahead_predictions_have_no_leakage_after_cutoff(sample, outcome):
    predict, _ = WEEK_AHEAD_CASES[outcome]
    history_df = sample.offer_history()
    cutoff = week_ahead.default_cutoff(history_df)
    truncated_df = history_df.where(load_day() <= cutoff)
    assert_same_rows(
        predict(history_df).drop(outcome), predict(truncated_df, cutoff).drop(outcome)
    )


def test_training_weeks_is_configurable(spark):
    offers_df = offers(
        spark, *[offer(price=100 - week, time=at(7 * week)) for week in range(8)]
    )
    probabilities = [
        week_ahead.predict_price_drops(offers_df, training_weeks=n).first()[3]
        for n in (1, 6)
    ]
    assert probabilities == pytest.approx([2 / 3, 7 / 8], abs=1e-6)


def test_forecast_shrinks_rare_size_class_toward_pooled_changes(spark):
    stable_rows = [
        offer(str(n), time=at(day)) for day in range(-30, 1) for n in range(2)
    ]
    doubling_rows = [
        offer(price=100 << n, time=at(n - 3), body_id="rare") for n in range(4)
    ]
    forecast_df = forecast.forecast_prices(
        offers(spark, *stable_rows, *doubling_rows), at().date()
    )
    next_day = forecast_df.where("body_id = 'rare'").orderBy("day").first()
    assert next_day.forecast == pytest.approx(800 * 2 ** (3 / 53), rel=1e-3)


@parametrize_datasets
def test_price_forecast(spark, folders, tables):
    expected = run_sql(
        folders[tables],
        f"""WITH daily AS (
                SELECT brand, model, body_id, day, median(offer_price) FROM {PRICED_LISTINGS_SQL} GROUP BY ALL)
            FROM (SELECT brand, model, body_id, day + unnest(range(1, 8))::INT AS day
                  FROM daily WHERE daily.day = {LATEST_DAY_SQL} - 7)
            LEFT JOIN daily USING (brand, model, body_id, day)""",
    )
    forecasts = forecast.forecast_prices(history(spark, folders, tables)).collect()
    assert_same_rows([row[:5] for row in forecasts], expected)
    assert all(0 < row.range_low <= row.forecast <= row.range_high for row in forecasts)
    if tables == "sample":
        last_values = run_sql(
            folders[tables],
            f"""SELECT brand, model, body_id, median(offer_price) FROM {PRICED_LISTINGS_SQL}
                WHERE day = {LATEST_DAY_SQL} - 7 GROUP BY ALL""",
        )
        baseline = pd.DataFrame(
            last_values, columns=["brand", "model", "body_id", "start"]
        )
        scored = table(forecasts).dropna().merge(baseline)
        assert (
            0.65
            <= scored.actual.between(scored.range_low, scored.range_high).mean()
            <= 0.95
        )
        error = np.log(scored.forecast / scored.actual).abs().mean()
        assert error <= 1.1 * np.log(scored.start / scored.actual).abs().mean()


def test_price_forecast_has_no_leakage_after_cutoff(sample):
    history_df = sample.offer_history()
    perturbed_df = perturb_prices_after(
        history_df, week_ahead.default_cutoff(history_df)
    )
    assert_same_rows(
        *[
            forecast.forecast_prices(df).drop("actual")
            for df in (history_df, perturbed_df)
        ]
    )


def test_insufficient_history_gives_neutral_predictions(spark):
    offers_df = offers(spark, offer(price=100, time=at(-7)), offer(price=90))
    assert_same_rows(week_ahead.predict_price_drops(offers_df), [("u", 100, True, 0.5)])
    assert {row[-3:] for row in forecast.forecast_prices(offers_df).collect()} == {
        (100.0, 100.0, 100.0)
    }


def test_dealer_clusters_are_compact(sample):
    assignments = styles.cluster_dealers(sample.offer_history()).collect()
    expected = run_sql(
        sample.folder,
        f"""SELECT creator_name, unique_cars, cars_with_cut / unique_cars, mean_days_listed
            FROM ({load_sql_definition("dealer_scorecard")}) WHERE unique_cars >= 5""",
    )
    assert_same_rows([row[:4] for row in assignments], expected)

    labels = np.array([row.style for row in assignments])
    points = np.array([(math.log(row[1]), row[2], row[3]) for row in assignments])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95


@pytest.mark.parametrize("stocks", [(5, 5), (5, 5, 9)])
def test_identical_dealers_share_a_cluster(spark, stocks):
    rows = [
        offer(str(n), creator_name=str(d))
        for d, k in enumerate(stocks)
        for n in range(k)
    ]
    assignments = styles.cluster_dealers(offers(spark, *rows)).collect()
    assert len(assignments) == len(stocks)
    assert len({(row.unique_cars, row.style) for row in assignments}) == len(
        set(stocks)
    )
