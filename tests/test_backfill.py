"""Test the dashboard backfill's query plan and its correctness with hot keys."""

from forecourt.operators.backfill import daily_key_figures
from forecourt.plans.definitions import load_sql_definition
from forecourt.session import materialize
from tests.builders import at, offer, offers
from tests.compare import assert_matches_sql
from tests.scaling import override_hot_key_threshold, get_executed_plan


def test_key_figures_prune_descriptive_columns_and_use_one_lag_window(spark):
    rows = [offer(url, 100 - day, at(day)) for url in "ab" for day in range(3)]
    plan = get_executed_plan(daily_key_figures(materialize(offers(spark, *rows))))
    assert not any(
        name in plan for name in ("product_name", "image_url", "creator_name")
    )
    assert plan.count("Window [lag(offer_price") == 1


def test_key_figures_match_sql_with_hot_keys(awkward_inputs):
    with override_hot_key_threshold(8):
        figures_df = daily_key_figures(awkward_inputs.offer_history()).drop("run_date")
    assert_matches_sql(
        figures_df, awkward_inputs.folder, load_sql_definition("dashboard_backfill")
    )
