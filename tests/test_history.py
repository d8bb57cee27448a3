"""Test sort placement in offer history plans and that hot keys do not change the results."""

import pytest

from forecourt.operators.history import merge_offer_state
from forecourt.plans.catalog import discover_queries
from forecourt.plans.definitions import load_sql_definition
from forecourt.schemas import OFFER_STATE
from forecourt.session import materialize
from forecourt.sources.tables import empty_dataframe
from tests.builders import at, offer, offers
from tests.compare import assert_matches_sql
from tests.scaling import override_hot_key_threshold, get_executed_plan


def test_merge_sorts_only_after_shuffle(spark):
    offers_df = materialize(
        offers(spark, *[offer(url, time=at(day)) for url in "ab" for day in (0, 1)])
    )
    plan = get_executed_plan(
        merge_offer_state(empty_dataframe(spark, OFFER_STATE), offers_df)
    )
    assert plan.count("Sort [") == 1
    assert plan.index("Sort [") < plan.index("Exchange hashpartitioning(offer_url")


@pytest.mark.parametrize(
    "name", ["offer_state_upsert", "price_periods", "availability_changes"]
)
def test_history_queries_match_sql_with_hot_keys(spark, folders, name):
    with override_hot_key_threshold(8):
        result_df = discover_queries()[name](spark, folders["awkward"])
    assert_matches_sql(result_df, folders["awkward"], load_sql_definition(name))
