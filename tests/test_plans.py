"""Properties of the physical plans that matter on a cluster."""

import re
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.models import dealer_premium
from forecourt.operators import alerts, datasets, documents, loads, pages, validation
from forecourt.operators.relational import skew_aware_join
from forecourt.plans.catalog import discover_queries
from forecourt.session import materialize, get_shared_dir
from tests.builders import at, offer, offers


def get_explain_output(df: DataFrame, capsys, mode: str = "formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture
def plan_of_query(spark, folders, capsys):
    return lambda name: get_explain_output(
        discover_queries()[name](spark, folders["sample"]), capsys
    )


@pytest.mark.parametrize(
    "name", ["flatten_offers", "product_summary", "price_summary", "preview_offers"]
)
def test_queries_parse_json_once_in_jvm_without_shuffle(plan_of_query, name):
    plan = plan_of_query(name)
    assert plan.count("parseJson") == 1
    assert not re.search("Exchange|Join|Python", plan)


@pytest.mark.parametrize(
    "operator", [documents.explode_offers, validation.with_verdicts]
)
def test_operators_parse_json_once_in_jvm_without_shuffle(sample, capsys, operator):
    plan = get_explain_output(operator(sample.raw_snapshots()), capsys)
    assert plan.count("parseJson") == 1
    assert not re.search("Exchange|Join|Python", plan)


def test_html_is_regex_matched_once_and_never_shuffled(sample, capsys, plan_of_query):
    plan = plan_of_query("select_product")
    assert plan.count("regexp_extract_all") == 1 and "Exchange" not in plan
    plan = get_explain_output(
        loads.get_strict_load_outcomes(pages.extract_documents(sample.page_fetches())),
        capsys,
    )
    assert plan.count("regexp_extract_all") == 1
    assert "row_number(), 4, Partial" in plan
    assert not re.search(r"Exchange\nInput.*html#", plan)


def test_sql_view_filter_is_pushed_down_to_every_scan(plan_of_query):
    pushed_filters = re.findall(
        "PushedFilters: .*", plan := plan_of_query("sql_filtered_offers")
    )
    assert len(pushed_filters) == plan.count("ReadSchema") == 2
    assert all(
        "In(brand" in filters and "In(model" in filters for filters in pushed_filters
    )


def test_price_changes_scan_latest_load_and_older_rows_once_each(plan_of_query):
    plan = plan_of_query("price_changes").partition("Subqueries")[0]
    assert (plan.count("ReadSchema"), plan.count(") Exchange")) == (2, 4)
    assert "Join" not in plan


def test_reposted_offers_look_up_prices_only_for_original_offers(plan_of_query):
    plan = plan_of_query("reposted_offers")
    assert plan.count("offer_history.parquet") == 1
    assert plan.rindex("LeftSemi") < plan.index("partial_max")


def test_dealer_premium_iteration_avoids_per_segment_window(sample, capsys):
    segment_dealer_df = dealer_premium._aggregate_by_segment_dealer(
        sample.offer_history()
    )
    dealers_df = materialize(
        segment_dealer_df.groupBy("creator_name").agg(
            F.sum("cars").alias("observations")
        )
    )
    plan = get_explain_output(
        dealer_premium._with_matvec_product(
            dealers_df, F.lit(1.0), segment_dealer_df, 5.0
        ),
        capsys,
    )
    assert "Window" not in plan and plan.count(") Exchange") == 5


def test_dealer_premium_iteration_broadcasts_only_one_value_per_dealer(spark, capsys):
    rows = [
        offer(f"u{n}", body_id=f"{n // 2}", creator_name=f"d{n % 3}")
        for n in range(3000)
    ]
    segment_dealer_df = dealer_premium._aggregate_by_segment_dealer(
        offers(spark, *rows)
    )
    dealers_df = materialize(
        segment_dealer_df.groupBy("creator_name").agg(
            F.sum("cars").alias("observations")
        )
    )
    plan = get_explain_output(
        dealer_premium._with_matvec_product(
            dealers_df, F.col("observations"), segment_dealer_df, 5.0
        ),
        capsys,
    )
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput.*: (.*)", re.sub(r"#\w+", "", plan)
    )
    assert broadcast_inputs == ["[creator_name, x]"]


def test_predicate_pushdown_and_column_pruning(sample, capsys):
    plan = get_explain_output(
        datasets.latest_offers(sample.offer_history(), brands=["a", "b"]), capsys
    )
    assert plan.count("In(brand, [a,b])") == plan.count("ReadSchema")
    plan = get_explain_output(alerts.price_drop_alerts(sample.offer_history()), capsys)
    pruned_schema = "query_dttm:timestamp_ntz,offer_number:bigint,offer_url:string,offer_price:bigint"
    assert f"ReadSchema: struct<{pruned_schema}>" in plan


def test_latest_load_query_skips_older_months_and_days(spark, sample, warehouse):
    for batch, days in (("old-month", -30), ("old-day", 0), ("latest", 5)):
        warehouse.offers.put(offers(spark, offer(time=at(days))), batch)
    for path in Path(warehouse.offers.path).glob("batch=old-*/*/*.parquet"):
        corrupt_column(path, warehouse.offers.schema.names.index("creator_name"))
    stored_df = warehouse.offers.read()
    assert len(datasets.dealer_geo(stored_df, sample.dealers()).collect()) == 1
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        stored_df.filter("batch = 'old-day'").collect()


def corrupt_column(path: Path, index: int) -> None:
    """Zero out one column chunk of a Parquet file so that reading that column fails."""
    chunk = pq.read_metadata(path).row_group(0).column(index)
    with path.open("r+b") as file:
        file.seek(chunk.dictionary_page_offset or chunk.data_page_offset)
        file.write(bytes(chunk.total_compressed_size))
    path.with_name(f".{path.name}.crc").unlink()


def test_skew_aware_join_splits_hot_key_when_joining_to_own_aggregate(spark, capsys):
    session = spark.newSession()
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "shuffle.partitions": "64",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    join_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    skewed_df = session.range(0, 150_000, numPartitions=8).select(
        join_key.alias("key"), F.xxhash64("id")
    )
    joined_df = skew_aware_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 150_000
    assert "skew=true" in get_explain_output(joined_df, capsys, "simple")


def test_materialize_writes_to_shared_dir(spark):
    input_files = materialize(spark.range(3)).inputFiles()
    assert input_files and all(
        urlsplit(get_shared_dir(spark)).path in path for path in input_files
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
