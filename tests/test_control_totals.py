"""Tests for the daily control totals used to reconcile the offer table."""

from unittest import mock

from forecourt.operators import quality
from forecourt.plans.definitions import load_sql_definition
from forecourt.plans.upkeep.queries import append_offer_backlog
from tests.compare import assert_matches_sql


def test_daily_totals_reads_one_large_file_per_task(spark, folders):
    session = spark.newSession()
    original_daily_totals = quality.daily_totals
    files_per_task = []
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    # Raise the open cost so Spark treats each file as large when planning partitions.
    session.conf.set("spark.sql.files.openCostInBytes", "20m")

    def daily_totals_spy(offers_df):
        files_per_task.append(
            len(offers_df.inputFiles()) / offers_df.rdd.getNumPartitions()
        )
        return original_daily_totals(offers_df)

    with mock.patch.object(quality, "daily_totals", daily_totals_spy):
        totals_df = append_offer_backlog(session, folders["awkward"])
    assert files_per_task == [1]
    assert_matches_sql(
        totals_df, folders["awkward"], load_sql_definition("append_offer_backlog")
    )
