"""Tests for input split sizing and Parquet compression in sorted writes."""

from contextlib import ExitStack
from unittest import mock

import pytest

from forecourt import session
from forecourt.jobs import flatten, raw_table
from forecourt.sources.tables import store
from forecourt.sources.warehouse import Warehouse
from tests.builders import offer, offers, snapshots

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def test_sorted_writes_limit_input_per_task_to_split_size(spark, tmp_path):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.minPartitionNum", "1")
    # Raise the open cost so Spark treats each small file as large when planning partitions.
    isolated_spark.conf.set("spark.sql.files.openCostInBytes", "20m")
    warehouse = Warehouse(isolated_spark, str(tmp_path))
    history_df = offers(
        isolated_spark, *[offer(f"u{n}") for n in range(40)]
    ).repartition(4, "offer_url")
    raw_df = snapshots(isolated_spark, *["{}"] * 40).repartition(4, "snapshot_id")
    flatten.bootstrap_table(warehouse.offers, session.materialize(history_df))
    raw_table.import_snapshots(warehouse, session.materialize(raw_df))
    for table_df in (warehouse.offers.read(), warehouse.raw.read()):
        assert (len(table_df.inputFiles()), table_df.count()) == (4, 40)


def test_shuffle_partitions_are_not_coalesced_beyond_split_size(spark):
    isolated_spark = spark.newSession()
    shuffled_df = isolated_spark.range(20_000).repartition("id")
    with mock.patch.object(session, "_SORTABLE_SPLIT", 2048), session.sortable_splits(
        isolated_spark
    ):
        isolated_spark.conf.set(
            "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
        )
        isolated_spark.conf.set(
            "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
        )
        assert len(session.materialize(shuffled_df).inputFiles()) == 8
    assert len(session.materialize(shuffled_df).inputFiles()) == 1


@pytest.mark.parametrize(
    ("chosen", "used"), [(None, "2048"), ("1GB", "2048"), ("1k", "1k")]
)
def test_restores_configured_split_size_after_overlapping_writes(spark, chosen, used):
    isolated_spark = spark.newSession()
    if chosen:
        isolated_spark.conf.set(MAX_PARTITION_BYTES_CONF, chosen)
    with mock.patch.object(
        session, "_SORTABLE_SPLIT", 2048
    ), ExitStack() as first_write:
        first_write.enter_context(session.sortable_splits(isolated_spark))
        with session.sortable_splits(isolated_spark):
            first_write.close()
            assert isolated_spark.conf.get(MAX_PARTITION_BYTES_CONF) == used
    assert isolated_spark.conf.get(MAX_PARTITION_BYTES_CONF, None) == chosen


@pytest.mark.parametrize(("chosen", "used"), [(None, ".zstd."), ("snappy", ".snappy.")])
def test_compression_defaults_to_zstd_unless_configured(spark, tmp_path, chosen, used):
    isolated_spark = spark.newSession()
    if chosen:
        isolated_spark.conf.set("spark.sql.parquet.compression.codec", chosen)
    output_files = store(isolated_spark.range(3), str(tmp_path / "table")).inputFiles()
    assert output_files and all(used in path for path in output_files)
