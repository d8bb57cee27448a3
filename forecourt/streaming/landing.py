"""Streaming reads from landing directories, and replay of stored tables through streaming jobs."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from forecourt.operators.documents import with_parsed_json
from forecourt.schemas import RAW_SNAPSHOTS
from forecourt.session import new_scratch_dir
from forecourt.sources import files
from forecourt.sources.tables import StateTable
from forecourt.sources.warehouse import Warehouse

# Takes a warehouse and a landing directory; returns a stream writer that has not been started.
StreamJob = Callable[[Warehouse, str], DataStreamWriter]

# Session config keys. Files over the batch size limit are deferred to later batches, oldest first.
BATCH_BYTES_CONF = "spark.forecourt.stream.batchBytes"
# Sets `maxFileAge`: Spark tracks files up to this age relative to the newest and skips older ones.
# Only set it if files never arrive later than that.
FILE_MEMORY_CONF = "spark.forecourt.stream.fileMemory"

_REPORT_INTERVAL_S = 5
_UNPARSED_METRIC = "unparsed"

_log = logging.getLogger(__name__)


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files in `landing_dir`. Files must not be modified after they land."""
    options = {
        "maxBytesPerTrigger": spark.conf.get(BATCH_BYTES_CONF, str(64 << 30)),
        "maxFileAge": spark.conf.get(FILE_MEMORY_CONF, "36500d"),
    }
    return spark.readStream.schema(schema).options(**options).parquet(landing_dir)


def read_parsed_snapshots(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream and parse snapshots, collecting parse failure metrics for `run_stream` in one pass."""
    failed_id = F.when(F.col("parsed").isNull(), F.col("snapshot_id"))
    metrics = (
        F.count(failed_id).alias("n"),
        F.min(failed_id).alias("first"),
        F.max(failed_id).alias("last"),
    )
    return with_parsed_json(
        read_landing_stream(spark, landing_dir, RAW_SNAPSHOTS)
    ).observe(_UNPARSED_METRIC, *metrics)


def foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its name to `process_batch`.

    Checkpoints are stored in the warehouse. After a restart, the last batch may be replayed with
    the same rows and the same name.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.path(f"progress/{job_name}")
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"{job_name}-{batch_id}")
    )


def is_batch_committed(state: StateTable, batch_name: str) -> bool:
    """Return whether `batch_name` is the last batch committed to `state`, i.e. a replay."""
    return state.note().get("batch") == batch_name


def run_stream(
    warehouse: Warehouse, job: StreamJob, landing_dir: str, follow: bool = False
) -> int:
    """Process all available files, then stop or, with `follow`, wait for new ones.

    Parse failures and late rows dropped by the watermark are logged per batch. Returns the number
    of late rows; rows that were partially aggregated within a task count as one.
    """
    spark = warehouse.spark
    writer = job(warehouse, landing_dir)
    # AQE cannot resize state store partitions, so match their number to the cluster's parallelism.
    num_partitions = str(spark.sparkContext.defaultParallelism)
    with _temporary_conf_default(spark, "spark.sql.shuffle.partitions", num_partitions):
        query = (writer if follow else writer.trigger(availableNow=True)).start()
    late_rows_by_batch: dict[int, int] = {}
    while not query.awaitTermination(_REPORT_INTERVAL_S):
        _log_dropped_rows(query, late_rows_by_batch)
    _log_dropped_rows(query, late_rows_by_batch)
    return sum(late_rows_by_batch.values())


def _log_dropped_rows(
    query: StreamingQuery, late_rows_by_batch: dict[int, int]
) -> None:
    """Log late and unparsed rows once per batch, and update `late_rows_by_batch` in place."""
    for progress in query.recentProgress:
        batch_id = progress.batchId
        late_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        unparsed = progress.observedMetrics.get(_UNPARSED_METRIC, {"n": 0})
        if batch_id in late_rows_by_batch or not (late_count or unparsed["n"]):
            continue
        late_rows_by_batch[batch_id] = late_count
        if late_count:
            message = (
                "Batch %d left out %d rows that landed later than the lateness allows"
            )
            _log.warning(message, batch_id, late_count)
        if unparsed["n"]:
            message = "Batch %d could not parse %d snapshots, with ids from %d to %d"
            _log.warning(
                message, batch_id, unparsed["n"], unparsed["first"], unparsed["last"]
            )


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the user has already set it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def replay_table(
    warehouse: Warehouse,
    job: StreamJob,
    df: DataFrame,
    order_col: Column,
    num_chunks: int = 3,
) -> None:
    """Replay a stored table through a streaming job in chunks of roughly equal size.

    Each chunk is a range of the integer column `order_col` and may span any number of files. The
    job restarts from its checkpoint for each chunk, as it would under a scheduler.
    """
    landing_dir = new_scratch_dir(warehouse.spark)
    quantiles = [i / num_chunks for i in range(num_chunks + 1)]
    bounds = df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0] or []
    for low, high in pairwise([None, *sorted(set(bounds[1:-1])), None]):
        chunk_df = df if low is None else df.filter(order_col > low)
        chunk_df = chunk_df if high is None else chunk_df.filter(order_col <= high)
        chunk_df.write.parquet(landing_dir, mode="append")
        run_stream(warehouse, job, landing_dir)
    files.remove_at_exit(warehouse.spark, landing_dir)
