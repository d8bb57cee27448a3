"""Spark session setup and helpers for storing intermediate results in a shared directory."""

import io
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from forecourt.sources import files

T = TypeVar("T")

# Settings that only take effect if set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Performance defaults, applied unless the user overrides them. They do not affect results.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The tables compress about 20x, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Keep streaming state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings that control the partition size of file scans and shuffle reads.
_SPLIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# A split of this size decompresses to a few hundred megabytes of rows.
_SORTABLE_SPLIT = 16 << 20

_shipped_app_ids: set[str] = set()

# The session of each active `sortable_splits` block, and the original settings to restore.
_active_sort_sessions: list[SparkSession] = []
_saved_split_settings: dict[SparkSession, dict[str, str | None]] = {}
_split_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("forecourt")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, as `spark.checkpoint.dir` names it.

    Only a local session may do without one: it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="forecourt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/forecourt-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Make this library importable by Python workers on all current and future executors."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # If the package was loaded from an archive, spark-submit has already distributed it.
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_dir(spark)}.zip"
    files.create(spark, path, buffer.getvalue())
    files.remove_at_exit(spark, path)
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table in the shared directory, safe from executor loss.

    Unlike a checkpoint, a table gives the optimizer accurate size statistics for broadcast joins.
    The table is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark)
    rows.write.parquet(path)
    files.remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory.

    The files are kept only while the result is referenced, which suits long-running streams.
    """
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within the context; lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file and shuffle partition sizes so that tasks can sort in memory.

    A partition of Spark's default size decompresses to gigabytes. Smaller user-configured sizes
    are left unchanged; larger ones are restored when the last overlapping context exits.
    """
    with _split_settings_lock:
        saved_settings = _saved_split_settings.setdefault(spark, {})
        for key in _SPLIT_SETTINGS:
            original_value = spark.conf.get(key, None)
            if (
                original_value is None
                or _parse_byte_size(original_value) > _SORTABLE_SPLIT
            ):
                saved_settings[key] = original_value
                spark.conf.set(key, _SORTABLE_SPLIT)
        _active_sort_sessions.append(spark)
    try:
        yield
    finally:
        with _split_settings_lock:
            _active_sort_sessions.remove(spark)
            if spark not in _active_sort_sessions:
                for key, original_value in _saved_split_settings.pop(spark).items():
                    if original_value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, original_value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps in parallel threads to improve cluster utilization."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
