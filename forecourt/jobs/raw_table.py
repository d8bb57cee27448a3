"""Idempotent inserts and retention for the raw table.

Inserts avoid scanning the raw table. They look up keys in a narrow index partitioned by loader and
run date, and read the highest id from a marker file in the table's directory. The marker is empty
while an insert is in progress and is deleted when the table is replaced. If it is empty or missing,
both the index and the marker are rebuilt.
"""

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import to_naive_utc, timestamp_literal, utc_now
from forecourt.jobs.flatten import get_high_water_mark
from forecourt.operators.relational import skew_aware_join
from forecourt.schemas import SNAPSHOT_KEYS
from forecourt.session import checkpoint, run_concurrently, sortable_splits
from forecourt.sources import files, tables
from forecourt.sources.warehouse import Warehouse

_INDEX = "raw_keys"
_INDEX_FOLDERS = ("loader", "run_date")
_HIGHEST_ID_PATH = "raw/_highest_id"

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33

# Run dates to filter on. None matches all rows, including those without a run date.
RunDates = Sequence[date] | None


def read_loaded_rows(
    warehouse: Warehouse, loader: str, run_dates: RunDates = None
) -> DataFrame:
    """Return the raw rows written by `loader` for `run_dates`."""
    return _filter_by_loader(warehouse.raw.read(), loader, run_dates)


def read_expired_keys(
    warehouse: Warehouse, loader: str, run_dates: RunDates = None
) -> DataFrame:
    """Return the keys of rows written by `loader` for `run_dates` that have since expired."""
    return _filter_by_loader(warehouse.expired_keys.read(), loader, run_dates)


def _filter_by_loader(df: DataFrame, loader: str, run_dates: RunDates) -> DataFrame:
    if run_dates is not None:
        df = df.filter(F.col("run_date").isin(list(run_dates)))
    return df.filter(F.col("loader") == loader)


def insert(
    warehouse: Warehouse,
    snapshots: DataFrame,
    loader: str,
    key_cols: Sequence[str],
    run_dates: RunDates = None,
) -> None:
    """Append snapshots whose key this loader has never stored, assigning new, higher ids.

    To allow several rows per key, `snapshots` must number them from 1 in an `occurrence` column;
    only occurrences beyond the stored count are appended. Passing the snapshots' `run_dates`
    enables partition pruning in the key lookup.
    """
    spark = warehouse.spark
    index_path = warehouse.path(_INDEX)
    highest_id = _highest_id(warehouse)
    existing_keys = _filter_by_loader(
        spark.read.schema(SNAPSHOT_KEYS).parquet(index_path), loader, run_dates
    )
    occurrence = F.col("occurrence") if "occurrence" in snapshots.columns else F.lit(1)
    with_counts = skew_aware_join(
        snapshots, existing_keys.groupBy(*key_cols).count(), key_cols, "left"
    )
    new_df = with_counts.filter(occurrence > F.coalesce("count", F.lit(0)))
    # The rows are later sorted within the same partitions in which their ids are assigned.
    with sortable_splits(spark):
        numbered_df, last_id = _numbered(
            new_df.withColumn("loader", F.lit(loader)), highest_id
        )
    if last_id > highest_id:
        _save_highest_id(warehouse, None)
        run_concurrently(
            spark,
            lambda: warehouse.raw.append(numbered_df),
            lambda: tables.append(
                _to_index_rows(numbered_df), index_path, _INDEX_FOLDERS
            ),
        )
        _save_highest_id(warehouse, last_id)


def _highest_id(warehouse: Warehouse) -> int:
    """Return the highest id ever assigned, and ensure the index contains every key ever stored."""
    spark = warehouse.spark
    marker_path = warehouse.path(_HIGHEST_ID_PATH)
    if files.exists(spark, marker_path) and (
        content := files.read(spark, marker_path)
    ).endswith("\n"):
        return int(content)
    raw_df = warehouse.raw.read()
    expired_keys = warehouse.expired_keys.read()
    keys = raw_df.select(SNAPSHOT_KEYS.names).union(
        expired_keys.select(SNAPSHOT_KEYS.names)
    )
    loaded_keys = keys.filter(F.col("loader").isNotNull()).distinct()
    tables.store(_to_index_rows(loaded_keys), warehouse.path(_INDEX), _INDEX_FOLDERS)
    # Retention may have deleted the highest ids, so also check the derived tables' high-water marks.
    highest_id = max(
        keys.agg(F.max("snapshot_id")).first()[0] or 0,
        get_high_water_mark(warehouse.offers) or 0,
        get_high_water_mark(warehouse.headers) or 0,
    )
    _save_highest_id(warehouse, highest_id)
    return highest_id


def _save_highest_id(warehouse: Warehouse, highest_id: int | None) -> None:
    text = "" if highest_id is None else f"{highest_id}\n"
    files.create(warehouse.spark, warehouse.path(_HIGHEST_ID_PATH), text, True)


def _to_index_rows(df: DataFrame) -> DataFrame:
    return tables.conform_to_schema(df, SNAPSHOT_KEYS).hint(
        "rebalance", *_INDEX_FOLDERS
    )


def _numbered(df: DataFrame, highest_id: int) -> tuple[DataFrame, int]:
    """Assign consecutive ids after `highest_id`, and return the DataFrame and the last id."""
    checkpointed_df = checkpoint(
        df.withColumn("snapshot_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("snapshot_id", _ROW_BITS).cast("int")
    row_counts = dict(checkpointed_df.groupBy(partition_id).count().collect())
    ordered_counts = (
        row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
    )
    first_ids = list(accumulate(ordered_counts, initial=highest_id + 1))
    first_id = F.from_json(F.lit(json.dumps(first_ids)), "array<bigint>")[partition_id]
    dense_id = first_id + F.col("snapshot_id") % (1 << _ROW_BITS)
    return checkpointed_df.withColumn("snapshot_id", dense_id), first_ids[-1] - 1


def import_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Import external snapshots, preserving their original ids as `origin_id`."""
    imported = snapshots.withColumnRenamed("snapshot_id", "origin_id")
    insert(warehouse, imported, "import", ["origin_id"])


def apply_retention(
    warehouse: Warehouse, days: int = 30, clock: datetime | None = None
) -> None:
    """Delete raw rows more than `days` days older than `clock`, which defaults to the current time.

    Partitions after the cutoff are not read, and only the cutoff day is rewritten. The keys of rows
    written by a loader are kept as tombstones, so rerunning an old load does not reinsert them.
    """
    raw = warehouse.raw
    raw.recover()
    cutoff = to_naive_utc(clock or utc_now()) - timedelta(days=days)
    is_retained = F.col("query_dttm") >= timestamp_literal(cutoff)
    has_loader = F.col("loader").isNotNull()
    expired_df = raw.read().filter((F.col("load_date") <= cutoff.date()) & ~is_retained)
    tombstone_counts = dict(
        expired_df.groupBy("load_date").agg(F.count_if(has_loader)).collect()
    )
    if any(tombstone_counts.values()):
        warehouse.expired_keys.append(expired_df.filter(has_loader))
    cutoff_date = cutoff.date()
    expired_months = {day.replace(day=1) for day in tombstone_counts} - {
        cutoff_date.replace(day=1)
    }
    for month in sorted(expired_months):
        raw.clear_month(month)
    for day in sorted(tombstone_counts):
        if day == cutoff_date:
            raw.keep_on_day(day, is_retained)
        elif day.replace(day=1) not in expired_months:
            raw.clear_day(day)
