"""Parquet tables whose writes can be retried after an interruption.

Each table assumes a single writer at a time. Rows are only ever replaced through Spark's own
overwrite of a directory that belongs to the table.
"""

import json
import secrets
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.times import pruning_keys
from forecourt.schemas import PRUNING_KEYS, TEXT, build_schema
from forecourt.session import sortable_splits
from forecourt.sources import files

_DAY_FOLDERS = ("ym", "load_date")

# Used unless the user configures a codec; compresses URLs and JSON far better than Spark's default.
_CODEC = "zstd"


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Project `rows` onto `schema`, filling missing columns with nulls."""
    existing_columns = set(rows.columns)
    missing_fields = [field for field in schema if field.name not in existing_columns]
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    return rows.withColumns(null_columns).to(schema)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0), schema).limit(0)


def _scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not files.exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)


def _prepare_monthly_partitions(rows: DataFrame) -> DataFrame:
    """Add the pruning keys and sort within partitions so each file is written in time order."""
    keyed_df = rows.withColumns(pruning_keys(F.col("query_dttm")))
    return keyed_df.sortWithinPartitions(*_DAY_FOLDERS, "query_dttm")


def _write_parquet(
    rows: DataFrame, path: str, mode: str, partition_by: Sequence[str], options: dict
) -> None:
    spark = rows.sparkSession
    codec = spark.conf.get("spark.sql.parquet.compression.codec", _CODEC)
    # In a partitioned write, each task sorts its rows by the partition columns.
    with sortable_splits(spark) if partition_by else nullcontext():
        rows.write.options(**options).parquet(path, mode, list(partition_by), codec)


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return them read back from storage."""
    _write_parquet(
        rows, path, "overwrite", partition_by, {"partitionOverwriteMode": "static"}
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def store_by_month(rows: DataFrame, path: str) -> DataFrame:
    """Like `store`, but partitioned by the month of `query_dttm`."""
    return store(_prepare_monthly_partitions(rows), path, partition_by=["ym"]).select(
        rows.columns
    )


def append(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append `rows` to the table at `path`."""
    # A job commits everything in its attempt directory. With the default attempt ID, that would
    # include the output of completed tasks from an earlier job that was killed.
    options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31 - 1) + 1}
    _write_parquet(rows, path, "append", partition_by, options)


def partition_overwrite_writer(rows: DataFrame, partition_col: str) -> DataFrameWriter:
    """Return a writer that overwrites only the `partition_col` partitions present in `rows`.

    Rebalancing writes small partitions as single files and splits large ones across tasks.
    """
    writer = rows.hint("rebalance", partition_col).write.partitionBy(partition_col)
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


@dataclass(frozen=True)
class MonthlyTable:
    """A table of distinct rows, partitioned by the month and day of `query_dttm`."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Return the stored rows with their pruning keys; empty before the first write."""
        stored_df = self._scan(self.path)
        return (
            stored_df.unionByName(self._stranded_rows())
            if self._has_rows_aside()
            else stored_df
        )

    def append(self, rows: DataFrame) -> None:
        """Append `rows`, filling missing columns with nulls."""
        append(
            _prepare_monthly_partitions(conform_to_schema(rows, self.schema)),
            self.path,
            _DAY_FOLDERS,
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self.recover()
        store(
            _prepare_monthly_partitions(conform_to_schema(rows, self.schema)),
            self.path,
            _DAY_FOLDERS,
        )

    def clear_month(self, day: date) -> None:
        """Delete all rows in the month partition that contains `day`."""
        self._clear(self._month_folder(day))

    def clear_day(self, day: date) -> None:
        """Delete all rows in the partition for `day`."""
        self._clear(self._day_folder(day))

    def keep_on_day(self, day: date, condition: Column) -> None:
        """Rewrite only the partition for `day`, retaining the rows that match `condition`.

        Retained rows are first copied to a staging directory, where they remain visible to reads
        until they have been written back.
        """
        self.recover()
        retained_df = self.read().filter((F.col("load_date") == day) & condition)
        if retained_df.isEmpty():
            self.clear_day(day)
        else:
            self._write_day(day, store(retained_df, self._aside, _DAY_FOLDERS))
            self._clear(self._aside)

    def recover(self) -> None:
        """Restore rows left in the staging directory by an interrupted rewrite."""
        if self._has_rows_aside():
            self.append(self._stranded_rows())
            self._clear(self._aside)

    @property
    def _aside(self) -> str:
        return f"{self.path}_aside"

    def _scan(self, path: str) -> DataFrame:
        return _scan(self.spark, path, build_schema(self.schema, PRUNING_KEYS))

    def _has_rows_aside(self) -> bool:
        return bool(files.glob(self.spark, f"{self._aside}/ym=*"))

    def _stranded_rows(self) -> DataFrame:
        return self._scan(self._aside).subtract(self._scan(self.path))

    def _month_folder(self, day: date) -> str:
        return f"{self.path}/ym={day.year * 100 + day.month}"

    def _day_folder(self, day: date) -> str:
        return f"{self._month_folder(day)}/load_date={day}"

    def _write_day(self, day: date, rows: DataFrame) -> None:
        store(
            _prepare_monthly_partitions(rows).drop(*_DAY_FOLDERS), self._day_folder(day)
        )

    def _clear(self, folder: str) -> None:
        store_by_month(empty_dataframe(self.spark, self.schema), folder)


@dataclass(frozen=True)
class BatchedTable:
    """A table partitioned by batch name, which makes batch writes idempotent.

    If the schema includes `query_dttm`, each batch is further partitioned by month.
    """

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def _monthly(self) -> bool:
        return "query_dttm" in self.schema.names

    def read(self) -> DataFrame:
        """Return the stored rows with their `batch` and, if timestamped, their pruning keys."""
        key_schemas = [PRUNING_KEYS] if self._monthly else []
        return _scan(
            self.spark, self.path, build_schema(self.schema, *key_schemas, batch=TEXT)
        )

    def rows(self) -> DataFrame:
        """Return the stored rows with only the columns of the declared schema."""
        return self.read().select(self.schema.names)

    def put(self, rows: DataFrame, batch: str, mark: str = "done") -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return the stored rows.

        The commit marker is written once the batch is complete and is deleted with its rows.
        """
        batch_dir = f"{self.path}/batch={batch}"
        write_fn = store_by_month if self._monthly else store
        stored_df = write_fn(conform_to_schema(rows, self.schema), batch_dir)
        files.create(self.spark, f"{batch_dir}/_mark.{mark}")
        return stored_df

    def marks(self, batch_pattern: str) -> dict[str, str]:
        """Map the name of each committed batch matching a glob pattern to its marker value."""
        markers = files.glob(self.spark, f"{self.path}/batch={batch_pattern}/_mark.*")
        return {
            path.parent.name.removeprefix("batch="): path.suffix[1:] for path in markers
        }

    def replace(self, rows: DataFrame, batch: str, mark: str) -> None:
        """Overwrite the entire table with a single batch of timestamped rows."""
        batch_df = _prepare_monthly_partitions(
            conform_to_schema(rows, self.schema)
        ).withColumn("batch", F.lit(batch))
        store(batch_df, self.path, partition_by=["batch", "ym"])
        files.create(self.spark, f"{self.path}/batch={batch}/_mark.{mark}")


@dataclass(frozen=True)
class StateTable:
    """A versioned table that can be rewritten atomically from its own contents.

    Versions alternate between two directories. A version is committed once its marker file, which
    is written last, exists. Each version has a metadata note in which the writer records what has
    been merged into it. Data within a version is partitioned by the `partition_by` columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Return the latest committed version; empty before the first commit."""
        version = self._version()
        if version == 0:
            return empty_dataframe(self.spark, self.schema)
        return _scan(self.spark, self._folder(version), self.schema)

    def note(self) -> dict[str, Any]:
        """Return the metadata of the latest committed version."""
        version = self._version()
        if version == 0:
            return {}
        return json.loads(files.read(self.spark, f"{self._folder(version)}/_note.json"))

    def commit(self, rows: DataFrame, **metadata: Any) -> None:
        """Commit `rows` as the next version. They may be derived from the current version."""
        version = self._version() + 1
        version_dir = self._folder(version)
        output_df = (
            rows.hint("rebalance", *self.partition_by) if self.partition_by else rows
        )
        store(conform_to_schema(output_df, self.schema), version_dir, self.partition_by)
        files.create(self.spark, f"{version_dir}/_note.json", json.dumps(metadata))
        files.create(self.spark, f"{version_dir}/_version.{version}")

    def _version(self) -> int:
        markers = files.glob(self.spark, f"{self.path}/*/_version.*")
        return max((int(path.suffix[1:]) for path in markers), default=0)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{'odd' if version % 2 else 'even'}"


class ChangeLog:
    """A base `StateTable` plus incremental batches, for state too large to rewrite every batch.

    Each batch stores only changed rows, so a key may have multiple rows. Once `max_pending`
    batches are pending, the next one merges them all into the base table using `compact_fn`.
    """

    def __init__(
        self,
        table: StateTable,
        compact_fn: Callable[[DataFrame], DataFrame],
        max_pending: int,
    ) -> None:
        self._table = table
        self._compact = compact_fn
        self._max_pending = max_pending
        self._changes = BatchedTable(table.spark, f"{table.path}/changes", table.schema)

    def read(self) -> DataFrame:
        """Return the union of the base table and all pending changes."""
        changes_df = self._changes.read().filter(
            F.col("batch").isin(list(self._pending()))
        )
        return self._table.read().union(
            conform_to_schema(changes_df, self._table.schema)
        )

    def has(self, batch: str) -> bool:
        """Return whether `batch` is pending or was included in the latest compaction."""
        return batch in self._folded() or batch in self._pending().values()

    def add(self, rows: DataFrame, batch: str) -> None:
        """Record a batch's changes atomically."""
        pending = self._pending()
        if len(pending) < self._max_pending:
            self._changes.put(rows, f"slot-{len(pending)}", mark=batch)
        else:
            combined_df = self.read().union(conform_to_schema(rows, self._table.schema))
            compacted_batches = [*self._changes.marks("*").values(), batch]
            self._table.commit(self._compact(combined_df), batches=compacted_batches)

    def _folded(self) -> list[str]:
        return self._table.note().get("batches", [])

    def _pending(self) -> dict[str, str]:
        compacted_batches = self._folded()
        slots = self._changes.marks("*")
        return {
            slot: batch
            for slot, batch in slots.items()
            if batch not in compacted_batches
        }
