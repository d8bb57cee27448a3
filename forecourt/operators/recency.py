"""Filters for the latest timestamp, load, day and snapshot.

Timestamps are computed in scalar subqueries, so results stay lazy. For warehouse tables, only
the timestamps are read from older months and days. Callers that already know the maximum
timestamp can pass it as `max_timestamp` to skip those subqueries.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import pruning_keys, timestamp_literal
from forecourt.operators.relational import skew_aware_join, bloom_prefilter
from forecourt.schemas import SEGMENT

# Maximum time difference between pages stored by the same load.
LOAD_TOLERANCE = timedelta(seconds=10)


def _filter_since(
    rows: DataFrame,
    cutoff_fn: Callable[[Column], Column],
    max_timestamp: datetime | None = None,
) -> DataFrame:
    """Keep rows at or after the cutoff that `cutoff_fn` derives from the maximum `query_dttm`."""

    def resolve_bound(df: DataFrame, bound: Column) -> Column:
        return df.agg(bound).scalar() if max_timestamp is None else bound

    cutoff = cutoff_fn(
        F.max("query_dttm")
        if max_timestamp is None
        else timestamp_literal(max_timestamp)
    )
    recent = rows.filter(F.col("query_dttm") >= resolve_bound(rows, cutoff))
    lower_bounds = pruning_keys(cutoff)
    if "ym" in rows.columns:
        recent = recent.filter(F.col("ym") >= resolve_bound(rows, lower_bounds["ym"]))
    if "load_date" in rows.columns:
        # Spark merges subqueries of the same shape and cannot push a merged one down to Parquet.
        daily_max = rows.groupBy("load_date").agg(
            F.max("query_dttm").alias("query_dttm")
        )
        recent = recent.filter(
            F.col("load_date") >= resolve_bound(daily_max, lower_bounds["load_date"])
        )
    return recent


def newest_time(rows: DataFrame, max_timestamp: datetime | None = None) -> Column:
    """Return the maximum `query_dttm` of `rows` as a scalar expression usable in any query."""
    return (
        rows.agg(F.max("query_dttm")).scalar()
        if max_timestamp is None
        else timestamp_literal(max_timestamp)
    )


def get_max_timestamp(rows: DataFrame) -> datetime | None:
    """Eagerly compute the maximum `query_dttm` of `rows`."""
    return rows.agg(F.max("query_dttm")).first()[0]


def resolve_as_of(rows: DataFrame, as_of: datetime | None) -> Column:
    """Return `as_of`, defaulting to the latest timestamp in `rows` so that runs are reproducible."""
    return newest_time(rows) if as_of is None else timestamp_literal(as_of)


def filter_latest_timestamp(rows: DataFrame) -> DataFrame:
    """Return the rows with the latest timestamp."""
    return _filter_since(rows, lambda ts: ts)


def filter_latest_load(
    rows: DataFrame,
    tolerance: timedelta = LOAD_TOLERANCE,
    max_timestamp: datetime | None = None,
) -> DataFrame:
    """Return the rows loaded within `tolerance` of the latest timestamp."""
    return _filter_since(rows, lambda ts: ts - F.lit(tolerance), max_timestamp)


def newest_day(rows: DataFrame, max_timestamp: datetime | None = None) -> DataFrame:
    """Return the rows from the latest calendar day."""
    return _filter_since(
        rows, lambda ts: ts.cast("date").cast("timestamp_ntz"), max_timestamp
    )


def newest_snapshots(rows: DataFrame) -> DataFrame:
    """Return all rows of each segment's latest snapshot, regardless of its age."""
    latest = rows.groupBy(*SEGMENT).agg(F.max("query_dttm").alias("query_dttm"))
    snapshot_keys = [*SEGMENT, "query_dttm"]
    return skew_aware_join(
        bloom_prefilter(rows, latest, snapshot_keys), latest, snapshot_keys, "left_semi"
    )
