"""Date and time helpers for timezone-naive UTC timestamps."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current time as naive UTC with second precision, like all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC; naive input is assumed to be UTC already."""
    return dt.replace(tzinfo=None) - (dt.utcoffset() or timedelta())


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal in UTC."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def load_day() -> Column:
    """Return the date on which a row was loaded."""
    return F.col("query_dttm").cast("date")


def month_key(timestamp: Column) -> Column:
    """Return the monthly partition key, year * 100 + month."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def pruning_keys(timestamp: Column) -> dict[str, Column]:
    """Return the columns stored with each table to enable data skipping on time-range filters.

    The month is the partition column. The date enables Parquet row group skipping, which Spark
    does not apply to filters on TIMESTAMP_NTZ columns.
    """
    return {"load_date": timestamp.cast("date"), "ym": month_key(timestamp)}


def calendar_days_between(start_col: str, end_col: str) -> Column:
    """Count the calendar days between two timestamp columns; 23:59 to 00:01 is one day."""
    return F.datediff(F.col(end_col).cast("date"), F.col(start_col).cast("date")).cast(
        "bigint"
    )


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ column to microseconds since the Unix epoch."""
    return F.timestamp_diff("MICROSECOND", timestamp_literal(_EPOCH), timestamp)
