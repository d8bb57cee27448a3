"""Data quality checks on the offer and header tables: load gaps, mismatches and expired prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.offers import has_segment, has_url, price_or_null
from forecourt.functions.text import parse_header_number, parse_iso_date
from forecourt.functions.times import load_day, calendar_days_between
from forecourt.operators.recency import newest_time
from forecourt.schemas import SEGMENT


def daily_totals(offers: DataFrame) -> DataFrame:
    """Compute daily control totals of the offer table for post-load reconciliation."""
    return offers.groupBy(load_day().alias("day")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.when(has_url(), F.col("offer_url"))).alias("unique_cars"),
        F.count_if(~has_url()).alias("rows_without_url"),
        F.sum("offer_price").alias("price_sum"),
    )


def load_gaps(headers: DataFrame) -> DataFrame:
    """Find the date ranges in which a segment was not loaded. An open gap ends on the latest day."""
    day = F.col("day")
    latest_day = F.col("newest_day")
    next_load_day = F.lead(day).over(Window.partitionBy(*SEGMENT).orderBy(day))
    return (
        headers.filter(has_segment())
        .select(*SEGMENT, load_day().alias("day"))
        .distinct()
        .withColumn("newest_day", newest_time(headers).cast("date"))
        .withColumns(
            {"gap_start": day + 1, "gap_end": F.coalesce(next_load_day - 1, latest_day)}
        )
        .filter(F.col("gap_start") <= F.col("gap_end"))
        .select(
            *SEGMENT,
            "gap_start",
            "gap_end",
            calendar_days_between("day", "gap_end").alias("missing_days"),
            (F.col("gap_end") == latest_day).alias("is_open"),
        )
    )


def declared_vs_listed(headers: DataFrame, offers: DataFrame) -> DataFrame:
    """Reconcile the count and price range in each snapshot's header with its listed offers."""
    snapshot_keys = [*SEGMENT, "query_dttm"]
    declared = (
        headers.filter(has_segment())
        .groupBy(*snapshot_keys)
        .agg(
            F.max(parse_header_number("offer_count")).alias("declared_count"),
            F.min(parse_header_number("min_price")).alias("declared_low"),
            F.max(parse_header_number("max_price")).alias("declared_high"),
        )
    )
    price = F.when(has_url(), price_or_null())
    listed = (
        offers.filter(has_segment())
        .groupBy(*snapshot_keys)
        .agg(
            F.count_distinct(F.when(has_url(), F.col("offer_url"))).alias(
                "listed_count"
            ),
            F.min(price).alias("listed_low"),
            F.max(price).alias("listed_high"),
        )
    )
    count_differs, low_differs, high_differs = (
        F.col(f"declared_{metric}") != F.col(f"listed_{metric}")
        for metric in ("count", "low", "high")
    )
    status = (
        F.when(
            count_differs.isNull() | low_differs.isNull() | high_differs.isNull(),
            "incomplete",
        )
        .when(count_differs, "count_differs")
        .when(low_differs | high_differs, "range_differs")
        .otherwise("agrees")
    )
    joined = declared.join(listed, snapshot_keys, "full").fillna({"listed_count": 0})
    return joined.withColumn("verdict", status)


def expired_prices(offers: DataFrame) -> DataFrame:
    """Count each dealer's offer-days with a valid, expired, unparseable or missing expiry date."""
    valid_until = F.col("price_valid_until")
    days_overdue = F.col("days_overdue")
    return (
        offers.filter(has_url())
        .select("creator_name", "offer_url", load_day().alias("day"), valid_until)
        .distinct()
        .withColumn(
            "days_overdue",
            F.datediff("day", parse_iso_date(valid_until)).cast("bigint"),
        )
        .groupBy("creator_name")
        .agg(
            F.count("*").alias("observations"),
            F.count_if(days_overdue <= 0).alias("valid_count"),
            F.count_if(days_overdue > 0).alias("expired_count"),
            F.count_if(days_overdue.isNull() & (valid_until != "")).alias(
                "unreadable_count"
            ),
            F.count_if(valid_until == "").alias("undated_count"),
            F.max(F.when(days_overdue > 0, days_overdue)).alias("max_days_overdue"),
        )
    )
