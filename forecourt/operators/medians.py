"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.relational import skew_aware_join, split_hot_keys

# Buckets are 0.8% wide, so a few thousand of them cover all positive 64-bit values.
_BUCKETS_PER_LOG_UNIT = 128


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the group `size` and exact `median` of `value_col` per key. Values must be positive.

    Spark's built-in median collects all of a group's values in one task, regardless of group size.
    Here only groups of bounded size are fully sorted.
    """
    regular_df, hot_df = split_hot_keys(df.select(*keys, value_col), keys)
    return _medians_by_sorting(regular_df, keys, value_col).union(
        _medians_by_bucketing(hot_df, keys, value_col)
    )


def _medians_by_sorting(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    ordered_window = Window.partitionBy("key_hash", *keys).orderBy(value_col)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumns(
        {
            "rank": F.row_number().over(ordered_window),
            "size": F.count("*").over(group_window),
            "following": F.lead(value_col).over(ordered_window),
        }
    )
    upper_value = F.when(F.col("size") % 2 == 0, F.col("following")).otherwise(
        F.col(value_col)
    )
    median = (F.col(value_col).cast("double") + upper_value.cast("double")) / 2
    return ranked.filter("rank = (size + 1) div 2").select(
        *keys, "size", median.alias("median")
    )


def _medians_by_bucketing(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build a log-scale histogram, then sort only the distinct values in the median buckets."""
    bucket = F.floor(F.log(value_col) * _BUCKETS_PER_LOG_UNIT)
    value_counts = df.groupBy(*keys, value_col).count().withColumn("band", bucket)
    group_window = Window.partitionBy(*keys)
    lower_rank = F.expr("(size + 1) div 2")
    upper_rank = F.expr("size div 2 + 1")

    def count_preceding(order_col: str) -> Column:
        return F.sum("count").over(group_window.orderBy(order_col)) - F.col("count")

    def contains_rank(rank: Column) -> Column:
        return (rank > F.col("before")) & (rank <= F.col("before") + F.col("count"))

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when(contains_rank(rank), F.col(value_col))).cast("double")

    median_buckets = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "before": count_preceding("band"),
                "size": F.sum("count").over(group_window),
            }
        )
        .filter(contains_rank(lower_rank) | contains_rank(upper_rank))
        .drop("count")
    )
    return (
        skew_aware_join(value_counts, median_buckets, [*keys, "band"])
        .withColumn(
            "before",
            F.min("before").over(group_window.orderBy(value_col))
            + count_preceding(value_col),
        )
        .groupBy(*keys, "size")
        .agg(
            ((value_at_rank(lower_rank) + value_at_rank(upper_rank)) / 2).alias(
                "median"
            )
        )
    )
