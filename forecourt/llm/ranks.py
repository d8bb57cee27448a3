"""Skew-resistant row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of hash buckets (`_lane`) per group, and of sub-buckets (`_track`) per bucket.
_FAN_OUT = 256


def rank_within_group(
    df: DataFrame, group_col: str, id_cols: Sequence[str], size: Column | int = 1
) -> DataFrame:
    """Add `rank`: the sum of `size` over the preceding rows with the same non-null `group_col`.

    Rows are ordered by a hash of `id_cols`, so the order is pseudorandom but deterministic across
    partitionings and task retries. Rows are ranked within their sub-bucket, then offset by the
    cumulative sub-bucket and bucket totals, so each window partition holds only about 1/65,536 of
    a group. `df` is scanned three times, so it should be narrow and cheap to compute.
    """
    row_hash = F.xxhash64(*id_cols)
    bucket_keys = [group_col, "_lane"]
    sub_bucket_keys = [group_col, "_lane", "_track"]
    salted_df = df.withColumns(
        {
            "_lane": F.pmod(row_hash, _FAN_OUT),
            "_track": F.pmod(F.shiftright(row_hash, 32), _FAN_OUT),
        }
    )
    salted_df = salted_df.withColumn("_size", F.lit(size))
    offsets_df = _offsets(salted_df, sub_bucket_keys, "_in_lane").join(
        _offsets(salted_df, bucket_keys, "_in_group"), bucket_keys
    )
    window = Window.partitionBy(*sub_bucket_keys).orderBy(row_hash, *id_cols, "_size")
    local_rank = (
        F.sum("_size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    ranked_df = salted_df.withColumn("_in_track", local_rank).join(
        offsets_df, sub_bucket_keys
    )
    rank = F.col("_in_group") + F.col("_in_lane") + F.col("_in_track")
    return ranked_df.select(*df.columns, rank.alias("rank"))


def _offsets(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Compute the exclusive prefix sum of `_size` over the last key, partitioned by the others."""
    running_total = F.sum("total").over(
        Window.partitionBy(*keys[:-1]).orderBy(keys[-1])
    )
    totals_df = df.groupBy(*keys).agg(F.sum("_size").alias("total"))
    return totals_df.select(*keys, (running_total - F.col("total")).alias(output_col))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))
