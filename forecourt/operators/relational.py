"""Aggregation and join helpers that handle data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 10_000

# Upper bound on the number of hash buckets that `bloom_prefilter` broadcasts.
_FILTER_SLOTS = 1 << 22

# For `split_hot_keys`: the number of hash buckets, and the row count above which a bucket is hot.
_CROWD_SLOTS = 1 << 16
_CROWD_ROWS = 100_000


def greatest_row(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum tuple of `order_cols` per key, plus any `extra_aggs`.

    Unlike a ranking window, this is partially aggregated in each task before the shuffle.
    """
    return _select_row_per_key(rows, keys, F.max(F.struct(*order_cols)), extra_aggs)


def max_row_per_key_partitioned(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *extra_aggs: Column,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Like `greatest_row`, for a large table in which most values of the first key have few rows.

    `greatest_row` sorts each task's entire input, which is many times its size on disk. Here only
    hot keys are aggregated that way; the rest are sorted once, in balanced shuffle partitions.
    Optional `counts` for the first key are passed to `split_hot_keys`.
    """
    regular_df, hot_df = (
        greatest_row(subset, ["key_hash", *keys], order_cols, *extra_aggs)
        for subset in split_hot_keys(rows, keys[:1], counts)
    )
    return regular_df.union(hot_df).drop("key_hash")


def min_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the minimum tuple of `order_cols` per key, plus any `extra_aggs`."""
    return _select_row_per_key(rows, keys, F.min(F.struct(*order_cols)), extra_aggs)


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], row_agg: Column, extra_aggs: Sequence[Column]
) -> DataFrame:
    aggregated = rows.groupBy(*keys).agg(row_agg.alias("_row"), *extra_aggs)
    return aggregated.select("*", "_row.*").drop("_row")


def skew_aware_join(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a per-key `summary` in a way that lets Spark split skewed partitions.

    A plain join reuses the output partitioning of the summary's aggregation, and adaptive query
    execution (AQE) only splits a skewed join that shuffles both sides itself. Null-safe join keys
    force those shuffles. Spark still broadcasts the summary if it is small enough.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(summary.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def bloom_prefilter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys occur in `lookup_df`, plus false positives, without shuffling `rows`.

    This is a single-hash Bloom filter, meant to precede an exact join or aggregation. Its size is
    bounded regardless of key cardinality; many millions of keys only raise the false positive rate.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_FILTER_SLOTS))
    lookup_buckets = lookup_df.select(bucket.alias("_slot")).distinct()
    return rows.join(F.broadcast(lookup_buckets), bucket == F.col("_slot"), "left_semi")


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into regular-key rows, repartitioned by key, and hot-key rows, left unshuffled.

    Aggregations and windows over the first result need no further shuffle. The second must be
    pre-aggregated before any shuffle, and Spark skips it if it is empty. Counting takes an extra
    scan of `rows` unless `counts` is given: a table whose `count` sums to each key's row count.

    Both results get a `key_hash` column. Sorting by it first is much faster if keys share a prefix.
    """
    key_hash = F.xxhash64(*keys)
    bucket = F.pmod(key_hash, F.lit(_CROWD_SLOTS))
    count_source, row_count = (
        (rows, F.count("*")) if counts is None else (counts, F.sum("count"))
    )
    bucket_sizes = count_source.groupBy(bucket.alias("_slot")).agg(
        row_count.alias("count")
    )
    hot_buckets = bucket_sizes.filter(F.col("count") > _CROWD_ROWS)
    regular_df, hot_df = (
        rows.join(
            F.broadcast(hot_buckets.select("_slot")), bucket == F.col("_slot"), how
        )
        for how in ("left_anti", "left_semi")
    )
    repartitioned = regular_df.repartition(*keys)
    return repartitioned.withColumn("key_hash", key_hash), hot_df.withColumn(
        "key_hash", key_hash
    )


def replicate_rows(rows: DataFrame, count: str) -> DataFrame:
    """Repeat each row by its positive `count` column, adding a zero-based `copy` index.

    Large counts are exploded in chunks to avoid building one huge array.
    """
    chunk_start = F.col("_first")
    chunk_starts = F.sequence(F.lit(0), F.col(count) - 1, F.lit(_COPIES_PER_CHUNK))
    copy_indices = F.sequence(
        chunk_start, F.least(chunk_start + _COPIES_PER_CHUNK, F.col(count)) - 1
    )
    chunked = rows.withColumn("_first", F.explode(chunk_starts))
    return chunked.withColumn("copy", F.explode(copy_indices)).drop("_first", count)


def expand_rollup_levels(
    rows: DataFrame, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Emit each row once per rollup `level`, with '' in the dimensions that the level rolls up."""
    dimensions = max(levels.values(), key=len)
    level_structs = [
        F.struct(
            F.lit(level).alias("level"),
            *[
                (F.col(name) if name in group_cols else F.lit("")).alias(name)
                for name in dimensions
            ],
        )
        for level, group_cols in levels.items()
    ]
    other_cols = [name for name in rows.columns if name not in dimensions]
    return rows.select(F.inline(F.array(*level_structs)), *other_cols)
