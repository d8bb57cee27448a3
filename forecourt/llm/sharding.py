"""Shard documents by best-fit-decreasing bin packing, keeping each group in a single shard.

Packing is planned on a histogram of group sizes: equal-sized groups fill the best-fitting shard
before moving to the next, so each run of them is assigned in one step.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.balanced_tree import BalancedTree
from forecourt.llm.ranks import rank_within_group
from forecourt.llm.tasks import create_local_dataframe, text_or_empty
from forecourt.operators.relational import skew_aware_join
from forecourt.session import materialize

# Sizes are exact up to 2**14 bytes. Larger sizes are rounded up to this many significant bits,
# which adds at most 0.013% and keeps the histogram under 420,000 distinct sizes for any corpus.
_SIZE_DIGITS = 14


class ShardAssignment(NamedTuple):
    """Assigns the groups of one size with ranks in `[first_rank, end_rank)` to a shard."""

    group_size: int
    first_rank: int
    end_rank: int
    shard: int


def assign_shards(
    documents: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | str = "text",
    carried: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Assign each row to a shard and to a consecutive, zero-based slot within that shard.

    Returns `doc_id`, `size`, the `carried` columns, `shard` and `slot`.

    Pass either `capacity` in bytes, to pack into few shards of that size, or a number of `shards`,
    to get nearly equal sizes. A row's size is its text length in bytes plus 1. Rows with the same
    `group` (a string, with null treated as '') share a shard; a group that exceeds the capacity
    gets its own. Ties are broken by hash. Duplicate rows and rows with a null id each get a slot,
    and other columns are ignored. With fewer groups than `shards`, the last shards stay empty.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    size = (F.octet_length(text_or_empty()).cast("long") + 1).alias("size")
    carried_cols = [column.alias(name) for name, column in (carried or {}).items()]
    # A hash collision is harmless: the two groups just share a shard.
    group_key = F.xxhash64(text_or_empty(group)).alias("group")
    rows_df = materialize(
        documents.select(
            F.struct("doc_id", size, *carried_cols).alias("row"), group_key
        )
    )
    groups_df = materialize(
        rows_df.groupBy("group").agg(_round_up_size(F.sum("row.size")).alias("planned"))
    )

    histogram = dict(groups_df.groupBy("planned").count().collect())
    assignments = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )
    # Each assignment either exhausts a group size or halves its shard's free space, so the plan
    # has at most one row per distinct size plus log2(capacity) rows per shard.
    plan_df = create_local_dataframe(
        documents.sparkSession,
        assignments,
        dict.fromkeys(ShardAssignment._fields, pa.int64()),
    )
    join_condition = [
        F.col("planned") == F.col("group_size"),
        F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1),
    ]
    assigned_df = rank_within_group(groups_df, "planned", ["group"]).join(
        F.broadcast(plan_df), join_condition
    )
    group_shards_df = assigned_df.select("group", F.col("shard").cast("int"))
    sharded_df = materialize(skew_aware_join(rows_df, group_shards_df, ["group"]))
    ranked_df = rank_within_group(sharded_df, "shard", ["row.doc_id", "group"])
    return ranked_df.select("row.*", "shard", F.col("rank").alias("slot"))


def write_shards(
    documents: DataFrame,
    path: str,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | str = "text",
) -> None:
    """Write the rows to a new directory as Parquet, partitioned by the `assign_shards` shard.

    Read in file name order, a `shard=N` partition holds its rows in slot order, so even a very
    large shard can be written by many tasks. Rows with the same id and group are adjacent. An
    existing `shard` column is replaced.
    """
    join_key = F.struct("doc_id", F.xxhash64(text_or_empty(group)).alias("group"))
    assignments_df = assign_shards(
        documents,
        capacity=capacity,
        shards=shards,
        group=group,
        carried={"key": join_key},
    )
    first_slots_df = materialize(
        assignments_df.groupBy("key", "shard").agg(F.min("slot").alias("slot"))
    )
    payload = F.struct("*").dropFields("shard")
    sharded_df = documents.select(join_key.alias("key"), payload.alias("row")).join(
        first_slots_df, "key"
    )
    sorted_df = sharded_df.orderBy("shard", "slot").select("row.*", "shard")
    sorted_df.write.parquet(path, partitionBy="shard")


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[ShardAssignment]:
    """Pack a size-to-count histogram of groups, largest first, into the fullest shards that fit."""
    shards_by_free_space = BalancedTree()
    num_shards = 0
    for size, count in sorted(histogram.items(), reverse=True):
        num_assigned = 0
        while num_assigned < count:
            best_fit = shards_by_free_space.pop_at_least((size, 0))
            if best_fit is None:
                best_fit = (max(capacity, size), num_shards)
                num_shards = num_shards + 1
            free_space, shard = best_fit
            run_length = min(free_space // size, count - num_assigned)
            yield ShardAssignment(size, num_assigned, num_assigned + run_length, shard)
            shards_by_free_space.add((free_space - run_length * size, shard))
            num_assigned += run_length


def find_min_capacity(histogram: Mapping[int, int], shards: int) -> int:
    """Find a capacity at which the groups pack into `shards` shards, but not at one byte less."""

    def is_feasible(capacity: int) -> bool:
        return all(
            assignment.shard < shards
            for assignment in best_fit_decreasing(histogram, capacity)
        )

    # The result is usually close to the mean load, so use exponential search before bisecting.
    lower_bound = _mean_remaining_load(histogram, shards) - 1
    step = 1
    while not is_feasible(lower_bound + step):
        lower_bound, step = lower_bound + step, step * 2
    while (step := step // 2) > 0:
        if not is_feasible(lower_bound + step):
            lower_bound += step
    return lower_bound + 1


def _mean_remaining_load(histogram: Mapping[int, int], shards: int) -> int:
    """Return the mean load of the shards that remain after each oversized group gets its own."""
    total = sum(size * count for size, count in histogram.items())
    for size, count in sorted(histogram.items(), reverse=True):
        if size * shards <= total:
            break
        total = total - size * count
        shards = shards - count
    return max(-(-total // shards), 1)


def _round_up_size(size: Column) -> Column:
    unit = F.pow(2, F.greatest(F.length(F.bin(size)) - _SIZE_DIGITS, F.lit(0))).cast(
        "long"
    )
    return size + F.pmod(-size, unit)
