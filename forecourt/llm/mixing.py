"""Interleave sources at target weights using the proportionate-fair schedule from `pfair`.

Weights use exact arithmetic, so each source stays less than one block from its target share for any
stream length and any weight. The schedule is periodic, so at most one period is computed.
"""

from collections.abc import Mapping
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.pfair import SourceWeights, build_pfair_schedule
from forecourt.llm.ranks import integer_divide, rank_within_group
from forecourt.llm.tasks import create_local_dataframe, text_or_empty
from forecourt.operators.relational import skew_aware_join
from forecourt.session import materialize

# Limit the number of sources to bound the size of the broadcast weights table.
MAX_SOURCES = 1 << 17

# `cycle` is a source's number of blocks per period, capped at the total number it needs.
_SOURCE_COLUMNS = {
    "name": pa.string(),
    "owner": pa.int64(),
    "size": pa.int64(),
    "blocks": pa.int64(),
    "cycle": pa.int64(),
    "weight": pa.float64(),
}


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float],
    block_size: int = 1,
    epochs: int = 1,
    size: Column | int = 1,
) -> DataFrame:
    """Assign each row a position in a stream that interleaves sources in proportion to `weights`.

    Proportions are measured in `size` units: rows by default, or tokens given a token count column.
    Each source's rows are shuffled by a hash of `doc_id`, repeated for `epochs` and split into
    blocks of `block_size`. A row belongs to the block it starts in; the last block may be partial.

    The result has one record per input row and `epoch`, with `doc_id`, `source`, the source's
    normalised `weight`, the row's `block`, that block's `release`, `deadline` and `slot`, and the
    row's `position` in the stream. `in_mix` is true until the first source is exhausted; its slots
    then stay empty while the others continue. Cost grows with the number of slots, including empty
    ones, up to one period.

    A null source is treated as '', and a size that is null or below 1 as 1. Rows from unweighted
    sources get weight 0 and a null position, and are not in the mix; weights for sources with no
    rows are ignored. Deadline ties are broken by source name. Duplicate rows and rows with a null
    id each get a position. Other columns are ignored.
    """
    if block_size < 1 or epochs < 1:
        raise ValueError("block_size and epochs must be positive")
    _validate_source_count(weights)
    spark = documents.sparkSession
    doc_sizes = _select_document_sizes(documents, size)
    source_names = create_local_dataframe(spark, zip(weights), {"name": pa.string()})
    sizes = dict(
        doc_sizes.join(F.broadcast(source_names), "name")
        .groupBy("name")
        .sum("units")
        .collect()
    )
    int_weights = to_integer_weights({name: weights[name] for name in sorted(sizes)})
    source_weights = SourceWeights(tuple(int_weights.values()))

    source_rows, n_slots = [], 0
    for source_idx, (name, weight) in enumerate(int_weights.items()):
        n_blocks = -(-sizes[name] * epochs // block_size)
        cycle = min(weight, n_blocks + 1)
        source_rows.append(
            (
                name,
                source_idx,
                sizes[name],
                n_blocks,
                cycle,
                weight / source_weights.period,
            )
        )
        n_slots = max(n_slots, source_weights.block(source_idx, cycle - 1).deadline)
    sources = create_local_dataframe(spark, source_rows, _SOURCE_COLUMNS)
    schedule = materialize(build_pfair_schedule(spark, source_weights, n_slots))

    def join_schedule(blocks: DataFrame) -> DataFrame:
        block, cycle = F.col("block"), F.col("cycle")
        joined = skew_aware_join(
            blocks.withColumn("nth", block % cycle), schedule, ["owner", "nth"], "left"
        )
        period_offset = integer_divide(block, cycle) * n_slots
        time_cols = ("release", "deadline", "slot")
        return joined.withColumns(
            {col_name: period_offset + F.col(col_name) for col_name in time_cols}
        )

    (first_empty_slot,) = (
        join_schedule(sources.withColumnRenamed("blocks", "block"))
        .agg(F.min("slot"))
        .first()
    )
    source_offset = F.col("epoch") * F.col("size") + F.col("rank")
    with_blocks = (
        rank_within_group(doc_sizes, "name", ["doc_id", "source"], F.col("units"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .join(F.broadcast(sources), "name", "left")
        .withColumn("block", integer_divide(source_offset, block_size))
    )
    return join_schedule(with_blocks).select(
        "doc_id",
        "source",
        "epoch",
        F.coalesce("weight", F.lit(0.0)).alias("weight"),
        "block",
        "release",
        "deadline",
        "slot",
        (F.col("slot") * block_size + source_offset % block_size).alias("position"),
        F.coalesce(F.col("slot") < first_empty_slot, F.lit(False)).alias("in_mix"),
    )


def build_mixed_corpus(
    documents: DataFrame,
    weights: Mapping[str, float],
    block_size: int = 1,
    size: Column | int = 1,
) -> DataFrame:
    """Return the rows that `mix_sources` includes in the mix, with all columns, in stream order.

    Rows with the same id and source are placed together at their earliest position.
    """
    key = F.struct("doc_id", "source").alias("key")
    mixed = mix_sources(documents, weights, block_size, size=size).filter("in_mix")
    positions = materialize(mixed.groupBy(key).agg(F.min("position").alias("position")))
    keyed_docs = documents.select(key, F.struct("*").alias("row"))
    return keyed_docs.join(positions, "key").orderBy("position").select("row.*")


def to_integer_weights(weights: Mapping[str, float]) -> dict[str, int]:
    """Scale `weights` to the smallest integers with exactly the same ratios, dropping zeros."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    exact_weights = {
        name: Fraction(str(weight)) for name, weight in weights.items() if weight
    }
    total = sum(exact_weights.values())
    period = lcm(*((weight / total).denominator for weight in exact_weights.values()))
    return {name: weight * period // total for name, weight in exact_weights.items()}


def compute_capped_weights(
    documents: DataFrame, keep_fraction: float = 0.8, size: Column | int = 1
) -> dict[str, int]:
    """Compute the most uniform weights that use `keep_fraction` of the corpus without repetition.

    Small sources are used in full and large ones up to a common cap, as in UniMax (Chung et al.,
    2023). Raises `ValueError` if there are more than `MAX_SOURCES` sources; group them first.
    """
    sizes = dict(
        _select_document_sizes(documents, size)
        .groupBy("name")
        .sum("units")
        .take(MAX_SOURCES + 1)
    )
    _validate_source_count(sizes)
    remaining_budget, cap = keep_fraction * sum(sizes.values()), 0
    for n_allocated, source_size in enumerate(sorted(sizes.values())):
        cap = int(-(-remaining_budget // (len(sizes) - n_allocated)))
        if source_size >= cap:
            break
        remaining_budget -= source_size
    return {name: min(source_size, cap) for name, source_size in sizes.items()}


def _validate_source_count(sources: Mapping[str, float]) -> None:
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"More than {MAX_SOURCES} sources cannot be mixed; group them first"
        )


def _select_document_sizes(documents: DataFrame, size: Column | int) -> DataFrame:
    units = F.greatest(F.lit(size).cast("long"), F.lit(1)).alias("units")
    return documents.select(
        "doc_id", "source", text_or_empty("source").alias("name"), units
    )
