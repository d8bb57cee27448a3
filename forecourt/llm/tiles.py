"""Cogroup two DataFrames by key, in tiles of bounded size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from forecourt.operators.relational import skew_aware_join
from forecourt.session import materialize, ship_library


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    block_rows: tuple[int, int],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to tiles that cover each left/right row pair with the same `key` exactly once.

    On each side, a key's rows are hash-partitioned by `id` into blocks of about `block_rows` rows.
    A tile pairs one left block with one right block, so a hot key is spread over many tasks.
    """
    ship_library(left.sparkSession)

    def count_blocks(df: DataFrame, side: str, block_size: int) -> DataFrame:
        return df.groupBy("key").agg(
            F.ceil(F.count("*") / block_size).alias(f"{side}_blocks")
        )

    block_counts_df = materialize(
        count_blocks(left, "left", block_rows[0]).join(
            count_blocks(right, "right", block_rows[1]), "key"
        )
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        tiled_df = skew_aware_join(df, block_counts_df, ["key"]).select(
            *[F.col(name).alias(name) for name in df.columns],
            F.pmod(F.xxhash64("id"), F.col(f"{side}_blocks")).alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )
        return tiled_df.groupBy("key", "left_block", "right_block")

    tiles = group_by_tile(left, "left", "right").cogroup(
        group_by_tile(right, "right", "left")
    )
    return tiles.applyInArrow(
        lambda left_block, right_block: func(left_block, right_block), schema
    )
