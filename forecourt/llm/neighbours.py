"""Approximate nearest neighbour search by inner product, using multiprobe LSH and exact reranking.

Buckets are hash-partitioned into cells, each sized for roughly one task. A query is shuffled only
to the cells of the buckets it probes, so its shuffle cost stays bounded as the table grows.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.arrays import concat_ranges
from forecourt.llm.stable_hashing import PStableLSH
from forecourt.llm.tiles import map_tiles
from forecourt.session import materialize, ship_library

# Approximate number of values on each side of a tile. Equal-sized sides minimise replication.
_TILE_VALUES = 1 << 22

_HASHED_AT_ONCE = 256
_MAX_PROJECTIONS = 48


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and tuning the LSH index.

    The bucket width and number of projections are tuned on up to `sample_queries` queries, using
    their exact neighbours in the full table as ground truth. Buckets are made as selective as the
    target `recall` allows.
    """

    tables: int = 4
    probes: int = 256
    recall: float = 0.96
    sample_queries: int = 256


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the exact
    inner product in double precision. Ties are broken by the smaller id, and a query never matches
    its own id. A query whose buckets hold fewer than `k` vectors falls back to brute-force search.

    Rows are dropped if their id is null, or if their vector is null, is zero, contains a null or
    non-finite value, or differs from the most common dimension in `vectors`. Duplicate ids keep the
    lexicographically greatest vector. The result is empty if either input is empty.
    """
    queries, vectors, exact_lsh = _prepare_inputs(queries, vectors)
    lsh = _tune_index(queries, vectors, exact_lsh, k, settings)
    results = materialize(_search(queries, vectors, lsh, k))
    complete_ids = results.filter(F.col("rank") == k).select(
        F.col("query_id").alias("id")
    )
    fallback_queries = materialize(queries.join(complete_ids, "id", "left_anti"))
    if fallback_queries.isEmpty():
        return results
    complete_results = results.join(
        complete_ids, F.col("query_id") == F.col("id"), "left_semi"
    )
    return complete_results.unionByName(
        _search(fallback_queries, vectors, exact_lsh, k)
    )


def exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """Return the exact top `k` by tiled brute force, to measure `nearest_neighbours` recall."""
    return _search(*_prepare_inputs(queries, vectors), k)


def _prepare_inputs(
    queries: DataFrame, vectors: DataFrame
) -> tuple[DataFrame, DataFrame, PStableLSH]:
    """Return the valid queries and vectors, and a single-bucket LSH for exact search."""
    queries = materialize(_clean_vectors(queries))
    vectors = materialize(_clean_vectors(vectors))
    length = F.size("vector")
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    length_stats = vectors.groupBy(length.alias("length")).agg(
        F.count("*").alias("n"), F.max(norm)
    )
    dimensions, _, max_norm = length_stats.orderBy(F.desc("n"), "length").first() or (
        1,
        0,
        1.0,
    )
    has_valid_dim = length == dimensions
    return (
        queries.filter(has_valid_dim),
        vectors.filter(has_valid_dim),
        PStableLSH(dimensions, max_norm),
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.max("embedding").alias("vector"))
    )


def _tune_index(
    queries: DataFrame,
    vectors: DataFrame,
    exact_lsh: PStableLSH,
    k: int,
    settings: IndexSettings,
) -> PStableLSH:
    sample = materialize(
        queries.orderBy(F.xxhash64("id")).limit(settings.sample_queries)
    )
    ground_truth = _search(sample, vectors, exact_lsh, k).select(
        "query_id", F.col("vec_id").alias("id")
    )
    query_vectors = sample.select(
        F.col("id").alias("query_id"), F.col("vector").alias("query")
    )
    pairs = (
        vectors.join(F.broadcast(ground_truth), "id")
        .join(F.broadcast(query_vectors), "query_id")
        .toArrow()
    )
    if not pairs.num_rows:
        return exact_lsh
    _, first_idx, query_idx = np.unique(
        pairs["query_id"], return_index=True, return_inverse=True
    )
    query_matrix = _to_matrix(pairs["query"])[first_idx]
    neighbours = _to_matrix(pairs["vector"])
    diffs = exact_lsh.lift_queries(query_matrix)[query_idx] - exact_lsh.lift_vectors(
        neighbours
    )
    # A bucket width of 3x the mean neighbour distance separates near from far almost optimally.
    width = 3 * max(float(np.linalg.norm(diffs, axis=1).mean()), 1e-6)
    base_lsh = replace(
        exact_lsh, tables=settings.tables, probes=settings.probes, width=width
    )

    def is_below_target_recall(projections: int) -> bool:
        lsh = replace(base_lsh, projections=projections)
        hits = (
            lsh.probed_buckets(query_matrix)[query_idx]
            == lsh.buckets(neighbours)[:, :, None]
        )
        return bool(hits.any(axis=(1, 2)).mean() < settings.recall)

    best_projections = bisect_left(
        range(1, _MAX_PROJECTIONS + 1), True, key=is_below_target_recall
    )
    return replace(base_lsh, projections=best_projections)


def _search(
    queries: DataFrame, vectors: DataFrame, lsh: PStableLSH, k: int
) -> DataFrame:
    ship_library(vectors.sparkSession)
    vectors_per_tile = max(_TILE_VALUES // lsh.dimensions, 1)
    queries_per_tile = max(_TILE_VALUES // (lsh.dimensions + lsh.probes), 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_cells = lsh.tables * (
        max(vectors.count() // vectors_per_tile, parallelism // lsh.tables) + 1
    )

    def add_cell_keys(df: DataFrame, is_query: bool) -> DataFrame:
        schema = f"{df.schema.toDDL()}, key long, buckets array<long>"
        return df.mapInArrow(partial(_assign_to_cells, lsh, n_cells, is_query), schema)

    candidates = map_tiles(
        add_cell_keys(queries, True),
        add_cell_keys(vectors, False),
        (queries_per_tile, vectors_per_tile),
        partial(_rerank, k),
        "query_id long, vec_id long, score double",
    )
    # Several hash tables may return the same vector. dense_rank gives duplicates one rank, and the
    # rank limit is pushed down into each task.
    rank_spec = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.dense_rank().over(rank_spec).alias("rank")
    return (
        candidates.select("query_id", rank, "vec_id", "score")
        .filter(f"rank <= {k}")
        .distinct()
    )


def _assign_to_cells(
    lsh: PStableLSH, n_cells: int, is_query: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per cell that its buckets map to, along with its buckets in that cell."""
    compute_buckets = lsh.probed_buckets if is_query else lsh.buckets
    for batch in batches:
        for offset in range(0, len(batch), _HASHED_AT_ONCE):
            chunk = batch.slice(offset, _HASHED_AT_ONCE)
            buckets = compute_buckets(_to_matrix(chunk["vector"])).reshape(
                len(chunk), -1
            )
            row_cell_keys = (
                np.arange(len(chunk))[:, None] * n_cells + buckets % n_cells
            ).ravel()
            order = row_cell_keys.argsort(kind="stable")
            unique_keys, starts = np.unique(row_cell_keys[order], return_index=True)
            bucket_lists = pa.ListArray.from_arrays(
                np.append(starts, len(order)), buckets.ravel()[order]
            )
            keyed = chunk.take(unique_keys // n_cells).append_column(
                "key", pa.array(unique_keys % n_cells)
            )
            yield keyed.append_column("buckets", bucket_lists)


def _rerank(k: int, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    """Return each query's top `k` among the tile's vectors in the buckets it probes."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and vectors.num_rows:
        buckets = pc.list_flatten(vectors["buckets"]).to_numpy()
        vectors = vectors.take(buckets.argsort())
        buckets = np.sort(buckets)
        ids = vectors["id"].to_numpy()
        matrix = _to_matrix(vectors["vector"])
        query_rows = zip(
            queries["id"].to_numpy(), _to_matrix(queries["vector"]), queries["buckets"]
        )
        for query_id, query, probed in query_rows:
            starts = buckets.searchsorted(probed.values)
            candidates = concat_ranges(
                starts, buckets.searchsorted(probed.values, "right") - starts
            )
            candidates = candidates[ids[candidates] != query_id]
            # Unlike BLAS, einsum sums every row in the same order, so equal vectors tie exactly.
            scores = np.einsum("ij,j->i", matrix[candidates], query)
            if len(candidates) > k:
                top_k_mask = ~(scores < np.partition(scores, -k)[-k])
                candidates = candidates[top_k_mask]
                scores = scores[top_k_mask]
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
