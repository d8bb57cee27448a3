"""Test nearest-neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import neighbours, queries
from forecourt.llm.neighbours import IndexSettings, exact_neighbours, nearest_neighbours
from forecourt.llm.stable_hashing import PStableLSH
from forecourt.llm.tasks import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    columns = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    return with_conflicting_columns(create_local_dataframe(spark, rows, columns))


def recall(result_df, vectors: np.ndarray, k: int) -> float:
    """Validate ranks and scores, and return mean recall@k over every twentieth vector."""
    vectors = vectors.astype(float)
    rows = result_df.orderBy("rank").collect()
    recalls = []
    for query in range(0, len(vectors), 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        ground_truth = [
            vec_id for vec_id in np.argsort(-scores, kind="stable") if vec_id != query
        ]
        _, ranks, ids, actual_scores = zip(
            *(row for row in rows if row["query_id"] == query)
        )
        assert ranks == tuple(range(1, k + 1))
        assert list(ids) == [vec_id for vec_id in ground_truth if vec_id in ids]
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        recalls.append(len(set(ids) & set(ground_truth[:k])) / k)
    return np.mean(recalls)


def test_sample_corpus_recall(spark, corpus_folder):
    rows = (
        queries.read_table(spark, corpus_folder, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert recall(queries.similar_vectors(spark, corpus_folder), vectors, 20) >= 0.9


def test_recall_with_varying_norms_and_duplicate_vectors_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_TILE_VALUES", 16 * 100)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(900, 16)) * rng.uniform(1, 30, (900, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    query_df = embeddings_df.filter("vec_id % 20 = 0")
    assert recall(exact_neighbours(query_df, embeddings_df, 10), vectors, 10) == 1
    assert recall(nearest_neighbours(query_df, embeddings_df, 10), vectors, 10) >= 0.9


def test_handles_invalid_vectors_and_queries_with_too_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 2, 3],
    ]
    rows = [
        (0, [1, 0]),
        (1, [2, 5]),
        (2, [2, -5]),
        (2, [2, -5]),
        (3, [-1, 0]),
        (3, [-2, 0]),
    ]
    embeddings_df = embeddings(
        spark, [*rows, (None, [9, 9]), *enumerate(invalid_vectors, 20)]
    )
    query_df = embeddings_df.filter("vec_id = 0 OR vec_id >= 20")
    result_df = nearest_neighbours(
        query_df, embeddings_df, settings=IndexSettings(probes=1, recall=0.0)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    assert (
        nearest_neighbours(embeddings(spark, []), embeddings(spark, [])).collect() == []
    )


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 8))
    perturbed = points + rng.normal(scale=0.3, size=points.shape)
    points, perturbed = (
        rows / np.linalg.norm(rows, axis=1, keepdims=True)
        for rows in (points, perturbed)
    )
    lsh = PStableLSH(8, 1.0, tables=2, projections=6, width=1.0, probes=40)
    probed = lsh.probed_buckets(points)
    assert all(len(set(buckets)) == 40 for buckets in probed[:50, 0])
    assert (probed[:, :, 0] == lsh.buckets(points)).mean() > 0.999
    hit_rates = (probed == lsh.buckets(perturbed)[:, :, None]).mean(axis=(0, 1))
    assert (np.diff(hit_rates.reshape(4, 10).sum(axis=1)) < 0).all()
    assert hit_rates.sum() > 0.85
    assert (probed == lsh.buckets(perturbed[::-1])[:, :, None]).any(
        axis=2
    ).mean() < 0.15
