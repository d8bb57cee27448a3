"""Test near-duplicate clustering against brute-force pairwise edit distance."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import alignment, near_duplicates
from forecourt.llm.alignment import Parities, within_edit_distance
from forecourt.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from forecourt.llm.order_minhash import OrderMinHash, label_occurrences
from forecourt.llm.tiles import map_tiles
from tests.llm.corpus import documents, apply_random_edits, edge_case_rows, random_words


def edit_distance(first, second) -> int:
    row = list(range(len(second) + 1))
    for item in first:
        prev_row, row = row, [row[0] + 1]
        for j, other in enumerate(second):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (item != other))
            )
    return row[-1]


def brute_force_classes(texts: list[list[str]]) -> list[int]:
    kmers = [
        [hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)]
        for words in texts
    ]
    classes = list(range(len(texts)))
    for (a, kmers_a), (b, kmers_b) in combinations(enumerate(kmers), 2):
        limit = max(len(kmers_a), len(kmers_b)) // 5
        if classes[a] == classes[b] or len(set(kmers_a) - set(kmers_b)) > limit:
            continue
        if edit_distance(kmers_a, kmers_b) <= limit:
            low, high = sorted((classes[a], classes[b]))
            classes = [low if label == high else label for label in classes]
    return classes


def count_shared_keys(first: list[str], second: list[str]) -> int:
    keys_a, keys_b = (
        OrderMinHash().bucket_keys(pa.array(map(" ".join, (first, second)))).to_pylist()
    )
    return len(set(keys_a) & set(keys_b))


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=30)] * 2)
def test_banded_alignment_is_exact_at_every_limit(first, second):
    distance = edit_distance(first, second)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_FIRST_BAND", 2)
        patch.setattr(alignment, "_MATRIX_CELLS", 40)
        for limit in range(32):
            assert within_edit_distance(np.array(first), np.array(second), limit) == (
                distance <= limit
            )


@given(*[st.sets(st.integers(0, 2**64 - 1), max_size=40)] * 3)
def test_parities_give_lower_bound_on_symmetric_difference(shared, left, right):
    sets = (shared | left, shared | right)
    parities_a, parities_b = (
        Parities.decode(Parities.encode(np.array([*s], np.uint64))) for s in sets
    )
    assert parities_a.least_difference(parities_b) <= len(sets[0] ^ sets[1])


def test_repeated_kmers_are_labelled_by_occurrence():
    subset, superset = (
        label_occurrences(np.array(k, np.uint64)) for k in ([7, 8, 7], [8, 7, 7, 7])
    )
    assert len(set(superset)) == 4 and set(subset) < set(superset)


def test_sketches_are_order_sensitive():
    rng = random.Random(5)
    lines = [random_words(rng, 200) for _ in range(30)]
    text = sum(lines, [])
    reordered = sum(reversed(lines), [])
    assert count_shared_keys(text, reordered) <= 1
    assert count_shared_keys(text, apply_random_edits(rng, text, 30)) >= 12


def test_texts_at_the_threshold_share_a_bucket():
    rng = random.Random(6)
    texts = [random_words(rng, 204) for _ in range(300)]
    assert (
        sum(
            not count_shared_keys(text, apply_random_edits(rng, text, 8))
            for text in texts
        )
        <= 1
    )


def test_clusters_match_brute_force_with_bounded_edge_count(spark, monkeypatch):
    rng = random.Random(7)
    base_text = random_words(rng, 104)
    passage = random_words(rng, 70)
    long_text = random_words(rng, 700)
    variants = [
        apply_random_edits(rng, base_text, rng.randrange(1, 7)) for _ in range(150)
    ]
    chain = [random_words(rng, 104)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    boilerplate = [random_words(rng, 30) + passage for _ in range(150)]
    boilerplate_variants = [
        apply_random_edits(rng, text, 3) for text in boilerplate[:20]
    ]
    others = [
        long_text,
        apply_random_edits(rng, long_text, 20),
        long_text[350:] + long_text[:350],
        *[base_text[:50]] * 40,
    ]
    texts = variants + chain + boilerplate + boilerplate_variants + others
    rng.shuffle(texts)

    edge_counts = []
    original_components = near_duplicates.connected_components

    def components_spy(edges):
        edge_counts.append(edges.count())
        return original_components(edges)

    monkeypatch.setattr(near_duplicates, "connected_components", components_spy)
    monkeypatch.setattr(near_duplicates, "_TILE_ROWS", (24, 24))
    corpus = documents(spark, enumerate(map(" ".join, texts)))
    actual = cluster_near_duplicates(corpus).orderBy("doc_id").collect()
    expected = brute_force_classes(texts)
    assert [(row["class_id"], row["class_size"], row["kept"]) for row in actual] == [
        (label, expected.count(label), label == doc_id)
        for doc_id, label in enumerate(expected)
    ]
    assert 0 < sum(edge_counts) < 4 * len(texts)


def test_edge_cases_deduplicate_to_one_row_per_cluster(spark):
    variants = [(20, "IT'S we'll  they've gone"), (None, "One!"), (21, "two")]
    corpus = documents(spark, edge_case_rows() + variants)
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    rows = [row[:2] for row in deduplicated_df.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == {row for row in edge_case_rows() if row[0] not in (1, 2)} | {
        (21, "two")
    }


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_hot_key_rows_are_paired_exactly_once_in_bounded_tiles(spark):
    def cross_join(left, right):
        assert left.num_rows < 25 and right.num_rows < 25
        pairs = [
            [a, b] for a in left["id"].to_pylist() for b in right["id"].to_pylist()
        ]
        return pa.table({"pair": pa.array(pairs, pa.list_(pa.int64()))})

    df = spark.range(70).selectExpr("id", "id div 60 AS key")
    actual = map_tiles(
        df.filter("id % 2 = 0"), df, (8, 10), cross_join, "pair array<long>"
    ).collect()
    assert sorted(row["pair"] for row in actual) == [
        [a, b] for a in range(0, 70, 2) for b in range(70) if a // 60 == b // 60
    ]
