"""Test that sharding matches best-fit-decreasing bin packing and never splits a group."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.balanced_tree import BalancedTree
from forecourt.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    find_min_capacity,
    write_shards,
)
from tests.llm.corpus import documents, edge_case_rows


def get_shard_sizes(rows) -> dict[int, int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row["size"] for row in shard_rows)
        for shard, shard_rows in shards.items()
    }


@given(st.lists(st.tuples(st.booleans(), st.integers(0, 30)), max_size=200))
def test_tree_matches_reference_list(operations):
    tree, keys = BalancedTree(), []
    for is_insert, key in operations:
        if is_insert:
            tree.add(key)
            keys.append(key)
            continue
        expected = min((other for other in keys if other >= key), default=None)
        assert tree.pop_at_least(key) == expected
        if expected is not None:
            keys.remove(expected)


def test_tree_stays_balanced():
    tree = BalancedTree()
    for key in range(4000):
        tree.add(key)
    assert tree.height <= 13
    assert [tree.pop_at_least(50) for _ in range(3900)] == list(range(50, 3950))
    assert tree.height <= 9


@given(st.lists(st.integers(1, 25), max_size=60))
def test_runs_match_per_group_best_fit(sizes):
    expected_loads = []
    for size in sorted(sizes, reverse=True):
        candidates = [
            shard for shard, load in enumerate(expected_loads) if load + size <= 20
        ]
        if candidates:
            expected_loads[max(candidates, key=expected_loads.__getitem__)] += size
        else:
            expected_loads.append(size)
    loads = Counter()
    for run in best_fit_decreasing(Counter(sizes), 20):
        loads[run.shard] += run.group_size * (run.end_rank - run.first_rank)
    assert loads == dict(enumerate(expected_loads))


@given(st.lists(st.integers(1, 500), min_size=1, max_size=40), st.integers(1, 6))
def test_min_capacity_respects_shard_count(sizes, num_shards):
    capacity = find_min_capacity(Counter(sizes), num_shards)
    assert (
        max(run.shard for run in best_fit_decreasing(Counter(sizes), capacity))
        < num_shards
    )
    assert capacity <= sum(sizes) / num_shards + max(sizes)


def test_edge_cases_are_assigned_to_fixed_capacity_shards(spark):
    rows = assign_shards(documents(spark, edge_case_rows()), capacity=100).collect()
    assert Counter((row["doc_id"], row["size"]) for row in rows) == Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in edge_case_rows()
    )
    assert sorted(load for load in get_shard_sizes(rows).values() if load > 100) == [
        5001,
        18001,
    ]
    assert len({row["shard"] for row in rows if row["size"] == 1}) == 1
    assert assign_shards(documents(spark, []), shards=4).collect() == []


def test_oversized_group_is_not_split_and_other_shards_are_balanced(spark):
    texts = ["the same"] * 400 + [f"{number:03d}" for number in range(600)]
    rows = assign_shards(documents(spark, enumerate(texts)), shards=4).collect()
    assert get_shard_sizes(rows) == {0: 3600, 1: 800, 2: 800, 3: 800}


@pytest.mark.parametrize("limits", [{}, {"shards": 0}, {"shards": 2, "capacity": 9}])
def test_requires_exactly_one_positive_limit(spark, limits):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), **limits)


def test_sample_corpus_shards_are_complete_and_balanced(spark, corpus_folder):
    corpus = queries.read_table(spark, corpus_folder, "documents")
    texts = dict(corpus.select("doc_id", "text").collect())
    rows = queries.balanced_shards(spark, corpus_folder).collect()
    assert sorted((row["doc_id"], row["text_crc32"]) for row in rows) == sorted(
        (doc_id, zlib.crc32(text.encode())) for doc_id, text in texts.items()
    )
    loads = get_shard_sizes(rows)
    assert sorted(loads) == list(range(16))
    assert max(loads.values()) < 1.01 * min(loads.values())
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    corpus = documents(spark, [(n, "x" * (n % 17)) for n in range(200)])
    write_shards(corpus, str(tmp_path / "shards"), shards=3)
    written = [
        (int(file.parent.name.removeprefix("shard=")), doc_id)
        for file in sorted(tmp_path.glob("shards/*/*.parquet"))
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assignments = assign_shards(corpus, shards=3).orderBy("shard", "slot").collect()
    assert written == [(row["shard"], row["doc_id"]) for row in assignments]

    write_shards(
        documents(spark, edge_case_rows()),
        str(tmp_path / "odd"),
        capacity=50,
        group="source",
    )
    shard_df = (
        spark.read.parquet(str(tmp_path / "odd"))
        .filter("shard = 0")
        .select("doc_id", "text")
    )
    assert Counter(map(tuple, shard_df.collect())) == Counter(edge_case_rows())
