"""Test that packing keeps each token exactly once and histogram plans match per-piece packing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.llm import queries
from forecourt.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    shortest_pack_first,
)
from forecourt.llm.ranks import rank_within_group
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns


def expected_chunks(rows, encode, capacity):
    for doc_id, text in rows:
        ids = np.array([*encode(text), 0], "<u4")
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), ids[start : start + capacity].tobytes()


def group_by_sequence(pieces, capacity):
    """Group pieces by sequence in offset order, checking they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        preceding = sequences[piece["sequence_id"]]
        assert piece["offset"] == sum(other["length"] for other in preceding)
        assert piece["offset"] + piece["length"] <= capacity
        preceding.append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@given(st.lists(st.integers(1, 16), max_size=80))
def test_histogram_plan_matches_per_piece_packing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= 16:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    plan = Counter(shortest_pack_first(Counter(lengths), 16))
    packs = [list(Counter(dict(pattern)).elements()) for pattern in plan.elements()]
    assert sorted(map(sum, packs)) == sorted(pack_sizes)
    assert sorted(length for pack in packs for length in pack) == sorted(lengths)


def test_edge_cases_round_trip_through_packing(spark, tokenizer, encode):
    pieces = with_conflicting_columns(
        split_into_pieces(documents(spark, edge_case_rows()), tokenizer, capacity=32)
    )
    packed = pack_pieces(pieces, capacity=32)
    rows = packed.collect()
    assert Counter(
        (r["doc_id"], r["start"], r["doc_tokens"], r["ids"]) for r in rows
    ) == Counter(expected_chunks(edge_case_rows(), encode, 32))
    assert {row["rank"] for row in rows} == {"extra"}
    sequences = group_by_sequence(rows, 32)
    assembled = assemble_sequences(packed, capacity=32, pad_id=7).collect()
    assert len(assembled) == len(sequences)
    for sequence_id, ids, lengths in assembled:
        content = b"".join(piece["ids"] for piece in sequences[sequence_id])
        assert ids == content + b"\x07\0\0\0" * (32 - sum(lengths))


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert (
        pack_pieces(split_into_pieces(documents(spark, []), tokenizer)).collect() == []
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS start, 9 AS length"), capacity=8
        )


def test_sample_corpus_is_packed_losslessly_with_little_padding(
    spark, corpus_folder, encode
):
    texts = (
        queries.read_table(spark, corpus_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.packed_sequences(spark, corpus_folder).collect()
    actual = [
        (row["doc_id"], row["start"], row["doc_tokens"], row["ids_crc32"])
        for row in rows
    ]
    assert sorted(actual) == sorted(
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_chunks(texts, encode, 1024)
    )
    assert sum(row["length"] for row in rows) > 0.99 * 1024 * len(
        group_by_sequence(rows, 1024)
    )


def test_ranks_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(3000).withColumn("kind", F.least(F.col("id") % 7, F.lit(2)))
    single_partition, multi_partition = (
        sorted(
            rank_within_group(df.repartition(num_partitions), "kind", ["id"]).collect()
        )
        for num_partitions in (1, 5)
    )
    assert single_partition == multi_partition
    for kind, count in Counter(row["kind"] for row in single_partition).items():
        assert sorted(
            row["rank"] for row in single_partition if row["kind"] == kind
        ) == list(range(count))
