"""Test token counts and token IDs against the tokenizers library."""

import os
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.llm import queries, tasks, token_counts
from forecourt.llm import tokenizer as tokenizer_module
from forecourt.llm.token_counts import count_merges, count_tokens
from forecourt.llm.token_ids import encode_texts
from forecourt.llm.tokenizer import ChunkCache, TokenizerFile
from tests.llm.corpus import documents, edge_case_rows

TEXT_FRAGMENTS = [
    *" \n\t\r.,!'#)sé7  　\u0085\x1f",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=20
).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_counts_and_ids_match_tokenizers_library(tokenizer, encode, texts):
    sliced = pa.array(["skipped", *texts])[1:]
    expected = list(map(encode, texts))
    ids, offsets = encode_texts(tokenizer, sliced)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert token_counts._count_batch_tokens(tokenizer, sliced).to_pylist() == list(
        map(len, expected)
    )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == 0


def test_counts_tokens_for_all_edge_cases(spark, tokenizer, encode):
    counts_df = count_tokens(documents(spark, edge_case_rows()), tokenizer, limit=1)
    assert Counter(map(tuple, counts_df.collect())) == Counter(
        (doc_id, len((text or "").encode()), len(encode(text)), len(encode(text)) > 1)
        for doc_id, text in edge_case_rows()
    )
    assert count_tokens(documents(spark, []), tokenizer).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, tokenizer, encode):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupted_df = documents(spark, [(1, "")]).withColumn(
        "text", F.lit(b"ab\xff c").cast("string")
    )
    assert count_tokens(corrupted_df, tokenizer).first()["n_tokens"] == len(
        encode("ab� c")
    )


def test_sample_corpus_counts_match_library_without_shuffle(
    spark, corpus_folder, encode
):
    rows = queries.read_table(spark, corpus_folder, "documents").collect()
    counts_df = queries.token_counts(spark, corpus_folder)
    assert dict(counts_df.select("doc_id", "n_tokens").collect()) == {
        row["doc_id"]: len(encode(row["text"])) for row in rows
    }
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerFile.load(
            spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


def test_chunk_cache_is_bounded_and_returns_correct_values(monkeypatch):
    monkeypatch.setattr(tokenizer_module, "_MEMO_CHUNKS", 8)
    cache = ChunkCache(lambda chunks: map(len, chunks))
    for _ in range(2):
        assert cache.look_up([b"x" * size for size in range(50)]) == list(range(50))
        assert len(cache._known) <= 8


def test_slices_cover_all_texts_without_splitting_any(monkeypatch):
    monkeypatch.setattr(tasks, "_SLICE_BYTES", 4)
    texts = pa.array(["", "abc", "defghijklm", "n", "", "opq", "r"])
    slices = [texts[row_slice].to_pylist() for row_slice in tasks.text_slices(texts)]
    assert slices == [["", "abc", "defghijklm"], ["n", "", "opq"], ["r"]]
