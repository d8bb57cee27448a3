"""Count BPE tokens using a heap and a linked list, without generating token ids."""

import json
import re
from collections.abc import Mapping
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from forecourt.llm.arrays import lengths_to_offsets
from forecourt.llm.tasks import apply_text_udf, text_or_empty
from forecourt.llm.tokenizer import ChunkCache, Chunks, TokenizerFile


def count_tokens(
    documents: DataFrame, tokenizer: TokenizerFile, limit: int = 1024
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `over_limit` (`n_tokens > limit`) for each row.

    Null or empty text has zero bytes and zero tokens, and long text is never truncated.
    Duplicate rows and rows with a null id are counted like any other; other columns are ignored.
    No shuffle is needed.
    """
    counts_df = documents.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def token_count(text: Column, tokenizer: TokenizerFile) -> Column:
    """Return the number of tokens in `text`. Each special token string counts as one token."""
    return apply_text_udf(partial(_count_batch_tokens, tokenizer), "long", text)


def count_merges(symbols: str, merge_ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges in one word, always merging the lowest-ranked pair, leftmost first.

    A merge leaves stale entries on the heap. They are skipped when popped (lazy deletion), so a
    word of `n` symbols takes O(n log n) time.
    """
    # The trailing '' is a sentinel: it follows the last symbol and, at index -1, precedes the first.
    tokens = [*symbols, ""]
    next_index = list(range(1, len(tokens) + 1))
    prev_index = list(range(-1, len(tokens)))
    pair_ranks = list(map(merge_ranks.get, pairwise(tokens)))
    heap = [(rank, i) for i, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        if pair_ranks[left] != rank:
            continue
        num_merges += 1
        predecessor = prev_index[left]
        right = next_index[left]
        merged = tokens[left] = tokens[left] + tokens[right]
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        pair_ranks[right] = None
        pair_ranks[left] = rank = merge_ranks.get((merged, tokens[successor]))
        if rank is not None:
            heappush(heap, (rank, left))
        pair_ranks[predecessor] = rank = merge_ranks.get((tokens[predecessor], merged))
        if rank is not None:
            heappush(heap, (rank, predecessor))
    return num_merges


def _count_batch_tokens(tokenizer: TokenizerFile, texts: pa.Array) -> pa.Array:
    chunks = Chunks.of(texts)
    counts = np.array(_chunk_count_cache(tokenizer).look_up(chunks.distinct), np.int64)
    return pa.array(np.diff(lengths_to_offsets(counts[chunks.codes])[chunks.bounds]))


@lru_cache(maxsize=1)
def _chunk_count_cache(tokenizer: TokenizerFile) -> ChunkCache[int]:
    config = json.loads(tokenizer.content.value)
    merge_ranks = {
        tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
        for rank, pair in enumerate(config["model"]["merges"])
    }
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len
    )
    special_token_regex = re.compile(
        "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
    )
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count_chunk_tokens(chunk: str) -> int:
        segments = special_token_regex.split(chunk)
        num_tokens = len(segments) - 1
        for segment in segments:
            for symbols, _ in pre_tokenize(segment):
                num_tokens += len(symbols) - count_merges(symbols, merge_ranks)
        return num_tokens

    return ChunkCache(partial(map, count_chunk_tokens))
