"""Pack documents into fixed-length sequences using shortest-pack-first histogram packing.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The plan is
computed from a histogram of piece lengths, so planning cost does not grow with the corpus.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import lengths_to_offsets, buffers_to_strings, concat_ranges
from forecourt.llm.ranks import integer_divide, rank_within_group
from forecourt.llm.tasks import apply_text_udf, create_local_dataframe
from forecourt.llm.token_ids import ID_DTYPE, encode_texts
from forecourt.llm.tokenizer import TokenizerFile
from forecourt.session import materialize

# The layout of one sequence as (piece length, piece count) pairs, longest first.
PackingPattern = tuple[tuple[int, int], ...]

_PIECES_SCHEMA = (
    "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
)
_PLACEMENT_COLUMNS = (
    "_length _first_rank _end_rank _per_sequence _first_sequence _first_offset".split()
)


def split_into_pieces(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of up to `capacity` tokens.

    Returns one row per piece with `doc_id`, `start`, `length`, `doc_tokens`, and `ids` encoded as
    little-endian uint32. A null or empty text yields one piece containing only `end_id`. Duplicate
    rows and rows with a null id are processed normally; other columns are ignored.
    """
    pieces = apply_text_udf(
        partial(_tokenize_and_split, tokenizer, capacity, end_id),
        _PIECES_SCHEMA,
        F.col("text"),
    )
    return documents.select("doc_id", F.inline(pieces))


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, both contiguous from 0.

    Requires `doc_id`, `start` and a `length` from 1 to `capacity`; any other length raises
    `ValueError`. Other columns are passed through, and existing `sequence_id` and `offset` columns
    are overwritten. Pieces of equal length are placed in hash order, and duplicate pieces each get
    their own position. Empty input produces no sequences.
    """
    pieces_df = materialize(
        pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"))
    )
    pieces_df = pieces_df.select("piece", "piece.doc_id", "piece.start", "piece.length")
    length = F.col("length")
    histogram = dict(
        pieces_df.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Each length splits at most one pattern and creates at most two, and a pattern has fewer than
    # sqrt(2 * capacity) distinct lengths, so `capacity` alone bounds the broadcast table's size.
    placements = _iter_placements(shortest_pack_first(histogram, capacity))
    placements_df = create_local_dataframe(
        pieces.sparkSession, placements, dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64())
    )
    rank = F.col("rank")
    join_condition = [
        length == F.col("_length"),
        rank >= F.col("_first_rank"),
        rank < F.col("_end_rank"),
    ]
    joined_df = rank_within_group(pieces_df, "length", ["doc_id", "start"]).join(
        F.broadcast(placements_df), join_condition
    )
    relative_rank = rank - F.col("_first_rank")
    per_sequence = F.col("_per_sequence")
    return joined_df.select(
        "piece.*",
        (F.col("_first_sequence") + integer_divide(relative_rank, per_sequence)).alias(
            "sequence_id"
        ),
        (F.col("_first_offset") + relative_rank % per_sequence * length).alias(
            "offset"
        ),
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded to `capacity` and the piece `lengths`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    padding = F.lit(np.array([pad_id], ID_DTYPE).tobytes())
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids, F.lit(capacity * ID_DTYPE.itemsize), padding
            ).alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> dict[PackingPattern, int]:
    """Return the number of sequences per packing pattern, given a histogram of piece lengths.

    Lengths are processed in descending order. Pieces go into the least-filled packs, updating all
    packs with the same pattern at once. New packs are created when no existing pack has room.
    """
    packs: list[tuple[int, PackingPattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= capacity:
            used, pattern, count = heappop(packs)
            num_extended = min(count, remaining)
            heappush(
                packs, (used + length, _append_piece(pattern, length), num_extended)
            )
            if num_extended < count:
                heappush(packs, (used, pattern, count - num_extended))
            remaining -= num_extended
        per_pack = capacity // length
        for num_pieces, count in (
            (per_pack, remaining // per_pack),
            (remaining % per_pack, 1),
        ):
            if num_pieces and count:
                heappush(packs, (num_pieces * length, ((length, num_pieces),), count))
    return {pattern: count for _, pattern, count in sorted(packs, reverse=True)}


def _append_piece(pattern: PackingPattern, length: int) -> PackingPattern:
    last_length, num_pieces = pattern[-1]
    return (
        (*pattern[:-1], (length, num_pieces + 1))
        if last_length == length
        else (*pattern, (length, 1))
    )


def _iter_placements(plan: Mapping[PackingPattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and target position of the pieces for each length in each pattern."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern, count in plan.items():
        offset = 0
        for length, num_pieces in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + num_pieces * count, num_pieces, sequence_id, offset
            next_rank[length] += num_pieces * count
            offset += num_pieces * length
        sequence_id += count


def _tokenize_and_split(
    tokenizer: TokenizerFile, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    ids, offsets = encode_texts(tokenizer, texts)
    ids = np.insert(ids, offsets[1:], end_id)
    doc_tokens = np.diff(offsets) + 1
    piece_counts = -(-doc_tokens // capacity)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    doc_tokens = np.repeat(doc_tokens, piece_counts)
    lengths = np.minimum(doc_tokens - starts, capacity)
    binary_ids = buffers_to_strings(
        ids, lengths_to_offsets(lengths) * ID_DTYPE.itemsize
    ).cast(pa.binary())
    pieces = pa.StructArray.from_arrays(
        [starts, lengths, doc_tokens, binary_ids],
        ["start", "length", "doc_tokens", "ids"],
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(piece_counts), pieces)
