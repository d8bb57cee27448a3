"""Encode batches of texts as token ids with the `tokenizers` library."""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from forecourt.llm.arrays import lengths_to_offsets, concat_ranges
from forecourt.llm.tokenizer import ChunkCache, Chunks, TokenizerFile

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_DTYPE = np.dtype("<u4")


def encode_texts(
    tokenizer: TokenizerFile, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    chunks = Chunks.of(texts)
    encoded = _chunk_id_cache(tokenizer).look_up(chunks.distinct)
    distinct_lengths = np.fromiter(map(len, encoded), np.int64) // ID_DTYPE.itemsize
    lengths = distinct_lengths[chunks.codes]
    positions = concat_ranges(
        lengths_to_offsets(distinct_lengths)[chunks.codes], lengths
    )
    return (
        np.frombuffer(b"".join(encoded), ID_DTYPE)[positions],
        lengths_to_offsets(lengths)[chunks.bounds],
    )


@lru_cache(maxsize=1)
def _chunk_id_cache(tokenizer: TokenizerFile) -> ChunkCache[bytes]:
    hf_tokenizer = Tokenizer.from_str(tokenizer.content.value)
    vocabulary = hf_tokenizer.get_vocab()
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in hf_tokenizer.get_added_tokens_decoder().items():
        token_byte_lengths[token_id] = len(token.content.encode())

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        # Encode all chunks in one call. Encoding is lossless, so byte lengths give the boundaries.
        (encoding,) = hf_tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_DTYPE)
        chunk_offsets = lengths_to_offsets([len(chunk.encode()) for chunk in chunks])
        buffer_offsets = (
            np.searchsorted(lengths_to_offsets(token_byte_lengths[ids]), chunk_offsets)
            * ID_DTYPE.itemsize
        )
        id_buffer = ids.tobytes()
        return [
            id_buffer[start:end] for start, end in pairwise(buffer_offsets.tolist())
        ]

    return ChunkCache(encode_chunks)
