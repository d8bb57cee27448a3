"""Edit distance threshold checks: a cheap lower bound and banded alignment."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Initial band width. Starting narrow avoids the cost of a wide band for long, similar sequences.
_FIRST_BAND = 1024

# Maximum number of comparison matrix cells held in memory at once.
_MATRIX_CELLS = 1 << 22


class Parities(NamedTuple):
    """Parity sketch of a set of hashes, using four to eight bits per hash.

    A slot's bit is set if an odd number of hashes map to it.
    """

    slots: int
    bits: int
    halved: int

    @staticmethod
    def encode(hashes: np.ndarray) -> bytes:
        """Build the serialized sketch for a set of 64-bit hashes."""
        slots = max(4 << len(hashes).bit_length(), 64)
        counts = np.bincount(
            (hashes % np.uint64(slots)).astype(np.int64), minlength=slots
        )
        return np.packbits(counts % 2 == 1, bitorder="little").tobytes()

    @classmethod
    def decode(cls, data: bytes) -> "Parities":
        """Deserialize a sketch produced by `encode`."""
        half_slots = len(data) * 4
        bits = int.from_bytes(data, "little")
        return cls(
            2 * half_slots,
            bits,
            (bits >> half_slots) ^ (bits & ((1 << half_slots) - 1)),
        )

    def least_difference(self, other: "Parities") -> int:
        """Return a lower bound on the size of the symmetric difference of the two sets."""
        if self.slots == other.slots:
            return (self.bits ^ other.bits).bit_count()
        small, large = sorted((self, other))
        return (
            (small.bits ^ large.halved).bit_count()
            if large.slots == 2 * small.slots
            else 0
        )


def within_edit_distance(first: np.ndarray, second: np.ndarray, limit: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `limit`."""
    shorter, longer = sorted((first, second), key=len)
    length_diff = len(longer) - len(shorter)
    if length_diff > limit:
        return False
    # Strip the common prefix, then reverse both sequences to strip the common suffix.
    for _ in range(2):
        prefix_len = np.append(shorter == longer[: len(shorter)], False).argmin()
        shorter = shorter[prefix_len:][::-1]
        longer = longer[prefix_len:][::-1]
    if len(longer) <= limit:
        return True
    band = max(length_diff, _FIRST_BAND)
    while not _banded_myers_within_limit(shorter, longer, min(band, limit)):
        if band >= limit:
            return False
        band *= 4
    return True


def _banded_myers_within_limit(
    shorter: np.ndarray, longer: np.ndarray, limit: int
) -> bool:
    """Run Myers' bit-parallel edit distance algorithm on the diagonals reachable within `limit`.

    `vp` and `vn` mark the positive and negative vertical deltas in the current column, `hp` the
    positive horizontal deltas, and `d0` the zero diagonal deltas. The distance is tracked along the
    final cell's diagonal, where it never decreases.
    """
    distance = length_diff = len(longer) - len(shorter)
    slack = (limit - length_diff) // 2
    width = length_diff + 2 * slack + 1
    band_mask = (1 << width) - 1
    final_diagonal_bit = 1 << (length_diff + slack)
    vn = (1 << slack) - 1
    vp = band_mask ^ vn
    for match_mask in _band_match_masks(shorter, np.pad(longer, slack), width):
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not d0 & final_diagonal_bit:
            distance += 1
            if distance > limit:
                return False
        hp = vn | (band_mask ^ (d0 | vp))
        d0_shifted = d0 >> 1
        vp = (d0 & vp) | (band_mask ^ (d0_shifted | hp))
        vn = d0_shifted & hp
    return True


def _band_match_masks(
    shorter: np.ndarray, padded: np.ndarray, width: int
) -> Iterator[int]:
    """For each item of `shorter`, yield a bitmask of the matching positions in its band."""
    bands = sliding_window_view(padded, width)
    batch_size = max(_MATRIX_CELLS // width, 1)
    for start in range(0, len(shorter), batch_size):
        matches = (
            bands[start : start + batch_size]
            == shorter[start : start + batch_size, None]
        )
        packed = np.packbits(matches, axis=1, bitorder="little")
        row_bytes = packed.shape[1]
        data = packed.tobytes()
        for offset in range(0, len(data), row_bytes):
            yield int.from_bytes(data[offset : offset + row_bytes], "little")
