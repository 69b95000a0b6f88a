"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for one segment of token ids.

The first level stores the low-order bits of every id. A continuation bitmap flags ids with more bits,
which the next level stores in order. An id's position in the next level is the number of set bits
before it, which a rank directory gives in constant time, so no other id has to be decoded.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MAX_WIDTH = 16
# Bitmap block size in bits. The rank directory stores one 32-bit count per block.
RANK_BITS = 512


class Level(NamedTuple):
    """One level: a `width`-bit chunk per id, the continuation bitmap `more`, and its `ranks`; all little-endian."""

    width: int
    chunks: bytes
    more: bytes
    ranks: bytes


def encode(ids: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit ids into levels. The last level needs no continuation bitmap."""
    levels = []
    for width in _optimal_level_widths(ids):
        chunks = _pack_bits(ids & (1 << width) - 1, width)
        high_bits = ids >> width
        has_more = high_bits > 0
        ids = high_bits[has_more]
        bitmap = (
            np.pad(has_more, (0, -len(has_more) % RANK_BITS))
            if len(ids)
            else has_more[:0]
        )
        packed_bitmap = np.packbits(bitmap, bitorder="little")
        popcounts = (
            np.bitwise_count(packed_bitmap.view("<u8"))
            .reshape(-1, RANK_BITS // 64)
            .sum(axis=1)
        )
        levels.append(
            Level(
                width,
                chunks,
                packed_bitmap.tobytes(),
                (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes(),
            )
        )
    return levels


def lookup_ids(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Return the ids at `positions`, using one lookup for each level that an id spans."""
    level, *remaining_levels = levels
    ids = _read_bits(level, positions)
    if remaining_levels:
        has_more = (
            np.frombuffer(level.more, np.uint8)[positions >> 3] >> (positions & 7) & 1
        ).astype(bool)
        ids[has_more] |= (
            lookup_ids(remaining_levels, _rank(level, positions[has_more]))
            << level.width
        )
    return ids


def decode(levels: Sequence[Level], n_ids: int) -> np.ndarray:
    """Decode all ids in order, without using the rank directory."""
    level, *remaining_levels = levels
    ids = _read_bits(level, np.arange(n_ids))
    if remaining_levels:
        continued_positions = np.flatnonzero(
            np.unpackbits(np.frombuffer(level.more, np.uint8), bitorder="little").view(
                bool
            )
        )
        ids[continued_positions] |= (
            decode(remaining_levels, len(continued_positions)) << level.width
        )
    return ids


def _optimal_level_widths(ids: np.ndarray) -> tuple[int, ...]:
    """Return the level widths that minimize the encoded size, including bitmaps and rank directories."""
    n_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    best = {n_bits: (0.0, ())}
    overhead_bits = 1 + 32 / RANK_BITS
    for start in reversed(range(n_bits)):
        n_level_ids = np.count_nonzero(ids >= 1 << start) if start else len(ids)
        best[start] = min(
            (
                n_level_ids * (end - start + (end < n_bits) * overhead_bits)
                + best[end][0],
                (end - start, *best[end][1]),
            )
            for end in range(start + 1, min(start + MAX_WIDTH, n_bits) + 1)
        )
    return best[0][1]


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    """Bit-pack eight values per `width` bytes. Three padding bytes let any value be read with one 32-bit load."""
    groups = np.pad(values, (0, -len(values) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), width), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        shifted = groups[:, lane] << shift
        for byte in range((shift + width + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes() + bytes(3)


def _read_bits(level: Level, positions: np.ndarray) -> np.ndarray:
    uint32_view = np.ndarray(len(level.chunks) - 3, "<u4", level.chunks, strides=(1,))
    bit_offsets = positions * level.width
    return (
        uint32_view[bit_offsets >> 3] >> (bit_offsets.astype(np.uint32) & 7)
        & (1 << level.width) - 1
    )


def _rank(level: Level, positions: np.ndarray) -> np.ndarray:
    """Count the set bits before each position: the rank directory entry plus a popcount within the 512-bit block."""
    block, offset_in_block = np.divmod(positions, RANK_BITS)
    words = np.frombuffer(level.more, "<u4").reshape(-1, RANK_BITS // 32)[block]
    masks = (
        1 << np.clip(offset_in_block[:, None] - np.arange(0, RANK_BITS, 32), 0, 32)
    ) - 1
    return np.frombuffer(level.ranks, "<u4")[block] + np.bitwise_count(
        words & masks
    ).sum(axis=1, dtype=np.int64)
