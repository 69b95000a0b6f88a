"""Executor-side array helpers for Arrow buffers, word tokenization and fingerprinting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 finalizer, and its odd increment.
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB
MIX_STEP = 0x9E3779B97F4A7C15
# Words longer than this are hashed individually instead of in vectorized eight-byte steps.
LONG_WORD_BYTES = 64


def frees_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Wrap a task to release unused Arrow memory when it ends, so idle Spark workers do not stay at peak usage."""

    @wraps(task)
    def wrapper(*args: object, **kwargs: object) -> Iterator:
        yield from task(*args, **kwargs)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total number of values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive items into slices totalling about `target_size`. An oversized item is never split."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
        )
    )


def slices_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Group consecutive strings into slices of about `max_bytes`."""
    return slices_by_size(pc.binary_length(values).fill_null(0).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds at most roughly `max_bytes` of `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices_by_bytes(batch[column], max_bytes)
    )


def unpack(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(
    items: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build a binary (or `data_type`) array with one value per slice of `items` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * items.itemsize).astype(np.int32)),
        pa.py_buffer(items.tobytes()),
    ]
    return pa.Array.from_buffers(data_type or pa.binary(), len(offsets) - 1, buffers)


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first occurrence."""
    return pa.array(np.ascontiguousarray(values)).dictionary_encode().indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(MIX_FIRST)
    values ^= values >> np.uint64(27)
    values *= np.uint64(MIX_SECOND)
    values ^= values >> np.uint64(31)
    return values


def combine_fingerprints(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two fingerprint arrays element-wise. The result depends on argument order."""
    return mix64(first * np.uint64(MIX_STEP) + second)


def window_fingerprints(fingerprints: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` fingerprints. Results are indexed by window start position."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        fingerprints = combine_fingerprints(fingerprints[:-step], fingerprints[step:])
        window_size += step
    return fingerprints


class WordBatch:
    """A batch of texts split into words on ASCII whitespace, with words indexed across the whole batch.

    Word i is `data[starts[i]:ends[i]]`. Text t has `counts[t]` words, starting at word index `first[t]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower_ascii: bool = False):
        data, self.text_offsets = unpack(texts)
        self.data = (
            data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)
            if lower_ascii
            else data
        )
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    def prints(self) -> np.ndarray:
        """Return a 64-bit fingerprint for each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
        sizes = self.ends - self.starts
        fingerprints = combine_fingerprints(
            sizes.view(np.uint64),
            uint64_view[self.starts] & masks[np.minimum(sizes, 8)],
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining_bytes = sizes[pending] - offset
            fingerprints[pending] = combine_fingerprints(
                fingerprints[pending],
                uint64_view[self.starts[pending] + offset]
                & masks[np.minimum(remaining_bytes, 8)],
            )
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            fingerprints[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return fingerprints
