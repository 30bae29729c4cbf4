"""Vectorised helpers for processing batches of text inside a task without per-word Python loops."""

import ctypes
import secrets
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per byte of text, so tasks process text in slices of this size.
SLICE_BYTES = 2**20
# A batch sent to Python is buffered several times, in the executor's off-heap memory and in the worker.
BATCH_BYTES = 4 * 2**20
# SplitMix64 increment and multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_batches(
    batches: Iterable[pa.RecordBatch | pa.Table], n_rows: int
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Split batches into slices of at most ``n_rows`` rows."""
    return (
        batch.slice(start, n_rows)
        for batch in batches
        for start in range(0, len(batch), n_rows)
    )


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused, and the Arrow and glibc allocators would retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def text_slices(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with roughly ``n_bytes`` of ``text`` each."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        slice_starts = np.flatnonzero(np.diff(byte_offsets // n_bytes, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
    release_memory()


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and boundary offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word, splitting on ASCII whitespace and text boundaries."""
    is_word_byte = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


class Limbs(NamedTuple):
    """Non-empty byte spans as 8-byte limbs: their ``values``, bytes ``left`` from each limb, and span ``offsets``."""

    values: np.ndarray
    left: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> "Limbs":
        """Split byte spans into limbs, zero-padding the last limb of each span."""
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        limb_at = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        n_limbs = (ends - starts + 7) >> 3
        positions = np.repeat(starts, n_limbs) + (concat_ranges(0, n_limbs) << 3)
        remaining = np.repeat(ends, n_limbs) - positions
        return cls(
            limb_at[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)],
            remaining,
            lengths_to_offsets(n_limbs),
        )


class SpanHash:
    """A keyed 64-bit hash of byte spans, with random secret keys generated per instance.

    Input text is untrusted, and an unkeyed hash this cheap could be inverted to craft collisions. Each job shares
    one instance across all its tasks, so retried tasks produce the same hashes.
    """

    def __init__(self):
        self._keys = np.frombuffer(secrets.token_bytes(16), np.uint64)

    def of_limbs(self, limbs: Limbs) -> np.ndarray:
        """Hash each limb with the keys and its position, then sum the hashes per span."""
        limb_hashes = mixed(
            mixed(limbs.values + self._keys[0])
            + limbs.left.astype(np.uint64) * (self._keys[1] | 1)
        )
        return np.add.reduceat(limb_hashes, limbs.offsets[:-1])

    def __call__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return self.of_limbs(Limbs.of(data, starts, ends))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def as_ragged_lists(arrays: list[np.ndarray]) -> pa.Array:
    """Convert one or more NumPy arrays of the same dtype to an Arrow list array."""
    offsets = lengths_to_offsets([len(array) for array in arrays])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate(arrays))
