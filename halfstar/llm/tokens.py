"""Text encoding with a ``tokenizers`` tokenizer file.

The library processes about 1 MB/s. Most words repeat, so if a tokenizer encodes each word independently of its
neighbours, each worker encodes a word once and caches its token ids.
"""

import gc
import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain
from pathlib import Path
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from halfstar.llm.arrays import (
    Limbs,
    SpanHash,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    get_utf8_buffers,
    find_word_spans,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Per worker, the hash slots take 16 MB, and the entry, word byte and token id buffers take up to 16 MB each.
WORD_SLOTS = 2**22
REMEMBERED_WORDS = 2**20
REMEMBERED_LIMBS = 2**21
REMEMBERED_IDS = 2**22
# A worker releases its cache after being idle for this long.
IDLE_SECONDS = 3

LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
STOPS = ".,;:!?"
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([{STOPS}]*)")
# A fast path is used only if it produces the same token ids as the library for this text.
PROBE = f" It's 12\tWords.\r\n\n(naïve)  e\u0301 \u0301x\x0b日本語\x0c... Stop{STOPS} {LETTERS} {' '.join(LETTERS)} "


def _flatten_ids(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), np.uint32), lengths_to_offsets(
        [len(ids) for ids in lists]
    )


class _AppendBuffer:
    """A preallocated array that supports appending."""

    def __init__(self, capacity: int, dtype: np.dtype | type):
        self.values = np.zeros(capacity, dtype)
        self.n_used = 0

    def has_room(self, count: int) -> bool:
        return self.n_used + count <= len(self.values)

    def append(self, values: np.ndarray) -> int:
        """Append values, growing the buffer if needed, and return their start offset."""
        if not self.has_room(len(values)):
            self.values = np.concatenate(
                [self.values[: self.n_used], values], dtype=self.values.dtype
            )
        start, self.n_used = self.n_used, self.n_used + len(values)
        self.values[start : self.n_used] = values
        return start


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    """Load the tokenizer once per worker, because each discarded instance leaks a few megabytes."""
    return Tokenizer.from_str(definition)


class _WordCache:
    """A tokenizer with a direct-mapped cache of encoded words.

    The hash only selects the slot. The slot's entry holds the offsets and lengths of the word's bytes and token
    ids, and a lookup is a hit only if all of the word's bytes match the cached ones.
    """

    def __init__(self, definition: str):
        self._tokenizer = _load_tokenizer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._spelling = {
            ord(character): self._spelled(character) for character in LETTERS + STOPS
        }
        encoders = (self._shortcut_ids, self._library_ids)
        self._word_ids = next(
            (
                encoder
                for encoder in encoders
                if self._matches_library(map(encoder, PROBE.split()))
            ),
            None,
        )

        self._hash = SpanHash()
        self._slots = np.zeros(WORD_SLOTS, np.int32)
        self._entries = _AppendBuffer(REMEMBERED_WORDS, np.dtype((np.int32, 4)))
        self._limbs = _AppendBuffer(REMEMBERED_LIMBS, np.uint64)
        self._ids = _AppendBuffer(REMEMBERED_IDS, np.uint32)
        self._forget()

    def _forget(self) -> None:
        """Clear the cache by pointing every slot at the empty-word sentinel entry, which never matches."""
        self._slots[:] = self._limbs.n_used = self._ids.n_used = 0
        self._entries.n_used = 1

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _matches_library(self, ids_by_word: Iterable[list[int]]) -> bool:
        return list(chain.from_iterable(ids_by_word)) == self._library_ids(PROBE)

    def _spelled(self, character: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a character."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        character = normalizer.normalize_str(character) if normalizer else character
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(character))
            if pre_tokenizer
            else character
        )

    def _shortcut_ids(self, word: str) -> list[int]:
        """Encode a plain word directly with the model, skipping the earlier stages, which take four times as long."""
        if not (match := PLAIN_WORD.fullmatch(word)):
            return self._library_ids(word)
        return [
            token.id
            for part in match.groups()
            if part
            for token in self._merge(part.translate(self._spelling))
        ]

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache distinct words, and return their cache entries."""
        data, offsets = get_utf8_buffers(words)
        limbs = Limbs.of(data, offsets[:-1], offsets[1:])
        ids, id_offsets = _flatten_ids(
            [self._word_ids(word) for word in words.to_numpy(zero_copy_only=False)]
        )
        word_spans = self._limbs.append(limbs.values) + limbs.offsets[:-1], np.diff(
            offsets
        )
        entries = np.column_stack(
            [*word_spans, self._ids.append(ids) + id_offsets[:-1], np.diff(id_offsets)]
        )
        self._slots[self._hash.of_limbs(limbs) % WORD_SLOTS] = self._entries.append(
            entries
        ) + np.arange(len(entries))
        return entries

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._word_ids is None:
            return _flatten_ids([self._library_ids(text) for text in texts.to_pylist()])
        if not all(
            buffer.has_room(len(buffer.values) // 16)
            for buffer in (self._entries, self._limbs, self._ids)
        ):
            self._forget()

        data, offsets = get_utf8_buffers(texts)
        starts, ends = find_word_spans(data, offsets)
        limbs = Limbs.of(data, starts, ends)
        lengths = ends - starts
        slots = (self._hash.of_limbs(limbs) % WORD_SLOTS).astype(np.int64)
        entries = self._entries.values.take(self._slots[slots], axis=0)
        cached_limbs = self._limbs.values.take(
            concat_ranges(entries[:, 0], np.diff(limbs.offsets)), mode="clip"
        )
        is_mismatch = np.logical_or.reduceat(
            cached_limbs != limbs.values, limbs.offsets[:-1]
        )

        misses = np.flatnonzero(is_mismatch | (entries[:, 1] != lengths))
        missed_words = to_binary_array(
            data[concat_ranges(starts[misses], lengths[misses])],
            lengths_to_offsets(lengths[misses]),
        )
        new_words = missed_words.cast(pa.string()).dictionary_encode()
        entries[misses] = self._learn(new_words.dictionary)[
            new_words.indices.to_numpy()
        ]
        ids = self._ids.values[concat_ranges(entries[:, 2], entries[:, 3])]
        return ids, lengths_to_offsets(entries[:, 3])[np.searchsorted(starts, offsets)]


class _ExpiringCache:
    """A ``_WordCache`` that is built lazily and released when idle, to free memory for later jobs.

    Expiry uses a timer because a task cannot tell whether it is the last encoding task on its worker.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._words = None
        self._timer = None

    def _expire(self) -> None:
        self._words = None
        gc.collect()
        release_memory()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._timer:
            self._timer.cancel()
        # Keep a local reference, because a timer that has just fired may still clear the attribute.
        self._words = cache = self._words or _WordCache(self._definition)
        try:
            return cache.encode(texts)
        finally:
            self._timer = Timer(IDLE_SECONDS, self._expire)
            self._timer.daemon = True
            self._timer.start()


@lru_cache(maxsize=1)
def _get_worker_cache(definition: str) -> _ExpiringCache:
    """Return the worker's cache, which is reused across tasks while the same tokenizer stays in use."""
    return _ExpiringCache(definition)


def _max_token_id(definition: dict) -> int:
    vocabulary = definition["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max(chain(ids, (token["id"] for token in definition["added_tokens"])))


class Encoder:
    """A broadcast tokenizer for use in Spark tasks. Only the driver needs the tokenizer file.

    ``path`` defaults to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory. Texts are encoded without
    truncation or added special tokens. ``dtype`` is the narrowest type that holds every token id.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        self.dtype = np.dtype(
            "<u2" if _max_token_id(json.loads(definition)) < 2**16 else "<u4"
        )
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` after each text, and the text boundary offsets."""
        ids, offsets = _get_worker_cache(self._definition.value).encode(texts)
        ids_with_eos = np.insert(
            ids.astype(self.dtype), offsets[1:], self.dtype.type(eos_id)
        )
        return ids_with_eos, offsets + np.arange(len(offsets))
