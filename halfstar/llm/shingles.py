"""Word shingling and Jaccard similarity threshold calculations."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import (
    SpanHash,
    mixed,
    lengths_to_offsets,
    concat_ranges,
    get_utf8_buffers,
    find_word_spans,
)


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: a Jaccard similarity of at least ``percent`` over shingles of ``n_words`` words."""

    n_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must be from 1 to 100 percent"
            )

    @property
    def close_percent(self) -> int:
        """The Jaccard threshold for a set to count as close to an anchor, roughly that of a two-hop match."""
        return max(self.percent**2 // 100, 50)

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum number of shingles that a set of this size shares with any near-duplicate."""
        return (self.percent * size + 99) // 100

    def sets(self, texts: pa.Array, word_hash: SpanHash) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes in ascending order.

        Text is split on ASCII whitespace, and only ASCII letters are lowercased. Text with fewer than
        ``n_words`` words yields a single shingle, and text with no words yields none.
        """
        data, offsets = get_utf8_buffers(pc.ascii_lower(texts))
        starts, ends = find_word_spans(data, offsets)
        word_hashes = np.append(
            word_hash(data, starts, ends), np.zeros(self.n_words, np.uint64)
        )
        bounds = np.searchsorted(starts, offsets)
        n_shingles = np.maximum(np.diff(bounds) - self.n_words + 1, np.diff(bounds) > 0)

        shingle_starts = concat_ranges(bounds[:-1], n_shingles)
        n_remaining = np.repeat(bounds[1:], n_shingles) - shingle_starts
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for position in range(self.n_words):
            hashes = mixed(
                hashes
                + word_hashes[shingle_starts + position] * (position < n_remaining)
            )
        return [
            _sorted_unique(doc_hashes)
            for doc_hashes in np.split(
                hashes.view(np.int64), lengths_to_offsets(n_shingles)[1:-1]
            )
        ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_duplicate = values[1:] == values[:-1]
    return values[np.append(True, ~is_duplicate)] if is_duplicate.any() else values
