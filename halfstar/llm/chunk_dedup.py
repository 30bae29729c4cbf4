"""Cross-document passage deduplication using content-defined chunking.

A rolling gear hash (Xia et al., 2014) is computed over the bytes of each text. Chunks start at its local minima, so
boundaries depend only on nearby content: an insertion does not shift distant boundaries, and a passage is chunked
the same way at any position, in any script. Individual chunks can repeat by chance, so deduplication compares
passage digests instead. Each chunk starts a passage: the shortest run of consecutive chunks with enough words.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    length,
    lit,
    min_by,
    sort_array,
    struct,
    substr,
    when,
    zip_with,
)

from halfstar.llm.arrays import (
    GOLDEN_GAMMA,
    SpanHash,
    mixed,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
    get_utf8_buffers,
    find_word_spans,
)
from halfstar.llm.bloom import join_documents, join_few
from halfstar.llm.tables import ROW_KEYS, as_doc_id, row_keys, text_or_empty
from halfstar.operators.lookup import HotKeys
from halfstar.operators.measured import checkpoint_and_measure
from halfstar.sources.scratch import spill

# A byte no longer affects a 16-bit gear hash after 16 shifts.
GEAR_TABLE = mixed(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint16)
GEAR_WINDOW_BYTES = 16
# Hash penalties: split inside a word only if no word starts nearby, and never split inside a character.
INSIDE_WORD = np.int32(2**16)
NEVER = np.int32(2**17)
MAX_CHAR_BYTES = 4
# UTF-8 lead bytes of kana and ideographs, which count as one word each.
UNSPACED_LEAD_BYTE_RANGE = 0xE3, 0xE9
# Bytes per word used to estimate word counts for other text without spaces.
LONG_WORD_BYTES = 12
PASSAGE_SCHEMA = (
    "id_key bigint, text_key bigint, start int, end int, first_start int, digest bigint"
)
SPAN_FIELDS = "start", "end", "source_id", "source_start"


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at each byte, doubling the window to avoid a per-byte loop."""
    hashes = GEAR_TABLE[data]
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def _find_local_minima(values: np.ndarray, radius: int) -> np.ndarray:
    """Return positions with no smaller value within ``radius``, skipping ties within ``radius`` of the last kept."""
    window_min = np.pad(values, radius, constant_values=NEVER)
    width = 1
    while step := min(width, 2 * radius + 1 - width):
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    positions = np.flatnonzero((values == window_min) & (values < NEVER))
    selected = np.diff(positions, prepend=-radius - 1) > radius
    last_position = 0
    for index in np.flatnonzero(~selected).tolist():
        last_position = positions[index - 1] if selected[index - 1] else last_position
        selected[index] = positions[index] - last_position > radius
    return positions[selected]


class Chunks(NamedTuple):
    """Per-chunk arrays: text index, start and end offsets in code points, word count and digest."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    n_words: np.ndarray
    digests: np.ndarray


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks of ``min_bytes`` to ``max_bytes``, averaging about twice ``min_bytes``."""

    min_bytes: int = 16
    max_bytes: int = 128
    digest: SpanHash = field(default_factory=SpanHash)

    def __post_init__(self):
        if self.min_bytes < GEAR_WINDOW_BYTES or self.max_bytes < 3 * self.min_bytes:
            raise ValueError(
                f"the smallest chunk needs {GEAR_WINDOW_BYTES} bytes, and the largest three times the smallest"
            )

    def _with_forced_cuts(
        self, cuts: np.ndarray, is_char_start: np.ndarray
    ) -> np.ndarray:
        """Add cut points to split the rare oversized chunks that contain no local hash minimum."""
        lengths = np.diff(cuts)
        step = self.max_bytes - self.min_bytes - MAX_CHAR_BYTES
        n_forced = np.where(
            lengths > self.max_bytes, (lengths - self.min_bytes) // step, 0
        )
        forced_cuts = np.repeat(cuts[:-1], n_forced) + step * concat_ranges(1, n_forced)
        for _ in range(MAX_CHAR_BYTES - 1):
            forced_cuts -= ~is_char_start[forced_cuts]
        return np.sort(np.concatenate([cuts, forced_cuts]))

    def cut(self, texts: pa.Array) -> Chunks:
        """Split texts into ordered chunks. A text under ``min_bytes`` yields one chunk; an empty text yields none."""
        data, offsets = get_utf8_buffers(texts)
        is_char_start = (data & 0xC0) != 0x80
        is_word_start = (data >= UNSPACED_LEAD_BYTE_RANGE[0]) & (
            data <= UNSPACED_LEAD_BYTE_RANGE[1]
        )
        is_word_start[find_word_spans(data, offsets)[0]] = True

        priorities = np.where(
            is_char_start,
            np.roll(compute_gear_hashes(data), 1) + INSIDE_WORD * ~is_word_start,
            NEVER,
        )
        near_boundary = (
            offsets[:, None] + np.arange(1 - self.min_bytes, self.min_bytes)
        ).ravel()
        priorities[
            near_boundary[(near_boundary >= 0) & (near_boundary < len(data))]
        ] = NEVER
        cuts = np.sort(
            np.concatenate(
                [np.unique(offsets), _find_local_minima(priorities, self.min_bytes - 1)]
            )
        )
        cuts = self._with_forced_cuts(cuts, is_char_start)

        starts, ends = cuts[:-1], cuts[1:]
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        char_offsets = lengths_to_offsets(
            np.add.reduceat(is_char_start, starts, dtype=np.int32)
        )
        text_starts = char_offsets[np.searchsorted(text_idx, text_idx)]
        n_words = np.maximum(
            np.add.reduceat(is_word_start, starts, dtype=np.int32),
            (ends - starts) // LONG_WORD_BYTES,
        )
        digests = self.digest(data, starts, ends)
        return Chunks(
            text_idx,
            char_offsets[:-1] - text_starts,
            char_offsets[1:] - text_starts,
            n_words,
            digests,
        )


def _extract_passages(
    batch: pa.RecordBatch, chunker: Chunker, min_words: int
) -> pa.RecordBatch:
    """Extract the passage starting at each chunk, plus a copy of each text's last one extended over any short tail."""
    chunks = chunker.cut(batch["text"])
    word_offsets = lengths_to_offsets(chunks.n_words)
    text_ends = np.searchsorted(chunks.texts, chunks.texts, "right")
    end_idx = np.searchsorted(word_offsets, word_offsets[:-1] + min_words)
    start_idx = np.flatnonzero(end_idx <= text_ends)
    tail_idx = start_idx[
        (np.diff(chunks.texts[start_idx], append=-1) != 0)
        & (end_idx[start_idx] < text_ends[start_idx])
    ]
    start_idx, end_idx = np.concatenate([start_idx, tail_idx]), np.concatenate(
        [end_idx[start_idx], text_ends[tail_idx]]
    )

    digests = np.zeros(len(start_idx), np.uint64)
    for step in range((end_idx - start_idx).max(initial=0)):
        active = np.flatnonzero(start_idx + step < end_idx)
        digests[active] = mixed(
            digests[active] + chunks.digests[start_idx[active] + step]
        )
    text_idx = chunks.texts[start_idx]
    starts = chunks.starts[start_idx].astype(np.int32)
    _, first_idx, inverse = np.unique(
        digests + text_idx.astype(np.uint64), return_index=True, return_inverse=True
    )
    offsets = {
        "start": starts,
        "end": chunks.ends[end_idx - 1].astype(np.int32),
        "first_start": starts[first_idx[inverse]],
    }
    keys = {key: batch[key].take(text_idx) for key in ROW_KEYS}
    return pa.record_batch(keys | offsets | {"digest": digests.view(np.int64)})


def _find_duplicate_spans(passages: DataFrame) -> DataFrame:
    """Find each document's spans that also occur under a smaller id, as one array per field in ``SPAN_FIELDS``."""
    source_aggs = F.min("id_key").alias("source"), min_by(
        "first_start", "id_key"
    ).alias("source_start")
    repeated = checkpoint_and_measure(
        passages.groupBy("digest")
        .agg(*source_aggs, count("*").alias("n"))
        .where("n > 1")
    )
    sources = repeated.select("digest", "source", "source_start")
    hot_keys = HotKeys(repeated.rows, "digest", counted_by="n")
    matches = join_few(passages.drop("first_start"), sources, hot_keys).where(
        "id_key > source"
    )
    duplicates = matches.selectExpr(
        *ROW_KEYS, "start", "end", "source", "source_start - start AS shift"
    )

    # Merge overlapping passages into one span only if they are also contiguous in the source document.
    window = Window.partitionBy(*ROW_KEYS).orderBy("start", "end")
    segments = duplicates.withColumn(
        "covered", lag("end", default=0).over(window)
    ).where("covered < end")
    alignment = struct("source", "shift")
    is_span_start = (col("start") > col("covered")) | ~alignment.eqNullSafe(
        lag(alignment).over(window)
    )
    with_span_id = segments.withColumn("opens", is_span_start).withColumn(
        "span", count_if("opens").over(window)
    )
    bounds = expr("min(greatest(start, covered)) AS start"), F.max("end").alias("end")
    spans = with_span_id.groupBy(*ROW_KEYS, "span", "source", "shift").agg(*bounds)
    span = struct(
        "start",
        "end",
        as_doc_id("source").alias("source_id"),
        expr("start + shift AS source_start"),
    )
    spans_by_doc = spans.groupBy(*ROW_KEYS).agg(
        sort_array(collect_list(span)).alias("spans")
    )
    return spans_by_doc.select(*ROW_KEYS, *(f"spans.{name}" for name in SPAN_FIELDS))


def remove_duplicate_passages(
    docs: DataFrame, min_words: int = 25, chunker: Chunker | None = None
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``removed_chars`` and ``removed_spans`` for every row.

    A run of chunks with at least ``min_words`` words is removed if the same run occurs under a smaller ``doc_id``.
    Chunks that straddle a passage's boundaries are kept (about ten words in total), so the default suits passages of
    fifty words or more. Each span is ``start, end, source_id, source_start``, in code points of the original texts,
    with ``end`` exclusive. The source contains the span verbatim, so every text can be reconstructed.

    Texts are never truncated, and null text is returned as an empty string. Passages are not deduplicated within a
    text or between rows with the same id, whether or not those rows are identical. Null ids sort last.
    Other columns are ignored, and empty input produces empty output.
    """
    chunker = chunker or Chunker()

    def iter_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_passages(batch, chunker, min_words)
            for batch in text_slices(batches)
        )

    texts = docs.select("doc_id", text_or_empty().alias("text"), *row_keys())
    spans = checkpoint_and_measure(
        _find_duplicate_spans(spill(texts.mapInArrow(iter_passages, PASSAGE_SCHEMA)))
    )
    retained_segments = zip_with(
        array_prepend("end", 0),
        array_append("start", length("text")),
        lambda start, end: substr("text", start + 1, end - start),
    )
    removed_spans = coalesce(arrays_zip(*SPAN_FIELDS), array())
    return join_documents(texts, spans, ROW_KEYS, "left").select(
        "doc_id",
        when(col("start").isNull(), col("text"))
        .otherwise(array_join(retained_segments, ""))
        .alias("text"),
        aggregate(
            removed_spans,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("removed_chars"),
        removed_spans.alias("removed_spans"),
    )
