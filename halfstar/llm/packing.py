"""Pack documents into training sequences, splitting only those longer than a sequence (Ding et al., 2024).

Only the length histogram is collected to the driver. The resulting plan (``packing_plan``) has numbered slots for
each length, and the n-th piece of a given length is assigned to the n-th slot.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    row_number,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from halfstar.functions.hashing import hash_bucket
from halfstar.llm.arrays import BATCH_BYTES, to_binary_array, concat_ranges, text_slices
from halfstar.llm.packing_plan import Configuration, plan_sequences
from halfstar.llm.tables import wrap_in_struct, text_or_empty
from halfstar.llm.tokens import Encoder
from halfstar.operators.measured import checkpoint_and_measure
from halfstar.session import arrow_batches_of
from halfstar.sources.scratch import create_literal_table, spill

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
SLOT_SCHEMA = "length bigint, first_rank bigint, n_slots bigint, each int, first_sequence bigint, first_offset bigint"


def split_into_pieces(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int,
    end_id: int,
    dtype: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds integers of ``dtype`` (the encoder's by
    default). Null or empty text yields only ``end_id``, and only documents longer than ``capacity`` are split.
    Duplicate rows and null ids are retained. Other columns are ignored, and empty input produces no pieces.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            token_ids, offsets = encoder.encode(batch["text"], end_id)
            n_pieces = -(np.diff(offsets) // -capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            bounds = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": to_binary_array(
                        token_ids.astype(dtype or token_ids.dtype), bounds
                    ),
                }
            )

    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(tokenize_and_split, PIECE_SCHEMA)


def _slots(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield a ``SLOT_SCHEMA`` row per configuration and length; ``each`` is that length's slot count per sequence."""
    n_sequences, next_rank = 0, Counter()
    for lengths, copies in plan.items():
        offset = 0
        for length, group in groupby(lengths):
            per_sequence = len(list(group))
            yield length, next_rank[
                length
            ], per_sequence * copies, per_sequence, n_sequences, offset
            next_rank[length] += per_sequence * copies
            offset += per_sequence * length
        n_sequences += copies


def _rank_within_length(df: DataFrame, histogram: DataFrame) -> DataFrame:
    """Add a zero-based rank within each ``length``. Bucket count and size scale with the square root of its row count."""
    n_buckets = ceil(sqrt("count") / 8)
    bucketed = df.join(histogram, "length").withColumn(
        "bucket", hash_bucket(n_buckets, "draw")
    )
    prior_count = F.sum(F.count("*")).over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.count("*")
    offsets = checkpoint_and_measure(
        bucketed.groupBy("length", "bucket").agg(prior_count.alias("base"))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "bucket").orderBy("row")
    )
    return bucketed.join(offsets.join_side, ["length", "bucket"]).withColumn(
        "rank", col("base") + local_rank - 1
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack pieces into sequences of ``capacity`` tokens, assigning a zero-based ``sequence_id`` and ``offset``.

    Each piece must have a ``length`` between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns are
    replaced, and all others are preserved. Pieces of equal length, including duplicates, are interchangeable and
    each get their own slot. Empty input produces no sequences.
    """
    with arrow_batches_of(pieces.sparkSession, BATCH_BYTES):
        staged = spill(
            wrap_in_struct(
                pieces, col("length").cast("bigint"), xxhash64("*").alias("draw")
            )
        )
    counts = staged.groupBy("length").count().limit(capacity + 1).collect()
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in counts:
        if length not in range(1, capacity + 1):
            raise ValueError(
                f"a piece of length {length} cannot be packed into sequences of {capacity}"
            )
        demand[length] = count

    # Safe to broadcast: both tables are bounded by the capacity, with one row per length and a few per solver step.
    spark = pieces.sparkSession
    histogram = create_literal_table(spark, counts, "length bigint, count bigint")
    slots = create_literal_table(spark, _slots(plan_sequences(demand)), SLOT_SCHEMA)
    candidates = _rank_within_length(staged, broadcast(histogram)).join(
        broadcast(slots), "length"
    )
    assigned = candidates.withColumn("slot", col("rank") - col("first_rank")).where(
        "slot >= 0 AND slot < n_slots"
    )
    position_cols = {
        "sequence_id": expr("first_sequence + slot div each"),
        "offset": expr("first_offset + slot % each * length"),
    }
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in position_cols
    ]
    return assigned.select(
        *passthrough_cols,
        *(column.alias(name) for name, column in position_cols.items()),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one ``sequence_id, n_tokens, doc_ids, pieces, lengths, ids`` row per sequence."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length"))
    ).alias("held")
    token_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces, token_ids
    )
    metadata_exprs = (
        "held.doc_id AS doc_ids",
        "held.piece AS pieces",
        "held.length AS lengths",
    )
    return sequences.selectExpr("sequence_id", "n_tokens", *metadata_exprs, "ids")
