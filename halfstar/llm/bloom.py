"""Blocked Bloom filters built from Spark expressions, and joins that use them to avoid shuffling most rows.

Each key sets a few bits in one 64-bit word, so filters are built with ``bit_or`` and probed with one lookup. Filter
size grows with the key count. To limit the data sent to tasks at once, filters are sharded and probed sequentially.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode_outer,
    expr,
    lit,
    percentile_approx,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from halfstar.llm.tables import as_doc_id
from halfstar.operators.lookup import HotKeys, attach
from halfstar.operators.measured import Measured
from halfstar.operators.partitioning import coalesce_for_sketches
from halfstar.sources.scratch import checkpoint, spill

BITS_PER_PROBE = 4
KEYS_PER_WORD = 4
# Limits each shard to 64 MB.
SHARD_WORDS = 2**23
PAGE_WORDS = 256


def bloom_word_index(key_hash: Column, n_words: int) -> Column:
    """Return the index of the filter word for a 64-bit hash."""
    return shiftrightunsigned(key_hash, 6 * BITS_PER_PROBE) % n_words


def bloom_bit_positions(key_hash: Column) -> list[Column]:
    """Return the bit positions (0 to 63) that a 64-bit hash sets in its word."""
    return [
        shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(BITS_PER_PROBE)
    ]


def bloom_bit_mask(key_hash: Column) -> Column:
    """Return the mask of bits that a 64-bit hash sets in its word."""
    one = lit(1).cast("bigint")
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bloom_bit_positions(key_hash)),
    )


def prevent_inlining(value: Column) -> Column:
    """Wrap a ``select`` expression so that Spark does not inline it into a later filter and recompute it."""
    return explode_outer(array(value))


def _count_shards(n_keys: int) -> int:
    return max(1, math.ceil(n_keys / (KEYS_PER_WORD * SHARD_WORDS)))


def _build_shard_predicates(words: DataFrame, by: str, n_shards: int) -> list[Column]:
    """Build exhaustive range predicates on ``by`` that shard ``words`` roughly evenly. Nulls go to the first shard."""
    if n_shards == 1:
        return [lit(True)]
    quantiles = percentile_approx(
        by, [shard / n_shards for shard in range(1, n_shards)], 100 * n_shards
    )
    shard_key = col(by)
    bounds = sorted(
        set(coalesce_for_sketches(words).select(quantiles).first()[0] or [0])
    )
    inner_ranges = (
        (shard_key >= low) & (shard_key < high) for low, high in pairwise(bounds)
    )
    return [
        shard_key.isNull() | (shard_key < bounds[0]),
        *inner_ranges,
        shard_key >= bounds[-1],
    ]


def folded(words: DataFrame, n_words: int) -> DataFrame:
    """Merge ``word, bits`` rows into one row with a ``words`` array of size ``n_words``, which callers must bound."""
    zero_words = words.sparkSession.range(n_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    all_words = words.selectExpr(f"word % {n_words} AS word", "bits").union(zero_words)
    paged = all_words.withColumn("page", expr(f"word div {PAGE_WORDS}")).repartition(
        "page"
    )
    merged = paged.groupBy("page", "word").agg(bit_or("bits").alias("bits"))
    pages = merged.groupBy("page").agg(
        expr("sort_array(collect_list(struct(word, bits))).bits AS bits")
    )
    return pages.selectExpr(
        "flatten(sort_array(collect_list(struct(page, bits))).bits) AS words"
    )


def _probe_filter(key_hash: Column, words: DataFrame, n_keys: int) -> Column:
    """Build a filter sized for ``n_keys`` from ``word, bits`` rows and test the hash against it."""
    n_words = 1 << (max(n_keys - 1, 0) // KEYS_PER_WORD).bit_length()
    shard = checkpoint(folded(words, n_words))
    return (
        bloom_bit_mask(key_hash).bitwiseAND(
            bitwise_not(shard.scalar()[bloom_word_index(key_hash, n_words).cast("int")])
        )
        == 0
    )


def split_by_bloom_filter(
    rows: DataFrame, key_hash: Column, words: DataFrame, n_keys: int, by: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches without shuffling them.

    ``words`` holds the ``word, bits`` set by ``n_keys`` hashes in a filter whose width is a power of two. Shards are
    ranges of the column ``by``, present in both tables. Each shard scans its own range, so data sorted by that column
    is read once. Results of earlier shards are materialised so that only one shard is in use at a time.
    """
    n_shards = _count_shards(n_keys)

    def probe_shard(predicate: Column) -> DataFrame:
        might_match = _probe_filter(
            col("_hash"), words.where(predicate), n_keys // n_shards
        )
        shard_rows = rows.where(predicate).select(
            "*", prevent_inlining(key_hash).alias("_hash")
        )
        return shard_rows.withColumn("_passed", might_match).drop("_hash")

    *earlier, last = _build_shard_predicates(words, by, n_shards)
    flagged = reduce(
        DataFrame.union,
        [*(spill(probe_shard(predicate)) for predicate in earlier), probe_shard(last)],
    )
    return flagged.where("_passed").drop("_passed"), flagged.where("NOT _passed").drop(
        "_passed"
    )


def _split_by_keys(
    rows: DataFrame, table: DataFrame, n_keys: int, keys: Sequence[str], by: str
) -> tuple[DataFrame, DataFrame]:
    key_hash = xxhash64(*keys)
    words = table.select(
        by,
        bloom_word_index(key_hash, SHARD_WORDS).alias("word"),
        bloom_bit_mask(key_hash).alias("bits"),
    )
    return split_by_bloom_filter(rows, key_hash, words, n_keys, by)


def prefilter_documents(
    docs: DataFrame, table: Measured, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into join candidates and non-matches, sharding by ``doc_id``. ``keys`` must include ``id_key``."""
    return _split_by_keys(
        docs,
        table.rows.withColumn("doc_id", as_doc_id("id_key")),
        table.n_rows,
        keys,
        "doc_id",
    )


def _union_unmatched(joined: DataFrame, unmatched: DataFrame, how: str) -> DataFrame:
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def join_documents(
    docs: DataFrame, table: Measured, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a table that matches few documents. Almost no unmatched text is shuffled, regardless of table size."""
    if table.fits_broadcast:
        return docs.join(table.join_side, list(keys), how)
    candidates, unmatched = prefilter_documents(docs, table, keys)
    return _union_unmatched(
        candidates.join(table.join_side, list(keys), how), unmatched, how
    )


def join_few(
    rows: DataFrame, table: Measured, on: Sequence[str] | HotKeys, how: str = "inner"
) -> DataFrame:
    """Join narrow rows to a table that matches few of them. Join keys must be non-null; ``HotKeys`` are salted.

    If the table is too large to broadcast, rows are prefiltered with a Bloom filter of its keys, provided they fit
    in one shard. Scanning unsorted rows once per shard would cost more than shuffling them.
    """
    keys = list(on.keys if isinstance(on, HotKeys) else on)

    def join_table(df: DataFrame) -> DataFrame:
        return (
            attach(df, table, on, how)
            if isinstance(on, HotKeys)
            else df.join(table.join_side, keys, how)
        )

    if table.fits_broadcast or _count_shards(table.n_rows) > 1:
        return join_table(rows)
    candidates, unmatched = _split_by_keys(
        rows, table.rows, table.n_rows, keys, keys[0]
    )
    return _union_unmatched(join_table(candidates), unmatched, how)
