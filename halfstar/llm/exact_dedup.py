"""Two-pass exact deduplication with a Bloom filter, using only native Spark expressions.

The first pass adds each text's hash to a filter that is sized by row count and split into pages. Each partition
builds its own pages, which track whether a bit was set once or more than once, and only the pages are shuffled and
merged. The second pass tests each row against the bits set more than once. Only duplicate candidates are shuffled
and compared by SHA-256; all other rows skip the shuffle.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to a single space. Null text is
treated as empty, and texts are hashed in full regardless of length. Each duplicate group keeps the row with the
smallest ``doc_id``, nulls last. Exactly one row is kept on a tie, even if the rows are identical. Empty input
produces an empty result.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from halfstar.llm.bloom import (
    BITS_PER_PROBE,
    bloom_bit_positions,
    split_by_bloom_filter,
    prefilter_documents,
    bloom_word_index,
)
from halfstar.llm.tables import (
    ROW_KEYS,
    as_doc_id,
    wrap_in_struct,
    row_keys,
    text_or_empty,
)
from halfstar.operators.lookup import HotKeys, attach
from halfstar.operators.measured import checkpoint_and_measure
from halfstar.operators.ranking import get_top_k_per_group
from halfstar.sources.scratch import spill

# Match whitespace runs except a single space, where the replacement would be a no-op.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
# The filter has one to two words per row. These set its minimum page count and maximum words per page.
MIN_PAGES = 16
MAX_PAGE_WORDS = 2**18


def text_digest() -> Column:
    """Return the SHA-256 of a document's normalised text as lowercase hex."""
    return sha2(regexp_replace(text_or_empty(), IRREGULAR_WHITESPACE_PATTERN, " "), 256)


def _to_sparse_page(grouped: GroupedData, bit_positions: Column) -> DataFrame:
    """Encode each page as a sorted list of set bit positions (``places``), since pages are mostly empty.

    A position appears once if it was set once, and twice if it was set more than once.
    """
    pages = grouped.agg(sort_array(bit_positions).alias("places"))
    return pages.selectExpr(
        "page",
        "filter(places, (place, at) -> NOT place <=> get(places, at - 2)) AS places",
    )


def build_partition_pages(df: DataFrame, words_per_page: int) -> DataFrame:
    """Build each partition's local filter pages (``page, places``) from the ``word`` and ``hash`` columns."""
    page = expr(f"word div {words_per_page} AS page")
    word_offset = expr(f"int(word % {words_per_page})")
    bit_positions = array_distinct(
        array(*(64 * word_offset + bit for bit in bloom_bit_positions(col("hash"))))
    )
    bits = df.withColumn("origin", spark_partition_id()).select(
        "origin", page, explode(bit_positions).alias("at")
    )
    return _to_sparse_page(bits.groupBy("origin", "page"), collect_list("at"))


def find_duplicate_bits(pages: DataFrame, words_per_page: int) -> DataFrame:
    """Merge the pages and return ``word, bits`` for the bits set by more than one row."""
    merged = _to_sparse_page(pages.groupBy("page"), flatten(collect_list("places")))
    duplicate_positions = merged.selectExpr(
        "page",
        "explode(filter(places, (place, at) -> place = get(places, at - 1))) AS place",
    )
    words = duplicate_positions.groupBy(
        "page", expr(f"page * {words_per_page} + place div 64 AS word")
    )
    return words.agg(expr("bit_or(shiftleft(1L, place % 64)) AS bits")).drop("page")


def split_duplicate_candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into duplicate candidates and rows known to be unique, both as ``id_key, serial, digest``."""
    n_words = max(MIN_PAGES, 1 << docs.count().bit_length())
    words_per_page = min(n_words // MIN_PAGES, MAX_PAGE_WORDS)
    hashed = docs.select(row_keys()[0], text_digest().alias("digest")).withColumn(
        "hash", xxhash64("digest")
    )
    sorted_by_word = hashed.withColumn(
        "word", bloom_word_index(col("hash"), n_words)
    ).sortWithinPartitions("word")
    # Serial numbers distinguish identical rows. Materialise them so that a task retry cannot change them.
    numbered = spill(sorted_by_word.withColumn("serial", monotonically_increasing_id()))

    duplicate_bits = checkpoint_and_measure(
        find_duplicate_bits(
            build_partition_pages(numbered, words_per_page), words_per_page
        ),
        n_bits=F.sum(bit_count("bits")),
    )
    splits = split_by_bloom_filter(
        numbered,
        col("hash"),
        duplicate_bits.rows,
        (duplicate_bits.totals["n_bits"] or 0) // BITS_PER_PROBE,
        by="word",
    )
    return tuple(split.select("id_key", "serial", "digest") for split in splits)


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every input row. Other columns are ignored."""
    candidates, unique_docs = split_duplicate_candidates(docs)
    first_per_digest = candidates.groupBy("digest").agg(
        F.min(struct("id_key", "serial")).alias("kept"), count("*").alias("n")
    )
    groups = checkpoint_and_measure(
        first_per_digest.selectExpr(
            "digest", "kept.id_key AS keep_key", "kept.serial AS keep_serial", "n"
        )
    )
    joined = attach(candidates, groups, HotKeys(groups.rows, "digest", counted_by="n"))
    singletons = unique_docs.selectExpr(
        "*", "id_key AS keep_key", "serial AS keep_serial", "1L AS n"
    )
    return joined.unionByName(singletons).select(
        as_doc_id("id_key").alias("doc_id"),
        as_doc_id("keep_key").alias("keep_id"),
        col("n").alias("group_size"),
        (col("serial") == col("keep_serial")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the deduplicated rows, preserving all input columns regardless of their names."""
    candidate_ids = checkpoint_and_measure(
        split_duplicate_candidates(docs)[0].select("id_key")
    )
    candidates, unique_docs = prefilter_documents(
        wrap_in_struct(docs, "doc_id", row_keys()[0]), candidate_ids, ["id_key"]
    )
    hashed = candidates.select("row", "doc_id", "row.text").select(
        "row", *row_keys(), text_digest().alias("digest")
    )
    return unique_docs.select("row.*").union(
        get_top_k_per_group(hashed, ["digest"], ROW_KEYS, 1).select("row.*")
    )
