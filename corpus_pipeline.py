"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
rows of ``docs`` with their columns unchanged, including any extra columns. Null text is treated as empty, texts are
never truncated, ties are broken by ascending ``doc_id`` (nulls last), and empty input produces empty output. Each
stage documents how it handles duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm.exact_dedup import drop_exact_duplicates
from halfstar.llm.jaccard_join import drop_near_duplicates
from halfstar.llm.jobs import (
    RECIPE,
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    TOXIC_SCORE,
    train_toxicity_model,
)
from halfstar.llm.mixing import plan_mixture
from halfstar.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from halfstar.llm.shingles import Similarity
from halfstar.llm.tables import read_corpus_table
from halfstar.llm.tokens import Encoder
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.store import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier trained on the labelled data in ``sf_dir``. Rows are scored independently."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs, TOXIC_SCORE)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text. Duplicate rows are also reduced to one."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, including any duplicates of that row."""
    return drop_near_duplicates(docs, Similarity(n_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the target domain, language and source proportions. Duplicate rows are sampled identically."""
    return plan_mixture(docs, Encoder(spark), RECIPE).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including duplicates, and return packed sequences with their 16-bit ``ids`` and pieces."""
    pieces = split_into_pieces(docs, Encoder(spark), SEQUENCE_TOKENS, SEQUENCE_END_ID)
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_TOKENS))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written under its stage name and read back."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
