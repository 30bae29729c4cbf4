"""Test documents and vectors. All texts, including the deliberate edge cases, are synthetic."""

import math
import os
import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from halfstar.sources.scratch import create_literal_table

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row id_key text_key digest serial score epoch budget domain draw left size n n_tokens start length ids "
    "component_id sequence_id offset host rule rank list _hash _salt part state after given symbols count point group "
    "width word bits place"
).split() + ["a.b", "two words"]
# The second word was crafted to collide with the first under an unkeyed sum of mixed 8-byte limbs.
HASH_COLLISION_WORDS = ["responsibilities", "feboqtkhnb4rdy5#"]
INVALID_VECTORS = (
    None,
    [None],
    [1.0, None],
    [math.nan, 1.0],
    [None, math.nan],
    [math.inf, 1.0],
    [-math.inf, 1.0],
)


def generate_text(seed: int | str, n_words: int) -> str:
    """Generate a sequence of random words that is unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdgklmnprstéß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int | str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@cache
def odd_rows() -> tuple[tuple, ...]:
    """Return ``doc_id, text`` edge cases: nulls, empty and very long texts, non-Latin text, duplicate rows and IDs."""
    return (
        (-5, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c"),
        (3, "One"),
        (
            4,
            "İstanbul ΣΑΣ é 日本語のテキスト 😀 x y z\x1fw\x00 it's 42!? <|endoftext|>",
        ),
        (5, generate_text("long", 60_000)),
        (6, generate_text("repeated", 70)),
        (6, generate_text("repeated", 70)),
        (7, generate_text("same id", 30)),
        (7, generate_text("other text", 30)),
        (None, generate_text("no id", 80)),
        (None, None),
        (2**40, generate_text("no id", 80)),
        *enumerate(HASH_COLLISION_WORDS, start=2**41),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition into three partitions and add columns whose names conflict with the operators' own."""
    extra_columns = (
        lit("theirs").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.repartition(3).select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``doc_id, text`` and optional ``lang, source`` values, plus conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(
        create_literal_table(
            spark, padded_rows, "doc_id bigint, text string, lang string, source string"
        )
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``vec_id, embedding``, plus conflicting columns."""
    return with_conflicting_columns(
        create_literal_table(spark, rows, "vec_id bigint, embedding array<float>")
    )


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders null IDs last."""
    return float("inf") if doc_id is None else doc_id


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def library_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    """Encode the full text directly with the tokenizers library and return its token IDs."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
