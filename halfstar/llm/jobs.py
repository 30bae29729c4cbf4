"""Jobs that run each corpus operator with production settings on its table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from halfstar.llm.chunk_dedup import remove_duplicate_passages
from halfstar.llm.dialogue_repair import repair_conversations, repaired_turns
from halfstar.llm.exact_dedup import mark_exact_duplicates
from halfstar.llm.exact_search import (
    build_approximation_file,
    find_top_k_inner_products,
)
from halfstar.llm.jaccard_join import cluster_similar_documents
from halfstar.llm.mixing import MixtureConfig, plan_mixture
from halfstar.llm.packing import split_into_pieces, pack_pieces
from halfstar.llm.secret_scan import BASE_RULES, DEFAULT_RULES, find_secrets
from halfstar.llm.shingles import Similarity
from halfstar.llm.tables import read_corpus_table
from halfstar.llm.token_files import read_token_files, write_token_files
from halfstar.llm.tokens import Encoder
from halfstar.llm.toxicity import ToxicityModel, fit_toxicity
from halfstar.llm.url_filter import classify_urls, create_rule_table
from halfstar.llm.vector_index import build_index
from halfstar.llm.vector_search import find_nearest_neighbours
from halfstar.llm.vectors import quantize_vectors
from halfstar.llm.whitening import fit_whitening
from halfstar.sources.scratch import resolve_output_dir

FILE_END_ID = 2
SEQUENCE_END_ID = 0
SEQUENCE_TOKENS = 2048
TOXIC_SCORE = 0.3
JOIN_SIMILARITY = Similarity(n_words=4, percent=85)
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
RECIPE = MixtureConfig(
    domains={
        **dict.fromkeys(["src1", "src2", "src3"], "reference"),
        **dict.fromkeys(["src4", "src5", "src6", "src7"], "books"),
        **dict.fromkeys(["src8", "src9", "src10"], "forums"),
    },
    weights={
        "domain": {"web": 45, "reference": 25, "books": 20, "forums": 10},
        "lang": {"en": 40, "de": 20, "fr": 20, "es": 20},
        "source": {"src0": 3},
    },
    corpus_share=0.7,
    max_epochs=2,
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labels table, holding out a quarter of the ids for evaluation."""
    return fit_toxicity(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "labels").where(~_is_held_out()),
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as flat token files, then read them back to report each document's location and checksum."""
    token_dir = f"{resolve_output_dir(spark, output_dir)}/tokens"
    write_token_files(
        _read_documents(spark, data_dir), Encoder(spark), token_dir, FILE_END_ID
    )
    return (
        read_token_files(spark, token_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out from training."""
    scores = train_toxicity_model(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    predicted = (col("score") >= TOXIC_SCORE).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Pages that match no rule are allowed."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the documents for each epoch to meet the target domain, language and source proportions."""
    return plan_mixture(
        _read_documents(spark, data_dir), Encoder(spark), RECIPE
    ).readings()


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_similar_documents(_read_documents(spark, data_dir), JOIN_SIMILARITY)


def jaccard_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents directly similar to it."""
    return cluster_similar_documents(
        _read_documents(spark, data_dir), JOIN_SIMILARITY, count_links=True
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization and flag the document to keep in each group."""
    return mark_exact_duplicates(_read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.where("vec_id % 100 = 0")
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and report the removed spans."""
    return remove_duplicate_passages(_read_documents(spark, data_dir))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest for the three base kinds."""
    docs = _read_documents(spark, data_dir)
    rule_position = array_position(
        lit([rule.kind for rule in DEFAULT_RULES]), col("kind")
    )
    sorted_spans = sort_array(
        collect_list(struct("start", rule_position.alias("rule"), "kind", "end"))
    )
    findings = (
        find_secrets(docs)
        .groupBy(col("doc_id").alias("found_in"))
        .agg(sorted_spans.alias("found"))
    )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    spans = coalesce("found", array())
    base_spans = F.filter(spans, lambda span: span["rule"] <= len(BASE_RULES))
    return docs.join(
        findings, col("doc_id").eqNullSafe(col("found_in")), "left"
    ).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in BASE_RULES),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    pieces = split_into_pieces(
        _read_documents(spark, data_dir),
        Encoder(spark),
        SEQUENCE_TOKENS,
        SEQUENCE_END_ID,
        "<u4",
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's top four components at unit variance, with explained variance and whitening error.

    Values are quantized in steps of 1/256. A deviation that overflows a bigint is null.
    """
    points = quantize_vectors(read_corpus_table(spark, data_dir, "embeddings"), 256)
    model = fit_whitening(points, n_components=4)
    rows = model.transform(points).select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    )
    return rows.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.n).cast("bigint").alias("n"),
        col("deviation").try_cast("bigint").alias("deviation"),
        "whitened",
        lit(model.explained.tolist())
        .cast("array<double>")[col("place")]
        .alias("explained"),
        lit(model.identity_error()).alias("identity_error"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 inner products for each id divisible by 20, quantizing embeddings in steps of 1/64."""
    points = quantize_vectors(read_corpus_table(spark, data_dir, "embeddings"), 64)
    return find_top_k_inner_products(
        build_approximation_file(points), points.where("vec_id % 20 = 0"), k=20
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make user and assistant roles alternate."""
    return repaired_turns(
        repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )
