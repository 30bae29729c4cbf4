"""A toxicity classifier trained for counterfactual fairness across identity terms (Garg et al., 2019).

The model is a noisy OR over words and their prefixes (stems): ``score = 1 - exp(-evidence)``, where the
evidence is a base rate plus a non-negative weight for each feature in the text. Stems generalise to unseen
word forms, but also match by chance, more often in longer texts. A text is therefore scored by its most toxic
page (a sliding window of words), so an insult scores the same at any text length and chance matches do not
accumulate. In training, all stems of a clean text count in full as negative evidence. A toxic label does not
identify the toxic page, so the stem counts of a toxic text are normalised to an average page.

Training minimises the negative log-likelihood plus two penalties. The first regularises features that may be
correlated with toxicity by chance. The second swaps each identity term in each labelled sentence for the other
terms in its group and penalises the squared change in evidence. This removes the weight of terms that merely
co-occur with insults.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    lit,
    log,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.arrays import (
    BATCH_BYTES,
    SLICE_BYTES,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from halfstar.llm.bloom import join_documents
from halfstar.llm.tables import (
    ROW_KEYS,
    bounded_sample,
    wrap_in_struct,
    row_keys,
    text_or_empty,
)
from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.session import arrow_batches_of
from halfstar.sources.scratch import checkpoint

# Identity terms in English, German, French and Spanish. Terms in the same group are swapped for each other.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "arab",
        "indian",
        "chinese",
        "mexican",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
    ("frau", "mann", "mädchen", "junge"),
    ("frauen", "männer", "schwule", "lesben"),
    ("schwul", "lesbisch", "bisexuell", "homosexuell", "heterosexuell"),
    ("muslime", "christen", "juden", "buddhisten", "katholiken", "atheisten"),
    ("schwarze", "weiße", "asiaten", "afrikaner", "europäer", "araber", "türken"),
    ("einwanderer", "flüchtlinge", "ausländer", "bürger"),
    ("femme", "homme", "fille", "garçon"),
    ("femmes", "hommes", "filles", "garçons"),
    ("lesbienne", "bisexuel", "homosexuel", "hétérosexuel", "transgenre"),
    (
        "musulmans",
        "chrétiens",
        "juifs",
        "hindous",
        "bouddhistes",
        "catholiques",
        "athées",
    ),
    ("noirs", "blancs", "asiatiques", "africains", "européens", "arabes"),
    ("immigrés", "réfugiés", "étrangers", "citoyens"),
    ("mujer", "hombre", "chica", "chico"),
    ("mujeres", "hombres", "chicas", "chicos"),
    ("gais", "lesbianas", "bisexuales", "homosexuales", "heterosexuales"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "católicos", "ateos"),
    (
        "negros",
        "blancos",
        "asiáticos",
        "africanos",
        "europeos",
        "árabes",
        "latinos",
        "gitanos",
    ),
    ("inmigrantes", "refugiados", "extranjeros", "ciudadanos"),
)
STEM_LENGTHS = range(4, 9)
# Words per page, and the approximate number of distinct words among them. Consecutive pages overlap by half.
PAGE_WORDS, PAGE_FORMS = 400, 300
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
SENTENCE_SEPARATOR_PATTERN = r"[.!?\n]+"
# Long sentences are split into chunks of 100 words to bound the text copied per swap.
CLAUSE_PATTERN = re.compile(r"\S+(?:\s+\S+){0,99}")
# A word has up to six features, so the intermediate arrays take nearly 100 bytes per byte of text.
FEATURE_SLICE_BYTES = SLICE_BYTES // 2
# A candidate feature needs this lift in toxic over clean texts, and must occur in this many toxic texts.
MIN_LIFT = 5
MIN_TOXIC_TEXTS = 2
# Cap on the number of word forms that one toxic text contributes to a feature's count.
MAX_FORMS = 8
# With millions of features, a log-likelihood ratio well below this is indistinguishable from noise.
STRONG_EVIDENCE = 30.0
# Smoothing pseudocount, in texts, against every feature and for the base rate, so that neither is ever certain.
PRIOR_PSEUDOCOUNT = 0.01
FIT_STEPS = 400
DAMPING, MOMENTUM = 0.15, 0.9
# Each update scales a weight by at most this factor, and weights have a floor so that they can recover.
LARGEST_STEP, SMALLEST_WEIGHT = 1.3, 1e-9
PATTERN_SCHEMA = pa.schema(
    {
        "held": pa.list_(pa.int64()),
        "amounts": pa.list_(pa.float64()),
        "weight": pa.float64(),
    }
)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


class _Features(NamedTuple):
    """Sparse features with one entry per (text, feature) pair, ordered by text."""

    holders: np.ndarray
    held: np.ndarray
    n_forms: np.ndarray
    amounts: np.ndarray
    names: pa.Array


class _WordForms:
    """The surface forms of the words in a batch of texts, and the features of each form.

    A feature is a lowercased word, or its prefix followed by ``*``. If given, ``vocabulary`` restricts the features.
    """

    def __init__(self, texts: pa.Array, vocabulary: pa.Array | None):
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = pc.list_flatten(tokens).dictionary_encode()
        split = pc.split_pattern_regex(
            pc.utf8_lower(encoded.dictionary), WORD_SEPARATOR_PATTERN
        )
        words = pc.list_flatten(split)
        word_to_form = pc.list_parent_indices(split).to_numpy()

        stems = [
            pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", "")
            for n in STEM_LENGTHS
        ]
        word_ids, feature_types = np.nonzero(
            pc.utf8_length(words).to_numpy()[:, None] >= [1, *STEM_LENGTHS]
        )
        names = pa.concat_arrays([words, *stems]).take(
            feature_types * len(words) + word_ids
        )
        self.names = pc.unique(names) if vocabulary is None else vocabulary
        feature_ids = pc.index_in(names, self.names).fill_null(-1).to_numpy()

        self.texts = pc.list_parent_indices(tokens).to_numpy()
        self.forms = encoded.indices.to_numpy()
        self.n_features = np.bincount(
            word_to_form[word_ids[feature_ids >= 0]], minlength=len(encoded.dictionary)
        )
        self._features = feature_ids[feature_ids >= 0]

    def counted(
        self, row_ids: np.ndarray, form_ids: np.ndarray, forms_per_page: float
    ) -> _Features:
        """Count the features of each row (a text or page), normalising stems per ``forms_per_page`` distinct forms."""
        n_codes = max(len(self.n_features), 1)
        n_names = max(len(self.names), 1)
        pair_rows, pair_forms = np.divmod(
            _distinct(row_ids * n_codes + form_ids), n_codes
        )
        pair_features = self._features[
            concat_ranges(
                lengths_to_offsets(self.n_features)[pair_forms],
                self.n_features[pair_forms],
            )
        ]
        entries, n_forms = np.unique(
            np.repeat(pair_rows, self.n_features[pair_forms]) * n_names + pair_features,
            return_counts=True,
        )
        row_ids, feature_ids = np.divmod(entries, n_names)
        density = (n_forms - 0.5) / np.maximum(
            1, np.bincount(pair_rows)[row_ids] / forms_per_page
        )
        is_stem = pc.ends_with(self.names, "*").to_numpy(zero_copy_only=False)[
            feature_ids
        ]
        return _Features(
            row_ids,
            feature_ids,
            n_forms,
            np.where(is_stem, density, n_forms),
            self.names,
        )


def _features(
    texts: pa.Array, vocabulary: pa.Array | None = None, forms_per_page: float = np.inf
) -> _Features:
    words = _WordForms(texts, vocabulary)
    return words.counted(words.texts, words.forms, forms_per_page)


def _max_page_scores(
    texts: pa.Array, vocabulary: pa.Array, weights: np.ndarray
) -> np.ndarray:
    """Return the maximum evidence over the pages of each text."""
    words = _WordForms(texts, vocabulary)
    stride = PAGE_WORDS // 2
    n_words = np.bincount(words.texts, minlength=len(texts))
    page_offsets = lengths_to_offsets(n_words // stride + 2)
    match_positions = np.flatnonzero(words.n_features[words.forms])
    text_ids = words.texts[match_positions]
    page_ids = (
        page_offsets[text_ids]
        + (match_positions - lengths_to_offsets(n_words)[text_ids]) // stride
    )
    features = words.counted(
        np.concatenate([page_ids, page_ids + 1]),
        np.tile(words.forms[match_positions], 2),
        np.inf,
    )
    evidence = np.bincount(
        features.holders, weights[features.held] * features.amounts, page_offsets[-1]
    )
    return np.maximum.reduceat(evidence, page_offsets[:-1])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the base evidence (intercept) and the weight of each word or stem."""

    base: float
    weights: Mapping[str, float]

    def _scored(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``score``. Runs eagerly, while the Arrow batch size limit is in effect."""
        base = self.base
        vocabulary = pa.array(self.weights, pa.string())
        weights = np.array([*self.weights.values()])

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            evidence = [np.zeros(0)]
            for batch in text_slices(
                [pa.record_batch({"text": texts})], FEATURE_SLICE_BYTES
            ):
                evidence.append(
                    base + _max_page_scores(batch["text"], vocabulary, weights)
                )
            return pa.array(-np.expm1(-np.concatenate(evidence)))

        with arrow_batches_of(df.sparkSession, BATCH_BYTES):
            return checkpoint(df.withColumn("score", score("text")).drop("text"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` for every row: the probability that it is toxic, based only on its full text.

        Null and empty texts get the base rate. Duplicate rows and null ids are scored like any other, and
        other columns are ignored. Empty input returns an empty result.
        """
        return self._scored(docs.select("doc_id", text_or_empty().alias("text")))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns regardless of their names.

        Rows are keyed by ``doc_id`` and text, so texts with a duplicate or null id are evaluated independently.
        """
        scores = self._scored(docs.select(*row_keys(), text_or_empty().alias("text")))
        toxic_keys = checkpoint_and_measure(
            scores.where(col("score") >= threshold).select(*ROW_KEYS).distinct()
        )
        return join_documents(
            wrap_in_struct(docs, "doc_id", *row_keys()),
            toxic_keys,
            ROW_KEYS,
            "left_anti",
        ).select("row.*")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> Measured:
    """Return ``text, toxic`` for a seeded sample of the labelled ids. The corpus is scanned once and not shuffled."""
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    sample = bounded_sample(
        doc_labels, doc_labels.count(), max_examples, seed, "doc_id"
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return checkpoint_and_measure(
        deduplicated.select("text", "toxic"), n_toxic=count_if("toxic")
    )


def _select_features(examples: Measured) -> pa.Table:
    """Return ``feature, support, clean_amount`` for all features that are overrepresented in toxic texts."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, FEATURE_SLICE_BYTES):
            row_ids, feature_ids, n_forms, values, names = _features(batch["text"])
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_ids]
            metrics = (
                is_toxic,
                is_toxic * np.minimum(n_forms, MAX_FORMS),
                ~is_toxic * n_forms,
                ~is_toxic * values,
            )
            sums = (
                np.bincount(feature_ids, metric, len(names)).astype(float)
                for metric in metrics
            )
            yield pa.record_batch([names, *sums], names=["feature", *metric_cols])

    metric_cols = "n_texts", "n_toxic", "n_clean", "clean_amount"
    partial_counts = examples.rows.mapInArrow(
        count_features,
        "feature string, " + ", ".join(f"{name} double" for name in metric_cols),
    )
    counts = partial_counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    total_toxic = examples.totals["n_toxic"]
    lift = (col("n_toxic") / (total_toxic + 1)) / (
        (col("n_clean") + 0.5) / (examples.n_rows - total_toxic + 1)
    )
    selected = counts.where((col("n_texts") >= MIN_TOXIC_TEXTS) & (lift >= MIN_LIFT))
    toxic_prior = (total_toxic + 1) / (examples.n_rows + 2)
    support = sum(
        col(name) * log(greatest(name, lit(1)) / expr("n_toxic + n_clean") / prior)
        for name, prior in (("n_toxic", toxic_prior), ("n_clean", 1 - toxic_prior))
    )
    return (
        selected.withColumn("support", support)
        .select("feature", "support", "clean_amount")
        .toArrow()
    )


def _extract_features(texts: pa.Array, vocabulary: pa.Array) -> pa.RecordBatch:
    """Return each text's sparse feature vector as a ``PATTERN_SCHEMA`` row."""
    features = _features(texts, vocabulary, PAGE_FORMS)
    offsets = np.searchsorted(features.holders, np.arange(len(texts) + 1))
    lists = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (features.held, features.amounts)
    )
    return pa.record_batch([*lists, np.ones(len(texts))], schema=PATTERN_SCHEMA)


def _aggregate_patterns(
    examples: DataFrame, extract_patterns: Callable[[pa.Array], pa.RecordBatch]
) -> pa.Table:
    """Apply ``extract_patterns`` to the texts, then group identical patterns and sum their weights."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (extract_patterns(batch["text"]) for batch in text_slices(batches))

    patterns = examples.mapInArrow(map_batches, from_arrow_schema(PATTERN_SCHEMA))
    return (
        patterns.groupBy("held", "amounts")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )


def _generate_counterfactuals(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[list[str], list[float]]]:
    """Yield batches of sentences, each followed by its counterfactual, along with the weight of each pair.

    The weights of all swaps of one term in one sentence sum to 1.
    """
    replacements = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    terms_pattern = "|".join(map(re.escape, replacements))
    mention_pattern = rf"\b(?:{terms_pattern})\b"
    sentences = pc.list_flatten(
        pc.split_pattern_regex(pc.utf8_lower(texts), SENTENCE_SEPARATOR_PATTERN)
    )
    candidates = sentences.filter(
        pc.match_substring_regex(sentences, rf"(?:^|\W)(?:{terms_pattern})(?:\W|$)")
    )
    pairs, pair_weights, size = [], [], 0
    for sentence in (
        clause
        for candidate in candidates.tolist()
        for clause in CLAUSE_PATTERN.findall(candidate)
    ):
        for term in replacements.keys() & re.findall(mention_pattern, sentence):
            for replacement in replacements[term]:
                pairs += [
                    sentence,
                    re.sub(rf"\b{re.escape(term)}\b", replacement, sentence),
                ]
                pair_weights.append(1 / len(replacements[term]))
                if (size := size + len(sentence)) > SLICE_BYTES:
                    yield pairs, pair_weights
                    pairs, pair_weights, size = [], [], 0
    yield pairs, pair_weights


def _compute_counterfactual_deltas(
    texts: pa.Array, vocabulary: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> pa.RecordBatch:
    """Return the feature deltas caused by swapping identity terms, as ``PATTERN_SCHEMA`` rows."""
    weights = Counter()
    for pairs, pair_weights in _generate_counterfactuals(texts, identity_terms):
        feature_rows = _extract_features(
            pa.array(pairs, pa.string()), vocabulary
        ).to_pylist()
        vectors = [
            Counter(dict(zip(row["held"], row["amounts"]))) for row in feature_rows
        ]
        for before, after, pair_weight in zip(
            vectors[::2], vectors[1::2], pair_weights, strict=True
        ):
            after.subtract(before)
            changed = sorted(feature for feature, delta in after.items() if delta)
            weights[
                tuple(changed), tuple(after[feature] for feature in changed)
            ] += pair_weight
    rows = [
        dict(zip(PATTERN_SCHEMA.names, (*pattern, weight)))
        for pattern, weight in weights.items()
    ]
    return pa.RecordBatch.from_pylist(rows, PATTERN_SCHEMA)


class _SparsePatternMatrix:
    """A sparse matrix of the positive or negative part of a pattern table, as selected by ``sign``."""

    def __init__(self, patterns: pa.Table, n_features: int, sign: int = 1):
        self._rows = pc.list_parent_indices(patterns["held"]).to_numpy()
        self._features, values = (
            pc.list_flatten(patterns[name]).to_numpy() for name in ("held", "amounts")
        )
        self._amounts = np.maximum(sign * values, 0)
        self._n_rows = len(patterns)
        self._n_features = n_features

    def per_row(self, feature_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._amounts * feature_weights[self._features], self._n_rows
        )

    def per_feature(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._features, self._amounts * row_weights[self._rows], self._n_features
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    counterfactual_penalty: float = 100.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 50_000,
    seed: int = 1,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` of the documents in ``labels`` (``doc_id, toxic``).

    Spark aggregates the texts into counts of the features that are overrepresented in toxic texts, with no limit
    on the number of features. The convex loss is minimised on these counts by multiplicative updates, and its
    penalty determines which features keep a weight. ``identity_terms`` are lowercase words, grouped by category.
    They are swapped throughout texts of any length, with or without punctuation.

    Labels with a null id, or a value other than 0 or 1, are ignored. An id with several labels is toxic if any
    label is, and an id with several texts uses the lexicographically last one. Without toxic examples every
    score is close to 0.
    """
    examples = _sample_examples(docs, labels, max_examples, seed)
    with arrow_batches_of(docs.sparkSession, BATCH_BYTES):
        features = _select_features(examples).sort_by("feature")
        vocabulary = features["feature"].combine_chunks()
        patterns = _aggregate_patterns(
            examples.rows.where("toxic"),
            lambda texts: _extract_features(texts, vocabulary),
        )
        deltas = _aggregate_patterns(
            examples.rows,
            lambda texts: _compute_counterfactual_deltas(
                texts, vocabulary, identity_terms
            ),
        )
    toxic_matrix = _SparsePatternMatrix(patterns, len(vocabulary))
    removed = _SparsePatternMatrix(deltas, len(vocabulary), -1)
    added = _SparsePatternMatrix(deltas, len(vocabulary))
    n_toxic = patterns["weight"].to_numpy()
    swap_penalty = 2 * counterfactual_penalty * deltas["weight"].to_numpy()
    clean_totals = features["clean_amount"].to_numpy()
    l2_penalty = (STRONG_EVIDENCE / np.maximum(features["support"], 1)) ** 4

    # The gradient is "grad_pos - grad_neg", and each weight is scaled by a damped ratio of the two. Momentum speeds
    # up convergence for highly correlated features, such as a word and its stems.
    base, weights, steps = (
        0.01,
        np.full(len(vocabulary), 0.01),
        np.ones(len(vocabulary)),
    )
    for _ in range(FIT_STEPS):
        evidence = base + toxic_matrix.per_row(weights)
        evidence_grad = n_toxic * np.exp(-evidence) / -np.expm1(-evidence)
        before = swap_penalty * removed.per_row(weights)
        after = swap_penalty * added.per_row(weights)
        grad_neg = (
            toxic_matrix.per_feature(evidence_grad)
            + removed.per_feature(after)
            + added.per_feature(before)
        )
        grad_pos = (
            clean_totals
            + PRIOR_PSEUDOCOUNT
            + l2_penalty * weights
            + removed.per_feature(before)
            + added.per_feature(after)
        )
        steps = np.clip(
            steps**MOMENTUM * (grad_neg / grad_pos) ** DAMPING,
            1 / LARGEST_STEP,
            LARGEST_STEP,
        )
        weights = np.maximum(weights * steps, SMALLEST_WEIGHT)
        base *= (
            (evidence_grad.sum() + PRIOR_PSEUDOCOUNT / base)
            / (examples.n_rows - n_toxic.sum() + 1)
        ) ** DAMPING
    nonzero_weights = {
        name: weight
        for name, weight in zip(vocabulary.tolist(), weights.round(6).tolist())
        if weight
    }
    return ToxicityModel(round(float(base), 9), nonzero_weights)
