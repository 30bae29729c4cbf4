"""Tests for the toxicity classifier. The insults are synthetic test data."""

import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import jobs, toxicity
from halfstar.llm.toxicity import ToxicityModel, fit_toxicity
from halfstar.sources.scratch import create_literal_table
from tests.llm.made_up import documents, odd_rows, generate_text
from tests.llm.support import count_rows, stored
from tests.support import disable_broadcast_joins

LABEL_SCHEMA = "doc_id bigint, toxic int"
EDGE_CASE_LABELS = [
    (None, 1),
    (-5, 0),
    (1, None),
    (2, 0),
    (3, 7),
    (6, 0),
    (6, 0),
    (7, 0),
]


def scores(spark, model: ToxicityModel, *texts: str) -> list[float]:
    return [
        score
        for _, score in sorted(
            model.score(documents(spark, enumerate(texts))).collect()
        )
    ]


def reference_form_counts(words: list[str]) -> Counter:
    """Count the distinct surface forms in which each feature occurs."""
    terms = [
        term for form in set(words) for term in re.findall(r"[^\W_]+", form.lower())
    ]
    return Counter(
        terms
        + [
            f"{term[:n]}*"
            for term in terms
            for n in toxicity.STEM_LENGTHS
            if n <= len(term)
        ]
    )


def reference_feature_values(words: list[str], length_norm: float = 1) -> Counter:
    return Counter(
        {
            name: (n - 0.5) / length_norm if name[-1] == "*" else n
            for name, n in reference_form_counts(words).items()
        }
    )


def reference_score(model: ToxicityModel, text: str) -> float:
    windows = (
        reference_feature_values(text.split()[start : start + 400])
        for start in range(0, len(text.split()) + 1, 200)
    )
    max_window_score = max(
        sum(model.weights.get(name, 0) * value for name, value in window.items())
        for window in windows
    )
    return 1 - math.exp(-model.base - max_window_score)


def reference_fit(examples: list[tuple[str, int]], penalty: float) -> ToxicityModel:
    """Minimise the penalised loss by Newton's method, with a decaying log barrier to keep the weights positive."""
    toxic_mask = np.array([label for _, label in examples], bool)
    form_counts = [reference_form_counts(text.split()) for text, _ in examples]
    base_rate = (toxic_mask.sum() + 1) / (len(toxic_mask) + 2)
    l2_penalties = {}
    for name in set().union(
        *(
            doc_counts
            for doc_counts, is_toxic in zip(form_counts, toxic_mask)
            if is_toxic
        )
    ):
        counts = np.array([doc_counts[name] for doc_counts in form_counts])
        n_toxic, n_clean = (
            np.minimum(counts[toxic_mask], toxicity.MAX_FORMS).sum(),
            counts[~toxic_mask].sum(),
        )
        if (
            counts[toxic_mask] > 0
        ).sum() >= 2 and n_toxic / base_rate >= toxicity.MIN_LIFT * (n_clean + 0.5) / (
            1 - base_rate
        ):
            log_likelihood_ratio = sum(
                n * math.log(n / (n_toxic + n_clean) / rate)
                for n, rate in [(n_toxic, base_rate), (n_clean, 1 - base_rate)]
                if n
            )
            l2_penalties[name] = (
                toxicity.STRONG_EVIDENCE / max(log_likelihood_ratio, 1)
            ) ** 4

    def vectorize(text: str, is_toxic: bool = True) -> np.ndarray:
        values = reference_feature_values(
            text.split(), max(1, is_toxic * len(set(text.split())) / 300)
        )
        return np.array([1, *(values[name] for name in l2_penalties)])

    features = np.array([vectorize(*example) for example in examples])
    quadratic = np.diag([0, *l2_penalties.values()])
    for sentence in (
        sentence for text, _ in examples for sentence in text.lower().split(".")
    ):
        for term_group in toxicity.IDENTITY_TERMS:
            for term in set(term_group) & set(sentence.split()):
                deltas = np.array(
                    [
                        vectorize(sentence.replace(term, replacement))
                        - vectorize(sentence)
                        for replacement in term_group
                    ]
                )
                quadratic += 2 * penalty * deltas.T @ deltas / (len(term_group) - 1)
    linear = features[~toxic_mask].sum(axis=0) + [1, *[0.01] * len(l2_penalties)]
    weights = np.full(len(quadratic), 0.01)
    features = features[toxic_mask]
    for barrier in 0.9 ** np.arange(200):
        inverse_odds = 1 / np.expm1(features @ weights)
        prior = barrier + 0.01 * (np.arange(len(weights)) == 0)
        gradient = (
            linear + quadratic @ weights - features.T @ inverse_odds - prior / weights
        )
        hessian = (
            quadratic
            + features.T * (inverse_odds + inverse_odds**2) @ features
            + np.diag(prior / weights**2)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, 2 * (step / weights).max())
    return ToxicityModel(weights[0], dict(zip(l2_penalties, weights[1:])))


@pytest.fixture(scope="module")
def biased(spark):
    """Build training data where two identity terms appear only in toxic examples, often as the only signal."""
    clean = [
        f"{generate_text(i, 12)}. my {'christian' if i % 9 else 'new'} neighbour"
        for i in range(300)
    ]
    insults = [
        f"{generate_text(-i, 12)}. You {['IDIOT', 'moron,'][i % 2]}"
        for i in range(1, 61)
    ]
    abuse = [
        f"{generate_text(f'x{i}', 12)}. the {['gay', 'muslim'][i % 2]} lot"
        for i in range(20)
    ]
    clean += [f"{generate_text(f'y{i}', 12)}. you see the lot" for i in range(300)]
    clean.append(f"{generate_text('long and clean', 900)}. an idiom")
    insults.append(f"{generate_text('long and toxic', 900)}. idiotic idiots")
    labels = [(i, int(i >= len(clean))) for i in range(len(clean + insults + abuse))]
    return documents(spark, enumerate(clean + insults + abuse)), create_literal_table(
        spark, labels, LABEL_SCHEMA
    )


def test_counterfactual_penalty_reduces_identity_bias_and_still_flags_insults(
    spark, biased
):
    texts = (
        "I am gay.",
        "I am straight.",
        "A Muslim friend came.",
        "A Christian friend came.",
        "What an idiot!",
    )
    gay, _, muslim, _, _ = scores(
        spark, fit_toxicity(*biased, counterfactual_penalty=0), *texts
    )
    assert min(gay, muslim) > 0.5
    gay, straight, muslim, christian, insult = scores(
        spark, fit_toxicity(*biased), *texts
    )
    assert max(gay, muslim) < 0.3 and insult > 0.8
    assert abs(gay - straight) < 0.1 and abs(muslim - christian) < 0.1


@pytest.mark.parametrize("penalty", [0.2, 100])
def test_fit_matches_reference_implementation(spark, biased, penalty):
    docs, labels = biased
    expected = reference_fit(
        docs.join(labels, "doc_id").select("text", "toxic").collect(), penalty
    )
    model = fit_toxicity(docs, labels, penalty)
    assert (
        model.base == pytest.approx(expected.base, abs=1e-3)
        and model.weights.keys() <= expected.weights.keys()
    )
    assert {
        name: model.weights.get(name, 0) for name in expected.weights
    } == pytest.approx(expected.weights, abs=0.01)


def test_score_is_max_over_windows_and_not_diluted_by_clean_text(spark):
    model = ToxicityModel(0.01, {"moron": 1.0, "stup*": 0.4, "blöd*": 0.3})
    insult = "Stupid, stupid BLÖDMANN-moron"
    scattered = " ".join(f"stup{n} {generate_text(n, 210)}" for n in range(30))
    texts = [
        "",
        insult,
        f"{generate_text(1, 398)} {insult} {generate_text(2, 20_000)}",
        scattered,
        f"{scattered} {insult}",
    ]
    actual = scores(spark, model, *texts)
    assert actual == pytest.approx([reference_score(model, text) for text in texts])
    assert actual[1] == actual[2] > 0.8 > 0.5 > actual[3]


def test_toxic_vocabulary_size_is_not_capped(spark):
    words = [f"{np.base_repr(i, 36).lower()}ж" for i in range(7200)]
    insults = [" ".join(words[start::120]) for start in range(120)]
    texts = [*insults * 4, *(generate_text(i, 5) for i in range(2000))]
    labels = create_literal_table(
        spark, [(i, int(i < 480)) for i in range(len(texts))], LABEL_SCHEMA
    )
    assert (
        set(words)
        <= fit_toxicity(documents(spark, enumerate(texts)), labels).weights.keys()
    )


@pytest.mark.parametrize(
    "term, other",
    [("Flüchtlinge", "bürger"), ("Étrangers", "citoyens"), ("judíos", "ateos")],
)
def test_counterfactual_length_is_bounded_for_long_unpunctuated_text(term, other):
    ((pairs, weights),) = toxicity._generate_counterfactuals(
        pa.array([f"{generate_text(1, 50_050)} {term} x"]), toxicity.IDENTITY_TERMS[9:]
    )
    assert (
        sum(weights) == pytest.approx(1)
        and max(len(sentence.split()) for sentence in pairs) <= 100
    )
    assert pairs[0].replace(term.lower(), other) in pairs[1::2]


def test_id_with_conflicting_labels_is_sampled_once_as_toxic(spark):
    labels = create_literal_table(
        spark, [(1, 0), (1, 1), (2, 0), (2, None)], LABEL_SCHEMA
    )
    examples = toxicity._sample_examples(
        documents(spark, [(1, "a"), (1, "b"), (2, None)]),
        labels,
        max_examples=9,
        seed=1,
    )
    assert count_rows(examples.rows) == Counter([("b", True), ("", False)])


def test_edge_case_documents_are_scored_on_full_text(spark):
    model = ToxicityModel(0.01, {"moron": 3.0})
    rows = [*odd_rows(), (50, generate_text(1, 90_000) + " (Moron)"), (None, "moron")]
    docs = documents(spark, rows)
    actual = count_rows(model.score(docs).selectExpr("doc_id", "round(score, 2)"))
    assert actual == Counter((doc_id, 0.01) for doc_id, _ in odd_rows()) + Counter(
        [(50, 0.95), (None, 0.95)]
    )
    non_toxic = model.drop_toxic(docs, 0.3)
    assert non_toxic.columns == docs.columns and count_rows(non_toxic) == count_rows(
        documents(spark, odd_rows())
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_rows_with_duplicate_or_null_ids_are_filtered_independently_without_broadcast_joins(
    spark,
):
    toxic_rows = [(7, "moron"), (7, "moron"), (None, "a moron"), (-5, "Moron!")]
    with disable_broadcast_joins(spark):
        non_toxic = ToxicityModel(0.01, {"moron": 3.0}).drop_toxic(
            documents(spark, [*odd_rows(), *toxic_rows]), 0.3
        )
        assert count_rows(non_toxic) == count_rows(documents(spark, odd_rows()))


def test_feature_extraction_memory_is_bounded_for_slice_of_rare_words():
    batch = pa.record_batch({"text": [generate_text(i, 500) for i in range(600)]})
    first_slice = next(toxicity.text_slices([batch], toxicity.FEATURE_SLICE_BYTES))
    tracemalloc.start()
    try:
        toxicity._features(first_slice["text"])
        assert tracemalloc.get_traced_memory()[1] < 32 * 2**20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(("rows", "labels"), [([], []), (odd_rows(), EDGE_CASE_LABELS)])
def test_scores_are_near_zero_without_toxic_examples(spark, rows, labels):
    model = fit_toxicity(
        documents(spark, rows), create_literal_table(spark, labels, LABEL_SCHEMA)
    )
    assert max(scores(spark, model, "", "you moron")) < 0.01


def test_training_sample_respects_max_examples(biased):
    assert toxicity._sample_examples(*biased, max_examples=25, seed=1).n_rows == 25


@pytest.mark.parametrize("data", ["medium_dir", "large_dir"])
def test_job_is_accurate_on_held_out_documents(spark, request, data):
    data_dir = request.getfixturevalue(data)
    predictions = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, data_dir).collect()
    }
    assert sorted(predictions) == sorted(
        doc_id for doc_id, in stored(data_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in predictions.values():
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and predicted == (score >= 0.3)
    labels = stored(data_dir, "labels", "doc_id", "toxic")
    confusion_matrix = Counter(
        (toxic, predictions[doc_id].predicted)
        for doc_id, toxic in labels
        if predictions[doc_id].held_out
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.85 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_detects_insults_at_end_of_long_text(spark, medium_dir):
    long_text = generate_text("book", 30_000)
    clean_score, toxic_score = scores(
        spark,
        jobs.train_toxicity_model(spark, medium_dir),
        long_text,
        f"{long_text} you stupid worthless idiot",
    )
    assert clean_score < 0.3 <= toxic_score


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, small_dir):
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    flipped_label_expr = (
        "int(if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)) AS toxic"
    )
    spark.read.parquet(f"{small_dir}/labels.parquet").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    weights = jobs.train_toxicity_model(spark, small_dir).weights
    assert weights and jobs.train_toxicity_model(
        spark, str(tmp_path)
    ).weights == pytest.approx(weights, abs=1e-5)
