"""Tests for the PU risk estimator against hand-computed values and the toxicity classifier on held-out documents."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import queries, toxicity
from marquee.llm.pu_learning import Examples, compute_risk
from marquee.plans.keyed import MAX_BROADCAST_ROWS_KEY
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text

# Synthetic insults used as test data.
INSULTS = ["grobnik", "Zlurpish", "kvatchling"]


def build_examples(*feature_lists) -> Examples:
    return Examples.from_lists(pa.array(feature_lists, pa.list_(pa.int32())))


@pytest.fixture(scope="module")
def model(spark):
    """Train on a 10% toxic corpus with a third of the positives labelled; both inputs exceed their sample limits."""
    texts = [
        (
            f"{generate_text(n, 60)} {INSULTS[n // 30 % 3]}!"
            if n % 10 == 0
            else generate_text(n, 60)
        )
        for n in range(3000)
    ]
    corpus = documents(spark, enumerate([*texts, "", None]))
    positives = corpus.filter("doc_id % 30 = 0 AND doc_id < 3000")
    return toxicity.train(
        positives, corpus, prior=0.1, max_toxic=80, max_unlabelled=2000
    )


def test_risk_subtracts_expected_positives_from_unlabelled_loss():
    # With a bias of 0, an example scores 3/4 with the feature and 1/2 without.
    weights = np.log([3.0])
    positives = build_examples([0])
    unlabelled = build_examples([0], [], [], [])
    risk, gradient = compute_risk(weights, 0, positives, unlabelled, prior=0.25)
    assert risk == pytest.approx(0.25 * 0.25 + (0.5625 - 0.25 * 0.75))
    assert gradient == pytest.approx(
        [
            (compute_risk(weights + 1e-6, 0, positives, unlabelled, 0.25)[0] - risk)
            / 1e-6
        ],
        1e-4,
    )


def test_negative_class_loss_is_clamped_at_zero():
    risk, _ = compute_risk(
        np.log([3.0]), 0, build_examples([0]), build_examples([], []), prior=0.9
    )
    assert risk == pytest.approx(0.9 * 0.25)


@pytest.mark.parametrize("prior", [0.2, 0.95])
def test_risk_and_gradient_match_dense_reference_and_finite_differences(prior):
    rng = np.random.default_rng(1)
    positives = rng.random((20, 8)) < 0.6
    unlabelled = rng.random((50, 8)) < 0.2
    weights = rng.random(8)

    def reference_risk(weights: np.ndarray) -> float:
        positive_mean, unlabelled_mean = (
            np.mean(1 / (1 + np.exp(2 - rows @ weights)))
            for rows in (positives, unlabelled)
        )
        return prior * (1 - positive_mean) + max(
            0, unlabelled_mean - prior * positive_mean
        )

    sparse_examples = (
        build_examples(*map(np.flatnonzero, rows)) for rows in (positives, unlabelled)
    )
    risk, gradient = compute_risk(weights, -2, *sparse_examples, prior)
    numerical_gradient = [
        (reference_risk(weights + step) - reference_risk(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(8)
    ]
    assert [risk, *gradient] == pytest.approx(
        [reference_risk(weights), *numerical_gradient], abs=1e-8
    )


def test_scores_match_pure_python_reference(spark, model):
    weights = dict(zip(model.features.names.to_pylist(), model.weights))
    texts = [
        f"{generate_text(n, 30)}, {'! '.join(INSULTS[: n % 4])}{'ness' * (n % 2)}"
        for n in range(40)
    ]
    for row in model.score(documents(spark, enumerate(texts))).collect():
        words = re.findall(r"\w+", row.text.lower())
        features = {
            *words,
            *(f"{word[:length]}*" for word in words for length in range(4, 8)),
        }
        assert row.score == pytest.approx(
            1 / (1 + math.exp(2 - sum(weights.get(feature, 0) for feature in features)))
        )


def test_extracts_distinct_lowercase_words_and_prefixes_per_text():
    actual = toxicity.Features(pa.array([])).all_in(
        pa.array(["«ÉTOILE»,ab ab", "cd", "", "..."])
    )
    expected = [
        {"étoile", "étoi*", "étoil*", "étoile*", "ab", "ab*"},
        {"cd", "cd*"},
        set(),
        set(),
    ]
    assert [Counter(features) for features in actual.to_pylist()] == list(
        map(Counter, expected)
    )


def test_detects_insult_variants_and_single_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(-1, 100_000)
    texts = [
        f"{long_text} grobnik",
        "ZLURPISH.",
        "you kvatchlings",
        long_text,
        generate_text(-2, 60),
    ]
    assert to_multiset(
        model.drop_toxic(documents(spark, enumerate(texts))), "doc_id"
    ) == Counter([(3,), (4,)])


def test_duplicates_of_long_toxic_text_do_not_affect_scores(spark, tmp_path, configure):
    long_text = " ".join(f"{n:04d}word" for n in range(1000))
    texts = [
        (
            f"{generate_text(n, 60)} {INSULTS[n // 10 % 3]}"
            if n % 10 == 0
            else generate_text(n, 60)
        )
        for n in range(600)
    ]

    def compute_scores(n_copies: int) -> dict[int, float]:
        data_dir = f"{tmp_path}/{n_copies}"
        rows = list(enumerate(texts + [f"{long_text} {INSULTS[0]}"] * n_copies))
        labels = [(n, int(n % 10 == 0 or n >= 600)) for n, _ in rows]
        documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
            f"{data_dir}/labels.parquet"
        )
        return {
            row.doc_id: row.score
            for row in queries.toxicity_scores(spark, data_dir).collect()
        }

    scores_with_many_copies = compute_scores(1000)
    assert {
        n for n, score in scores_with_many_copies.items() if score >= toxicity.THRESHOLD
    } == {*range(0, 600, 10), *range(600, 1600)}
    configure({MAX_BROADCAST_ROWS_KEY: "0"})
    assert compute_scores(5).items() <= scores_with_many_copies.items()


def test_learns_insult_despite_thousands_of_more_frequent_predictive_features(spark):
    long_text = " ".join(f"{n:04d}word" for n in range(1000))
    toxic_texts = [f"{long_text} {n}" for n in range(20)] + [
        f"{generate_text(n, 20)} {INSULTS[0]}" for n in range(10)
    ]
    corpus = documents(
        spark, enumerate(toxic_texts + [generate_text(n, 20) for n in range(30, 300)])
    )
    model = toxicity.train(corpus.filter("doc_id < 30"), corpus, prior=0.1)
    assert to_multiset(model.drop_toxic(corpus), "doc_id") == Counter(
        (n,) for n in range(30, 300)
    )


def test_learns_insult_despite_over_100k_more_frequent_non_toxic_features(spark):
    non_toxic_text = " ".join(f"{n:06d}word" for n in range(40_000))
    toxic_texts = [f"{non_toxic_text} {n} {INSULTS[0]}" for n in range(9)] + [
        f"{n} {INSULTS[1]}" for n in range(9, 17)
    ]
    corpus = documents(
        spark, enumerate(toxic_texts + [f"{non_toxic_text} {n}" for n in range(17, 34)])
    )
    model = toxicity.train(corpus.filter("doc_id < 17"), corpus, prior=0.5)
    assert to_multiset(model.drop_toxic(corpus), "doc_id") == Counter(
        (n,) for n in range(17, 34)
    )


def test_scores_and_retains_edge_case_rows(model, odd_docs, no_docs):
    scored = model.score(odd_docs).collect()
    assert Counter((row.doc_id, row.text) for row in scored) == Counter(EDGE_CASE_ROWS)
    assert all(0 < row.score < 0.5 for row in scored)
    assert to_multiset(model.drop_toxic(odd_docs)) == to_multiset(odd_docs)
    assert model.score(no_docs).collect() == []


def test_model_trained_on_empty_input_drops_no_rows(odd_docs, no_docs):
    for positives, corpus in [(no_docs, odd_docs), (odd_docs, no_docs)]:
        assert toxicity.train(positives, corpus, prior=0.1).drop_toxic(
            odd_docs
        ).count() == len(EDGE_CASE_ROWS)


def test_toxicity_scores_meets_recall_and_precision_targets_on_held_out_documents(
    spark, samples
):
    scores = queries.toxicity_scores(spark, f"{samples}/sf0.1")
    rows = scores.join(
        spark.read.parquet(f"{samples}/sf0.1/labels.parquet"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_affect_scores(spark, samples, tmp_path):
    docs, labels = (
        spark.read.parquet(f"{samples}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_label = F.expr(
        "IF(crc32(CAST(doc_id AS string)) % 5 = 0, 1 - toxic, toxic)"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    before, after = (
        to_multiset(queries.toxicity_scores(spark, data_dir))
        for data_dir in (f"{samples}/sf0.01", tmp_path)
    )
    assert before == after
