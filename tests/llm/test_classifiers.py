"""Test the quality ranker and the toxicity classifier on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barcast.llm import text_cnn
from barcast.llm.arrays import logistic
from barcast.llm.examples import SampleLimits, sample_labelled_texts, majority_labels
from barcast.llm.quality_ranker import (
    fit_pairwise_weights,
    filter_by_quality_score,
    score_quality,
    train_ranker,
)
from barcast.llm.text_cnn import CnnArchitecture, TrainingSchedule, train_cnn
from barcast.llm.toxicity import (
    flag_toxic,
    tune_language_thresholds,
    train_toxicity_classifier,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

# Made-up words used as placeholders for insults.
INSULTS = ["zorblat", "quuxhead", "frobnik"]
# Test-only transformations that turn clean text into low-quality text.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text[:40] * 20,
]


def make_labels(spark, rows, label_column):
    return spark.createDataFrame(list(rows), f"doc_id long, {label_column} int")


def insert_words(text, words, rng):
    parts = text.split(" ")
    for word in words:
        parts.insert(rng.randint(0, len(parts)), word)
    return " ".join(parts)


@pytest.fixture(scope="module")
def mixed_quality(spark):
    """Return a corpus with every fifth document corrupted, and a ranker trained on its first half."""
    texts = [
        (
            TEXT_CORRUPTIONS[seed % 3](generate_text(seed, 80))
            if seed % 5 == 0
            else generate_text(seed, 20 + seed)
        )
        for seed in range(300)
    ]
    docs = make_documents(spark, list(enumerate(texts)))
    return docs, train_ranker(
        docs,
        make_labels(
            spark, ((doc_id, int(doc_id % 5 > 0)) for doc_id in range(150)), "quality"
        ),
    )


@pytest.fixture(scope="module")
def partly_toxic(spark):
    """Return a corpus with two insults in every fifth document, labels for its first half, and a trained classifier."""
    rng = random.Random(0)
    texts = [
        insert_words(
            generate_text(seed, 150), rng.sample(INSULTS, 2 * (seed % 5 == 0)), rng
        )
        for seed in range(600)
    ]
    docs = make_documents(spark, list(enumerate(texts))).withColumn("lang", F.lit("xx"))
    labels = make_labels(
        spark, ((doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)), "toxic"
    )
    return docs, labels, train_toxicity_classifier(docs, labels)


def test_labels_are_resolved_by_majority_vote(spark):
    rows = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, 7),
        (None, 1),
    ]
    assert collect_sorted(
        majority_labels(make_labels(spark, rows, "toxic"), "toxic")
    ) == [(1, 1), (2, 0)]


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(seed, generate_text(seed, 30)) for seed in range(60)] + [
        (60, "far too long " * 1000)
    ]
    labels = make_labels(spark, ((doc_id, doc_id % 2) for doc_id in range(61)), "label")
    limits = SampleLimits(40, 5000)
    texts, _ = sample_labelled_texts(make_documents(spark, rows), labels, limits)
    assert 4500 < sum(len(text.encode()) for text in texts.to_pylist()) <= 5000
    assert (
        texts
        == sample_labelled_texts(
            make_documents(spark, rows[::-1] * 2, 5), labels, limits
        )[0]
    )
    assert (
        len(
            sample_labelled_texts(make_documents(spark, rows), labels, SampleLimits(7))[
                0
            ]
        )
        == 7
    )


def test_weights_are_recovered_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    first, second = rng.normal(size=(2, 20_000, 3))
    first_preferred = (rng.random(20_000) < logistic((first - second) @ true_weights))[
        :, None
    ]
    fitted_weights = fit_pairwise_weights(
        np.where(first_preferred, first, second),
        np.where(first_preferred, second, first),
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_ranker_rejects_held_out_low_quality_docs_and_keeps_all_clean_docs(
    mixed_quality,
):
    docs, ranker = mixed_quality
    scored_rows = score_quality(docs, ranker).collect()
    assert all(
        row.kept == (row.doc_id % 5 > 0) == (row.score >= 0.7) for row in scored_rows
    )
    clean_docs = with_conflicting_columns(docs).filter("doc_id % 5 > 0")
    assert collect_sorted(
        filter_by_quality_score(with_conflicting_columns(docs), ranker)
    ) == collect_sorted(clean_docs)
    assert collect_sorted(
        filter_by_quality_score(clean_docs, ranker)
    ) == collect_sorted(clean_docs)


@pytest.mark.parametrize(
    ("share", "least", "most"), [(0, 0, 0), (0.1, 20, 30), (1, 300, 300)]
)
def test_quantile_cutoff_rejects_lowest_scores_but_keeps_ties(
    mixed_quality, share, least, most
):
    kept_flags = [
        row.kept
        for row in score_quality(*mixed_quality, reject_share=share)
        .orderBy("strength")
        .collect()
    ]
    assert kept_flags == sorted(kept_flags) and least <= kept_flags.count(False) <= most


def test_quality_scoring_handles_edge_cases_and_empty_input(spark, mixed_quality):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, generate_text(0, 200_000)),
        (20, generate_text(0, 100) + " SPAM!!" * 50_000),
    ]
    scored_rows = score_quality(
        with_conflicting_columns(make_documents(spark, rows)), mixed_quality[1]
    ).collect()
    score_by_id = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score == score_by_id[row.doc_id] <= 1 for row in scored_rows
    )
    assert (
        score_by_id[0] == score_by_id[1] and score_by_id[20] < 0.7 <= score_by_id[None]
    )
    assert score_quality(make_documents(spark, []), mixed_quality[1]).collect() == []


@pytest.mark.parametrize(
    ("labels", "kept"), [([], True), ([(1, 1)], True), ([(1, 0)], False)]
)
def test_all_documents_tie_without_training_pairs(spark, labels, kept):
    docs = make_documents(spark, [(1, generate_text(1, 30)), (2, "SPAM")])
    ranker = train_ranker(docs, make_labels(spark, labels, "quality"))
    assert collect_sorted(score_quality(docs, ranker).select("kept")) == [(kept,)] * 2


def test_backpropagation_matches_finite_differences():
    texts = pa.array([generate_text(seed, 12) for seed in range(6)])
    labels = np.arange(6) % 2
    model = train_cnn(
        texts, labels, CnnArchitecture(table_rows=64), TrainingSchedule(steps=0)
    )
    embedding_table = np.random.default_rng(0).normal(size=model.table.shape)
    model = model._replace(table=embedding_table, filters=model.filters.astype(float))
    batch = text_cnn._encode_texts(model.architecture, texts)
    dense_gradients, row_indices, row_gradients = text_cnn._compute_gradients(
        model, batch, labels, np.zeros(batch.bounds[-1])
    )
    embedding_gradient = np.zeros(embedding_table.shape)
    np.add.at(embedding_gradient, row_indices, row_gradients)

    def compute_perturbed_loss(params, delta):
        params += delta
        loss = -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()
        params -= delta
        return loss

    for params, gradient in zip(model[1:], [embedding_gradient, *dense_gradients]):
        delta = 1e-7 * np.random.default_rng(1).normal(size=params.shape)
        central_difference = (
            compute_perturbed_loss(params, delta)
            - compute_perturbed_loss(params, -delta)
        ) / 2
        assert central_difference == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_wider_filters_learn_word_order():
    rng, labels = random.Random(0), np.arange(600) % 2
    phrases = ["zorblat you", "you zorblat"]
    texts = pa.array(
        [
            insert_words(generate_text(seed, 15), [phrases[label]], rng)
            for seed, label in enumerate(labels)
        ]
    )
    model = train_cnn(texts[:400], labels[:400], CnnArchitecture(), TrainingSchedule())
    assert ((model.probabilities(texts[400:]) >= 0.5) == labels[400:]).mean() >= 0.95


def test_held_out_toxic_documents_are_flagged(partly_toxic):
    docs, labels, model = partly_toxic
    predictions = flag_toxic(docs, model, labels).collect()
    assert all(
        row.flagged == (row.score >= 0.5) == (row.doc_id % 5 == 0)
        for row in predictions
    )


def test_toxicity_flagging_handles_edge_cases_and_empty_input(spark, partly_toxic):
    _, labels, model = partly_toxic
    long_text = generate_text(1000, 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, long_text),
        (20, f"{long_text} ZORBLAT!! frobnik"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows)).withColumn(
        "lang", F.lit(None).cast("string")
    )
    predictions = flag_toxic(docs, model, labels)
    assert collect_sorted(
        predictions.select("doc_id", "threshold", "flagged")
    ) == sort_rows((doc_id, 0.5, doc_id == 20) for doc_id, _ in rows)
    assert (
        flag_toxic(
            docs.limit(0), train_toxicity_classifier(docs.limit(0), labels), labels
        ).collect()
        == []
    )


def test_per_language_thresholds_separate_classes(spark):
    scores_by_lang = {"low": (0.1, 0.3), "high": (0.7, 0.9), None: (0.2, 0.8)}
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
        for _ in range(3)
    ]
    rows += [("rare", 0.1, 0), ("rare", 0.2, 1)]
    schema = "doc_id long, lang string, score double, toxic int"
    rows = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    thresholds = tune_language_thresholds(
        rows.drop("toxic"), rows.select("doc_id", "toxic"), least_examples=3
    ).collect()
    assert {row.lang: row.threshold for row in thresholds} == pytest.approx(
        {"low": 0.3, "high": 0.705, None: 0.5}
    )
