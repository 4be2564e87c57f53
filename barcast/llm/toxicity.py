"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.examples import SampleLimits, sample_labelled_texts, majority_labels
from barcast.llm.text_cnn import CnnArchitecture, TrainingSchedule, TextCnn, train_cnn
from barcast.llm.texts import text_udf, valid_utf8_text
from barcast.scratch import materialize

DEFAULT_THRESHOLD = 0.5
MIN_EXAMPLES = 10

_SCORE_STEPS = 200


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_limits: SampleLimits = SampleLimits(),
    architecture: CnnArchitecture = CnnArchitecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> TextCnn:
    """Fit the classifier on a bounded sample of labelled documents. ``architecture`` sets the model size (16 MB by default)."""
    return train_cnn(
        *sample_labelled_texts(docs, majority_labels(labels, label_col), sample_limits),
        architecture,
        schedule
    )


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``doc_id``, ``lang`` and a ``score`` from 0 to 1 for each document, based only on its full text.

    Null, empty and wordless texts get the baseline score of a text with no predictive words.
    """
    score_udf = text_udf(lambda texts: pa.array(model.probabilities(texts)), "double")
    return docs.select("doc_id", "lang", score_udf(valid_utf8_text()).alias("score"))


def tune_language_thresholds(
    scores: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    least_examples: int = MIN_EXAMPLES,
) -> DataFrame:
    """For each ``lang``, return the ``threshold`` with the best F1 on all its labelled documents, and that ``f1``.

    Ties go to the threshold closest to 0.5. Languages with fewer than ``least_examples`` examples
    of either class are omitted. Null is treated as its own language.
    """
    score_bin = F.least(F.floor(F.col("score") * _SCORE_STEPS), F.lit(_SCORE_STEPS - 1))
    histogram = (
        scores.select("doc_id", "lang", score_bin.alias("step"))
        .join(majority_labels(labels, label_col), "doc_id")
        .groupBy("lang", "step")
        .agg(F.count("*").alias("n_docs"), F.sum("label").alias("n_toxic"))
    )
    # Each window partition has at most one row per score bin, regardless of the language's document count.
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    n_docs = F.sum("n_docs").over(lang_window)
    n_toxic = F.sum("n_toxic").over(lang_window)
    min_threshold = (F.lead("step", 1, -1).over(desc_window) + 1) / _SCORE_STEPS
    max_threshold = F.col("step") / _SCORE_STEPS
    candidates = histogram.select(
        "lang",
        F.least(
            F.greatest(F.lit(DEFAULT_THRESHOLD), min_threshold), max_threshold
        ).alias("threshold"),
        (
            2
            * F.sum("n_toxic").over(desc_window)
            / (F.sum("n_docs").over(desc_window) + n_toxic)
        ).alias("f1"),
        F.least(n_toxic, n_docs - n_toxic).alias("n_rarer"),
    )
    best = F.max(
        F.struct("f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold")
    )
    best_by_lang = (
        candidates.filter(F.col("n_rarer") >= least_examples)
        .groupBy("lang")
        .agg(best.alias("best"))
    )
    return best_by_lang.select("lang", "best.threshold", "best.f1")


def flag_toxic(
    docs: DataFrame, model: TextCnn, labels: DataFrame, label_col: str = "toxic"
) -> DataFrame:
    """Run :func:`score_toxicity` and add the per-language ``threshold`` (default 0.5) and a ``flagged`` column."""
    scores = materialize(score_toxicity(docs, model))
    thresholds = materialize(
        tune_language_thresholds(scores, labels, label_col)
    ).withColumnRenamed("lang", "calibrated")
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return scores.join(
        thresholds, F.col("lang").eqNullSafe(F.col("calibrated")), "left"
    ).select(
        *scores.columns,
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("flagged")
    )
