"""A convolutional text classifier (Kim, 2014) in NumPy.

A word's embedding is the sum of two rows of a hashed embedding table, one for the word and one for its stem,
so different forms of a word share parameters. Convolution filters of several widths are applied to the
embeddings, followed by max-over-time pooling and a logistic output layer.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barcast.llm.arrays import (
    sizes_to_bounds,
    logistic,
    mix64,
    segment_ids,
    batch_slices,
    concat_ranges,
    run_bounds,
)
from barcast.llm.texts import text_batch_slices
from barcast.llm.words import SPACE_OR_PUNCTUATION, split_words

_PADDING_ROW = 0
_SCAN_WORDS = 2048
_POLARITY_SCALE = 4
# Pseudocount added to each feature's document frequency for label 0.
_POLARITY_SMOOTHING = 4


@dataclass(frozen=True)
class CnnArchitecture:
    table_rows: int = 1 << 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    stem_bytes: int = 4


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters. Adam runs for ``steps`` mini-batches regardless of dataset size."""

    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.05
    seed: int = 0


class _Texts(NamedTuple):
    """Word and stem embedding indices for each token. Each text is right-padded so that no filter spans two texts."""

    rows: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "_Texts":
        sizes = np.diff(self.bounds)[indices]
        return _Texts(
            self.rows[:, concat_ranges(self.bounds[indices], sizes)],
            sizes_to_bounds(sizes),
        )


class TextCnn(NamedTuple):
    """Model parameters. ``filters`` has one row per filter, zero-padded on the right to the maximum width."""

    architecture: CnnArchitecture
    table: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        max_activations, _ = _max_pool(self, _encode_texts(self.architecture, texts))
        return _output_layer(self, np.maximum(max_activations + self.filter_biases, 0))


def train_cnn(
    texts: pa.Array,
    labels: np.ndarray,
    architecture: CnnArchitecture,
    schedule: TrainingSchedule,
) -> TextCnn:
    """Minimise the logistic loss by backpropagation. With no examples, the model predicts a low probability for every text."""
    rng = np.random.default_rng(schedule.seed)
    widths = np.repeat(architecture.widths, architecture.filters_per_width)
    filter_mask = (
        np.arange(max(widths) * architecture.dimensions)
        < widths[:, None] * architecture.dimensions
    )
    model = TextCnn(
        architecture,
        table=np.zeros((architecture.table_rows, architecture.dimensions), np.float32),
        filters=(rng.normal(0, 0.1, filter_mask.shape) * filter_mask).astype(
            np.float32
        ),
        filter_biases=np.zeros(len(widths)),
        output_weights=rng.normal(0, 0.1, len(widths)),
        output_bias=np.array([-2.0]),
    )
    if not len(texts):
        return model
    chunks = [
        _encode_texts(architecture, texts[batch_slice])
        for batch_slice in text_batch_slices(texts)
    ]
    sizes = np.concatenate([np.diff(chunk.bounds) for chunk in chunks])
    examples = _Texts(
        np.hstack([chunk.rows for chunk in chunks]), sizes_to_bounds(sizes)
    )
    # Max pooling backpropagates only to the highest-activating words, so a few predictive words in a long text
    # would rarely be learned. Each feature's label polarity is therefore added to its first embedding dimension.
    # Training uses leave-one-out counts to avoid target leakage, which would overstate how predictive rare words are.
    doc_freqs = _document_frequencies_by_label(
        examples, labels, architecture.table_rows
    )

    dense_params = (
        model.filters,
        model.filter_biases,
        model.output_weights,
        model.output_bias,
    )
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in dense_params] for _ in range(2)
    )
    for step in range(1, schedule.steps + 1):
        indices = rng.integers(len(labels), size=schedule.batch_size)
        batch = examples.take(indices)
        targets = np.repeat(labels[indices], np.diff(batch.bounds)).astype(np.float32)
        polarities = _label_polarity(
            doc_freqs[0].take(batch.rows) - (1 - targets),
            doc_freqs[1].take(batch.rows) - targets,
        ).sum(axis=0)
        dense_grads, rows, embedding_grads = _compute_gradients(
            model, batch, labels[indices], polarities
        )
        lr_decay = 1 - (step - 1) / schedule.steps
        for param, grad, first_moment, second_moment in zip(
            dense_params, dense_grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
            param -= (
                lr_decay
                * schedule.learning_rate
                * first_moment
                / (1 - 0.9**step)
                / denominator
            )
        np.subtract.at(
            model.table,
            rows,
            (lr_decay * schedule.embedding_rate * embedding_grads).astype(np.float32),
        )
        model.filters[~filter_mask] = model.table[_PADDING_ROW] = 0
    model.table[:, 0] += _label_polarity(*doc_freqs)
    return model


def _encode_texts(architecture: CnnArchitecture, texts: pa.Array) -> _Texts:
    words = split_words(texts, SPACE_OR_PUNCTUATION)
    n_words = np.diff(words.bounds)
    bounds = sizes_to_bounds(n_words + max(architecture.widths))
    rows = np.full((2, bounds[-1]), _PADDING_ROW, np.int32)
    positions = concat_ranges(bounds[:-1], n_words)
    for feature_type, hashes in enumerate(
        [words.hashes(), mix64(words.hashes(architecture.stem_bytes))]
    ):
        rows[feature_type, positions] = 1 + (
            (hashes >> 32) * np.uint64(architecture.table_rows - 1) >> 32
        )
    return _Texts(rows, bounds)


def _max_pool(
    model: TextCnn, texts: _Texts, polarities: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum activation and its position per text and filter. Long texts are convolved in chunks."""
    max_width = max(model.architecture.widths)
    n_texts = len(texts.bounds) - 1
    filter_ids = np.arange(len(model.filters))
    max_activations = np.full((n_texts, len(filter_ids)), -np.inf)
    positions = np.zeros(max_activations.shape, np.int64)
    for text_index in range(n_texts):
        stop = texts.bounds[text_index + 1]
        for start in range(texts.bounds[text_index], stop - max_width + 1, _SCAN_WORDS):
            word_ids, stem_ids = texts.rows[
                :, start : min(start + _SCAN_WORDS + max_width - 1, stop)
            ]
            embeddings = model.table.take(word_ids, axis=0) + model.table.take(
                stem_ids, axis=0
            )
            if polarities is not None:
                embeddings[:, 0] += polarities[start : start + len(embeddings)]
            windows = np.hstack(
                [
                    embeddings[shift : len(embeddings) - max_width + 1 + shift]
                    for shift in range(max_width)
                ]
            )
            activations = model.filters @ windows.T
            chunk_argmax = activations.argmax(axis=1)
            chunk_max = activations[filter_ids, chunk_argmax]
            positions[text_index] = np.where(
                chunk_max > max_activations[text_index],
                start + chunk_argmax,
                positions[text_index],
            )
            max_activations[text_index] = np.maximum(
                chunk_max, max_activations[text_index]
            )
    return max_activations, positions


def _output_layer(model: TextCnn, pooled: np.ndarray) -> np.ndarray:
    return logistic((pooled * model.output_weights).sum(axis=1) + model.output_bias)


def _compute_gradients(
    model: TextCnn, batch: _Texts, labels: np.ndarray, polarities: np.ndarray
) -> tuple[tuple, np.ndarray, np.ndarray]:
    """Compute gradients of the mean loss for the dense parameters and the embedding rows selected by max pooling."""
    max_activations, positions = _max_pool(model, batch, polarities)
    pooled = np.maximum(max_activations + model.filter_biases, 0)
    error = (_output_layer(model, pooled) - labels) / len(labels)
    pool_grads = error[:, None] * model.output_weights * (pooled > 0)
    window_positions = positions[..., None] + np.arange(max(model.architecture.widths))
    rows = batch.rows[:, window_positions]
    embeddings = model.table[rows].sum(axis=0)
    embeddings[..., 0] += polarities[window_positions]
    windows = embeddings.reshape(*positions.shape, -1)
    dense_grads = (
        np.einsum("tf,tfw->fw", pool_grads, windows),
        pool_grads.sum(axis=0),
        error @ pooled,
        error.sum(keepdims=True),
    )
    return (
        dense_grads,
        rows.reshape(2, -1),
        (pool_grads[..., None] * model.filters).reshape(
            -1, model.architecture.dimensions
        ),
    )


def _document_frequencies_by_label(
    examples: _Texts, labels: np.ndarray, table_rows: int
) -> np.ndarray:
    """Count the texts containing each hashed feature, separately for labels 0 and 1."""
    doc_freqs = np.zeros((2, table_rows), np.float32)
    for batch_slice in batch_slices(np.diff(examples.bounds), 1 << 18):
        batch = examples.take(np.arange(batch_slice.start, batch_slice.stop))
        keys = np.sort(
            (
                (batch_slice.start + segment_ids(np.diff(batch.bounds))) * table_rows
                + batch.rows
            )[batch.rows != _PADDING_ROW]
        )
        text_index, row = np.divmod(keys[run_bounds(keys)[:-1]], table_rows)
        np.add.at(
            doc_freqs.reshape(-1), labels[text_index] * table_rows + row, np.float32(1)
        )
    return doc_freqs


def _label_polarity(n_negative: np.ndarray, n_positive: np.ndarray) -> np.ndarray:
    """Score each feature's association with label 1 from its per-label document frequencies."""
    return (
        _POLARITY_SCALE
        * (np.maximum(n_positive, 0) / (n_positive + n_negative + _POLARITY_SMOOTHING))
        ** 2
    )
