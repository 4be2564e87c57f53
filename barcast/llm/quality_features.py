"""Surface features that distinguish prose from low-quality text in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from barcast.llm.arrays import sizes_to_bounds, flatten_bytes, segment_ids
from barcast.llm.words import build_byte_mask, count_shingles, split_words

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "separators": "|/\\_=~",
    "symbols": "#*$%&@^+",
    "brackets": "<>{}[]",
    "line_ends": "\n",
}
_BYTE_CLASS_TABLE = sum(
    class_id * build_byte_mask(characters)
    for class_id, characters in enumerate(_BYTE_CLASSES.values(), 1)
)
_RATIO_FEATURES = (*_BYTE_CLASSES, "long_words", "stutters", "repeated_phrases")
FEATURES = (*_RATIO_FEATURES, *(f"root_of_{name}" for name in _RATIO_FEATURES))

# Smoothing terms added to the denominators, so that very short texts do not produce extreme ratios.
_PRIOR_WORDS, _PRIOR_BYTES = 2, 12
_LONG_WORD_BYTES = 24
_PHRASE_WORDS = 5


def extract_quality_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text. All features are zero for an empty text."""
    data, bounds = flatten_bytes(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        segment_ids(np.diff(bounds)) * n_classes + _BYTE_CLASS_TABLE.take(data),
        minlength=len(texts) * n_classes,
    )
    byte_ratios = class_counts.reshape(-1, n_classes)[:, 1:] / (
        np.diff(bounds)[:, None] + _PRIOR_BYTES
    )

    words = split_words(texts)
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    repeats_previous = np.zeros(len(hashes) + 1, bool)
    repeats_previous[1:-1] = hashes[1:] == hashes[:-1]
    repeats_previous[words.bounds] = False

    def count_per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_bounds(flags)[words.bounds])

    n_ngrams = np.maximum(n_words - _PHRASE_WORDS + 1, 1)
    n_duplicate_ngrams = n_ngrams - np.diff(
        count_shingles(hashes, words.bounds, _PHRASE_WORDS)[2]
    )
    word_counts = np.column_stack(
        [
            count_per_text(words.lengths > _LONG_WORD_BYTES),
            count_per_text(repeats_previous),
            n_duplicate_ngrams,
        ]
    )
    ratios = np.hstack([byte_ratios, word_counts / (n_words[:, None] + _PRIOR_WORDS)])
    return np.hstack([ratios, np.sqrt(ratios)])
