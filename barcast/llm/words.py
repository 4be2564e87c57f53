"""Vectorized tokenization and 64-bit hashing of words and word shingles."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barcast.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    flatten_bytes,
    mix64,
    sliding_uint64,
    segment_ids,
    concat_ranges,
    run_bounds,
)

_SHINGLE_BITS = 48


def build_byte_mask(characters: str) -> np.ndarray:
    """Build a byte lookup table that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


SPACE = build_byte_mask(string.whitespace)
SPACE_OR_PUNCTUATION = build_byte_mask(string.whitespace + string.punctuation)


class Words(NamedTuple):
    """Tokenized texts, stored as offsets into their lowercased bytes. ``bounds`` delimits each text's words."""

    eights: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``max_bytes`` bytes if given."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        hashes = mix64(self._limbs(self.starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        n_limbs = (lengths[long_words] - 1) // 8
        word = np.repeat(long_words, n_limbs)
        offset = 8 * concat_ranges(1, n_limbs)
        np.add.at(
            hashes,
            word,
            mix64(
                self._limbs(self.starts[word] + offset, lengths[word] - offset)
                ^ mix64(offset)
            ),
        )
        return hashes

    def _limbs(self, offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return self.eights[offsets] << (8 * np.maximum(8 - remaining, 0)).astype(
            np.uint64
        )


def split_words(texts: pa.Array, separators: np.ndarray = SPACE) -> Words:
    data, bounds = flatten_bytes(pc.utf8_lower(texts))
    in_word = (~separators).take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return Words(sliding_uint64(data), starts, lengths, np.searchsorted(starts, bounds))


def count_shingles(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's distinct ``width``-word shingles, returning their hashes, counts and per-text bounds.

    A shorter or empty text yields a single shingle of all its words. Supports up to 65,536 texts.
    """
    n_words = np.diff(bounds)
    n_shingles = np.maximum(n_words - width + 1, 1)
    padded_bounds = sizes_to_bounds(n_words + width)
    padded = np.zeros(padded_bounds[-1] + width, np.uint64)
    padded[concat_ranges(padded_bounds[:-1], n_words)] = word_hashes
    rolling_hashes = np.zeros(padded_bounds[-1], np.uint64)
    for offset in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    shingles = mix64(rolling_hashes[concat_ranges(padded_bounds[:-1], n_shingles)]) >> (
        64 - _SHINGLE_BITS
    )
    keys = np.sort(
        segment_ids(n_shingles).astype(np.uint64) << _SHINGLE_BITS | shingles
    )
    runs = run_bounds(keys)
    return (
        keys[runs[:-1]] & ((1 << _SHINGLE_BITS) - 1),
        np.diff(runs),
        np.searchsorted(runs, sizes_to_bounds(n_shingles)),
    )
