"""Split texts into pre-tokens, the units within which BPE merges are applied.

Regex engines support different Unicode versions and disagree on whether the newest characters are letters.
Characters are therefore classified by the tokenizer library that the vocabulary was built for.
"""

import sys
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Regex
from tokenizers.normalizers import Replace

from barcast.llm.arrays import sizes_to_bounds, flatten_bytes

# Given texts, returns their pre-token boundaries as offsets into the concatenated bytes.
Splitter = Callable[[pa.Array], np.ndarray]
# Given a character class and a text, returns the characters of the text that are in the class.
ClassFilter = Callable[[str, str], str]

# Pre-tokenisation regex used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASSES = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}


def build_splitter(pattern: str, in_class: ClassFilter) -> Splitter:
    """Build a splitter from a regex, which must cover the entire text and must not use lookbehind.

    :data:`SPLIT_PATTERN` has a vectorised implementation. Other patterns fall back to the ``regex`` module
    and its own character classes.
    """
    if pattern == SPLIT_PATTERN:
        return partial(_split_by_char_class, _build_char_class_table(in_class))
    return partial(_split_by_regex, pattern)


def in_tiktoken_class(character_class: str, text: str) -> str:
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(encoding.encode_ordinary(text)).decode()


def in_tokenizers_class(character_class: str, text: str) -> str:
    return Replace(Regex(f"[^{character_class}]+"), "").normalize_str(text)


@cache
def _build_char_class_table(in_class: ClassFilter) -> np.ndarray:
    """Build a lookup table from code point to character class. The last entry covers all higher code points."""
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    class_table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for class_id, character_class in _CLASSES.items():
        class_table[_code_points(in_class(character_class, all_characters))] = class_id
    return class_table[: np.flatnonzero(class_table != _OTHER)[-1] + 2]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _split_by_char_class(character_kinds: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Split texts where the character class changes, with special cases for whitespace and contractions."""
    data, bounds = flatten_bytes(texts)
    classes = character_kinds[data]
    is_non_ascii = data >= 0x80
    code_points = _code_points(data[is_non_ascii].tobytes().decode())
    classes[is_non_ascii] = np.repeat(
        character_kinds.take(code_points, mode="clip"),
        2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = classes[1:] != classes[:-1]
    is_start[bounds] = False

    # Split the last character off a whitespace run if more text follows. A space is prepended to the next
    # pre-token; any other whitespace character becomes its own pre-token.
    last_space = np.flatnonzero((classes == _SPACE) & is_start[1:])
    is_start[1:][last_space] = data[last_space] != ord(" ")
    while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation
    is_start[last_space] = is_start[bounds] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    remaining_bytes = (
        bounds[np.searchsorted(bounds, apostrophes, "right")] - apostrophes
    )
    for contraction in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes >= len(contraction)]
        for offset, byte in enumerate(contraction):
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return np.flatnonzero(is_start)


def _split_by_regex(pattern: str, texts: pa.Array) -> np.ndarray:
    matches = (
        match for text in texts.to_pylist() for match in regex.finditer(pattern, text)
    )
    return sizes_to_bounds(
        np.array([len(match[0].encode()) for match in matches if match[0]], np.int64)
    )
