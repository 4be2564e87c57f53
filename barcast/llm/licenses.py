"""License scanning by conditional compression.

The words around a cue such as "licensed under" form a candidate block. The block is compressed once with
each template as a raw zstandard dictionary, and the templates are ranked by compression savings. Licenses
that differ by a single word compress almost identically, so the final match is chosen by a word-level
diff between the block and the top-ranked templates.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.license_templates import DECISIVE_WORDS, TEMPLATES, LicenseTemplate
from barcast.llm.texts import valid_utf8_text

MIN_AGREEMENT = 0.85

_NOTICES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "license_id": pa.string(),
            "start": pa.int32(),
            "stop": pa.int32(),
            "bytes_saved": pa.int32(),
            "agreement": pa.float64(),
            "differences": pa.list_(
                pa.struct({"expected": pa.string(), "found": pa.string()})
            ),
        }
    )
)
_NOTICES_TYPE = (
    "array<struct<license_id: string, start: int, stop: int, bytes_saved: int, agreement: double, "
    "differences: array<struct<expected: string, found: string>>>>"
)
# Match words and version numbers, skipping numbered list markers at the start of a line.
_WORD_PATTERN = regex.compile(
    r"(?m)^[ \t#*/]{0,8}\d[.)] (*SKIP)(*FAIL)|\d+(?:\.\d+)+|[^\W_]+"
)
# At negative levels, zstandard leaves literals uncompressed, so size differences reflect only template matches.
_COMPRESSION_LEVEL = -1
_MAX_CANDIDATES = 12
_MIN_SAVING_RATIO = 0.4
_BLOCK_CACHE_SIZE = 4096


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_agreement: float = MIN_AGREEMENT,
) -> DataFrame:
    """Return each document's ``doc_id``, sorted distinct ``licenses``, and all ``notices`` found in its text.

    Each notice has a ``license_id``, ``start`` and ``stop`` character offsets, the ``bytes_saved`` by its
    template, and its ``differences`` from the template. ``agreement`` is one minus the ratio of differing
    words to template words, and must be at least ``min_agreement``. Case, punctuation and line breaks are
    ignored; a different version, name or negation rejects the template. Ties go to the first template.
    Null and empty texts have no notices, and duplicate rows are preserved.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(templates, min_agreement)
        for texts in batches:
            notices = [[]] * len(texts)
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, scanner.cues.pattern)
            ).to_pylist():
                notices[row] = scanner.notices(texts[row].as_py())
            yield pa.array(notices, _NOTICES_ARROW_TYPE)

    scanned = docs.select(
        "doc_id",
        F.arrow_udf(scan_batches, _NOTICES_TYPE)(valid_utf8_text()).alias("notices"),
    )
    return scanned.select(
        "doc_id",
        F.sort_array(F.array_distinct("notices.license_id")).alias("licenses"),
        "notices",
    )


class _TemplateMatch(NamedTuple):
    """A template match covering the word range ``[first, stop)`` of a block."""

    template: int
    first: int
    stop: int
    bytes_saved: int
    n_differing: int
    differences: list[tuple[str, str]]


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], min_agreement: float
    ) -> None:
        self.templates = templates
        self.min_agreement = min_agreement
        self.wordings = [
            tuple(map(_normalise_word, _WORD_PATTERN.findall(template.wording)))
            for template in templates
        ]
        cue_patterns = sorted(
            {
                r"\W+".join(map(regex.escape, template.cue.split()))
                for template in templates
            },
            reverse=True,
        )
        self.cues = regex.compile(
            f"(?i){'|'.join(cue_patterns)}".replace("license", "licen[sc]e")
        )
        # Limit blocks to about one template length on each side, so surrounding text can't dominate a short notice.
        self.reaches = [
            1 << round(len(wording) / min_agreement).bit_length()
            for wording in self.wordings
        ]
        # Always evaluate a template together with those it is a prefix of, such as variants with an extra clause.
        self.sequels = [
            {
                other_idx
                for other_idx, other in enumerate(self.wordings)
                if other[: len(wording)] == wording
            }
            for wording in self.wordings
        ]
        self.alone = _build_compressor(None)
        self.given = [
            _build_compressor(_words_to_bytes(wording)) for wording in self.wordings
        ]
        self.own_savings = np.maximum(
            self._savings(list(map(_words_to_bytes, self.wordings))), 1
        )
        self.best_match = lru_cache(_BLOCK_CACHE_SIZE)(self._best_match)

    def notices(self, text: str) -> list[tuple]:
        """Find notices in the block around each cue, masking each match so that it can't hide another."""
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        words = [_normalise_word(text[start:stop]) for start, stop in spans]
        notices, radius = [], max(self.reaches)
        for cue in self.cues.finditer(text):
            cue_idx = min(bisect_left(spans, (cue.start(),)), len(words) - 1)
            block_start = max(cue_idx - radius, 0)
            while words[cue_idx] and (
                match := self.best_match(
                    tuple(words[block_start : cue_idx + radius]), cue_idx - block_start
                )
            ):
                first, stop = block_start + match.first, block_start + match.stop
                words[first:stop] = [""] * (stop - first)
                license_id = self.templates[match.template].license_id
                char_span = (spans[first][0], spans[stop - 1][1])
                notices.append(
                    (
                        license_id,
                        *char_span,
                        match.bytes_saved,
                        self._agreement(match),
                        match.differences,
                    )
                )
        return sorted(notices, key=lambda notice: notice[1])

    def _savings(self, blocks: list[bytes]) -> np.ndarray:
        """Return the bytes saved by compressing each block with the corresponding template as the dictionary."""
        baseline_sizes = {
            block: len(self.alone.compress(block)) for block in set(blocks)
        }
        return np.array(
            [
                baseline_sizes[block] - len(compressor.compress(block))
                for block, compressor in zip(blocks, self.given)
            ]
        )

    def _best_match(
        self, block: tuple[str, ...], cue_idx: int
    ) -> _TemplateMatch | None:
        """Shortlist templates by relative compression savings and return the confirmed one matching the most words."""
        windows = {
            radius: _words_to_bytes(block[max(cue_idx - radius, 0) : cue_idx + radius])
            for radius in set(self.reaches)
        }
        savings = self._savings([windows[radius] for radius in self.reaches])
        saving_ratios = savings / self.own_savings
        ranking = np.argsort(-saving_ratios, kind="stable")[
            : np.count_nonzero(saving_ratios >= _MIN_SAVING_RATIO)
        ]
        for shortlist in batched(ranking.tolist(), _MAX_CANDIDATES):
            candidates = sorted(
                set().union(*(self.sequels[template_idx] for template_idx in shortlist))
            )
            matches = (
                self._compare(template_idx, block, int(savings[template_idx]))
                for template_idx in candidates
            )
            if confirmed := [
                match for match in matches if match and self._is_confirmed(match)
            ]:
                return max(
                    confirmed,
                    key=lambda match: len(self.wordings[match.template])
                    - 2 * match.n_differing,
                )
        return None

    def _compare(
        self, template_idx: int, block: tuple[str, ...], bytes_saved: int
    ) -> _TemplateMatch | None:
        """Align a template with the block around their longest common run of words."""
        wording = self.wordings[template_idx]
        wording_offset, block_offset, size = SequenceMatcher(
            None, wording, block, autojunk=False
        ).find_longest_match()
        if not size:
            return None
        margin = round(len(wording) * (1 - self.min_agreement))
        window_start = max(block_offset - wording_offset - margin, 0)
        window = block[
            window_start : block_offset - wording_offset + len(wording) + margin
        ]
        opcodes = SequenceMatcher(None, wording, window, autojunk=False).get_opcodes()
        equal_spans = [
            (start, stop) for tag, _, _, start, stop in opcodes if tag == "equal"
        ]
        match_start = equal_spans[0][0]
        match_stop = equal_spans[-1][1]
        changes = [
            (
                wording[wording_start:wording_stop],
                window[max(start, match_start) : min(stop, match_stop)],
            )
            for tag, wording_start, wording_stop, start, stop in opcodes
            if tag != "equal"
        ]
        n_differing = sum(max(len(expected), len(found)) for expected, found in changes)
        differences = [
            (" ".join(expected), " ".join(found))
            for expected, found in changes
            if expected or found
        ]
        if block[: window_start + match_start][-1:] in (("not",), ("never",)):
            differences.insert(0, ("", block[window_start + match_start - 1]))
        return _TemplateMatch(
            template_idx,
            window_start + match_start,
            window_start + match_stop,
            bytes_saved,
            n_differing,
            differences,
        )

    def _agreement(self, match: _TemplateMatch) -> float:
        return 1 - match.n_differing / len(self.wordings[match.template])

    def _is_confirmed(self, match: _TemplateMatch) -> bool:
        changed_words = (
            word
            for difference in match.differences
            for side in difference
            for word in side.split()
        )
        changes_meaning = any(
            word in DECISIVE_WORDS or word[0].isdigit() for word in changed_words
        )
        return self._agreement(match) >= self.min_agreement and not changes_meaning


def _normalise_word(word: str) -> str:
    return word.lower().replace("licence", "license").removesuffix(".0")


def _words_to_bytes(words: Sequence[str]) -> bytes:
    return f" {' '.join(filter(None, words))} ".encode()


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=raw_dict,
        write_content_size=False,
        write_dict_id=False,
    )
