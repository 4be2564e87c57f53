"""Test that packing emits every token from the reference tokenizer exactly once, with little padding."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barcast.llm import packing
from barcast.llm.bin_slack import solve_subset_sum, least_slack_patterns
from barcast.llm.byte_pairs import resolve_tokenizer_path
from barcast.llm.packing import pack_documents, assemble_sequences
from barcast.llm.queries import PACKING_TOKENIZER_FILE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    unicode_sample_texts,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

histograms = st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=5)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def ids_of(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def validate_and_get_sequence_lengths(pieces, rows, reference_encode, capacity):
    """Assert that the pieces cover every token once and pack contiguously within capacity, then return the sequence lengths."""
    expected = Counter()
    for doc_id, text in rows:
        token_ids = reference_encode(text)
        expected.update(
            (doc_id, len(token_ids), *indexed_token)
            for indexed_token in enumerate(token_ids)
        )
    actual, sequences = Counter(), defaultdict(list)
    for piece in sorted(pieces.collect(), key=lambda row: row.offset):
        assert len(ids_of(piece)) == piece.length > 0
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids_of(piece), piece.start)
        )
        sequences[piece.sequence_id].append(piece)
    assert actual == expected and sorted(sequences) == list(range(len(sequences)))
    sequence_lengths = []
    for sequence in sequences.values():
        *offsets, sequence_length = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [
            piece.offset for piece in sequence
        ] == offsets and sequence_length <= capacity
        sequence_lengths.append(sequence_length)
    return sequence_lengths


@settings(max_examples=150, deadline=None)
@given(histograms, st.integers(0, 60))
def test_subset_sum_solution_is_optimal(histogram, capacity):
    solution = solve_subset_sum(histogram, capacity)
    candidates = product(
        *(range(0, length * count + 1, length) for length, count in histogram.items())
    )
    assert solution <= Counter(histogram)
    assert sum(solution.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


@settings(max_examples=100, deadline=None)
@given(histograms, st.sampled_from([1, 10**9]))
def test_patterns_use_every_item_once(histogram, scale):
    histogram, packed_counts = {
        length: count * scale for length, count in histogram.items()
    }, Counter()
    for pattern in least_slack_patterns(histogram, 30):
        assert pattern.fill <= 30
        packed_counts.update(
            {
                length: count * pattern.n_windows
                for length, count in pattern.counts.items()
            }
        )
    assert packed_counts == Counter(histogram)


def test_packs_corpus_with_skewed_document_lengths(
    spark, packing_vocabulary, library_ids, monkeypatch
):
    monkeypatch.setattr(packing, "_RANKED_PER_TASK", 10)
    rng = random.Random(0)
    rows = list(
        enumerate(
            [generate_text(seed, rng.randint(1, 200)) for seed in range(300)]
            + [generate_text(0, 12)] * 150
        )
    )
    sequence_lengths = validate_and_get_sequence_lengths(
        pack_documents(make_documents(spark, rows), packing_vocabulary, 256),
        rows,
        library_ids,
        256,
    )
    assert len(sequence_lengths) <= sum(sequence_lengths) / 256 * 1.01 + 1


def test_poorly_fitting_remainders_are_split_unless_slack_is_allowed(
    spark, packing_vocabulary, library_ids
):
    rows = [(doc_id, " a" * 39) for doc_id in range(16)]
    docs = make_documents(spark, rows)
    assert (
        validate_and_get_sequence_lengths(
            pack_documents(docs, packing_vocabulary, 64), rows, library_ids, 64
        )
        == [64] * 10
    )
    assert (
        validate_and_get_sequence_lengths(
            pack_documents(docs, packing_vocabulary, 64, max_slack=1),
            rows,
            library_ids,
            64,
        )
        == [40] * 16
    )


def test_handles_edge_cases(spark, packing_vocabulary, library_ids):
    rng = random.Random(0)
    fragments = [
        "'",
        "ll",
        " ",
        "\n",
        "\t",
        "a",
        "é",
        "À",
        "…",
        "7",
        " ",
        " ",
        " ",
        " ",
        "　",
        "\x85",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(300)
    ]
    rows = [
        *enumerate(texts),
        (900, generate_text(1, 30_000)),
        (901, " a" * 2047),
        (901, " a" * 2047),
        (None, "ab" * 5000),
    ]
    pieces = pack_documents(
        with_conflicting_columns(make_documents(spark, rows)), packing_vocabulary
    )
    validate_and_get_sequence_lengths(pieces, rows, library_ids, 2048)


def test_unicode_character_classes_match_reference_tokenizer(
    spark, packing_vocabulary, library_ids
):
    rows = list(enumerate(unicode_sample_texts()))
    validate_and_get_sequence_lengths(
        pack_documents(make_documents(spark, rows), packing_vocabulary),
        rows,
        library_ids,
        2048,
    )


def test_handles_empty_input(spark, packing_vocabulary):
    assert pack_documents(make_documents(spark, []), packing_vocabulary).collect() == []


@pytest.mark.parametrize(
    ("n_words", "last"), [(19, [257] * 3 + [1]), (18, [257] * 2 + [1] + [7] * 13)]
)
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, packing_vocabulary, n_words, last
):
    pieces = pack_documents(
        make_documents(spark, [(1, " a" * n_words)]), packing_vocabulary, 16
    )
    sequences = (
        assemble_sequences(pieces, 16, pad_id=7).orderBy("sequence_id").collect()
    )
    assert list(map(ids_of, sequences)) == [[257] * 16, last]
