"""Test that encoding matches tiktoken regardless of chunking, and that decoding restores the input."""

import base64
import random
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm.byte_pairs import Vocabulary, resolve_tokenizer_path
from barcast.llm.encoding import decode, encode_documents
from barcast.llm.pre_tokens import SPLIT_PATTERN
from barcast.llm.queries import ENCODING_RANKS_FILE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    unicode_sample_texts,
    make_documents,
    sort_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    "'",
    "ll",
    "s",
    "re",
    " ",
    "  ",
    "\n",
    "a",
    "é",
    "語",
    "7",
    "!",
    " ",
    "😀",
    "word" * 9,
    " " * 30,
]


@pytest.fixture(scope="module")
def library_ids():
    lines = (
        line.rpartition(b" ")
        for line in Path(resolve_tokenizer_path(ENCODING_RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def round_trip(docs, vocabulary, *chunking):
    encoded_df = encode_documents(docs, vocabulary, *chunking)
    return collect_sorted(
        encoded_df.select("*", decode("token_ids", vocabulary).cast("string"))
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs"]))
        | st.text("ab '", max_size=400),
        max_size=4,
    )
)
def test_bpe_merges_match_tiktoken(ranked_vocabulary, library_ids, texts):
    encoded = ranked_vocabulary.encode(
        ranked_vocabulary.pre_tokens(pa.array(texts, pa.string()))
    )
    assert encoded.to_pylist() == list(map(library_ids, texts))
    assert ranked_vocabulary.decode(encoded).to_pylist() == [
        text.encode() for text in texts
    ]


def test_pre_tokenization_matches_split_pattern(ranked_vocabulary):
    rng = random.Random(0)
    fragments = [*"'''   stmdrevlS\n\t\x85\x1c\u3000é語7²!😀", "'ll", "'re", "'ve"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    pre_tokens = ranked_vocabulary.pre_tokens(pa.array(texts)).cast(
        pa.list_(pa.string())
    )
    assert pre_tokens.to_pylist() == list(
        map(regex.compile(SPLIT_PATTERN).findall, texts)
    )


def test_unicode_character_classes_match_tiktoken(
    spark, ranked_vocabulary, library_ids
):
    rows = list(enumerate(unicode_sample_texts()))
    result = round_trip(make_documents(spark, rows), ranked_vocabulary, 4096, 16)
    assert result == sort_rows(
        (doc_id, library_ids(text), text) for doc_id, text in rows
    )


def test_vocabulary_supports_custom_split_pattern():
    vocabulary = Vocabulary.from_ranks(
        resolve_tokenizer_path(ENCODING_RANKS_FILE), r"\d{1,3}|\D+"
    )
    pre_tokens = vocabulary.pre_tokens(pa.array(["é 12345", "", "6"])).cast(
        pa.list_(pa.string())
    )
    assert pre_tokens.to_pylist() == [["é ", "123", "45"], [], ["6"]]


@pytest.mark.parametrize("chunking", [(1, 1), (5, 3), (16, 8), (64, 64)])
def test_encoding_is_independent_of_chunk_boundaries(
    spark, ranked_vocabulary, library_ids, chunking
):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(
                EDGE_CASE_FRAGMENTS[: rng.choice([8, 16])], k=rng.randint(0, 90)
            )
        )
        for _ in range(150)
    ]
    result = round_trip(
        make_documents(spark, list(enumerate(texts))), ranked_vocabulary, *chunking
    )
    assert result == sort_rows(
        (doc_id, library_ids(text), text) for doc_id, text in enumerate(texts)
    )


def test_handles_edge_cases(spark, ranked_vocabulary, library_ids):
    long_text = generate_text(0, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (20, long_text[5:]),
        (None, long_text),
    ]
    rows.append((21, f"{long_text} {'ab' * 20_000} z"))
    result = round_trip(
        with_conflicting_columns(make_documents(spark, rows)), ranked_vocabulary
    )
    assert result == sort_rows(
        (doc_id, library_ids(text or ""), text or "") for doc_id, text in rows
    )


def test_handles_empty_input(spark, ranked_vocabulary):
    assert round_trip(make_documents(spark, []), ranked_vocabulary) == []


def test_decode_returns_raw_bytes_and_skips_invalid_ids(spark, ranked_vocabulary):
    lead_byte_id = int(ranked_vocabulary.byte_ids[0xC3])
    token_ids_df = spark.createDataFrame(
        [([lead_byte_id],), (None,), ([None, -1, 10**6, lead_byte_id],)],
        "ids array<int>",
    )
    decoded = token_ids_df.select(decode("ids", ranked_vocabulary)).collect()
    assert [bytes(row[0]) for row in decoded] == [b"\xc3", b"", b"\xc3"]
