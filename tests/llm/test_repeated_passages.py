"""Test repeated passage removal against a brute-force sliding-window implementation."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm.arrays import sliding_uint64
from barcast.llm.multikey import sort_suffixes
from barcast.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)


def brute_force_deduplicate(rows, min_bytes=50):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for rank, data in sorted(ranked_docs):
        for start in range(len(data) - min_bytes + 1):
            first_seen.setdefault(data[start : start + min_bytes], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked_docs):
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if first_seen[data[start : start + min_bytes]] < rank:
                duplicate_mask[start : start + min_bytes] = True
        span_bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(data), np.frombuffer(data, np.uint8)[
            ~duplicate_mask
        ].tobytes(), list(zip(span_bounds[::2], span_bounds[1::2]))


def collect_deduplicated(docs, **options):
    rows = find_repeated_passages(docs, **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, bytes(row.kept), list(map(tuple, row.spans)))
        for row in rows
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=300),
    st.integers(8, 20),
)
def test_multikey_quicksort_sorts_suffixes_and_groups_equal_prefixes(values, length):
    data = bytes(values)
    starts = np.arange(len(values) - length + 1)
    order, run_bounds = sort_suffixes(
        sliding_uint64(np.array(values, np.uint8), ">"), starts, length
    )
    windows = [data[start : start + length] for start in order]
    assert sorted(order) == list(starts) and windows == sorted(windows)
    assert [windows[start] for start in run_bounds[:-1]] == sorted(set(windows))


def test_removes_50_byte_duplicate_but_keeps_49_byte_duplicate(spark):
    passage = generate_text(1, 40).encode("ascii", "ignore").decode()
    rows = [(7, f"<{passage}>"), (8, f"[{passage[:50]}]"), (9, f"({passage[60:109]})")]
    assert [row[2:] for row in collect_deduplicated(make_documents(spark, rows))] == [
        (rows[0][1].encode(), []),
        (b"[]", [(1, 51)]),
        (rows[2][1].encode(), []),
    ]


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"), [(50, 10**6), (50, 2500), (13, 5000)]
)
def test_deduplicates_overlapping_and_frequent_passages_across_buckets(
    spark, length, bucket_suffixes
):
    rng = random.Random(length)
    source_text = generate_text(2, 1500)
    frequent_passage = generate_text(3, 9)

    def generate_fragment():
        start = rng.randrange(len(source_text))
        excerpt = source_text[start : start + rng.randint(20, 160)]
        return excerpt + rng.choice(
            ["", "#", frequent_passage, "ab" * rng.randint(5, 60)]
        )

    doc_ids = rng.sample(range(-200, 200), 240)
    rows = [
        (doc_id, "".join(generate_fragment() for _ in range(rng.randint(1, 4))))
        for doc_id in doc_ids[:160]
    ]
    rows += [
        (doc_id, replace_random_words(source_text[:400], doc_id % 3, doc_id))
        for doc_id in doc_ids[160:]
    ]
    result = collect_deduplicated(
        make_documents(spark, rows), min_bytes=length, bucket_suffixes=bucket_suffixes
    )
    assert result == sort_rows(brute_force_deduplicate(rows, length))


def test_handles_edge_cases(spark):
    text = generate_text(4, 60)
    long_text = generate_text(5, 40_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (20, text[30:]),
        (None, text),
        (None, generate_text(6, 30)),
    ]
    rows += [
        (None, generate_text(6, 30)),
        (30, long_text),
        (31, long_text[90_000:] + "!" + long_text[:70_000]),
        (33, "a" * 300_000),
    ]
    rows += [
        (32, "a" * 50),
        (40, text[:30]),
        (41, text[30:60]),
        (50, "\x00" * 60),
        (51, "\x00" * 51),
    ]
    assert collect_deduplicated(
        with_conflicting_columns(make_documents(spark, rows))
    ) == sort_rows(brute_force_deduplicate(rows))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "short"), (2, "short")],
        [(1, generate_text(1, 50)), (2, generate_text(2, 50))],
    ],
)
def test_handles_corpora_without_repeated_passages(spark, rows):
    assert collect_deduplicated(make_documents(spark, rows)) == sort_rows(
        brute_force_deduplicate(rows)
    )


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    # The characters on either side of the passage differ between documents but share a UTF-8 byte.
    passage = "x" * 20 + "y" * 20 + "z" * 20
    docs = with_conflicting_columns(
        make_documents(spark, [(1, f"é{passage}é"), (2, f"<ĩ{passage}è>"), (3, None)])
    )
    cleaned_docs = remove_repeated_passages(docs)
    assert cleaned_docs.dtypes == docs.dtypes
    assert collect_sorted(cleaned_docs.select("doc_id", "text", "rank")) == [
        (1, f"é{passage}é", "extra"),
        (2, "<>", "extra"),
        (3, None, "extra"),
    ]
