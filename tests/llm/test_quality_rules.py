"""Test the rule ledger against pure Python and SQL reference implementations."""

import random
import re
from collections import Counter

import duckdb

from barcast.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    QualityPolicy,
    filter_by_rules,
    compute_rule_ablations,
    build_rule_ledger,
)
from barcast.llm.queries import QUALITY_RULE_VERDICTS_SQL, quality_rule_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Synthetic low-quality texts. Each one fails only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 9),
    "repeated_phrases": " ".join(generate_text(2, 30).split() * 2),
    "symbols": " ".join(f"{word}#" for word in generate_text(3, 40).split()),
    "repeated_lines": "\nmenu\n".join(generate_text(4, 40).split()),
    "word_length": " ".join(word * 9 for word in generate_text(5, 40).split()),
    "capitals": generate_text(6, 40).upper(),
    "stutter": " ".join(f"{word} {word}" for word in generate_text(7, 40).split()),
}


def brute_force_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def edge_case_rows():
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "é#\t", "\n", " \r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a " * 5,
        "a " * 6,
        generate_text(0, 20_000),
        "ab cd " * 10_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 70))) for _ in range(200)]
    return [*enumerate(texts), (3, "one"), (None, generate_text(8, 50))]


def test_metrics_match_brute_force_on_edge_cases(spark):
    ledger = build_rule_ledger(
        with_conflicting_columns(make_documents(spark, edge_case_rows()))
    )
    expected = sort_rows(
        (doc_id, *brute_force_metrics(text or "")) for doc_id, text in edge_case_rows()
    )
    assert collect_sorted(ledger.select(*METRIC_COLUMNS)) == expected


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs.union(make_documents(spark, edge_case_rows())).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = sort_rows(conn.sql(QUALITY_RULE_VERDICTS_SQL).fetchall())
    assert collect_sorted(quality_rule_verdicts(spark, str(tmp_path))) == expected


def test_each_rule_sets_its_own_bit(spark):
    docs = make_documents(
        spark,
        [(rule.bit, LOW_QUALITY_TEXTS[rule.name]) for rule in RULES]
        + [(99, generate_text(0, 300))],
    )
    assert dict(build_rule_ledger(docs).select("doc_id", "failed_rules").collect()) == {
        **{rule.bit: 1 << rule.bit for rule in RULES},
        99: 0,
    }


def test_filter_preserves_columns_without_python_udfs_or_shuffle(spark, tmp_path):
    rows = [
        (1, generate_text(1, 80)),
        (1, generate_text(1, 80)),
        (2, LOW_QUALITY_TEXTS["capitals"]),
        (3, None),
    ]
    with_conflicting_columns(make_documents(spark, rows)).write.parquet(
        f"{tmp_path}/docs"
    )
    docs = spark.read.parquet(f"{tmp_path}/docs")
    filtered_docs = filter_by_rules(docs, CURRENT_POLICY)
    assert collect_sorted(filtered_docs) == collect_sorted(docs.filter("doc_id = 1"))
    assert collect_sorted(filter_by_rules(docs, BASE_POLICY)) == collect_sorted(
        docs.filter("doc_id < 3")
    )
    plan = filtered_docs._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("Generate") == 1


def test_ablations_report_effect_of_toggling_each_rule(spark):
    ledger = spark.createDataFrame(
        [(0, 100), (1, 5), (3, 8), (4, 40), (4, 20)], "failed_rules long, n_words long"
    )
    ablations = {
        row.rule: tuple(row)[2:]
        for row in compute_rule_ablations(
            ledger, [QualityPolicy(9, BASE_POLICY.rules)]
        ).collect()
    }
    assert ablations["too_few_words"] == (True, 2, 1, 3, 4, 160, 165)
    assert ablations["repeated_phrases"] == (True, 1, 3, 3, 3, 160, 160)
    assert ablations["symbols"] == (False, 2, 4, 3, 1, 160, 100)
    assert ablations["stutter"] == (False, 0, None, 3, 3, 160, 160)


def test_handles_empty_input(spark):
    assert (
        compute_rule_ablations(build_rule_ledger(make_documents(spark, []))).collect()
        == []
    )
