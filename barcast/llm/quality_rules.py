"""Rule-based quality filtering with a bitmask ledger, using only built-in Spark SQL functions.

Scanning the texts is the expensive step, so it happens once: the ledger stores each document's metrics
and a bit for every rule that it fails. A policy is then just a bitmask. Applying a policy, comparing
versions and running rule ablations all read the ledger without rescanning the texts.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.columns import alias_columns, sum_of
from barcast.llm.texts import valid_utf8_text


class QualityRule(NamedTuple):
    """A quality rule, where ``fails_if`` is a SQL predicate over the metrics.

    Stored ledgers depend on ``bit``, so assign a new bit when changing a rule.
    """

    bit: int
    name: str
    fails_if: str


RULES = (
    QualityRule(0, "too_few_words", "n_words < 10"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    QualityRule(2, "symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(
        3, "repeated_lines", "n_dup_lines > 2 and 100 * n_dup_lines > 30 * n_lines"
    ),
    QualityRule(
        4, "word_length", "word_chars not between 2 * n_words and 12 * n_words"
    ),
    QualityRule(5, "capitals", "100 * n_capitals > 50 * word_chars"),
    QualityRule(6, "stutter", "100 * n_stutters > 30 * n_words"),
)


class QualityPolicy(NamedTuple):
    """A versioned set of rules, referenced by name, that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {rule.name: rule.bit for rule in RULES}
        return sum(1 << bits[name] for name in set(self.rules))


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
SHAPE_POLICY = QualityPolicy(
    2, (*BASE_POLICY.rules, "symbols", "repeated_lines", "word_length")
)
CURRENT_POLICY = QualityPolicy(3, (*SHAPE_POLICY.rules, "capitals", "stutter"))
POLICIES = (BASE_POLICY, SHAPE_POLICY, CURRENT_POLICY)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_PHRASE_WORDS = 5


def build_rule_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``failed_rules`` bitmask and the following metrics for each document.

    - ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their total code points.
    - ``n_symbols``, ``n_capitals``: characters in ``#*$%&|<>``, and upper-case letters.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by repeated 5-grams, including the first occurrence.
    - ``n_stutters``: words equal to the previous word.

    A null or empty text has all-zero metrics and so fails ``too_few_words``. Duplicate rows each get an entry.
    """
    return _evaluate_rules(docs, F.col("doc_id"))


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write the ledger as Parquet to a new directory and read it back."""
    ledger = build_rule_ledger(docs)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def passes_policy(policy: QualityPolicy) -> Column:
    """Return a predicate that is true for ledger rows passing every rule in the policy."""
    return F.col("failed_rules").bitwiseAND(policy.mask) == 0


def filter_by_rules(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass a policy, with all their columns. No shuffle is required."""
    return (
        _evaluate_rules(docs, F.struct("*").alias("document"))
        .filter(passes_policy(policy))
        .select("document.*")
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Count the documents and words kept per policy ``version`` and ``rule``, before and after toggling the rule.

    Toggling disables an ``enforced`` rule and enables any other. ``n_failed`` counts the documents that
    fail the rule, and ``always_with`` is the bitmask of rules that all of those documents fail. An empty
    ledger yields no rows.
    """
    failure_counts = ledger.groupBy("failed_rules").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    cases = [
        {
            "version": F.lit(policy.version),
            "mask": F.lit(policy.mask),
            "rule": F.lit(name),
            "flag": F.lit(1 << bit),
        }
        for policy in policies
        for bit, name, _ in RULES
    ]
    with_cases = failure_counts.select(
        "*", F.inline(F.array(*(F.struct(*alias_columns(case)) for case in cases)))
    )
    return with_cases.groupBy(
        "version", "rule", F.expr("mask & flag != 0").alias("enforced")
    ).agg(
        F.expr("sum(if(failed_rules & flag != 0, n_docs, 0))").alias("n_failed"),
        F.expr("bit_and(failed_rules) filter (where failed_rules & flag != 0)").alias(
            "always_with"
        ),
        F.expr("sum(if(failed_rules & mask = 0, n_docs, 0))").alias("n_kept"),
        F.expr("sum(if(failed_rules & (mask ^ flag) = 0, n_docs, 0))").alias(
            "n_kept_if_switched"
        ),
        F.expr("sum(if(failed_rules & mask = 0, n_words, 0))").alias("words_kept"),
        F.expr("sum(if(failed_rules & (mask ^ flag) = 0, n_words, 0))").alias(
            "words_kept_if_switched"
        ),
    )


def _evaluate_rules(docs: DataFrame, passthrough: Column) -> DataFrame:
    # The generator stops the optimizer from inlining the metric expressions into downstream filters.
    metrics = docs.select(
        passthrough, F.inline(F.array(_let(valid_utf8_text(), _text_metrics)))
    )
    bits = (F.shiftleft(F.expr(rule.fails_if).cast("long"), rule.bit) for rule in RULES)
    return metrics.withColumn("failed_rules", sum_of(bits))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _PHRASE_WORDS,
                _let(_word_ngrams(words), _count_repeated_ngram_words),
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stutters": F.size(
                F.filter(words, lambda word, index: word == F.get(words, index - 1))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _word_ngrams(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - _PHRASE_WORDS + 1)
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, _PHRASE_WORDS))
    )


def _count_repeated_ngram_words(phrases: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make any duplicates adjacent."""

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                F.get(sorted_ngrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (entry["phrase"] == prev_phrase) | (entry["phrase"] == next_phrase)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        gaps = F.transform(
            positions, lambda position, index: position - F.get(positions, index - 1)
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_PHRASE_WORDS))
        )

    indexed = F.transform(
        phrases,
        lambda phrase, index: F.struct(phrase.alias("phrase"), index.alias("place")),
    )
    all_distinct = F.size(F.array_distinct(phrases)) == F.size(phrases)
    return F.when(all_distinct, 0).otherwise(
        _let(_let(F.sort_array(indexed), find_duplicate_positions), count_covered_words)
    )
