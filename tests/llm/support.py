"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ne su ra te vo pi da bé ßu ño gri sto len".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "it's 'll  two\n\n  lines \x0b\x0c\r\n",
    "no break   　 \x85 \x1c wide  spaces",
    "日本語のテキスト、句読点。 😀👍🏽 é \x00 İẞ",
    "<|endoftext|> 1234567890 !!!'s",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words, determined by ``seed``."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def unicode_sample_texts() -> list[str]:
    """Return texts that test whether sampled code points, assigned or not, count as letters, numbers or whitespace."""
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x40000, 7),
        *range(0x40000, 0x110000, 997),
    ]
    return [
        "".join(f"{chr(cp)}'s {chr(cp)}1" for cp in chunk)
        for chunk in batched(code_points, 2000)
    ]


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def make_documents(
    spark: SparkSession,
    rows: list[tuple[int | None, str | None]],
    n_partitions: int = 3,
) -> DataFrame:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    internal_names = (
        "digest node group load row rank starts sizes spans kept cut document score strength label slot shard "
        "n_words failed_rules class_id ids start length salt count col sketch notices scope n_links key n_bytes"
    )
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in [*internal_names.split(), "a.b"]
            if name not in df.columns
        }
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def label_connected_components(n_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node id in its connected component, using naive relabeling."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        if labels[src] != labels[dst]:
            min_label, max_label = sorted((labels[src], labels[dst]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels
