"""Queries that run each corpus operator with production settings, given a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import quality_ranker, quality_rules, toxicity
from barcast.llm.byte_pairs import Vocabulary, resolve_tokenizer_path
from barcast.llm.encoding import decode, encode_documents, id_bytes
from barcast.llm.examples import in_fold
from barcast.llm.licenses import scan_licenses
from barcast.llm.near_duplicates import cluster_near_duplicates
from barcast.llm.packing import pack_documents
from barcast.llm.repeated_passages import find_repeated_passages
from barcast.llm.sharding import write_shards
from barcast.llm.similar_vectors import link_similar_vectors
from barcast.llm.steps import stored_steps
from barcast.llm.tables import load_documents, read_table
from barcast.scratch import materialize, create_scratch_folder

ENCODING_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the position and text of every notice."""
    return scan_licenses(load_documents(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(load_documents(spark, data_dir))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded bytes."""
    vocabulary = Vocabulary.from_ranks(resolve_tokenizer_path(ENCODING_RANKS_FILE))
    digests = encode_documents(load_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.arrow_udf(id_bytes, "binary")("token_ids"), 256).alias("ids_sha256"),
        F.sha2(decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )
    with stored_steps(spark):
        return materialize(digests)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule ledger entry, with its results under the base and current policies."""
    return _materialise_ledger(spark, data_dir).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes_policy(quality_rules.BASE_POLICY)).alias("base_failed"),
        quality_rules.passes_policy(quality_rules.CURRENT_POLICY).alias("kept"),
        "n_lines",
        "n_capitals",
        "n_stutters",
        "failed_rules",
    )


QUALITY_RULE_VERDICTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrased AS (
    SELECT row_no, place, word = lag(word) OVER along AS stutters,
           word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along
                || ' ' || lead(word, 3) OVER along || ' ' || lead(word, 4) OVER along AS phrase
    FROM placed WINDOW along AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT *, count(phrase) OVER (PARTITION BY row_no, phrase) > 1 AS repeats FROM phrased
), covered AS (
    SELECT row_no, stutters, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 4 PRECEDING) AS is_covered
    FROM repeated
), counted AS (
    SELECT row_no, count(*) FILTER (is_covered) AS n_covered, count(*) FILTER (stutters) AS n_stuttered
    FROM covered GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           coalesce(n_stuttered, 0) AS n_stutters
    FROM texts LEFT JOIN counted USING (row_no)
), ledger AS (
    SELECT *, (n_words < 10)::BIGINT
              + 2 * (100 * n_repeat_words > 20 * n_words)::BIGINT
              + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
              + 8 * (n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines)::BIGINT
              + 16 * (word_chars < 2 * n_words OR word_chars > 12 * n_words)::BIGINT
              + 32 * (100 * n_capitals > 50 * word_chars)::BIGINT
              + 64 * (100 * n_stutters > 30 * n_words)::BIGINT AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failed_rules % 4 > 0 AS base_failed,
       failed_rules = 0 AS kept, n_lines, n_capitals, n_stutters, failed_rules
FROM ledger
"""


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each policy version keeps, and the effect of removing or adding each rule."""
    return quality_rules.compute_rule_ablations(_materialise_ledger(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained with one of four folds held out."""
    scores = quality_ranker.score_quality(
        load_documents(spark, data_dir), get_trained_ranker(spark, data_dir)
    )
    predicted = F.col("kept").cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        predicted,
        "strength",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained with one of five folds held out.

    ``predicted`` compares the score with 0.5, and ``flagged`` with the threshold for the document's language.
    """
    docs = load_documents(spark, data_dir)
    is_holdout = in_fold(5, 0)
    labels = read_table(spark, data_dir, "labels").filter(~is_holdout)
    flags = toxicity.flag_toxic(
        docs, toxicity.train_toxicity_classifier(docs, labels), labels
    )
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return flags.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "flagged",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the remaining bytes."""
    return find_repeated_passages(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards and read back each document's shard assignment."""
    sharded = write_shards(
        read_table(spark, data_dir, "documents"),
        f"{create_scratch_folder(spark)}/shards",
    )
    n_bytes = F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("long")
    return sharded.select("document.doc_id", "shard", "slot", n_bytes.alias("n_bytes"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors that share a label and have high cosine similarity, and flag which to keep."""
    return link_similar_vectors(read_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(load_documents(spark, data_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents and replace each piece's token ids with a checksum."""
    pieces = pack_documents(
        docs,
        Vocabulary.from_tokenizer_json(resolve_tokenizer_path(PACKING_TOKENIZER_FILE)),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def get_trained_ranker(
    spark: SparkSession, data_dir: str
) -> quality_ranker.QualityRanker:
    """Train a quality ranker on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return quality_ranker.train_ranker(read_table(spark, data_dir, "documents"), labels)


def _is_quality_holdout() -> Column:
    return in_fold(4, 2)


def _materialise_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_rules.write_ledger(
        load_documents(spark, data_dir), f"{create_scratch_folder(spark)}/ledger"
    )
