"""Queries that run each corpus operator with its production settings on a data directory.

The directory holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet tables. Where
an operator's output is large, such as token ids or payloads, the query returns digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from draftwatch.llm.corpus import doc_id, in_fold, read_table
from draftwatch.llm.decontamination import flag_contamination
from draftwatch.llm.encoding import Tokenizer
from draftwatch.llm.language_model import fit_language_model, score_texts
from draftwatch.llm.packing import tokenize_into_pieces, pack_pieces
from draftwatch.llm.pii import find_pii, fit_pii_tagger, label_by_rules
from draftwatch.llm.pii_patterns import BASE_KINDS
from draftwatch.llm.quality_classifier import classify_quality
from draftwatch.llm.quality_rules import evaluate_quality
from draftwatch.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    rendezvous_shard,
)
from draftwatch.llm.simhash import group_near_duplicates
from draftwatch.llm.token_counts import count_tokens
from draftwatch.llm.warc import index_captures, read_archives, write_archives
from draftwatch.session import create_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
NUM_SHARDS = 40
# Per-record overhead in a shard, in bytes, on top of the text.
RECORD_OVERHEAD = 16
# The held-out folds of the two models, and the minimum score for a text to be classified as good.
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
GOOD_SCORE_THRESHOLD = 0.3

# DuckDB reference query for the expected output of ``archived_pages``, without using archives.
PAGE_CAPTURES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), responses AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN
        nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM responses
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out fold's labels."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(CLASSIFIER_TEST_FOLD)
    )
    return classify_quality(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        in_fold(CLASSIFIER_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of at most 4,096 tokens."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(docs, Tokenizer.from_file(PACKING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 40 shards, and its shard after adding one."""
    text = coalesce(col("text").cast("string"), lit(""))
    records = read_table(spark, data_dir, "documents").select(
        doc_id(),
        (octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    scaled_out_shard = rendezvous_shard(
        col("doc_id"), uniform_shard_weights(NUM_SHARDS + 1)
    )
    return assign_shards(records, uniform_shard_weights(NUM_SHARDS)).withColumn(
        "grown_shard", scaled_out_shard
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. Without a ``cache_path`` the cache starts empty."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        Tokenizer.from_file(COUNTING_TOKENIZER),
        cache_path or create_scratch_folder(spark),
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language and source thresholds."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the base spans."""

    def count_spans(kind: str) -> Column:
        spans = F.filter("base_spans", lambda span: span["kind"] == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans_col: str) -> Column:
        def format_span(span: Column) -> Column:
            return concat_ws(":", span["kind"], span["start"], span["end"])

        return array_join(transform(spans_col, format_span), ",")

    docs = read_table(spark, data_dir, "documents")
    return find_pii(docs, fit_pii_tagger(label_by_rules(docs))).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        sha2(serialize_spans("base_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its duplicate group."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, with the closest match if so."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives and return their capture index."""
    path = f"{create_scratch_folder(spark)}/archives"
    write_archives(read_table(spark, data_dir, "pages"), path)
    index = index_captures(read_archives(spark, path))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with a language model trained without the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
