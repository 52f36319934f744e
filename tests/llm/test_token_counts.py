import tokenizers
from pyspark.sql.functions import col, lit, sha2, trim, unhex

from draftwatch.llm import queries
from draftwatch.llm.encoding import Tokenizer
from draftwatch.llm.token_counts import TokenCountCache, count_tokens
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, sample_vault_path

TOKENIZER = Tokenizer.from_file(queries.COUNTING_TOKENIZER)


def reference_counts(rows, tokenizer=TOKENIZER):
    reference = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return [
        (doc_id, len(text.encode()), len(reference.encode(text).ids))
        for doc_id, text in texts
    ]


def count_stored_rows(spark, path):
    return spark.read.option("recursiveFileLookup", True).parquet(str(path)).count()


def test_query_matches_reference_tokenizer(spark):
    counts = reference_counts(read_sample_rows("documents", "doc_id", "text"))
    expected = [(*row, row[2] > 1024, False) for row in counts]
    assert_rows(queries.token_counts(spark, sample_vault_path("sf0.001")), expected)


def test_counts_edge_case_rows_and_deduplicates_content(spark, tmp_path):
    docs = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    counts_df = count_tokens(docs, TOKENIZER, str(tmp_path))
    assert_rows(counts_df.drop("cached"), reference_counts(edge_case_rows()))
    assert count_stored_rows(spark, tmp_path) == len(
        {text or "" for _, text in edge_case_rows()}
    )


def test_later_run_appends_only_cache_misses(spark, tmp_path):
    count_tokens(
        make_corpus(spark, [(1, "seen before"), (2, "gone")]), TOKENIZER, str(tmp_path)
    )
    docs = make_corpus(spark, [(3, "seen before"), (4, "new"), (5, "new")])
    counts_df = count_tokens(docs, TOKENIZER, str(tmp_path))
    assert_rows(counts_df, [(3, 11, 2, True), (4, 3, 1, False), (5, 3, 1, False)])
    assert all(
        row.cached for row in count_tokens(docs, TOKENIZER, str(tmp_path)).collect()
    )
    assert count_stored_rows(spark, tmp_path) == 3


def test_cache_hit_returns_stored_count_despite_duplicate_entries(spark, tmp_path):
    digest = unhex(sha2(lit("known"), 256)).alias("content_digest")
    cache_entries = spark.range(2).select(
        digest, lit(99).cast("long").alias("n_tokens")
    )
    TokenCountCache(spark, str(tmp_path), TOKENIZER).append(cache_entries)
    docs = make_corpus(spark, [(1, "known"), (2, " known ")])
    counts_df = count_tokens(docs, TOKENIZER, str(tmp_path), normalise=trim)
    assert_rows(counts_df, [(1, 5, 99, True), (2, 5, 99, True)])


def test_cache_is_isolated_per_tokenizer(spark, tmp_path):
    rows = [(1, "Numbers like 1234567 split differently")]
    count_tokens(make_corpus(spark, rows), TOKENIZER, str(tmp_path))
    other_tokenizer = Tokenizer.from_file(queries.PACKING_TOKENIZER)
    counts_df = count_tokens(make_corpus(spark, rows), other_tokenizer, str(tmp_path))
    assert_rows(counts_df, [(*reference_counts(rows, other_tokenizer)[0], False)])


def test_invalid_utf8_is_repaired_before_counting(spark, tmp_path):
    # The middle byte is intentionally invalid UTF-8.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").alias("text")
    )
    counts_df = count_tokens(docs, TOKENIZER, str(tmp_path))
    assert_rows(counts_df.drop("cached"), reference_counts([(0, "a�b")]))


def test_empty_table_returns_no_counts(spark, tmp_path):
    assert (
        count_tokens(make_corpus(spark, []), TOKENIZER, str(tmp_path)).collect() == []
    )
