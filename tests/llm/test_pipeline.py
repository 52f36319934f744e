"""The email address in this module is synthetic test data."""

from pyspark.sql.functions import length

import corpus_pipeline
from draftwatch.llm.corpus import read_table
from draftwatch.session import materialize
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, make_df, sample_vault_path

BENCHMARK_ITEM = generate_text(50, 30)


def write_inputs(spark, input_dir, rows):
    docs = make_corpus(spark, rows).withColumn("n_chars", length("text").cast("long"))
    with_clashing_columns(docs).write.parquet(f"{input_dir}/documents.parquet")
    items = make_df(spark, [(1, BENCHMARK_ITEM)], item_id="bigint", text="string")
    items.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    low_quality = (
        100,
        " ".join(f"{word}###" for word in generate_text(51, 80).split()),
    )
    original = (101, generate_text(52, 300))
    duplicate = (102, generate_text(52, 300).upper())
    contaminated = (
        103,
        f"{generate_text(53, 60)} {BENCHMARK_ITEM} {generate_text(54, 20)}",
    )
    with_pii = (
        104,
        f"{generate_text(55, 60)} mika.12@mail.invalid {generate_text(56, 9)}",
    )
    rows = [*edge_case_rows(), low_quality, original, duplicate, contaminated, with_pii]
    input_dir = write_inputs(spark, tmp_path, rows)

    high_quality = [
        row for row in rows if len(split_words(row[1])) >= 50 and row != low_quality
    ]
    deduplicated = set(high_quality) - {duplicate}
    decontaminated = deduplicated - {contaminated}
    redacted = [
        (doc_id, text.replace("mika.12@mail.invalid", "[EMAIL]"))
        for doc_id, text in decontaminated
    ]
    docs = read_table(spark, input_dir, "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filters, [high_quality, deduplicated, decontaminated, redacted], strict=True
    ):
        result = materialize(stage(spark, docs, input_dir))
        assert result.dtypes == docs.dtypes
        actual = result.select("doc_id", "text", "n_chars")
        assert_rows(actual, [(doc_id, text, len(text)) for doc_id, text in expected])
        docs = result
    first_pieces = pack(spark, docs, input_dir).filter("piece = 0")
    assert_rows(first_pieces.select("doc_id"), [row[:1] for row in redacted])


def test_pipeline_filters_and_packs_sample_corpus(spark):
    packed = corpus_pipeline.run(spark, sample_vault_path("sf0.001"))
    assert 120 < packed.select("doc_id").distinct().count() < 180


def test_empty_table_yields_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).collect() == []
