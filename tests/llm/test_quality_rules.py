import re
from collections import Counter

import numpy as np
import pytest

from draftwatch.llm import queries
from draftwatch.llm.quality_rules import (
    QualityRules,
    compute_adaptive_limits,
    count_text_features,
    drop_low_quality,
    evaluate_quality,
    sketch_metrics,
)
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, physical_plan, sample_vault_path


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    num_repeated = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
    )
    return doc_id, *counts, len(words) < 50 or 100 * num_repeated > 50 * len(words)


def generate_markup(seed):
    return " ".join(f"<{word}>" for word in generate_text(seed, 80).split())


def get_rejected_docs(docs, rules=QualityRules()):
    return dict(
        evaluate_quality(docs, rules)
        .filter("NOT kept")
        .select("doc_id", "outliers")
        .collect()
    )


def test_query_matches_reference_counts_and_labels(spark):
    results = queries.quality_verdicts(spark, sample_vault_path("sf0.01"))
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    assert_rows(
        results.drop("kept", "outliers"), [reference_counts(*row) for row in rows]
    )
    labels = dict(read_sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    for row in results.collect():
        if row.base_failed or row.doc_id in labels:
            assert row.kept == (not row.base_failed and labels[row.doc_id] == 1)


def test_edge_case_rows_are_counted_and_filtered(spark):
    docs = with_clashing_columns(
        make_corpus(spark, [*edge_case_rows(), (13, "short, under a kept id")])
    )
    expected = [reference_counts(row.doc_id, row.text) for row in docs.collect()]
    assert_rows(evaluate_quality(docs).drop("kept", "outliers"), expected)
    assert drop_low_quality(docs).columns == docs.columns
    valid_rows = [row for row in docs.collect() if len(split_words(row.text)) >= 50]
    assert_rows(drop_low_quality(docs), valid_rows)


def test_limits_are_per_source_with_fallback_for_small_groups(spark):
    rows = [(n, generate_text(n, 80), "en", "news") for n in range(200)]
    rows += [(200 + n, generate_markup(n), "en", "code") for n in range(20)]
    rows += [(220 + n, generate_markup(n), None, f"site {n}") for n in range(20)]
    markup_cases = [
        (300, "en", "news"),
        (301, "en", "rare"),
        (302, "xx", "code"),
        (303, "en", "code"),
    ]
    rows += [
        (doc_id, generate_markup(99), lang, source)
        for doc_id, lang, source in markup_cases
    ]
    rejected = get_rejected_docs(make_corpus(spark, rows), QualityRules(min_texts=20))
    assert rejected == dict.fromkeys([300, 301, 302], ["symbol_share"])


def test_duplicates_do_not_skew_adaptive_limits(spark):
    rows = [
        (n, generate_text(n, 80) if n < 30 else generate_markup(0)) for n in range(300)
    ]
    assert get_rejected_docs(make_corpus(spark, rows)).keys() == set(range(30, 300))


def test_merged_sketches_approximate_full_corpus_quartiles(spark):
    lengths = range(3, 43)
    rows = [(n, " ".join(f"{word:0{n}}" for word in range(60))) for n in lengths]
    sketches = [
        sketch_metrics(count_text_features(make_corpus(spark, rows[k::2])))
        for k in (0, 1)
    ]
    limits = (
        compute_adaptive_limits(sketches[0].union(sketches[1]), QualityRules(spreads=0))
        .first()
        .limits
    )
    quartiles = np.quantile(lengths, [0.25, 0.75], method="inverted_cdf")
    assert list(limits.word_length) == pytest.approx(quartiles, rel=0.0101)


def test_feature_counting_avoids_python_udfs_and_shuffles(spark):
    docs = spark.read.parquet(f"{sample_vault_path('sf0.001')}/documents.parquet")
    plan = physical_plan(count_text_features(docs))
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all(text") == 2


def test_empty_table_yields_empty_output(spark):
    assert evaluate_quality(make_corpus(spark, [])).collect() == []
    assert drop_low_quality(make_corpus(spark, [])).collect() == []
