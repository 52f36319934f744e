from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from draftwatch.llm import quality_classifier, queries
from draftwatch.llm.additive_model import BoostingConfig, fit_additive_model
from draftwatch.llm.corpus import in_fold, read_table
from draftwatch.llm.quality_classifier import classify_quality
from tests.llm.support import (
    make_corpus,
    assign_fold,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, sort_rows, sample_vault_path


def labels_table(spark, rows):
    return make_df(spark, rows, doc_id="bigint", quality="int")


def test_query_is_accurate_on_holdout_without_label_leakage(spark, tmp_path):
    input_dir = sample_vault_path("sf0.01")
    scores = queries.quality_scores(spark, input_dir).collect()
    labels = dict(read_sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    assert all(row.held_out == (assign_fold(row.doc_id) == 0) for row in scores)
    test_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in test_rows]) >= 0.97

    flipped_label = when(in_fold(0), 1 - col("quality")).otherwise(col("quality"))
    tables = {
        name: read_table(spark, input_dir, name) for name in ("documents", "labels")
    }
    tables["labels"].withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    tables["documents"].select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(queries.quality_scores(spark, str(tmp_path)), scores)


def test_additive_model_recovers_shape_function():
    rng = np.random.default_rng(0)
    features = rng.uniform(-3, 3, (20_000, 2))
    labels = rng.random(len(features)) < 1 / (1 + np.exp(-2 * np.sin(features[:, 0])))
    model = fit_additive_model(features, labels.astype(float))
    grid = np.column_stack([np.linspace(-2.8, 2.8, 50), np.zeros(50)])
    assert np.abs(model.log_odds(grid) - 2 * np.sin(grid[:, 0])).mean() < 0.2


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def accuracy(model):
        return np.mean((model.probability(features[5000:]) > 0.5) == labels[5000:])

    interaction_model = fit_additive_model(
        features[:5000], labels[:5000], BoostingConfig(pairs=1)
    )
    assert interaction_model.terms[-1].features == (1, 3)
    assert accuracy(interaction_model) > 0.88
    assert (
        accuracy(
            fit_additive_model(features[:5000], labels[:5000], BoostingConfig(pairs=0))
        )
        < 0.6
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    label_rows = [(n, n % 2) for n in range(14)] + [
        (3, 0),
        (3, None),
        (None, 1),
        (99, 1),
        (5, 7),
    ]
    docs = make_corpus(spark, edge_case_rows())
    labels = labels_table(spark, label_rows)
    scores = classify_quality(
        with_clashing_columns(docs), with_clashing_columns(labels)
    ).collect()
    assert sort_rows(row[:1] for row in scores) == sort_rows(
        row[:1] for row in edge_case_rows()
    )
    assert all(0 < row.score < 1 for row in scores)
    assert dict(scores)[0] == dict(scores)[1]


def test_respects_max_training_rows(spark):
    docs = make_corpus(spark, [(n, generate_text(n, 5)) for n in range(100)])
    labels = labels_table(spark, [(n, 1) for n in range(100)])
    with patch.object(
        quality_classifier, "fit_additive_model", wraps=fit_additive_model
    ) as fit_spy:
        scores = classify_quality(docs, labels, max_training_rows=20).collect()
    assert len(fit_spy.call_args.args[0]) == 20
    assert len(scores) == 100 and all(row.score > 0.9 for row in scores)


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    scores = classify_quality(make_corpus(spark, rows), labels_table(spark, []))
    assert_rows(scores, [(doc_id, 0.5) for doc_id, _ in rows])
