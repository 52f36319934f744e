"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from draftwatch import Vault
from draftwatch.plans.estimates import approx_busiest_documents
from draftwatch.queries import estimates
from tests.support import run_sql, sample_vault_path, sql_rows


@pytest.fixture(params=["sample", "messy"])
def location(request, messy_folder):
    return sample_vault_path("sf0.1") if request.param == "sample" else messy_folder


def assert_close(estimated, exact):
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(0.05 * count, 1)
        for key, count in exact.items()
    )


def assert_frequent_items(frequent_items, counts, total):
    estimated = {row.document_id: row.estimated_rows for row in frequent_items}
    assert {row.total_rows for row in frequent_items} == {total}
    assert {
        key for key, count in counts.items() if count >= 0.0005 * total
    } <= estimated.keys()
    for key, estimate in estimated.items():
        assert counts[key] >= 0.00025 * total
        assert abs(estimate - counts[key]) <= 0.00025 * total


def test_age_quantiles_are_observed_values_within_rank_error(spark, location):
    exact = {
        (project, status): ages
        for project, status, ages in sql_rows(location, "exact_ages")
    }
    rows = estimates.approx_age_quantiles(spark, location).collect()
    assert len(rows) == len(exact)
    for row in rows:
        ages = exact[row.project_id, row.status_id]
        assert row.documents == len(ages)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, age in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = range(bisect_left(ages, age) + 1, bisect_right(ages, age) + 1)
            assert any(
                abs(rank - quantile * len(ages)) <= 0.01 * len(ages) + 1
                for rank in ranks
            )


def test_active_documents(spark, location):
    exact = sql_rows(location, "exact_active_documents")
    rows = estimates.approx_active_documents(spark, location).collect()
    assert sorted(row[:2] for row in rows) == sorted(row[:2] for row in exact)
    for column in (2, 3):
        assert_close(
            {row[0]: row[column] for row in rows},
            {row[0]: row[column] for row in exact},
        )


def test_folder_contributors(spark, location):
    exact = dict(sql_rows(location, "exact_folder_contributors"))
    assert_close(
        dict(estimates.approx_folder_contributors(spark, location).collect()), exact
    )


def test_busiest_documents(spark, location):
    counts = dict(
        run_sql(location, "SELECT document_id, count(*) FROM transitions GROUP BY 1")[1]
    )
    frequent_items = estimates.approx_busiest_documents(spark, location).collect()
    assert_frequent_items(frequent_items, counts, sum(counts.values()))


def test_detects_documents_at_frequency_threshold_in_high_cardinality_data(spark):
    row_id = col("id")
    document_id = (
        when(row_id % 2000 == 0, -1)
        .when(row_id < 502, -2)
        .when(row_id % 5000 == 999, -3)
    )
    transitions = spark.range(1_000_000, numPartitions=3).selectExpr(
        "id", "1 AS transition_nr", "NULL AS ts", "1 AS to_status_id"
    )
    vault = Vault(
        spark,
        lambda _: transitions.withColumn("document_id", document_id.otherwise(row_id)),
    )
    assert_frequent_items(
        approx_busiest_documents(vault).collect(), {-1: 500, -2: 501}, 1_000_000
    )
