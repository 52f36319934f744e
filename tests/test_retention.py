"""Tests for the cost of history archival and consistent classification of long histories."""

import pytest

from draftwatch import Vault
from draftwatch.jobs import retention
from draftwatch.operators import history, lookups
from draftwatch.queries import AS_OF
from tests.golden import golden_with_added_rows
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    make_vault,
    get_plan_metrics,
    settings,
    write_vault,
)

CUTOFF = at("2024-01-01")


def test_archive_counts_read_only_output_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "LONG_HISTORY", 2)
    null_number_rows = [
        (document_id, None, "2024-02-01", 4) for document_id in (1, 101, 101)
    ]
    vault_path = write_vault(
        tmp_path / "vault", golden_with_added_rows(transitions=null_number_rows)
    )
    output_path = str(tmp_path / "split")
    counts_df = retention.archive_vault_history(
        Vault.of(spark, vault_path), output_path, CUTOFF, AS_OF
    )
    assert {output_path in file for file in counts_df.inputFiles()} == {True}
    assert_matches_sql(counts_df, vault_path, "archive_vault_history")


def test_attribute_values_are_shuffled_at_most_twice(spark, golden_folder):
    documents_df = spark.range(2000).selectExpr(
        "id AS document_id", "'a' AS file_name", "1 AS status_id", "0 AS deleted"
    )
    values_df = spark.range(20_000).selectExpr(
        "id div 10 AS document_id",
        "id % 10 AS attribute_id",
        "1 AS rev_nr",
        "string(id) AS value",
    )
    vault = Vault.of(spark, golden_folder).with_tables(
        vault_documents=documents_df,
        vault_attributes=spark.range(10).selectExpr(
            "id AS attribute_id", "'a' AS name"
        ),
        attribute_values=values_df,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        classified_df = retention.classify_history_rows(
            vault, "attribute_values", CUTOFF
        )
        shuffle_record_counts = get_plan_metrics(
            classified_df, "Exchange", "shuffleRecordsWritten"
        )
    assert sum(shuffle_record_counts) <= 2 * (20_000 + 2000)
    assert [row.outcome for row in classified_df.collect()] == ["needed"] * 20_000


@pytest.mark.parametrize(("long_history", "listed"), [(100, 1000), (1, 1000), (1, 0)])
def test_value_outcomes_are_independent_of_history_length(
    spark, monkeypatch, long_history, listed
):
    monkeypatch.setattr(history, "LONG_HISTORY", long_history)
    monkeypatch.setattr(lookups, "MAX_INLINE_VALUES", listed)
    expected = [
        *[(1, 47, 2, "a", "needed")] * 2,
        *[
            (1, 47, rev_nr, value, "old")
            for rev_nr, value in [(2, "b"), (None, "a"), (3, "")]
        ],
        (1, 48, None, "c", "needed"),
        (1, 48, 2, None, "old"),
        (1, 99, 2, "a", "old"),
        (2, 47, 1, "a", "deleted"),
        (3, 47, 1, "", "old"),
        *[(document_id, 47, 1, "a", "orphan") for document_id in (9, 9, None, None)],
    ]
    tables = {
        "vault_documents": [(1, "a", 1, 0), (2, "b", 1, None), (3, "c", 1, 0)],
        "vault_attributes": [(47, "a"), (48, "b")],
        "attribute_values": [row[:-1] for row in expected],
    }
    classified_df = retention.classify_history_rows(
        make_vault(spark, tables), "attribute_values", CUTOFF
    )
    assert_rows(classified_df, expected)
