"""Tests for physical plan properties that determine performance on large vaults."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from draftwatch import Vault, overdue_in_status
from draftwatch.operators import history
from draftwatch.operators.joins import skew_join
from draftwatch.plans.designations import suggest_missing_drawings
from draftwatch.plans.overdue_summaries import overdue_top_per_project
from draftwatch.plans.stale import get_candidates_with_timestamps
from draftwatch.plans.workflow import correction_episodes
from draftwatch.queries import AS_OF
from draftwatch.sources.schemas import SCHEMAS
from tests.golden import GOLDEN_OVERDUE, GOLDEN_TABLES
from tests.support import assert_rows, physical_plan, get_plan_metrics, settings

# Spark's default AQE skew handling, with thresholds scaled down so that test data triggers it.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def vault(spark, golden_folder):
    return Vault.from_folder(spark, golden_folder)


@pytest.fixture
def skewed_log(spark):
    """Return 100,000 rows, of which 99,000 belong to document 0."""
    document_id = when(col("id") % 100 == 1, col("id")).otherwise(0)
    return spark.range(100_000, numPartitions=8).select(
        document_id.alias("document_id"), "id"
    )


def test_lookup_id_filters_are_pushed_down(spark, vault):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(overdue_in_status(vault, AS_OF))
    pushed_filters = [
        "EqualTo(level,2)",
        "EqualTo(attribute_id,47)",
        "In(status_id, [1,2])",
    ]
    assert [predicate for predicate in pushed_filters if predicate not in plan] == []
    assert "to_status_id" not in plan


def test_reports_use_only_equi_joins_and_no_python_udfs(vault):
    for df in (overdue_in_status(vault, AS_OF), get_candidates_with_timestamps(vault)):
        plan = physical_plan(df)
        assert not any(
            node in plan for node in ("NestedLoop", "Cartesian", "Python", "Pandas")
        )


def test_top_n_limit_is_applied_before_shuffle(vault):
    plan = physical_plan(overdue_top_per_project(vault, AS_OF))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_skew_join_splits_hot_key_unlike_standard_join(spark, skewed_log):
    totals_df = skewed_log.groupBy("document_id").count()
    with settings(spark, SMALL_CLUSTER_CONF):
        standard_join_df, skew_join_df = (
            joined_df.groupBy("document_id").agg(F.sum(col("id") + col("count")))
            for joined_df in (
                skewed_log.join(totals_df, "document_id"),
                skew_join(skewed_log, totals_df, "document_id"),
            )
        )
        assert sorted(skew_join_df.collect()) == sorted(standard_join_df.collect())
    assert "skew=true" in physical_plan(skew_join_df)
    assert "skew=true" not in physical_plan(standard_join_df)


def test_skewed_designation_and_folder_partitions_are_split(spark, vault):
    ids_df = spark.range(100_000, numPartitions=8).toDF("document_id")
    prefix_expr = (
        "concat('ИГТ.', lpad(if(document_id % 50 < 2, document_id div 2, 0), 6, '0'))"
    )
    suffix_expr = (
        "if(document_id % 2 = 0, '.000.00.000И1.docx', '.000.00.000СБ.slddrw')"
    )
    exprs_by_table = {
        "vault_documents": [
            f"concat({prefix_expr}, {suffix_expr}) AS file_name",
            "4 status_id",
            "0 deleted",
        ],
        "document_folders": ["if(document_id % 50 = 0, document_id, 20) AS folder_id"],
        "revisions": ["1 AS rev_nr", "1 AS user_id"],
    }
    tables = {
        name: ids_df.selectExpr("*", *columns)
        for name, columns in exprs_by_table.items()
    }
    vault = vault.with_tables(**tables)
    with settings(spark, SMALL_CLUSTER_CONF):
        placements_df = vault.with_placements(get_candidates_with_timestamps(vault))
        totals_df = placements_df.groupBy("folder_id").agg(
            F.sum("document_id"), F.max("drawings")
        )
        totals_df.collect()
    skew_join_keys = re.findall(r"Join\(skew=true\) \[(\w+)", physical_plan(totals_df))
    assert {"designation", "folder_id"} <= set(skew_join_keys)


def test_join_distributes_long_history_across_partitions(
    spark, skewed_log, monkeypatch
):
    monkeypatch.setattr(history, "LONG_HISTORY", 1000)
    documents_df = spark.range(100_000).toDF("document_id")
    with settings(spark, {**SMALL_CLUSTER_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = history.join_history(documents_df, skewed_log)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) <= 100_000 / 8


@pytest.mark.parametrize("limit", [0, 1000])
def test_narrowed_vault_has_same_rows_with_and_without_broadcast(
    vault, monkeypatch, limit
):
    monkeypatch.setattr("draftwatch.vault.MAX_BROADCAST_IDS", limit)
    narrowed_vault = vault.narrowed_to(col("document_id").isin(1, 101))
    for name, schema in SCHEMAS.items():
        rows = GOLDEN_TABLES[name]
        expected = (
            [row for row in rows if row[0] in (1, 101)]
            if "document_id" in schema
            else rows
        )
        assert narrowed_vault.table(name).count() == len(expected)
    designers_df = narrowed_vault.with_designer(vault.documents).dropna(
        subset="designer"
    )
    assert_rows(designers_df.select("document_id"), [(1,), (101,)])


@pytest.fixture
def flooded_log(spark, vault, tmp_path):
    """Extend the golden log with 100,000 latest-row duplicates and 100,000 older rows for document 1."""
    transition_nr_expr = "CAST(if(id % 2 = 0, 2, -id) AS int)"
    added_df = spark.range(200_000, numPartitions=8).selectExpr(
        "1L", transition_nr_expr, "TIMESTAMP_NTZ '2024-03-10 23:59'", "1L"
    )
    vault.transitions.union(added_df).write.parquet(f"{tmp_path}/log")
    return spark.read.parquet(f"{tmp_path}/log")


def test_latest_per_key_scans_once_and_avoids_skew_from_duplicates(spark, flooded_log):
    with settings(spark, SMALL_CLUSTER_CONF):
        latest_df = history.latest_per_key(
            flooded_log, ["document_id"], "transition_nr"
        )
        assert len(get_plan_metrics(latest_df, "Scan", "numOutputRows")) == 1
        document_shuffle_rows, salted_shuffle_rows = get_plan_metrics(
            latest_df, "Exchange", "shuffleRecordsWritten"
        )
    assert document_shuffle_rows < 50 and salted_shuffle_rows < 100_050
    assert latest_df.where("document_id = 1").count() == 100_001


def test_large_vault_report_prunes_transitions_in_one_scan(
    spark, vault, flooded_log, monkeypatch
):
    monkeypatch.setattr("draftwatch.vault.MAX_BROADCAST_IDS", 0)
    with settings(spark, SMALL_CLUSTER_CONF):
        report_df = overdue_in_status(vault.with_tables(transitions=flooded_log), AS_OF)
        assert sum(get_plan_metrics(report_df, "Scan", "numOutputRows")) < 201_000
        assert (
            sum(get_plan_metrics(report_df, "Exchange", "shuffleRecordsWritten"))
            < 101_000
        )
        assert "Broadcast" not in physical_plan(report_df)
        assert_rows(report_df, GOLDEN_OVERDUE)


def test_correction_episodes_scan_long_history_once(vault, flooded_log, monkeypatch):
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        captured_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    captured_dfs.append(correction_episodes(vault.with_tables(transitions=flooded_log)))
    scans = re.findall(
        r"FileScan parquet \[\S*to_status_id", "".join(map(physical_plan, captured_dfs))
    )
    assert len(captured_dfs) > 1 and len(scans) == 1


def test_designations_are_not_broadcast_once_per_digit(vault):
    assert "Broadcast" not in physical_plan(suggest_missing_drawings(vault))
