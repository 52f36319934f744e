"""Tests for schema enforcement on vault reads and for resolving the shared folder."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from draftwatch import SchemaError, Vault, overdue_in_status
from draftwatch.plans.documents import table_sizes
from draftwatch.queries import AS_OF
from draftwatch.session import CHECKPOINT_SETTING, materialize, get_shared_folder
from draftwatch.sources.schemas import SCHEMAS, conform_to_schema
from tests.golden import GOLDEN_OVERDUE, GOLDEN_TABLES
from tests.support import (
    make_arrow_table,
    assert_rows,
    at,
    append_file_without_column,
    make_df,
    write_vault,
)


def test_table_sizes_counts_rows_in_every_table(spark, golden_folder):
    expected = [(name, len(rows)) for name, rows in GOLDEN_TABLES.items()]
    assert_rows(table_sizes(Vault.from_folder(spark, golden_folder)), expected)


def test_missing_table_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="table vault_documents is missing"):
        table_sizes(Vault.from_folder(spark, str(tmp_path)))


def test_table_without_files_is_empty(spark, tmp_path):
    (tmp_path / "users.parquet").mkdir()
    assert_rows(Vault.from_folder(spark, str(tmp_path)).users, [])


def test_missing_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="table folders has no column deleted"):
        conform_to_schema(
            make_df(spark, [], folder_id="bigint", name="string"), "folders"
        )


@pytest.mark.parametrize("column", ["ts", "transition_nr", "document_id"])
@pytest.mark.parametrize("file", ["a-first", "z-last"])
def test_column_missing_from_one_file_raises_schema_error(
    spark, tmp_path, column, file
):
    vault_path = write_vault(tmp_path, GOLDEN_TABLES)
    append_file_without_column(tmp_path, "transitions", column, file)
    with pytest.raises(SchemaError, match=f"table transitions has no column {column}"):
        overdue_in_status(Vault.from_folder(spark, vault_path), AS_OF)


def test_missing_column_fails_only_dependent_queries_and_reports_file(spark, tmp_path):
    vault = Vault.from_folder(spark, write_vault(tmp_path, GOLDEN_TABLES))
    append_file_without_column(tmp_path, "transitions", "to_status_id")
    assert_rows(overdue_in_status(vault, AS_OF), GOLDEN_OVERDUE)
    with pytest.raises(SchemaError, match="no column to_status_id in .*/short.parquet"):
        table_sizes(vault)


def test_column_type_mismatch_reports_file(spark, tmp_path):
    vault = Vault.from_folder(spark, write_vault(tmp_path, GOLDEN_TABLES))
    invalid_table = make_arrow_table(
        {"document_id": "bigint", "ts": "string"}, [(1, "yesterday")]
    )
    pq.write_table(invalid_table, tmp_path / "user_revisions.parquet" / "text.parquet")
    with pytest.raises(
        Py4JJavaError, match=r"user_revisions.parquet/text.parquet.* column \[ts\]"
    ):
        vault.user_revisions.collect()


@pytest.mark.parametrize("pyarrow_reaches_it", [True, False])
def test_missing_column_check_accepts_nulls_booleans_and_sentinels(
    spark, tmp_path, pyarrow_reaches_it
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./vault", tmp_path.as_uri()
    )
    vault_path = str(tmp_path) if pyarrow_reaches_it else "viewfs://far/vault"
    row_exprs = [
        "1L, '\U0010ffff', true",
        "-9223372036854775783L, CAST(NULL AS string), false",
    ]
    for row_expr in row_exprs:
        source_df = spark.sql(f"SELECT {row_expr}").toDF(*SCHEMAS["folders"])
        source_df.write.mode("append").parquet(f"{tmp_path}/folders.parquet")
    expected = [(1, "\U0010ffff", 1), (-9223372036854775783, None, 0)]
    assert_rows(Vault.from_folder(spark, vault_path).folders, expected)

    incomplete_table = make_arrow_table(
        {"folder_id": "bigint", "name": "string"}, [(2, "Архив")]
    )
    pq.write_table(incomplete_table, tmp_path / "folders.parquet" / "short.parquet")
    with pytest.raises(
        SchemaError, match="table folders has no column deleted in .*short"
    ):
        Vault.from_folder(spark, vault_path).table("folders")


def test_valid_files_are_checked_using_only_parquet_footers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr("draftwatch.sources.columns._gaps_in_rows")
    folders_df = make_df(spark, GOLDEN_TABLES["folders"], **SCHEMAS["folders"])
    folders_df.write.partitionBy("deleted").parquet(
        f"{tmp_path}/my vault/folders.parquet"
    )
    assert_rows(
        Vault.from_folder(spark, f"{tmp_path}/my vault").folders,
        GOLDEN_TABLES["folders"],
    )


def test_catalog_table_files_are_validated(spark, tmp_path):
    write_vault(tmp_path, GOLDEN_TABLES)
    append_file_without_column(tmp_path, "folders", "name")
    spark.sql("CREATE DATABASE damaged")
    spark.catalog.createTable(
        "damaged.folders", f"{tmp_path}/folders.parquet", "parquet"
    )
    vault = Vault.from_catalog(spark, "damaged")
    with pytest.raises(SchemaError, match="table folders has no column name in"):
        vault.table("folders")
    with pytest.raises(SchemaError, match="table users is missing"):
        vault.table("users")


def test_incompatible_type_raises_schema_error(spark):
    with pytest.raises(
        SchemaError, match="column ts of table user_revisions is string"
    ):
        conform_to_schema(
            make_df(spark, [], document_id="bigint", ts="string"), "user_revisions"
        )


def test_column_types_order_and_case_are_normalized(spark):
    source_df = spark.sql(
        "SELECT true AS Deleted, 'x' AS extra, NULL AS name, 7 AS FOLDER_ID"
    )
    folders_df = conform_to_schema(source_df, "folders")
    assert folders_df.dtypes == list(SCHEMAS["folders"].items())
    assert_rows(folders_df, [(7, None, 1)])


def test_timezone_aware_timestamp_is_read_as_utc(spark):
    source_df = spark.sql(
        "SELECT 1 AS document_id, TIMESTAMP '2024-03-10 00:30:00.000001Z' AS ts"
    )
    assert_rows(
        conform_to_schema(source_df, "user_revisions"),
        [(1, at("2024-03-10 00:30:00.000001"))],
    )


def test_narrowing_cast_raises_on_integer_overflow(spark):
    bigint_schema = dict.fromkeys(SCHEMAS["revisions"], "bigint")
    rows = [(1, 5, 1), (1, None, 1)]
    assert_rows(
        conform_to_schema(make_df(spark, rows, **bigint_schema), "revisions"), rows
    )
    with pytest.raises(SparkRuntimeException, match="column rev_nr of table revisions"):
        conform_to_schema(
            make_df(spark, [(1, 2**31, 1)], **bigint_schema), "revisions"
        ).collect()


def test_reads_vault_from_catalog(spark):
    make_df(spark, [(5,)], user_id="int").createOrReplaceGlobalTempView("users")
    assert_rows(Vault.from_catalog(spark, "global_temp").users, [(5,)])


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert_rows(materialized_df, [(0,), (1,), (2,)])
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def fake_session(master, conf):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    configure_getter = context.getCheckpointDir.configure_mock
    context.setCheckpointDir = lambda path: configure_getter(return_value=path)
    return Mock(sparkContext=context, conf=conf)


def test_cluster_uses_configured_shared_folder():
    cluster_session = fake_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert get_shared_folder(cluster_session) == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(fake_session("yarn", {}))


def test_local_session_creates_and_reuses_shared_folder():
    local_session = fake_session("local[2]", {})
    assert Path(get_shared_folder(local_session)).is_dir()
    assert get_shared_folder(local_session) == get_shared_folder(local_session)
