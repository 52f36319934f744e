"""End-to-end CLI tests against the golden vault."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from draftwatch.cli import main
from draftwatch.functions.dates import resolve_as_of
from draftwatch.jobs.publish import read_published
from draftwatch.queries import AS_OF
from draftwatch.sources.database import DATABASE_NAMES
from draftwatch.sources.schemas import SCHEMAS
from draftwatch.sources.tables import SnapshotTable
from tests.golden import (
    GOLDEN_OVERDUE,
    GOLDEN_STALE,
    GOLDEN_TABLES,
    golden_with_replaced_rows,
)
from tests.support import make_arrow_table, assert_rows, sql_rows, write_vault


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def run(spark, golden_folder, output):
    def run_command(*args):
        assert main([*args, "--input", golden_folder, "--output", str(output)]) == 0

    return run_command


def test_publish_accepts_as_of_grace_and_conventions(spark, run, output, tmp_path):
    conventions_path = tmp_path / "conventions.json"
    conventions_path.write_text(json.dumps({"stale_exclusions": ["%^%", "%и12%"]}))
    run(
        "publish",
        "--as-of",
        str(AS_OF),
        "--grace",
        "5",
        "--conventions",
        str(conventions_path),
    )
    reports = read_published(spark, str(output), AS_OF.date())
    assert_rows(reports["overdue"], GOLDEN_OVERDUE[-1:])
    assert_rows(reports["stale"], GOLDEN_STALE[1:])


def test_invalid_data_prints_error_and_exits_with_code_one(
    spark, output, tmp_path, capsys
):
    location = write_vault(
        tmp_path / "vault", golden_with_replaced_rows("folders", (4, "Проекты", 0))
    )
    assert main(["publish", "--input", location, "--output", str(output)]) == 1
    assert "more than one live anchor folder" in capsys.readouterr().err
    assert not output.exists()


@pytest.fixture
def export(output, tmp_path):
    """Export the golden vault with database names (no ``to_status_id``) and return its CLI options."""
    for table, rows in GOLDEN_TABLES.items():
        name, columns = DATABASE_NAMES.get(table, (table, tuple(SCHEMAS[table])))
        arrow_table = make_arrow_table(
            dict(zip(columns, SCHEMAS[table].values(), strict=False)), rows
        )
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
    return ["--input", str(tmp_path), "--output", str(output), "--database-names"]


@pytest.mark.parametrize(
    "command",
    ["register 2024-03-15", "backfill 2024-02-01 2024-03-15", "status-history"],
)
def test_commands_reject_export_missing_required_status_column(
    spark, export, output, capsys, command
):
    assert main([*command.split(), *export]) == 1
    assert "table transitions has no column to_status_id" in capsys.readouterr().err
    assert not output.exists()


def test_publish_from_export_with_database_names(spark, export, output):
    assert main(["publish", *export, "--as-of", str(AS_OF)]) == 0
    reports = read_published(spark, str(output), AS_OF.date())
    assert_rows(reports["overdue"], GOLDEN_OVERDUE)
    assert_rows(reports["stale"], GOLDEN_STALE)


def test_stage_supersedes_initial_version(spark, run, golden_folder, output, capsys):
    run("stage")
    updated_df = spark.read.parquet(str(output / "v000002"))
    assert_rows(updated_df, sql_rows(golden_folder, "update_companion_dates"))
    assert main(["superseded", str(output)]) == 0
    assert capsys.readouterr().out == f"{output}/v000001\n"


@pytest.mark.parametrize(
    ("command", "result"),
    [("status-history", "status_intervals"), ("repair-closure", "closure_repair")],
)
def test_derived_table_replaces_previous_snapshot(
    spark, run, golden_folder, output, command, result
):
    table = SnapshotTable(spark, str(output))
    table.replace(spark.range(3))
    run(command)
    assert_rows(table.read(), sql_rows(golden_folder, result))


def test_backfill(run, output):
    run("backfill", "2024-02-01", "2024-03-15")
    assert [partition.name for partition in output.glob("v*/snapshot_date=*")] == [
        "snapshot_date=2024-02-29"
    ]


def test_register(spark, run, output):
    run("register", "2024-02-05")
    cases = spark.read.parquet(str(output / "v000001"))
    assert_rows(cases.select("document_id", "delay"), [(1, 4)])


def test_merge_transitions(spark, golden_folder, output):
    batch_path = f"{golden_folder}/transitions.parquet"
    assert main(["merge-transitions", batch_path, "--output", str(output)]) == 0
    latest_df = spark.read.parquet(str(output / "v000001")).drop("bucket")
    assert_rows(latest_df, sql_rows(golden_folder, "merge_latest_transitions"))


def test_stream(spark, run, output):
    run("stream", "overdue", "--as-of", str(AS_OF))
    assert_rows(
        spark.read.parquet(f"{output}/report/v000001").drop("bucket"), GOLDEN_OVERDUE
    )


@pytest.mark.parametrize("day", [None, date(2024, 3, 20)])
def test_query_computes_ages_from_as_of_or_current_time(spark, run, output, day):
    days_later = ((day or resolve_as_of(spark).date()) - AS_OF.date()).days
    run("query", "stale_companions", *(["--as-of", str(day)] if day else []))
    expected = [(*row[:-1], row[-1] + days_later) for row in GOLDEN_STALE]
    assert_rows(spark.read.parquet(str(output)), expected)


def test_query_accepts_catalog_grace_and_conventions(
    spark, golden_folder, output, tmp_path
):
    spark.sql("CREATE DATABASE golden")
    for table in SCHEMAS:
        spark.catalog.createTable(
            f"golden.{table}", f"{golden_folder}/{table}.parquet", "parquet"
        )
    conventions_path = tmp_path / "conventions.json"
    conventions_path.write_text(json.dumps({"designer_attribute": "п_Пров"}))
    config_args = [
        "--as-of",
        str(AS_OF),
        "--grace",
        "5",
        "--conventions",
        str(conventions_path),
    ]
    io_args = ["--catalog", "golden", "--output", str(output)]
    assert main(["query", "overdue_by_designer", *io_args, *config_args]) == 0
    assert_rows(spark.read.parquet(str(output)), [("Сидоров", 1, 1, 7, 7, 1)])


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("deliver", "2024-03-15/v000001/project_id=12/*.csv"),
        ("repair-vault", "v000001/log/closure_changes"),
        ("archive-history 2024-01-01", "v000001/archive/revisions.parquet"),
    ],
)
def test_commands_write_expected_directory_layout(run, output, command, written):
    run(*command.split(), "--as-of", str(AS_OF))
    assert len(list(output.glob(written))) == 1


def test_query_without_output_prints_to_stdout(spark, golden_folder, capsys):
    assert main(["query", "folder_paths", "--input", golden_folder]) == 0
    assert "Хранилище/Проекты/Насос/Чертежи" in capsys.readouterr().out


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "Each folder's full path." in capsys.readouterr().out
