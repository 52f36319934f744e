"""Tests for multi-project report delivery on mounted and non-mounted file systems."""

from draftwatch.jobs import delivery
from draftwatch.queries import AS_OF
from draftwatch.sources.files import FileSystem
from tests.golden import golden_with_added_rows
from tests.support import assert_rows, make_vault

# Synthetic names that the CSV writer must quote or preserve verbatim.
NAMES = ['a,"b"\\', " c\r\nd ", "e\rf\n", '""', "#g", "", "Вал \U0001f527"]


def vault_with_projects(spark, num_projects):
    """Build the golden vault with ``num_projects`` extra projects, each with one overdue document."""
    projects = [(1000 + n, NAMES[n % len(NAMES)]) for n in range(num_projects)]
    tables = golden_with_added_rows(
        folders=[(n, name, 0) for n, name in projects],
        folder_closure=[(n, n, 2) for n, _ in projects],
        vault_documents=[(n, name, 1, 0) for n, name in projects],
        transitions=[(n, 1, "2024-01-01", 1) for n, _ in projects],
        document_folders=[(n, n) for n, _ in projects],
    )
    return make_vault(spark, tables)


def test_writes_one_file_per_project_without_per_project_tasks(spark, tmp_path):
    num_projects = 40 + 8 * spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    vault = vault_with_projects(spark, num_projects)
    prior_job_ids = set(tracker.getJobIdsForGroup())
    records = delivery.deliver_project_reports(vault, str(tmp_path), AS_OF)
    assert (
        records.filter("project_id = document_id AND project_id >= 1000").count()
        == num_projects
    )
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - prior_job_ids)
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < num_projects
    assert len(list(tmp_path.glob("*/*/project_id=1000/*"))) == 1


def test_output_is_byte_identical_across_file_systems(spark, tmp_path, monkeypatch):
    vault = vault_with_projects(spark, len(NAMES))

    def deliver(output_dir):
        records = delivery.deliver_project_reports(vault, f"file://{output_dir}", AS_OF)
        return records, {
            file.parent.name: file.read_bytes() for file in output_dir.rglob("*.csv")
        }

    mounted_records, mounted_files = deliver(tmp_path / "a mounted=папка")
    monkeypatch.setattr(FileSystem, "mounted_path", lambda *_: None)
    remote_records, remote_files = deliver(tmp_path / "other")
    assert mounted_files == remote_files and len(mounted_files) == len(NAMES) + 3
    assert_rows(mounted_records, remote_records.collect())


def test_delivery_without_findings_is_empty(spark, tmp_path):
    assert_rows(
        delivery.deliver_project_reports(make_vault(spark, {}), str(tmp_path), AS_OF),
        [],
    )
