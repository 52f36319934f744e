"""Export the findings of both reports as one CSV file per project, readable without Spark.

The output is ``<output>/<run date>/<version>/project_id=<id>/*.csv``, in UTF-8 with a header. An
empty field represents null and ``""`` an empty string. The current version for a date is the
highest one with a commit marker.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    row_number,
    struct,
    substring_index,
    to_csv,
)

from draftwatch.conventions import GRACE_DAYS
from draftwatch.functions.dates import resolve_as_of
from draftwatch.operators.joins import skew_join
from draftwatch.plans.overdue import overdue_in_status
from draftwatch.plans.stale import stale_companions
from draftwatch.sources.files import FileSystem
from draftwatch.sources.schemas import to_ddl
from draftwatch.sources.versions import VersionedFolder
from draftwatch.vault import Vault

DELIVERY_SCHEMA = {
    "project_id": "bigint",
    "project_name": "string",
    "row_nr": "bigint",
    "report": "string",
    "document_id": "bigint",
    "folder_id": "bigint",
    "file_name": "string",
    "designer": "string",
    "status_date": "string",
    "delay": "int",
}
FILE_SCHEMA = {
    name: dtype for name, dtype in DELIVERY_SCHEMA.items() if name != "project_id"
}
# Escape quotes by doubling them, as other tools expect, and preserve whitespace and line breaks.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Tasks per core for listing and reading a delivery. Task startup overhead dominates for most files.
TASKS_PER_CORE = 4


def deliver_project_reports(
    vault: Vault,
    output_dir: str,
    as_of: datetime | None = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Write each project's overdue rows followed by its stale rows, and return the written data.

    Each file is written by a single task, whose sort spills to disk if the project's findings do
    not fit in memory.
    """
    as_of = resolve_as_of(vault.spark, as_of)
    project_window = Window.partitionBy("project_id").orderBy(
        "report", "delay", lower("designer"), "document_id", "folder_id"
    )
    findings_df = _build_findings(vault, as_of, grace_days).withColumn(
        "row_nr", row_number().over(project_window)
    )
    sorted_df = findings_df.select(*DELIVERY_SCHEMA).sortWithinPartitions(
        "project_id", "row_nr"
    )
    folder = VersionedFolder(vault.spark, f"{output_dir}/{as_of.date()}")
    with folder.new_version(as_of=as_of.isoformat(), grace_days=grace_days) as path:
        if mounted_path := FileSystem(vault.spark, path).mounted_path(path):
            _write_to_mounted_folder(sorted_df, mounted_path)
        else:
            writer = sorted_df.write.partitionBy("project_id").option(
                "maxRecordsPerFile", 0
            )
            writer.csv(path, mode="append", **CSV_DIALECT)
    return read_delivered(vault.spark, output_dir, as_of.date())


def read_delivered(spark: SparkSession, output_dir: str, run_date: date) -> DataFrame:
    """Read all project files from the current version for a run date."""
    path = VersionedFolder(spark, f"{output_dir}/{run_date}").current().path
    # Extract project_id from the file path to avoid Spark's single-threaded partition inference.
    reader = spark.read.schema(to_ddl(FILE_SCHEMA)).option("recursiveFileLookup", True)
    project_id = substring_index(
        substring_index("_metadata.file_path", "=", -1), "/", 1
    )
    num_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    # By default Spark also reads empty strings as null. A unique nullValue sentinel prevents that.
    with _listing_parallelism(spark, num_tasks):
        findings_df = reader.csv(
            path, multiLine=True, nullValue=uuid.uuid4().hex, **CSV_DIALECT
        )
    return findings_df.select(
        project_id.cast("bigint").alias("project_id"), "*"
    ).coalesce(num_tasks)


def _write_to_mounted_folder(sorted_df: DataFrame, folder: str) -> None:
    """Write project files directly from each task, in the same format as Spark's CSV writer.

    On a mounted file system, Spark's writer spawns three ``chmod`` processes per project and then
    moves the partitions sequentially. Each file is renamed into place only once it is complete,
    so task retries are idempotent.
    """
    header = ",".join(FILE_SCHEMA)
    line_sep = CSV_DIALECT["lineSep"]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for project_id, records in groupby(rows, itemgetter("project_id")):
            temp_path = Path(
                folder, f"project_id={project_id}", f".{uuid.uuid4().hex}.draft"
            )
            temp_path.parent.mkdir(exist_ok=True)
            with temp_path.open("x", encoding="utf-8", newline="") as file:
                file.write(header + line_sep)
                file.writelines(record["line"] + line_sep for record in records)
            temp_path.replace(temp_path.with_name("findings.csv"))
        return iter(())

    csv_line = to_csv(struct(*FILE_SCHEMA), CSV_DIALECT).alias("line")
    sorted_df.select("project_id", csv_line).mapInArrow(
        write_partition, "project_id bigint"
    ).collect()


@contextmanager
def _listing_parallelism(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily cap file listing parallelism at ``tasks`` to avoid one task per directory."""
    original_parallelism = spark.conf.get(LISTING_PARALLELISM_KEY)
    spark.conf.set(LISTING_PARALLELISM_KEY, min(tasks, int(original_parallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_PARALLELISM_KEY, original_parallelism)


def _build_findings(vault: Vault, as_of: datetime, grace_days: int) -> DataFrame:
    """Union both reports, joining each stale row to all projects matching on folder and name."""
    overdue_df = overdue_in_status(vault, as_of, grace_days).withColumn(
        "report", lit("overdue")
    )
    projects_df = vault.folder_projects.withColumnRenamed("project_name", "name")
    stale_df = (
        skew_join(stale_companions(vault, as_of), projects_df, "folder_id")
        .filter(col("name").eqNullSafe(col("project_name")))
        .withColumn("report", lit("stale"))
    )
    return overdue_df.unionByName(stale_df.drop("name"), allowMissingColumns=True)
