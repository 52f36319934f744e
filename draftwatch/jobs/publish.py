"""Run both reports with the same as-of timestamp and publish them atomically.

The output is ``<output>/<run date>/<version>/overdue`` and ``.../stale``. A version is committed
only when both reports are complete, and the highest version for a date is the current one.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from draftwatch.conventions import GRACE_DAYS
from draftwatch.functions.dates import to_calendar_date, resolve_as_of
from draftwatch.plans import overdue, stale
from draftwatch.sources.schemas import to_ddl
from draftwatch.sources.versions import VersionedFolder
from draftwatch.vault import Vault

REPORTS = {"overdue": overdue, "stale": stale}


def publish_reports(
    vault: Vault,
    output_dir: str,
    as_of: datetime | None = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Publish both reports under the ``as_of`` date, then read them back and return their union."""
    as_of = resolve_as_of(vault.spark, as_of)
    reports = {
        "overdue": overdue.overdue_in_status(vault, as_of, grace_days),
        "stale": stale.stale_companions(vault, as_of),
    }
    folder = _run_folder(vault.spark, output_dir, as_of.date())
    with folder.new_version(as_of=as_of.isoformat(), grace_days=grace_days) as path:
        for name, df in reports.items():
            df.write.parquet(f"{path}/{name}")
    return _union_reports(
        _read_stored_reports(vault.spark, output_dir, as_of.date()), as_of.date()
    )


def read_published(
    spark: SparkSession, output_dir: str, run_date: date
) -> dict[str, DataFrame]:
    """Return the current reports for a run date, keyed by name, each in its own sort order."""
    reports = _read_stored_reports(spark, output_dir, run_date)
    return {name: REPORTS[name].in_report_order(df) for name, df in reports.items()}


def _read_stored_reports(
    spark: SparkSession, output_dir: str, run_date: date
) -> dict[str, DataFrame]:
    path = _run_folder(spark, output_dir, run_date).current().path
    return {
        name: spark.read.schema(to_ddl(report.REPORT_SCHEMA)).parquet(f"{path}/{name}")
        for name, report in REPORTS.items()
    }


def _run_folder(
    spark: SparkSession, output_dir: str, run_date: date
) -> VersionedFolder:
    return VersionedFolder(spark, f"{output_dir}/{run_date.isoformat()}")


def _union_reports(reports: dict[str, DataFrame], run_date: date) -> DataFrame:
    first_df, second_df = (
        df.withColumn("report", lit(name)) for name, df in reports.items()
    )
    return first_df.unionByName(second_df, allowMissingColumns=True).select(
        "report",
        to_calendar_date(run_date).alias("run_date"),
        "document_id",
        "folder_id",
        "project_id",
        "project_name",
        "status_date",
        "file_name",
        "designer",
        "delay",
    )
