"""Write a repaired copy of a vault and report how the repairs change its findings.

Each output version is a standalone vault folder. Its ``log`` subfolder holds the audit tables
``renamed_files``, ``closure_changes`` and ``changed_findings``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, lit, when, zeroifnull

from draftwatch.conventions import GRACE_DAYS, Conventions
from draftwatch.functions.dates import resolve_as_of
from draftwatch.plans import overdue, stale
from draftwatch.plans.file_names import near_miss_names
from draftwatch.plans.folder_tree import completed_closure
from draftwatch.sources.schemas import SCHEMAS
from draftwatch.sources.versions import VersionedFolder
from draftwatch.vault import Vault


def repair_vault(
    vault: Vault,
    output_dir: str,
    as_of: datetime | None = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Fix mistyped names and complete the folder closure; return the ``changed_findings`` table."""
    spark = vault.spark
    as_of = resolve_as_of(vault.spark, as_of)
    tables = {name: vault.table(name) for name in SCHEMAS}
    with VersionedFolder(spark, output_dir).new_version(
        as_of=as_of.isoformat()
    ) as path:

        def write_audit_table(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{path}/log/{name}")
            return spark.read.schema(df.schema).parquet(f"{path}/log/{name}")

        renamed_df = write_audit_table("renamed_files", near_miss_names(vault)).drop(
            "file_name", "kind"
        )
        tables["vault_documents"] = vault.documents.join(
            renamed_df, "document_id", "left"
        ).withColumn("file_name", coalesce("repaired_name", "file_name"))
        tables["folder_closure"] = completed_closure(vault)
        for name, df in tables.items():
            df.select(*SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")

        repaired_vault = Vault.from_folder(spark, path, vault.conventions)
        write_audit_table(
            "closure_changes",
            _diff_closure(vault.folder_closure, repaired_vault.folder_closure),
        )
        return write_audit_table(
            "changed_findings", diff_findings(vault, repaired_vault, as_of, grace_days)
        )


def read_repaired(
    spark: SparkSession, output_dir: str, conventions: Conventions | None = None
) -> Vault:
    """Load the repaired vault written by the last successful run."""
    return Vault.from_folder(
        spark, VersionedFolder(spark, output_dir).current().path, conventions
    )


def diff_findings(
    before: Vault, after: Vault, as_of: datetime, grace_days: int
) -> DataFrame:
    """Return (report, document) pairs whose row count or max delay differs between two vaults."""

    def aggregate_findings(vault: Vault, suffix: str) -> DataFrame:
        overdue_df = overdue.overdue_in_status(vault, as_of, grace_days)
        stale_df = stale.unchecked_report(vault, as_of)
        return (
            overdue_df.select(lit("overdue").alias("report"), "document_id", "delay")
            .union(stale_df.select(lit("stale"), "document_id", "delay"))
            .groupBy("report", "document_id")
            .agg(
                count("*").alias(f"rows_{suffix}"),
                F.max("delay").alias(f"delay_{suffix}"),
            )
        )

    before_df = aggregate_findings(before, "before")
    after_df = aggregate_findings(after, "after")
    joined_df = before_df.join(after_df, ["report", "document_id"], "full")
    change_type = when(isnull("rows_before"), "added").when(
        isnull("rows_after"), "removed"
    )
    return joined_df.filter(
        "NOT (rows_before <=> rows_after AND delay_before <=> delay_after)"
    ).select(
        "report",
        "document_id",
        change_type.otherwise("changed").alias("change"),
        *(zeroifnull(name).alias(name) for name in ("rows_before", "rows_after")),
        "delay_before",
        "delay_after",
    )


def _diff_closure(original_df: DataFrame, repaired_df: DataFrame) -> DataFrame:
    """Return closure pairs that were ``added`` or ``changed``, with their old and new levels."""
    old_levels_df = original_df.distinct().withColumnRenamed("level", "old_level")
    return (
        repaired_df.withColumnRenamed("level", "new_level")
        .join(
            old_levels_df.withColumn("change", lit("changed")),
            ["ancestor_id", "folder_id"],
            "left",
        )
        .filter("change IS NULL OR old_level IS DISTINCT FROM new_level")
        .fillna({"change": "added"})
    )
