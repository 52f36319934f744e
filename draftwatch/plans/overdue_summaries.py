"""The overdue report summed up by project, designer, folder and grace period.

A document counts once in each group, with its greatest delay, however many report rows it has.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from draftwatch.conventions import GRACE_DAYS
from draftwatch.operators.hierarchy import get_folder_ancestors
from draftwatch.operators.joins import skew_join
from draftwatch.plans.overdue import (
    filter_vault_to_corrections,
    documents_in_correction,
    overdue_delays,
    overdue_documents,
    status_days,
)
from draftwatch.session import materialize
from draftwatch.vault import Vault

SWEPT_GRACE_DAYS = (0, 1, 3, 7, 14, 30, 90, 365)


def overdue_by_project(
    vault: Vault, as_of: datetime, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Count overdue documents per project in aging buckets split at 7, 30 and 90 days."""
    vault = filter_vault_to_corrections(vault)
    delays = overdue_documents(vault, as_of, grace_days).select("document_id", "delay")
    delay = col("delay")
    aging_buckets = (
        vault.with_projects(delays)
        .groupBy("project_id")
        .agg(
            count("*").alias("documents"),
            count_if(delay <= 7).alias("up_to_7"),
            count_if(delay.between(8, 30)).alias("up_to_30"),
            count_if(delay.between(31, 90)).alias("up_to_90"),
            count_if(delay > 90).alias("over_90"),
            F.max(delay).alias("max_delay"),
            avg(delay).alias("mean_delay"),
        )
    )
    return vault.with_project_name(aging_buckets)


def overdue_by_designer(
    vault: Vault, as_of: datetime, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Rank designers by overdue document count. Ties get the same rank in ``place``."""
    vault = filter_vault_to_corrections(vault)
    delays = overdue_documents(vault, as_of, grace_days).select("document_id", "delay")
    document_delay = when(isnotnull("document_id"), col("delay"))
    totals = materialize(
        vault.with_placements(vault.with_designer(delays))
        # For each designer: one row per document and one per project, with the other ID null.
        .groupingSets(
            [["designer", "document_id"], ["designer", "project_id"]],
            "designer",
            "document_id",
            "project_id",
        )
        .agg(F.max("delay").alias("delay"))
        .groupBy("designer")
        .agg(
            count("document_id").alias("documents"),
            count("project_id").alias("projects"),
            F.sum(document_delay).alias("total_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
    # Rank the distinct counts instead of the designers to keep the unpartitioned window small:
    # n documents produce at most sqrt(2n) distinct counts.
    rank_window = Window.orderBy(desc("documents")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("count").over(rank_window), lit(0)) + 1
    ranks = totals.groupBy("documents").count().withColumn("place", rank.cast("int"))
    return skew_join(totals, ranks, "documents").select(*totals.columns, "place")


def overdue_top_per_project(
    vault: Vault, as_of: datetime, grace_days: int = GRACE_DAYS, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most overdue documents per project, for escalation.

    Spark applies the limit before and after the shuffle, which avoids fully sorting large projects.
    """
    vault = filter_vault_to_corrections(vault)
    delays = overdue_documents(vault, as_of, grace_days)
    rank_window = Window.partitionBy("project_id").orderBy(desc("delay"), "document_id")
    top_documents = (
        vault.with_projects(vault.with_designer(delays))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("project_id", "place", "document_id", "file_name", "designer", "delay")
    )
    return vault.with_project_name(top_documents)


def overdue_grace_sweep(
    vault: Vault, as_of: datetime, grace_days: Sequence[int] = SWEPT_GRACE_DAYS
) -> DataFrame:
    """Compute the report size for each grace period from a single run of the report.

    A document or project is counted if and only if its maximum delay exceeds the grace period.
    """
    vault = filter_vault_to_corrections(vault)
    documents = documents_in_correction(vault).select("document_id")
    delays = overdue_delays(documents, status_days(vault), as_of, min(grace_days))
    exploded_grace = explode(lit(sorted(set(grace_days)))).alias("grace")
    report_sizes = (
        vault.with_placements(delays)
        # One row per date, one per document and one per project, with the other two keys null.
        .groupingSets(
            [["status_date"], ["document_id"], ["project_id"]],
            "status_date",
            "document_id",
            "project_id",
        )
        .agg(F.max("delay").alias("delay"), count("*").alias("rows"))
        .select("*", exploded_grace)
        .filter(col("delay") > col("grace"))
        .groupBy("grace")
        .agg(
            F.sum(when(isnotnull("status_date"), col("rows"))).alias("report_rows"),
            count("document_id").alias("documents"),
            count("project_id").alias("projects"),
        )
    )
    grace_periods = vault.spark.range(1).select(exploded_grace)
    return grace_periods.join(report_sizes, "grace", "left").fillna(0).orderBy("grace")


def overdue_folder_rollup(
    vault: Vault, as_of: datetime, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Count the distinct live and overdue documents in each folder's subtree.

    Most documents belong to one folder and cannot be double-counted, so they are pre-aggregated
    per folder before the ancestor join. Only multi-folder documents are rolled up individually.
    """
    filtered_vault = filter_vault_to_corrections(vault)
    delays = filtered_vault.in_any_project(
        overdue_documents(filtered_vault, as_of, grace_days)
    )
    folder_lookup = vault.document_folders.groupBy("document_id").agg(
        when(F.min("folder_id") == F.max("folder_id"), F.min("folder_id")).alias(
            "only_folder_id"
        )
    )
    documents = (
        vault.live_documents.select("document_id")
        .join(folder_lookup, "document_id")
        .join(delays, "document_id", "left")
        .withColumn("shared_id", when(isnull("only_folder_id"), col("document_id")))
    )
    partial_totals = (
        skew_join(vault.document_folders.distinct(), documents, "document_id")
        .groupBy("folder_id", "only_folder_id", "shared_id")
        .agg(
            count("*").alias("live"),
            count("delay").alias("overdue"),
            F.max("delay").alias("delay"),
        )
    )
    totals = (
        partial_totals.join(
            get_folder_ancestors(vault.folder_closure, vault.folders), "folder_id"
        )
        # Deduplicate shared documents per ancestor; only_folder_id keeps folder totals distinct.
        .drop("folder_id")
        .distinct()
        .groupBy(col("ancestor_id").alias("folder_id"))
        .agg(
            F.sum("live").alias("live_documents"),
            F.sum("overdue").alias("overdue_documents"),
            F.max("delay").alias("max_delay"),
        )
    )
    all_folders = vault.folders.select("folder_id").join(totals, "folder_id", "left")
    return all_folders.fillna(0, ["live_documents", "overdue_documents"])
