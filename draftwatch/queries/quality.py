"""Data quality checks for vault issues that distort or block the reports."""

from pyspark.sql import DataFrame, SparkSession

from draftwatch.plans import audits, designations, file_names, folder_tree, stale
from draftwatch.vault import Source, Vault


def file_name_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check each file name against the exclusion rules and the naming template."""
    return file_names.file_name_checks(Vault.of(spark, source))


def near_miss_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find file names that almost match the naming template and suggest fixes."""
    return file_names.near_miss_names(Vault.of(spark, source))


def duplicate_file_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find live files with duplicate names."""
    return file_names.duplicate_file_names(Vault.of(spark, source))


def suggest_missing_drawings(spark: SparkSession, source: Source) -> DataFrame:
    """For documents without drawings, suggest drawings whose designation differs by one digit."""
    return designations.suggest_missing_drawings(Vault.of(spark, source))


def stage_limit_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find values that exceed the length limits of the companion report's staging table."""
    return stale.stage_limit_violations(Vault.of(spark, source))


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign keys that reference missing rows."""
    return audits.orphan_references(Vault.of(spark, source))


def history_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Find histories with duplicates, ties, gaps or out-of-order timestamps."""
    return audits.history_anomalies(Vault.of(spark, source))


def status_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find documents whose current status does not match their latest transition."""
    return audits.status_mismatches(Vault.of(spark, source))


def misplaced_projects(spark: SparkSession, source: Source) -> DataFrame:
    """Find projects that are deleted or located outside the anchor folder."""
    return folder_tree.misplaced_projects(Vault.of(spark, source))


def closure_defects(spark: SparkSession, source: Source) -> DataFrame:
    """Find inconsistencies in the folder closure table."""
    return folder_tree.closure_defects(Vault.of(spark, source))
