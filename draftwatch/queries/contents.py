"""Queries on vault contents: documents, folders, designations and designers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from draftwatch.plans import designations, documents, file_names, folder_tree, groups
from draftwatch.queries import AS_OF
from draftwatch.vault import Source, Vault


def scan_vault(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each table's schema and return its row count."""
    return documents.table_sizes(Vault.of(spark, source))


def document_projects(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up each document's folders to their projects."""
    return documents.document_projects(Vault.of(spark, source))


def document_designers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's current designer."""
    return documents.document_designers(Vault.of(spark, source))


def current_attribute_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current value of each attribute for each document."""
    return documents.current_attribute_values(Vault.of(spark, source))


def last_activity(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each document's latest revision time and the days elapsed since."""
    return documents.last_activity(Vault.of(spark, source), as_of)


def folder_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Each folder's full path."""
    return folder_tree.folder_paths(Vault.of(spark, source))


def pattern_join(spark: SparkSession, source: Source) -> DataFrame:
    """Find files that match the drawing pattern derived from any text file's name."""
    return file_names.companion_pattern_matches(Vault.of(spark, source))


def designation_register(spark: SparkSession, source: Source) -> DataFrame:
    """Report the existing and missing files for each designation."""
    return designations.designation_register(Vault.of(spark, source))


def stale_model_drawings(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Find designations whose 3D model is newer than all its drawings."""
    return designations.stale_model_drawings(Vault.of(spark, source), as_of)


def stale_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the periods during which each designation's drawings were stale."""
    return designations.stale_periods(Vault.of(spark, source))


def project_sharing_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group projects that are connected by shared documents."""
    return groups.project_sharing_groups(Vault.of(spark, source))


def designer_name_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group the spelling variants of each designer's name."""
    return groups.designer_name_groups(Vault.of(spark, source))
