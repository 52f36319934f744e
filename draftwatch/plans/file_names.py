"""Validation of the file names that both reports depend on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    isnotnull,
    lower,
    max_by,
    struct,
    when,
)

from draftwatch.conventions import Conventions
from draftwatch.functions import names
from draftwatch.operators.filters import filter_like
from draftwatch.operators.history import attach_last_activity
from draftwatch.operators.joins import skew_join
from draftwatch.operators.patterns import pattern_join
from draftwatch.vault import Vault


def file_name_checks(vault: Vault) -> DataFrame:
    """Check each name against both reports' exclusions and the template, and derive its pattern."""
    conventions = vault.conventions
    return vault.documents.select(
        "document_id",
        names.is_excluded("file_name", conventions.overdue_exclusions).alias(
            "overdue_excluded"
        ),
        names.is_excluded("file_name", conventions.stale_exclusions).alias(
            "stale_excluded"
        ),
        names.matches_template("file_name", conventions)
        .eqNullSafe(True)
        .alias("fits_template"),
        names.text_length("file_name").alias("name_length"),
        names.designation_prefix("file_name", conventions).alias("prefix"),
        names.companion_pattern("file_name", conventions).alias("companion_pattern"),
    )


def companion_pattern_matches(vault: Vault) -> DataFrame:
    """Return live files that match the companion drawing pattern of any live text file.

    The text file need not match the template. Any ``%`` or ``_`` copied from its name into the
    pattern acts as a wildcard.
    """
    conventions = vault.conventions
    patterns = (
        filter_like(vault.live_documents, "file_name", conventions.text_files)
        .groupBy(
            lower(names.companion_pattern("file_name", conventions)).alias("pattern")
        )
        .agg(count("*").alias("source_documents"))
    )
    drawings = filter_like(
        vault.live_documents, "file_name", f"%{conventions.companion_suffix}"
    ).select(
        col("document_id").alias("drawing_id"), col("file_name").alias("drawing_name")
    )
    matched = pattern_join(patterns, drawings, "pattern", "drawing_name")
    return matched.select("pattern", "drawing_id", "drawing_name", "source_documents")


def near_miss_names(vault: Vault) -> DataFrame:
    """Suggest repaired names for live files that the companion report misses due to a typo.

    Handles leading or trailing whitespace, homoglyphs and incorrect separators.
    """
    conventions = vault.conventions
    return (
        vault.live_documents.filter(
            _classify_file_name("file_name", conventions).isNull()
        )
        .withColumn("repaired_name", names.strip_whitespace("file_name"))
        .withColumn(
            "repaired_name", names.repair_homoglyphs("repaired_name", conventions)
        )
        .withColumn(
            "repaired_name", names.repair_separators("repaired_name", conventions)
        )
        .filter(col("repaired_name") != col("file_name"))
        .withColumn("kind", _classify_file_name("repaired_name", conventions))
        .filter(isnotnull("kind"))
        .select("document_id", "file_name", "repaired_name", "kind")
    )


def duplicate_file_names(vault: Vault) -> DataFrame:
    """Return live files that share a normalized name, with the id of the last saved copy.

    Files without a save timestamp rank last, and ties are broken by the smallest id.
    """
    normalized = vault.live_documents.withColumn(
        "name_key", names.normalize_name("file_name")
    )
    named_files = normalized.filter(col("name_key") != "")
    recency_key = struct("last_ts", bitwise_not("document_id"))
    duplicate_groups = (
        attach_last_activity(named_files, vault.user_revisions)
        .groupBy("name_key")
        .agg(
            count("*").alias("copies"),
            max_by("document_id", recency_key).alias("newest_id"),
        )
        .filter(col("copies") > 1)
    )
    duplicates = skew_join(named_files, duplicate_groups, "name_key")
    return duplicates.select("document_id", "name_key", "copies", "newest_id")


def _classify_file_name(name_col: str, conventions: Conventions) -> Column:
    """Return ``document`` or ``drawing`` for a well-formed name, otherwise null."""
    return when(names.matches_template(name_col, conventions), "document").when(
        names.is_companion_drawing(name_col, conventions), "drawing"
    )
