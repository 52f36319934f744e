"""Individual steps of the two reports, each applied to its full input table.

Use these queries to debug a missing row or an unexpected value by inspecting the effect of each
rule. They call the same operators as the reports.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from draftwatch.conventions import GRACE_DAYS
from draftwatch.functions import dates, names
from draftwatch.operators import filters, hierarchy, history
from draftwatch.plans import overdue, stale
from draftwatch.queries import AS_OF
from draftwatch.session import new_work_path
from draftwatch.sources import tables
from draftwatch.vault import Source, Vault


def filter_equals(spark: SparkSession, source: Source) -> DataFrame:
    """Return documents that are not deleted."""
    return Vault.of(spark, source).live_documents


def filter_like(spark: SparkSession, source: Source) -> DataFrame:
    """Return text files, matched by a constant LIKE pattern."""
    vault = Vault.of(spark, source)
    return filters.filter_like(
        vault.documents, "file_name", vault.conventions.text_files
    )


def exclude_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """The documents whose names pass the overdue report's exclusions."""
    vault = Vault.of(spark, source)
    patterns = vault.conventions.overdue_exclusions
    return filters.exclude_patterns(vault.documents, "file_name", patterns)


def filter_template(spark: SparkSession, source: Source) -> DataFrame:
    """Return documents whose names match the text document naming template."""
    vault = Vault.of(spark, source)
    return vault.documents.filter(
        names.matches_template("file_name", vault.conventions)
    )


def semi_join_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return documents whose current status is an enabled correction status."""
    vault = Vault.of(spark, source)
    return vault.documents.filter(vault.is_correction("status_id"))


def has_revision_by_known_user(spark: SparkSession, source: Source) -> DataFrame:
    """Return documents whose first revision was created by a user that still exists."""
    vault = Vault.of(spark, source)
    return history.has_revision_by_known_user(
        vault.documents, vault.revisions, vault.users
    )


def text_length(spark: SparkSession, source: Source) -> DataFrame:
    """Return the length of each file name, excluding trailing spaces."""
    documents = Vault.of(spark, source).documents
    return documents.select(
        "document_id", names.text_length("file_name").alias("name_length")
    )


def designation_prefix(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the prefix of each file name that is expected to hold the designation."""
    vault = Vault.of(spark, source)
    prefix = names.designation_prefix("file_name", vault.conventions)
    return vault.documents.select("document_id", prefix.alias("prefix"))


def companion_pattern(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pattern used to match each file's companion drawings."""
    vault = Vault.of(spark, source)
    pattern = names.companion_pattern("file_name", vault.conventions)
    return vault.documents.select("document_id", pattern.alias("companion_pattern"))


def level_below_anchor(spark: SparkSession, source: Source) -> DataFrame:
    """Return the project level of the folder hierarchy as a single row."""
    vault = Vault.of(spark, source)
    return hierarchy.get_child_level(vault.folder_closure, vault.anchor_id).toDF(
        "project_level"
    )


def project_alias(spark: SparkSession, source: Source) -> DataFrame:
    """Return folders with their columns aliased to the reports' project column names."""
    return hierarchy.select_project_names(Vault.of(spark, source).folders)


def ancestor_at_level(spark: SparkSession, source: Source) -> DataFrame:
    """Return each folder's ancestors at the project level."""
    return Vault.of(spark, source).folder_projects


def distinct_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deduplicated document-to-folder mappings."""
    return Vault.of(spark, source).document_folders.distinct()


def scalar_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the designer attribute by name and return its full value history."""
    vault = Vault.of(spark, source)
    return filters.filter_equals(
        vault.attribute_values, attribute_id=vault.designer_attribute_id
    )


def attach_attribute(spark: SparkSession, source: Source) -> DataFrame:
    """Return documents with their current designers."""
    vault = Vault.of(spark, source)
    return vault.with_designer(vault.documents)


def join_history(spark: SparkSession, source: Source) -> DataFrame:
    """Join each document to all of its transitions."""
    vault = Vault.of(spark, source)
    return history.join_history(vault.documents, vault.transitions)


def latest_per_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return the transitions with the highest transition number for each document."""
    transitions = Vault.of(spark, source).transitions
    return history.latest_per_key(transitions, ["document_id"], "transition_nr")


def run_clock(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return transitions dated after ``as_of``, which backdating a run does not filter out."""
    as_of_ts = dates.timestamp_ntz_literal(dates.resolve_as_of(spark, as_of))
    transitions = Vault.of(spark, source).transitions
    return transitions.filter(col("ts") > as_of_ts).withColumn("as_of", as_of_ts)


def days_between(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each transition with its age in calendar days."""
    transitions = Vault.of(spark, source).transitions
    return transitions.withColumn("age", dates.days_between("ts", as_of))


def int_arithmetic(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Return each transition with the number of days past the grace period."""
    with_age_df = days_between(spark, source, as_of)
    return with_age_df.withColumn("beyond_grace", col("age") - grace_days)


def case_delay(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Return each transition with the reported delay derived from its age."""
    delay = dates.case_delay(col("age"), grace_days)
    return days_between(spark, source, as_of).withColumn("delay", delay)


def format_report_date(spark: SparkSession, source: Source) -> DataFrame:
    """Each transition with its date as the overdue report prints it."""
    transitions = Vault.of(spark, source).transitions
    return transitions.withColumn("status_date", dates.format_report_date("ts"))


def filter_older_than(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Return transitions older than the grace period."""
    transitions = Vault.of(spark, source).transitions
    return filters.filter_older_than(transitions, "ts", as_of, grace_days)


def sort_delay_designer(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """The overdue documents, with or without a project, in the overdue report's order."""
    vault = Vault.of(spark, source)
    documents = overdue.overdue_documents(vault, as_of, grace_days)
    return overdue.in_report_order(vault.with_designer(documents))


def attach_last_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return documents with their latest save timestamps."""
    vault = Vault.of(spark, source)
    return history.attach_last_activity(vault.documents, vault.user_revisions)


def stage_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return validated candidates in the staging schema, with both timestamps still null."""
    vault = Vault.of(spark, source)
    return stale.stage(vault, stale.candidates(vault))


def attach_companion_latest(spark: SparkSession, source: Source) -> DataFrame:
    """Return candidates with the latest save timestamps of the document and its drawings."""
    return stale.get_candidates_with_timestamps(Vault.of(spark, source))


def filter_stale(spark: SparkSession, source: Source) -> DataFrame:
    """Return candidates that are newer than their drawings, with or without a project."""
    return stale.stale_documents(Vault.of(spark, source))


def sort_delay(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return stale candidates, with or without a project, in companion report order."""
    delay = dates.days_between("companion_ts", as_of).alias("delay")
    documents = filter_stale(spark, source).select("document_id", "file_name", delay)
    return stale.in_report_order(documents)


def emit_report(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """The overdue report after it has been stored and read back."""
    report = overdue.overdue_in_status(Vault.of(spark, source), as_of, grace_days)
    return tables.emit_report(report, new_work_path(spark, "overdue"))
