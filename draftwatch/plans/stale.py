"""The companion report: text documents revised on a later day than their assembly drawings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from draftwatch.functions import names
from draftwatch.functions.dates import days_between, resolve_as_of
from draftwatch.operators.companions import (
    attach_companion_latest,
    get_companion_drawings,
    is_stale,
)
from draftwatch.operators.filters import filter_equals, filter_like
from draftwatch.operators.history import (
    attach_last_activity,
    has_revision_by_known_user,
)
from draftwatch.operators.joins import flag_members, skew_join
from draftwatch.operators.staging import stage_rows
from draftwatch.vault import Vault

REPORT_SCHEMA = {
    "document_id": "bigint",
    "folder_id": "bigint",
    "file_name": "string",
    "project_name": "string",
    "designer": "string",
    "delay": "int",
}

STAGING_SCHEMA = {
    "document_id": "bigint",
    "folder_id": "bigint",
    "file_name": "string",
    "project_name": "string",
    "document_ts": "timestamp_ntz",
    "designer": "string",
    "companion_pattern": "string",
    "companion_ts": "timestamp_ntz",
}
STAGING_REQUIRED = ("document_id", "folder_id")
# Maximum lengths, in characters, of the staging table's string columns.
STAGING_LIMITS = {"file_name": 255, "project_name": 255, "designer": 100}


def stale_companions(vault: Vault, as_of: datetime | None = None) -> DataFrame:
    """Return template documents that are undated or saved on a later day than all their drawings.

    The result has one row per document, folder and project name, ordered by delay. The delay is
    the age of the latest drawing at ``as_of`` (default: now), not the lag between the files.
    Raises ``StagingError`` if any candidate, stale or not, exceeds ``STAGING_LIMITS``.
    """
    as_of = resolve_as_of(vault.spark, as_of)
    return in_report_order(
        build_stale_report_rows(
            stage(vault, get_candidates_with_timestamps(vault)), as_of
        )
    )


def unchecked_report(vault: Vault, as_of: datetime) -> DataFrame:
    """Return the report rows without sorting them or validating string lengths."""
    placements = vault.with_placements(vault.with_designer(stale_documents(vault)))
    return build_stale_report_rows(placements, as_of).distinct()


def in_report_order(df: DataFrame) -> DataFrame:
    return df.orderBy("delay")


def candidates(vault: Vault) -> DataFrame:
    """Return live template documents whose first revision was saved by a known user."""
    matching = vault.live_documents.filter(
        names.is_template_document("file_name", vault.conventions)
    )
    with_known_user = has_revision_by_known_user(matching, vault.revisions, vault.users)
    return with_known_user.select("document_id", "file_name")


def get_candidates_with_timestamps(vault: Vault) -> DataFrame:
    """Return the candidates with their ``document_ts`` and their drawings' ``companion_ts``."""
    with_timestamps = attach_last_activity(
        candidates(vault), vault.user_revisions, "document_ts"
    )
    return with_drawings(vault, with_timestamps, "file_name")


def stale_documents(vault: Vault) -> DataFrame:
    """Return one row per stale candidate, including those without a project."""
    return get_candidates_with_timestamps(vault).filter(
        is_stale("document_ts", "companion_ts")
    )


def with_drawings(vault: Vault, df: DataFrame, name_column: str) -> DataFrame:
    """Add ``designation`` (the prefix of ``name_column``), ``drawings`` and ``companion_ts``."""
    keyed = df.withColumn(
        "designation", names.extract_designation(name_column, vault.conventions)
    )
    drawings = get_companion_drawings(vault.documents, vault.conventions)
    return attach_companion_latest(keyed, drawings, vault.user_revisions)


def stage(vault: Vault, documents: DataFrame) -> DataFrame:
    """Build validated staging rows for the given candidates, leaving missing timestamps null."""
    pattern = names.companion_pattern("file_name", vault.conventions)
    enriched = vault.with_placements(vault.with_designer(documents))
    deduped = enriched.select(
        *(name for name in STAGING_SCHEMA if name in enriched.columns)
    ).distinct()
    with_pattern = deduped.withColumn("companion_pattern", pattern)
    return stage_rows(with_pattern, STAGING_SCHEMA, STAGING_REQUIRED, STAGING_LIMITS)


def build_stale_report_rows(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Select the stale rows and compute their delay. Both timestamps must already be attached."""
    stale = staged.filter(is_stale("document_ts", "companion_ts"))
    return stale.withColumn("delay", days_between("companion_ts", as_of)).select(
        *REPORT_SCHEMA
    )


def stale_exclusion_reasons(vault: Vault) -> DataFrame:
    """Return the first matching exclusion rule for each text file, or ``reported`` if none."""
    conventions = vault.conventions
    text_files = filter_like(vault.documents, "file_name", conventions.text_files)
    first_revisions = (
        filter_equals(vault.revisions, rev_nr=1)
        .join(vault.users.withColumn("known", lit(True)), "user_id", "left")
        .groupBy("document_id")
        .agg(bool_or(isnotnull("known")).alias("by_known_user"))
    )
    enriched = text_files.join(first_revisions, "document_id", "left")
    enriched = flag_members(
        enriched, vault.placed_document_ids, "document_id", "has_project"
    )
    enriched = attach_last_activity(enriched, vault.user_revisions, "document_ts")
    reason = (
        when(~col("deleted").eqNullSafe(0), "deleted")
        .when(names.is_excluded("file_name", conventions.stale_exclusions), "caret")
        .when(~names.matches_template("file_name", conventions), "off_template")
        .when(isnull("by_known_user"), "no_first_revision")
        .when(~col("by_known_user"), "unknown_user")
        .when(~col("has_project"), "no_project")
        .otherwise(_classify_drawing_state())
    )
    return with_drawings(vault, enriched, "file_name").select(
        "document_id", reason.alias("reason")
    )


def companion_coverage(vault: Vault) -> DataFrame:
    """Count candidates per project whose drawings are missing, undated, up to date or stale."""
    states = get_candidates_with_timestamps(vault).select(
        "document_id", _classify_drawing_state().alias("state")
    )
    state = col("state")
    counts = (
        vault.with_projects(states)
        .groupBy("project_id")
        .agg(
            count("*").alias("candidates"),
            count_if(state == "no_drawing").alias("no_drawing"),
            count_if(state == "undated_drawings").alias("undated_drawings"),
            count_if(state == "up_to_date").alias("up_to_date"),
            count_if(state == "reported").alias("stale"),
        )
    )
    stale_share = try_divide("stale", col("stale") + col("up_to_date"))
    return vault.with_project_name(counts).withColumn("stale_share", stale_share)


def drawings_to_update(vault: Vault) -> DataFrame:
    """Return the drawings of reported documents, with each drawing's designer and lag in days."""
    reported = vault.in_any_project(stale_documents(vault))
    stale_designations = reported.groupBy("designation").agg(
        count("*").alias("stale_documents"), F.max("document_ts").alias("document_ts")
    )
    all_drawings = get_companion_drawings(vault.documents, vault.conventions)
    drawings = skew_join(all_drawings, stale_designations, "designation")
    with_timestamps = attach_last_activity(drawings, vault.user_revisions, "drawing_ts")
    return vault.with_designer(with_timestamps).select(
        col("document_id").alias("drawing_id"),
        "file_name",
        "designation",
        "designer",
        "drawing_ts",
        "stale_documents",
        "document_ts",
        days_between("drawing_ts", "document_ts").alias("lag_days"),
    )


def stage_limit_violations(vault: Vault) -> DataFrame:
    """Find ``STAGING_LIMITS`` violations in live documents and flag those that block the report."""
    live_documents = vault.live_documents.select("document_id", "file_name")
    max_project_name_lengths = (
        vault.with_placements(live_documents)
        .groupBy("document_id")
        .agg(
            F.max(length("project_name")).alias("project_name"),
            lit(True).alias("placed"),
        )
    )
    lengths = (
        vault.with_designer(live_documents)
        .withColumns({field: length(field) for field in ("file_name", "designer")})
        .join(max_project_name_lengths, "document_id", "left")
    )
    length_checks = array(
        *(
            struct(
                lit(field).alias("field"),
                col(field).alias("value_length"),
                lit(limit).alias("max_length"),
            )
            for field, limit in STAGING_LIMITS.items()
        )
    )
    violations = lengths.select("document_id", "placed", inline(length_checks)).filter(
        col("value_length") > col("max_length")
    )
    blocks_report = col("is_candidate") & isnotnull("placed")
    return flag_members(
        violations, candidates(vault), "document_id", "is_candidate"
    ).select(
        "document_id",
        "field",
        "value_length",
        "max_length",
        blocks_report.alias("blocks_report"),
    )


def _classify_drawing_state() -> Column:
    return (
        when(col("drawings") == 0, "no_drawing")
        .when(isnull("companion_ts"), "undated_drawings")
        .when(is_stale("document_ts", "companion_ts"), "reported")
        .otherwise("up_to_date")
    )
