"""Analyses of live files grouped by designation, regardless of folder, status or user."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lead,
    lit,
    overlay,
    when,
)

from draftwatch.functions import names
from draftwatch.functions.dates import to_calendar_date, days_between
from draftwatch.operators.companions import is_stale
from draftwatch.operators.history import attach_last_activity
from draftwatch.session import materialize
from draftwatch.vault import Vault


def designation_register(vault: Vault) -> DataFrame:
    """Return each designation's file counts, document/drawing pairing state and last save time."""
    file_activity = attach_last_activity(
        _get_designated_files(vault), vault.user_revisions
    )
    return _aggregate_by_designation(
        file_activity, F.max("last_ts").alias("last_ts")
    ).select(
        "designation", "files", "template_documents", "drawings", "state", "last_ts"
    )


def stale_model_drawings(vault: Vault, as_of: datetime) -> DataFrame:
    """Return designations whose 3D models are undated or saved on a later day than all drawings."""
    conventions = vault.conventions
    is_excluded = names.is_excluded("file_name", conventions.stale_exclusions)
    is_model = col("is_model")
    is_drawing = col("is_drawing")
    files = _get_designated_files(vault).select(
        "document_id",
        "designation",
        (
            names.matches_any_pattern("file_name", *conventions.model_files)
            & ~is_excluded
        ).alias("is_model"),
        names.matches_any_pattern("file_name", conventions.drawing_files).alias(
            "is_drawing"
        ),
    )
    return (
        attach_last_activity(files, vault.user_revisions)
        .groupBy("designation")
        .agg(
            count_if(is_model).alias("models"),
            count_if(is_drawing).alias("drawings"),
            F.max(when(is_model, col("last_ts"))).alias("model_ts"),
            F.max(when(is_drawing, col("last_ts"))).alias("drawing_ts"),
        )
        .filter((col("models") > 0) & is_stale("model_ts", "drawing_ts"))
        .withColumn("delay", days_between("drawing_ts", as_of))
    )


def stale_periods(vault: Vault) -> DataFrame:
    """Return the periods in which a designation's drawings were older than its text documents.

    A period starts on the first day with only document saves after a drawing save. It ends on the
    day of the next drawing save, or stays open if there is none. The windows process at most one
    row per designation and calendar day.
    """
    files = _get_designated_files(vault).filter(col("is_document") | col("is_drawing"))
    dated_revisions = vault.user_revisions.filter(isnotnull("ts"))
    saves = dated_revisions.select(
        "document_id", to_calendar_date("ts").alias("day")
    ).distinct()
    day = col("day")
    by_designation = Window.partitionBy("designation")
    last_drawing_day = F.max(when(col("is_drawing"), day)).over(
        by_designation.orderBy(day)
    )
    stale_day = when(~col("is_drawing"), day)
    return (
        saves.join(files, "document_id")
        .groupBy("designation", "day")
        .agg(bool_or("is_drawing").alias("is_drawing"))
        .withColumn("drawing_day", last_drawing_day)
        .filter(isnotnull("drawing_day"))
        .groupBy("designation", "drawing_day")
        .agg(
            F.min(stale_day).alias("start_date"),
            count(stale_day).alias("document_days"),
        )
        .withColumn(
            "end_date", lead("drawing_day").over(by_designation.orderBy("drawing_day"))
        )
        .filter(col("document_days") > 0)
        .withColumn("days", days_between("start_date", "end_date"))
        .select("designation", "start_date", "end_date", "days", "document_days")
    )


def suggest_missing_drawings(vault: Vault) -> DataFrame:
    """Match designations missing a drawing to those missing a document that differ by one digit.

    The join key is the designation with that digit masked, so at most ten designations share a key.
    """
    designations = _aggregate_by_designation(_get_designated_files(vault))
    unpaired = designations.filter(col("state").isin("no_drawing", "no_document"))
    digit_positions = lit(vault.conventions.designation_positions("#"))
    masked = (
        materialize(unpaired.select("designation", "state"))
        .withColumn("digit_position", explode(digit_positions))
        .withColumn("other_digits", overlay("designation", lit("#"), "digit_position"))
    )
    documents = masked.filter(col("state") == "no_drawing").drop("state")
    drawings = masked.filter(col("state") == "no_document").select(
        col("designation").alias("drawing_designation"), "other_digits"
    )
    match_count = count("*").over(Window.partitionBy("designation")).cast("int")
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    return documents.join(drawings.hint("merge"), "other_digits").select(
        "designation",
        "drawing_designation",
        "digit_position",
        match_count.alias("suggestions"),
    )


def _get_designated_files(vault: Vault) -> DataFrame:
    """Return live files whose name starts with a designation, with document and drawing flags."""
    conventions = vault.conventions
    return vault.live_documents.filter(
        names.has_designation("file_name", conventions)
    ).select(
        "document_id",
        "file_name",
        names.extract_designation("file_name", conventions).alias("designation"),
        names.is_template_document("file_name", conventions).alias("is_document"),
        names.is_companion_drawing("file_name", conventions).alias("is_drawing"),
    )


def _aggregate_by_designation(files: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one row per designation with its file counts and derived pairing ``state``."""
    has_document = col("template_documents") > 0
    has_drawing = col("drawings") > 0
    state = (
        when(has_document & has_drawing, "paired")
        .when(has_document, "no_drawing")
        .when(has_drawing, "no_document")
        .otherwise("neither")
    )
    designations = files.groupBy("designation").agg(
        count("*").alias("files"),
        count_if("is_document").alias("template_documents"),
        count_if("is_drawing").alias("drawings"),
        *extra_aggregates,
    )
    return designations.withColumn("state", state)
