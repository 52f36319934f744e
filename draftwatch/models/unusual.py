"""Rank documents by how far their histories deviate from the baseline of all documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    hour,
    ifnull,
    isnotnull,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    weekday,
    when,
)

from draftwatch.functions.dates import to_calendar_date
from draftwatch.operators.joins import skew_join
from draftwatch.operators.windows import number_rows
from draftwatch.plans.workflow import get_stays_with_next_status
from draftwatch.session import materialize
from draftwatch.vault import Vault

SIGNALS = (
    "rare_route",
    "odd_wait",
    "many_moves",
    "many_saves",
    "save_burst",
    "odd_hours",
)
# Lower bound on the standard deviation of log-scaled wait times within a status.
MIN_WAIT_STDDEV = 0.25


def unusual_histories(vault: Vault) -> DataFrame:
    """Rank every live document that has a history by its anomaly score.

    Each signal is a z-score computed across all documents:

    * ``rare_route``: the surprisal of the document's least likely status transition;
    * ``odd_wait``: the largest deviation of its time in a status from that status's mean;
    * ``many_moves`` and ``many_saves``: its transition count and save count;
    * ``save_burst``: its maximum number of saves in one day;
    * ``odd_hours``: the rarity of the hours of the week in which it was saved.

    ``score`` is the Euclidean norm of the positive signals and ``reason`` names the largest.
    """
    documents = materialize(
        _compute_transition_signals(vault)
        .join(_compute_revision_signals(vault), "document_id", "full")
        .join(vault.live_documents, "document_id")
        .select("document_id", "file_name", "status_id", *SIGNALS)
    )
    stats = documents.agg(
        *(array(avg(name), stddev_pop(name)) for name in SIGNALS)
    ).first()
    standardised = documents.withColumns(
        {
            name: F.round(
                ifnull(try_divide(col(name) - mean, lit(stddev)), lit(0.0)), 6
            )
            for name, (mean, stddev) in zip(SIGNALS, stats, strict=True)
        }
    )
    top_signal = greatest(
        *(struct(col(name).alias("size"), lit(name).alias("name")) for name in SIGNALS)
    )
    scored = standardised.select(
        "document_id",
        "file_name",
        vault.is_correction("status_id").alias("in_correction"),
        sqrt(sum(greatest(name, lit(0.0)) ** 2 for name in SIGNALS)).alias("score"),
        when(top_signal["size"] > 0, top_signal["name"]).alias("reason"),
        *SIGNALS,
    )
    ranked = number_rows(scored, "place", [], [desc("score"), "document_id"])
    return ranked.select("place", *scored.columns)


def _compute_transition_signals(vault: Vault) -> DataFrame:
    """Compare each document's status transitions and wait times with those of all documents.

    Each document counts once per transition type, so one stuck in a loop cannot dominate the
    baseline. Negative durations are data errors and are excluded from the wait times.
    """
    log_wait = when(col("days") >= 0, log1p("days"))
    transitions = materialize(
        get_stays_with_next_status(vault)
        .filter(isnotnull("end_ts"))
        .groupBy("document_id", struct("status_id", "next_status_id").alias("move"))
        .agg(
            count("*").alias("times"),
            F.min(log_wait).alias("shortest"),
            avg(log_wait).alias("wait"),
            F.max(log_wait).alias("longest"),
        )
    )
    source_status_window = Window.partitionBy("move.status_id")
    exit_count, wait_count, wait_sum, squared_wait_sum = (
        F.sum(name).over(source_status_window)
        for name in ("documents", "timed", "waits", "squared_waits")
    )
    mean_wait = try_divide(wait_sum, wait_count)
    variance = try_divide(squared_wait_sum, wait_count) - mean_wait**2
    baselines = (
        transitions.groupBy("move")
        .agg(
            count("*").alias("documents"),
            count("wait").alias("timed"),
            F.sum("wait").alias("waits"),
            F.sum(col("wait") ** 2).alias("squared_waits"),
        )
        .select(
            "move",
            log(exit_count / col("documents")).alias("surprise"),
            mean_wait.alias("usual"),
            sqrt(greatest(variance, lit(MIN_WAIT_STDDEV**2))).alias("spread"),
        )
    )
    max_deviation = greatest(
        col("longest") - col("usual"), col("usual") - col("shortest")
    )
    return (
        skew_join(transitions, baselines, "move")
        .groupBy("document_id")
        .agg(
            F.max("surprise").alias("rare_route"),
            F.max(max_deviation / col("spread")).alias("odd_wait"),
            log(F.sum("times")).alias("many_moves"),
        )
    )


def _compute_revision_signals(vault: Vault) -> DataFrame:
    """Compare the number and timing of each document's saves with those of all documents."""
    hour_of_week = (weekday("day") * 24 + col("hour")).alias("hour_of_week")
    hourly_saves = materialize(
        vault.user_revisions.filter(isnotnull("ts"))
        .groupBy(
            "document_id", to_calendar_date("ts").alias("day"), hour("ts").alias("hour")
        )
        .agg(count_distinct("ts").alias("saves"))
        .select("document_id", "day", hour_of_week, "saves")
    )
    hour_rarity = hourly_saves.groupBy("hour_of_week").agg(
        (-log(count("*"))).alias("rarity")
    )
    return (
        skew_join(hourly_saves, hour_rarity, "hour_of_week")
        .groupBy("document_id", "day")
        .agg(F.sum("saves").alias("saves"), avg("rarity").alias("rarity"))
        .groupBy("document_id")
        .agg(
            log(F.sum("saves")).alias("many_saves"),
            log(F.max("saves")).alias("save_burst"),
            avg("rarity").alias("odd_hours"),
        )
    )
