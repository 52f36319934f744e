"""Status history reconstructed from the transition log, and workflow metrics derived from it.

A *stay* is the interval a document spends in one status; an *episode* is a run of consecutive stays
in correction statuses. Both are ordered by transition number, as timestamps may be out of order.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    ifnull,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    product,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from draftwatch.functions.dates import days_between, month_start
from draftwatch.operators import windows
from draftwatch.operators.asof import asof_join
from draftwatch.operators.joins import skew_join
from draftwatch.session import materialize
from draftwatch.vault import Vault


def get_status_stays(vault: Vault) -> DataFrame:
    """Return one ``status_id`` and ``start_ts`` per document and transition number.

    Transitions with a null number or timestamp are dropped. Duplicates are resolved by keeping
    the latest timestamp, with ties broken by the highest status ID.
    """
    return (
        vault.transitions.filter(isnotnull("transition_nr") & isnotnull("ts"))
        .groupBy("document_id", "transition_nr")
        .agg(F.max(struct("ts", "to_status_id")).alias("kept"))
        .select(
            "document_id",
            "transition_nr",
            col("kept.to_status_id").alias("status_id"),
            col("kept.ts").alias("start_ts"),
        )
    )


def get_stays_with_next_status(vault: Vault) -> DataFrame:
    """Return stays with ``end_ts``, ``days`` and ``next_status_id``, all null for an open stay."""
    stay = struct("transition_nr", "start_ts", "status_id")
    reverse_window = vault.history_window.reversed()
    return reverse_window.running_min(
        get_status_stays(vault), "next", stay, inclusive=False
    ).select(
        "document_id",
        "transition_nr",
        "status_id",
        "start_ts",
        col("next.start_ts").alias("end_ts"),
        days_between("start_ts", "next.start_ts").alias("days"),
        col("next.status_id").alias("next_status_id"),
    )


def status_intervals(vault: Vault) -> DataFrame:
    """Return each stay with its start, end and duration. A document's last stay is open."""
    return get_stays_with_next_status(vault).drop("next_status_id")


def episodes(vault: Vault) -> DataFrame:
    """Return each episode with its first ``transition_nr``; ``days`` is null for open episodes.

    Correction stays are grouped into episodes by the next non-correction stay.
    """
    flagged = get_status_stays(vault).withColumn(
        "in_correction", vault.is_correction("status_id")
    )
    exit_transition = when(~col("in_correction"), struct("transition_nr", "start_ts"))
    return (
        vault.history_window.reversed()
        .running_min(flagged, "exit", exit_transition, inclusive=False)
        .filter("in_correction")
        .groupBy(
            "document_id",
            col("exit.transition_nr").alias("exit_nr"),
            col("exit.start_ts").alias("end_ts"),
        )
        .agg(
            F.min("transition_nr").alias("transition_nr"),
            min_by("status_id", "transition_nr").alias("first_status_id"),
            min_by("start_ts", "transition_nr").alias("start_ts"),
            max_by("start_ts", "transition_nr").alias("last_move_ts"),
            F.count("*").alias("stays"),
        )
        .withColumn("days", days_between("start_ts", "end_ts"))
        .drop("exit_nr")
    )


def correction_episodes(vault: Vault) -> DataFrame:
    """Return all episodes, numbered from 1 within each document.

    A transition between correction statuses resets the overdue delay but continues the episode.
    """
    return vault.history_window.row_number(episodes(vault), "episode_nr").select(
        "document_id",
        "episode_nr",
        "first_status_id",
        "start_ts",
        "end_ts",
        "stays",
        "days",
    )


def correction_entries(vault: Vault, transitions: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame to timestamped transitions into a correction status."""
    return transitions.filter(isnotnull("ts") & vault.is_correction("to_status_id"))


def status_dwell_times(vault: Vault) -> DataFrame:
    """Summarize closed stay durations per status, including the exact median and 90th percentile.

    Percentiles are computed from a histogram of durations in days to avoid sorting the stays.
    """
    days, count = col("days"), col("count")
    closed_count = when(days >= 0, count).otherwise(0)
    status_window = Window.partitionBy("status_id")
    histogram = (
        status_intervals(vault)
        .groupBy("status_id", "days")
        .count()
        .withColumn("so_far", F.sum(closed_count).over(status_window.orderBy("days")))
        .withColumn("total", F.sum(closed_count).over(status_window))
    )

    def compute_percentile(percent: int) -> Column:
        meets_threshold = col("so_far") * 100 >= col("total") * percent
        return F.min(when((days >= 0) & meets_threshold, days))

    summary = histogram.groupBy("status_id").agg(
        F.sum(closed_count).alias("closed_stays"),
        F.sum(when(days.isNull(), count).otherwise(0)).alias("open_stays"),
        F.sum(when(days < 0, count).otherwise(0)).alias("backward_stays"),
        try_divide(F.sum(closed_count * days), F.sum(closed_count)).alias("mean_days"),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
    )
    status_names = vault.statuses.select("status_id", col("name").alias("status_name"))
    return summary.join(status_names, "status_id", "left").select(
        "status_id", "status_name", *summary.columns[1:]
    )


def status_flows(vault: Vault) -> DataFrame:
    """Count transitions per status pair, with their ``share`` of the source status's total."""
    total_outgoing = F.sum("moves").over(Window.partitionBy("from_status_id"))
    return (
        get_stays_with_next_status(vault)
        .filter(isnotnull("end_ts"))
        .groupBy(
            col("status_id").alias("from_status_id"),
            col("next_status_id").alias("to_status_id"),
        )
        .agg(
            F.count("*").alias("moves"),
            count_distinct("document_id").alias("documents"),
        )
        .withColumn("share", col("moves") / total_outgoing)
    )


def workflow_routes(vault: Vault) -> DataFrame:
    """Return one row per step of each distinct route (status sequence) taken by live documents.

    A route is identified by its length and a 128-bit digest, the XOR of the hashes of each step's
    position and status. This avoids collecting an arbitrarily long route into one row. Steps are
    joined to routes by document and block, which also avoids sending a long route to one task.
    """
    intervals = status_intervals(vault).drop("start_ts", "end_ts")
    steps = materialize(
        vault.history_window.row_number(intervals, "step_nr").drop("transition_nr")
    )
    digests = {
        f"digest_{seed}": bit_xor(xxhash64(lit(seed), "step_nr", "status_id"))
        for seed in (1, 2)
    }
    routes = steps.groupBy("document_id").agg(
        F.max("step_nr").alias("route_steps"),
        *(expr.alias(name) for name, expr in digests.items()),
    )
    live_routes = skew_join(routes, vault.live_documents, "document_id", "left_semi")
    block_ids = sequence(lit(0), floor(col("route_steps") / windows.BLOCK_SIZE))
    # Force a sort-merge join: the materialized steps compress so well that Spark would otherwise
    # broadcast millions of step or route rows.
    route_blocks = live_routes.withColumn("block", explode(block_ids)).hint("merge")
    step_blocks = steps.withColumn("block", floor(col("step_nr") / windows.BLOCK_SIZE))
    return (
        skew_join(step_blocks, route_blocks, ["document_id", "block"])
        .groupBy("route_steps", *digests, "step_nr", "status_id")
        .agg(
            F.min("document_id").alias("route_id"),
            F.count("*").alias("documents"),
            avg(when(col("days") >= 0, col("days"))).alias("mean_days"),
        )
        .select(
            "route_id", "step_nr", "status_id", "route_steps", "documents", "mean_days"
        )
    )


def correction_survival(vault: Vault, as_of: datetime) -> DataFrame:
    """Return the Kaplan-Meier probability an episode is ``still_open`` after ``duration`` days.

    Open episodes are right-censored at ``as_of``. One survival curve is computed per initial
    status, after aggregating to one row per duration.
    """
    duration = coalesce("days", days_between("start_ts", as_of))
    survival_window = Window.partitionBy("first_status_id").orderBy("duration")
    at_risk_window = Window.partitionBy("first_status_id").orderBy(desc("duration"))
    conditional_survival = 1 - col("ended") / col("at_risk")
    return (
        episodes(vault)
        .filter(duration >= 0)
        .groupBy("first_status_id", duration.alias("duration"))
        .agg(F.count("*").alias("episodes"), F.count("end_ts").alias("ended"))
        .withColumn("at_risk", F.sum("episodes").over(at_risk_window))
        .filter(col("ended") > 0)
        .withColumn("still_open", product(conditional_survival).over(survival_window))
        .select("first_status_id", "duration", "at_risk", "ended", "still_open")
    )


def rework_by_designer(vault: Vault) -> DataFrame:
    """Compute correction frequency and mean duration for each designer's live documents."""
    with_history = vault.live_documents.select("document_id").join(
        get_status_stays(vault).select("document_id").distinct(),
        "document_id",
        "left_semi",
    )
    finished_days = when(col("days") >= 0, col("days"))
    document_stats = (
        episodes(vault)
        .groupBy("document_id")
        .agg(
            F.count("*").alias("episodes"),
            F.count(finished_days).alias("finished"),
            F.sum(finished_days).alias("days"),
        )
    )
    return (
        vault.with_designer(with_history)
        .join(document_stats, "document_id", "left")
        .groupBy("designer")
        .agg(
            F.count("*").alias("documents"),
            F.count("episodes").alias("reworked"),
            ifnull(F.sum("episodes"), lit(0)).alias("episodes"),
            (count_if(isnull("episodes")) / F.count("*")).alias("first_pass_share"),
            try_divide(F.sum("days"), F.sum("finished")).alias("mean_days"),
        )
    )


def status_at_revision(vault: Vault) -> DataFrame:
    """Return the status as of each timestamped revision, to identify edits outside a correction.

    The as-of join orders transitions by timestamp; the transition number only breaks ties.
    """
    return asof_join(
        vault.user_revisions, vault.transitions, "document_id", "ts"
    ).select(
        "document_id",
        "ts",
        col("event.to_status_id").alias("status_id"),
        col("event.ts").alias("status_ts"),
        vault.is_correction("event.to_status_id").alias("in_correction"),
    )


def project_monthly_activity(vault: Vault) -> DataFrame:
    """Count deduplicated revisions, transitions and correction entries per project and month."""
    revisions = vault.user_revisions.withColumn("is_save", lit(True))
    transitions = vault.transitions.withColumn("is_save", lit(False))
    document_activity = (
        revisions.unionByName(transitions, allowMissingColumns=True)
        .filter(isnotnull("ts"))
        .distinct()
        .groupBy("document_id", month_start("ts").alias("month_start"))
        .agg(
            count_if("is_save").alias("saves"),
            count_if(~col("is_save")).alias("moves"),
            count_if(vault.is_correction("to_status_id")).alias("entries"),
        )
    )
    projects = vault.with_projects(vault.documents.select("document_id"))
    return (
        skew_join(document_activity, projects, "document_id")
        .groupBy("project_id", "month_start")
        .agg(
            F.sum("saves").alias("revision_count"),
            F.sum("moves").alias("transition_count"),
            F.sum("entries").alias("correction_entries"),
            F.count("*").alias("active_documents"),
        )
    )
