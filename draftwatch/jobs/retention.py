"""Split the four history tables into a working set and an archive without changing either report.

Each output version contains ``working/<table>.parquet`` in the table's declared schema, and
``archive/<table>.parquet`` with an additional ``outcome`` column. The input is not modified.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    count_distinct,
    ifnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from draftwatch.errors import ReconciliationError
from draftwatch.functions.dates import resolve_as_of, timestamp_ntz_literal
from draftwatch.operators import history
from draftwatch.operators.joins import skew_join
from draftwatch.operators.lookups import find_hot_keys, is_in
from draftwatch.plans import overdue, stale
from draftwatch.plans.documents import current_attribute_values
from draftwatch.session import materialize
from draftwatch.sources.schemas import SCHEMAS, to_ddl
from draftwatch.sources.versions import VersionedFolder
from draftwatch.vault import Vault

# The ordering column that identifies a document's latest rows, for tables that have one.
LATEST_ORDER_COLUMNS = {
    "transitions": "transition_nr",
    "user_revisions": "ts",
    "revisions": "rev_nr",
}
HISTORY_TABLES = (*LATEST_ORDER_COLUMNS, "attribute_values")
ATTRIBUTE_ENTRY_COLUMNS = ("attribute_id", "rev_nr", "value")
WORKING_OUTCOMES = ("needed", "recent")
# Every history row is written twice, so use a codec that compresses better than the default.
COMPRESSION = "zstd"


def archive_vault_history(
    vault: Vault, output: str, cutoff: datetime, as_of: datetime | None = None
) -> DataFrame:
    """Write the working set and archive, and count the written rows by table and ``outcome``.

    Raises ``ReconciliationError`` without committing if the row counts do not add up to the input,
    or if either report at ``as_of`` differs between the working tables and the input.
    """
    spark = vault.spark
    as_of = resolve_as_of(vault.spark, as_of)
    is_retained = col("outcome").isin(*WORKING_OUTCOMES)
    working = {}
    archived = {}
    classified = {
        name: materialize(
            classify_history_rows(vault, name, cutoff), compression=COMPRESSION
        )
        for name in HISTORY_TABLES
    }
    with VersionedFolder(spark, output).new_version(cutoff=cutoff.isoformat()) as path:
        for name, df in classified.items():
            working[name] = _write_and_reload(
                df.filter(is_retained).drop("outcome"), f"{path}/working", name
            )
            archived[name] = _write_and_reload(
                df.filter(~is_retained), f"{path}/archive", name
            )
            if (
                working[name].count() + archived[name].count()
                != vault.table(name).count()
            ):
                raise ReconciliationError(
                    f"the two parts of {name} do not add up to the table"
                )
        working_vault = vault.with_tables(**working)
        _validate_reports_match(vault, working_vault, as_of)

    counts = (
        _count_working_outcomes(working[name], name)
        .union(archived[name].select("document_id", "outcome", lit(1)))
        .groupBy(lit(name).alias("table_name"), "outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("document_id").alias("documents"),
        )
        for name in HISTORY_TABLES
    )
    return reduce(DataFrame.union, counts)


def with_working_set(vault: Vault, output: str) -> Vault:
    """Return the vault with its history tables replaced by the last committed working set."""
    path = VersionedFolder(vault.spark, output).current().path
    working_vault = Vault.from_folder(vault.spark, f"{path}/working")
    return vault.with_tables(
        **{name: working_vault.table(name) for name in HISTORY_TABLES}
    )


def classify_history_rows(vault: Vault, table: str, cutoff: datetime) -> DataFrame:
    """Label every history row, including duplicates, with the first matching ``outcome``.

    A row is an ``orphan`` if its document is unknown, and ``deleted`` if the document is not live.
    It is ``needed`` if it is among its document's latest rows, a first revision or a current
    attribute value. Remaining rows are ``recent`` if dated at or after the cutoff, else ``old``.
    """
    df = vault.table(table)
    if order_column := LATEST_ORDER_COLUMNS.get(table):
        is_needed = col(order_column) == col("highest")
        if table == "revisions":
            is_needed |= col(order_column) == 1
    else:
        is_needed = array_contains("current", struct(*ATTRIBUTE_ENTRY_COLUMNS))
    is_recent = (
        col("ts") >= timestamp_ntz_literal(cutoff) if "ts" in df.columns else lit(False)
    )
    outcome = (
        when(isnull("is_live"), "orphan")
        .when(~col("is_live"), "deleted")
        .when(is_needed, "needed")
        .when(is_recent, "recent")
        .otherwise("old")
    )
    return _join_document_state(vault, table).select(
        *SCHEMAS[table], outcome.alias("outcome")
    )


def _join_document_state(vault: Vault, table: str) -> DataFrame:
    """Left join a history table to its document state, which is null for unknown documents.

    Hot keys (documents with the longest histories) use a broadcast join to avoid shuffling their
    rows. Other keys cannot cause skew, so their rows are shuffled once to match the partitioning
    of the document state.
    """
    df = vault.table(table)
    hot_keys = find_hot_keys(
        df.dropna(subset="document_id"), "document_id", history.LONG_HISTORY
    )
    if hot_keys is None:
        return skew_join(
            df, _get_document_state(vault, table, df), "document_id", "left"
        )
    is_hot = is_in("document_id", hot_keys)
    hot_df = df.filter(is_hot)
    cold_df = df.filter(~is_hot)
    # Repartitioning attribute values by document first avoids a shuffle by document and attribute.
    state_input_df = (
        cold_df if table in LATEST_ORDER_COLUMNS else cold_df.repartition("document_id")
    )
    joined_df = cold_df.join(
        _get_document_state(vault, table, state_input_df).hint("merge"),
        "document_id",
        "left",
    )
    if not hot_keys:
        return joined_df
    hot_state_df = broadcast(_get_document_state(vault, table, hot_df).filter(is_hot))
    return joined_df.union(hot_df.join(hot_state_df, "document_id", "left"))


def _get_document_state(vault: Vault, table: str, df: DataFrame) -> DataFrame:
    """Return ``is_live`` per document, with its ``highest`` or ``current`` values from ``df``."""
    if order_column := LATEST_ORDER_COLUMNS.get(table):
        latest_df = df.groupBy("document_id").agg(F.max(order_column).alias("highest"))
    else:
        current_df = current_attribute_values(vault.with_tables(attribute_values=df))
        entries = collect_list(struct(*ATTRIBUTE_ENTRY_COLUMNS))
        latest_df = current_df.groupBy("document_id").agg(entries.alias("current"))
    documents_df = vault.documents.select(
        "document_id", col("deleted").eqNullSafe(0).alias("is_live")
    )
    return documents_df.join(latest_df, "document_id", "left")


def _count_working_outcomes(working_df: DataFrame, table: str) -> DataFrame:
    """Return a working table's row counts as ``document_id``, ``outcome`` and ``rows``.

    A working table contains only needed and recent rows. Without a timestamp column every row is
    needed; with one, each document's latest rows are needed and the rest are recent.
    """
    if "ts" not in working_df.columns:
        return working_df.selectExpr("document_id", "'needed' AS outcome", "1 AS rows")
    order_column = LATEST_ORDER_COLUMNS[table]
    latest_count = ifnull(max_by("count", order_column), lit(0))
    return (
        working_df.groupBy("document_id", order_column)
        .count()
        .groupBy("document_id")
        .agg(
            latest_count.alias("needed"),
            (F.sum("count") - latest_count).alias("recent"),
        )
        .unpivot("document_id", ["needed", "recent"], "outcome", "rows")
        .filter(col("rows") > 0)
    )


def _write_and_reload(df: DataFrame, folder: str, table: str) -> DataFrame:
    path = f"{folder}/{table}.parquet"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(to_ddl(dict(df.dtypes))).parquet(path)


def _validate_reports_match(
    whole: Vault, working_vault: Vault, as_of: datetime
) -> None:
    reports = {
        "overdue": overdue.overdue_in_status,
        "companion": stale.unchecked_report,
    }
    for name, report in reports.items():
        combined_df = report(whole, as_of).union(report(working_vault, as_of))
        # Neither report contains duplicates, so each row must appear exactly twice in the union.
        if (
            not combined_df.groupBy(combined_df.columns)
            .count()
            .filter("count != 2")
            .isEmpty()
        ):
            raise ReconciliationError(
                f"the working tables would change the {name} report"
            )
