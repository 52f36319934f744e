"""Workflow reports and analytics over the tables of an engineering-document vault."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from draftwatch.conventions import GRACE_DAYS, Conventions
from draftwatch.errors import VaultError
from draftwatch.functions.dates import resolve_as_of
from draftwatch.jobs import (
    backfill,
    delivery,
    derived_tables,
    latest_transitions,
    publish,
    register,
    repair,
    retention,
    staging,
)
from draftwatch.plans.backlog import month_ends
from draftwatch.queries.catalog import get_named_queries
from draftwatch.session import session_builder
from draftwatch.sources.readers import read_catalog_table, read_files, read_table
from draftwatch.sources.schemas import conform_to_schema
from draftwatch.sources.tables import list_superseded_versions
from draftwatch.streaming.archive import TransitionArchive
from draftwatch.streaming.daily_corrections import DailyCorrections
from draftwatch.streaming.job import Feed
from draftwatch.streaming.responses import CorrectionResponses
from draftwatch.streaming.sessions import RevisionSessions
from draftwatch.streaming.watches import OverdueReportJob, StaleReportJob
from draftwatch.vault import Vault

STREAMS = {
    "archive": lambda feed, args: TransitionArchive(feed, args.output),
    "overdue": lambda feed, args: OverdueReportJob(
        feed, args.output, args.as_of, args.grace
    ),
    "stale": lambda feed, args: StaleReportJob(feed, args.output, args.as_of),
    "daily-corrections": lambda feed, args: DailyCorrections(feed, args.output),
    "sessions": lambda feed, args: RevisionSessions(feed, args.output),
    "responses": lambda feed, args: CorrectionResponses(feed, args.output),
}


def _load_conventions(path: str) -> Conventions:
    try:
        return Conventions.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# Options shared by multiple commands.
CLI_OPTIONS = {
    "--input": {"help": "folder with one <table>.parquet per vault table"},
    "--catalog": {
        "metavar": "DATABASE",
        "help": "database of Spark's catalog with the tables",
    },
    "--output": {"required": True, "help": "folder in which the result is kept"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "moment of the ages (default: now)",
    },
    "--grace": {
        "type": int,
        "default": GRACE_DAYS,
        "help": "days of grace (default: %(default)s)",
    },
    "--conventions": {
        "type": _load_conventions,
        "help": "JSON file of names and patterns",
    },
    "--database-names": {
        "action": "store_true",
        "help": "the input is named as in the database",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a ``VaultError``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="draftwatch: %(message)s")
    logging.getLogger("draftwatch").setLevel(logging.INFO)
    try:
        args.run(args)
    except VaultError as error:
        print(f"draftwatch: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="draftwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **CLI_OPTIONS[option])
        return subparser

    def add_vault_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(
            name, handler, "--conventions", "--database-names", *options
        )
        source_group = subparser.add_mutually_exclusive_group(required=True)
        for option in ("--input", "--catalog"):
            source_group.add_argument(option, **CLI_OPTIONS[option])
        return subparser

    add_vault_command("publish", _run_publish, "--output", "--as-of", "--grace")
    add_vault_command("deliver", _run_deliver, "--output", "--as-of", "--grace")
    add_vault_command("stage", _run_stage, "--output")
    add_vault_command("status-history", _run_status_history, "--output")
    add_vault_command("repair-closure", _run_repair_closure, "--output")
    add_vault_command(
        "repair-vault", _run_repair_vault, "--output", "--as-of", "--grace"
    )

    archive_parser = add_vault_command(
        "archive-history", _run_archive_history, "--output", "--as-of"
    )
    archive_parser.add_argument(
        "cutoff", type=datetime.fromisoformat, help="moment from which rows stay"
    )

    backfill_parser = add_vault_command(
        "backfill", _run_backfill, "--output", "--grace"
    )
    backfill_parser.add_argument(
        "first", type=date.fromisoformat, help="first day of the period"
    )
    backfill_parser.add_argument(
        "last", type=date.fromisoformat, help="last day of the period"
    )
    backfill_parser.add_argument(
        "--only-missing", action="store_true", help="skip dates already written"
    )

    register_parser = add_vault_command(
        "register", _run_register, "--output", "--grace"
    )
    register_parser.add_argument(
        "run_dates", nargs="+", type=date.fromisoformat, metavar="run_date"
    )

    merge_parser = add_command("merge-transitions", _run_merge_transitions, "--output")
    merge_parser.add_argument(
        "batches", nargs="+", metavar="batch", help="Parquet file or folder"
    )

    stream_parser = add_vault_command(
        "stream", _run_stream, "--output", "--as-of", "--grace"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--follow", metavar="INTERVAL", help='keep running, e.g. "5 minutes"'
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most files of a table in one batch"
    )

    query_parser = add_vault_command("query", _run_query, "--as-of", "--grace")
    query_parser.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result (default: print the first rows)"
    )

    add_command("superseded", _list_superseded_versions).add_argument(
        "table", help="folder that holds the versions"
    )
    add_command("list", _list_queries)
    return parser


def _run_publish(args: argparse.Namespace) -> None:
    """Publish the overdue and the companion report under the run date."""
    publish.publish_reports(_load_vault(args), args.output, args.as_of, args.grace)


def _run_deliver(args: argparse.Namespace) -> None:
    """Give every project its findings as one CSV file under the run date."""
    delivery.deliver_project_reports(
        _load_vault(args), args.output, args.as_of, args.grace
    )


def _run_stage(args: argparse.Namespace) -> None:
    """Store the companion report's candidates and fill in their drawings' dates."""
    vault = _load_vault(args)
    staging.stage_companion_candidates(vault, args.output)
    staging.update_companion_dates(vault, args.output)


def _run_status_history(args: argparse.Namespace) -> None:
    """Store every stay in a status with its start and end."""
    derived_tables.write_status_history(_load_vault(args), args.output)


def _run_repair_closure(args: argparse.Namespace) -> None:
    """Store the folder closure with every ancestor pair that it implies."""
    derived_tables.write_repaired_closure(_load_vault(args), args.output)


def _run_repair_vault(args: argparse.Namespace) -> None:
    """Store a copy of the vault with mistyped names and the folder tree repaired."""
    repair.repair_vault(_load_vault(args), args.output, args.as_of, args.grace)


def _run_archive_history(args: argparse.Namespace) -> None:
    """Split the history tables into a working set and an archive."""
    retention.archive_vault_history(
        _load_vault(args), args.output, args.cutoff, args.as_of
    )


def _run_backfill(args: argparse.Namespace) -> None:
    """Rebuild the overdue list of every month end in a period."""
    dates = month_ends(args.first, args.last)
    backfill.backfill_overdue(
        _load_vault(args), args.output, dates, args.grace, args.only_missing
    )


def _run_register(args: argparse.Namespace) -> None:
    """Merge the overdue lists of some dates into the register of cases."""
    register.merge_overdue_register(
        _load_vault(args), args.output, args.run_dates, args.grace
    )


def _run_merge_transitions(args: argparse.Namespace) -> None:
    """Merge batches of transitions into the table of latest transitions."""
    spark = _get_spark_session()
    raw_batches = (read_files(spark, path, "transitions") for path in args.batches)
    batches = [conform_to_schema(df, "transitions") for df in raw_batches]
    latest_transitions.merge_latest_transitions(spark, args.output, batches)


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    feed = Feed(_get_spark_session(), _load_vault(args), args.files_per_batch)
    job = STREAMS[args.name](feed, args)
    if args.follow:
        job.follow(args.follow).awaitTermination()
    else:
        job.catch_up()


def _run_query(args: argparse.Namespace) -> None:
    """Run a named query."""
    query = get_named_queries()[args.name]
    spark = _get_spark_session()
    settings = {"as_of": resolve_as_of(spark, args.as_of), "grace_days": args.grace}
    accepted_params = settings.keys() & inspect.signature(query).parameters.keys()
    result_df = query(
        spark, _load_vault(args), **{name: settings[name] for name in accepted_params}
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _list_superseded_versions(args: argparse.Namespace) -> None:
    """Print the versions of a stored table that newer ones have replaced."""
    for path in list_superseded_versions(_get_spark_session(), args.table):
        print(path)


def _list_queries(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:30}{query.__doc__}")


def _get_spark_session() -> SparkSession:
    return session_builder().getOrCreate()


def _load_vault(args: argparse.Namespace) -> Vault:
    spark = _get_spark_session()
    if args.database_names:
        reader, source = (
            (read_table, args.input)
            if args.input
            else (read_catalog_table, args.catalog)
        )
        return Vault.from_database(
            spark, partial(reader, spark, source), args.conventions
        )
    if args.input:
        return Vault.from_folder(spark, args.input, args.conventions)
    return Vault.from_catalog(spark, args.catalog, args.conventions)
