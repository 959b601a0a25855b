"""Sync accounting databases into a Parquet warehouse, and monitor and report on them.

The exit code is 0 on success, 1 if anything failed, and 130 after an interrupt.
"""

from __future__ import annotations

import csv
import inspect
import json
import signal
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.audits.stored import verify_target
from ledgerlift.catalog import REPORTS, STREAMS
from ledgerlift.extracts.catalog import find_extract
from ledgerlift.filesystem import FileSystem
from ledgerlift.functions.accounting import AGENDAS
from ledgerlift.plans import ledger, operations
from ledgerlift.plans.journal import MAX_LOG_FILE_BYTES, logging_to
from ledgerlift.plans.landing import NUM_BUCKETS, land_tables
from ledgerlift.plans.loader import Loader
from ledgerlift.plans.relabel import relabel_targets
from ledgerlift.plans.steps import Selection, build_configured_steps
from ledgerlift.runlog.runs import last_runs_by_tenant
from ledgerlift.runlog.status import log_last_run, log_recent_errors
from ledgerlift.session import build_session
from ledgerlift.sinks.warehouse import Warehouse
from ledgerlift.sources.jdbc import Connection, JdbcSource
from ledgerlift.sources.log_files import read_log_files
from ledgerlift.sources.tables import Source
from ledgerlift.streaming.increments import StreamConfig, read_stream

ANY_TENANT = "*"

RESUME_RULES = {"mark": ledger.from_mark, "last-run": ledger.from_last_run}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is given."""
    args = _build_parser().parse_args(argv)
    if spark is None:
        spark = build_session()
        signal.signal(signal.SIGTERM, signal.getsignal(signal.SIGINT))
    try:
        return args.command(spark, args) or 0
    except KeyboardInterrupt:
        return 130


def _sync(spark: SparkSession, args: Namespace) -> int:
    """Run the configured loads and record them in the ledger."""
    selection = Selection(args.tenant, args.database, args.only, args.backfill)
    loader = Loader(
        _open_source(spark, args),
        Warehouse(spark, args.warehouse),
        sql_dir=args.sql_dir,
        keep_databases_apart=args.keep_databases_apart,
        change_feed=args.change_feed,
        delete_missing=args.delete_missing,
    )
    for folder in loader.warehouse.staging_folders():
        print(
            f"{folder} belongs to another load; remove it if none is running",
            file=sys.stderr,
        )
    steps = build_configured_steps(loader.source, selection, args.as_of)
    with logging_to(args.log_file, args.log_file_bytes):
        resume_rule = RESUME_RULES.get(args.resume)
        report = ledger.run_and_record_steps(
            loader, steps, args.as_of, resume_rule, separately=args.separately
        )
    _write_output(report.to_table(spark), args.output)
    return 0 if report.ok else 1


def _relabel(spark: SparkSession, args: Namespace) -> None:
    """Propagate renamed code list entries and partners to the stored document lines."""
    source = _open_source(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    _write_output(relabel_targets(source, warehouse, args.tenant), args.output)


def _land(spark: SparkSession, args: Namespace) -> None:
    """Copy all databases into a new landing zone that any job can use as its source."""
    land_tables(_open_source(spark, args), args.output, args.buckets)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on files arriving in a directory, until caught up or continuously."""
    table, job = STREAMS[args.name]
    if args.source is None and "source_dir" in inspect.signature(job).parameters:
        raise SystemExit(f"{args.name} needs --source")
    stream = read_stream(spark, table, args.inbox, args.files_per_increment)
    warehouse = Warehouse(spark, args.warehouse)
    stream_config = StreamConfig(args.checkpoint, args.every)
    job(
        stream,
        warehouse,
        stream_config,
        **_filter_supported_options(job, source_dir=args.source),
    ).awaitTermination()


def _status(spark: SparkSession, args: Namespace) -> None:
    """Show the latest run per installation and per tenant, and the most recent errors."""
    sections = {
        "installations": log_last_run(spark, None, log_dir=args.logs),
        "tenants": last_runs_by_tenant(read_log_files(spark, args.logs)),
        "errors": log_recent_errors(spark, None, log_dir=args.logs),
    }
    for name, df in sections.items():
        _write_output(
            df.orderBy(*df.columns[:2]), args.output and f"{args.output}/{name}"
        )


def _ledger(spark: SparkSession, args: Namespace) -> None:
    """List the sync ledger, optionally removing a table's entry first."""
    if args.reset:
        ledger.Ledger(Warehouse(spark, args.warehouse)).reset(args.reset, args.tenant)
    entries = ledger.ledger_status(spark, None, warehouse_dir=args.warehouse)
    _write_output(entries.orderBy("tenant", "list_no"), args.output)


def _tables(spark: SparkSession, args: Namespace) -> None:
    """List each tenant's tables and their sizes, optionally compacting or registering them first."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.compact:
        operations.compact(warehouse, args.compact, args.max_loads)
    if args.expose:
        warehouse.expose(args.expose)
    _write_output(
        operations.build_table_inventory(warehouse).orderBy("tenant", "table_name"),
        args.output,
    )


def _files(spark: SparkSession, args: Namespace) -> None:
    """Print the current data files of a tenant's table, one per line."""
    warehouse = Warehouse(spark, args.warehouse)
    target = warehouse.target(args.tenant, args.table)
    if not target.version:
        raise SystemExit(f"tenant {args.tenant!r} has no table {args.table!r}")
    current_paths = [f"{target.folder}/{file}" for file in warehouse.data_files(target)]
    paths = (
        warehouse.superseded_files(args.tenant, args.table)
        if args.superseded
        else current_paths
    )
    manifest = "".join(f"{path}\n" for path in paths)
    if args.output:
        FileSystem(spark, args.output).write_text(args.output, manifest)
    else:
        print(manifest, end="")


def _verify(spark: SparkSession, args: Namespace) -> None:
    """List the lines that differ between a target document table and the source."""
    source = _open_source(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    _write_output(
        verify_target(source, warehouse, find_extract(f"{args.table}.sql")), args.output
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run an audit, a report or a model."""
    report = REPORTS[args.name]
    options = _filter_supported_options(report, as_of=args.as_of, log_dir=args.logs)
    if args.source is None and "log_dir" not in options:
        raise SystemExit(f"{args.name} needs --source")
    _write_output(report(spark, args.source, **options), args.output)


def _open_source(spark: SparkSession, args: Namespace) -> Source:
    if args.source is None and not (args.config and args.jdbc):
        raise SystemExit("give --source, or both --config and --jdbc")
    file_source = Source(spark, args.source, args.config)
    if args.jdbc is None:
        return file_source
    connections = {
        tenant: Connection(options.pop("url"), options)
        for tenant, options in json.loads(args.jdbc.read_text(encoding="utf-8")).items()
    }
    return JdbcSource(
        file_source, lambda db: connections.get(db.tenant) or connections[ANY_TENANT]
    )


def _filter_supported_options(job: Callable, **options) -> dict:
    """Return the non-None options that appear in the job's signature."""
    parameters = inspect.signature(job).parameters
    return {
        name: value
        for name, value in options.items()
        if name in parameters and value is not None
    }


def _write_output(df: DataFrame, output_path: str | None = None) -> None:
    """Write ``df`` as Parquet if a path is given; otherwise print TSV one partition at a time."""
    if output_path:
        df.write.parquet(output_path)
        return
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _format_job_list(jobs: Mapping[str, Callable]) -> str:
    """Format each job's name and the first line of its docstring as help text."""
    return "\n".join(
        f"{name}\n    {jobs[name].__doc__.splitlines()[0]}" for name in sorted(jobs)
    )


_SHARED_OPTIONS = {
    "--source": {"help": "folder with the source tables, or catalog:NAME"},
    "--config": {
        "help": "JSON file of tenants, in place of the source's configuration tables"
    },
    "--jdbc": {
        "type": Path,
        "help": "JSON file of JDBC options by tenant, to read live",
    },
    "--warehouse": {"required": True, "help": "folder with the target tables"},
    "--output": {"help": "new place to store the result, which is otherwise printed"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "time on the source's clock; default now",
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgerlift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *shared_flags: str, epilog: str | None = None
    ) -> Callable:
        """Register a subcommand and return its ``add_argument`` method."""
        help_kwargs = {
            "help": handler.__doc__,
            "description": handler.__doc__,
            "epilog": epilog,
        }
        subparser = subparsers.add_parser(
            name, formatter_class=RawDescriptionHelpFormatter, **help_kwargs
        )
        subparser.set_defaults(command=handler, as_of=datetime.now())
        for flag in shared_flags:
            subparser.add_argument(flag, **_SHARED_OPTIONS[flag])
        return subparser.add_argument

    source_flags = ("--source", "--config", "--jdbc")

    add_arg = add_command(
        "sync", _sync, *source_flags, "--warehouse", "--as-of", "--output"
    )
    add_arg(
        "--backfill",
        action="store_true",
        help="load past databases too, the current one last",
    )
    add_arg("--tenant", help="only this tenant")
    add_arg("--database", help="only databases of this name")
    add_arg("--only", nargs="+", metavar="FILE", help="only tasks with these SQL files")
    add_arg("--sql-dir", help="folder with your own extracts")
    add_arg("--resume", choices=RESUME_RULES, help="continue from the ledger")
    add_arg(
        "--keep-databases-apart",
        action="store_true",
        help="add the database to every key",
    )
    add_arg("--log-file", type=Path, help="rotating run log, such as logs/sync.log")
    add_arg(
        "--log-file-bytes",
        type=int,
        default=MAX_LOG_FILE_BYTES,
        help="size at which the log rotates",
    )
    add_arg(
        "--separately",
        action="store_true",
        help="give every tenant's loads their own jobs",
    )
    add_arg(
        "--change-feed",
        action="store_true",
        help="append changed rows to <table>_changes",
    )
    add_arg(
        "--delete-missing",
        action="store_true",
        help="delete rows that the source has lost",
    )

    add_arg = add_command("relabel", _relabel, *source_flags, "--warehouse", "--output")
    add_arg("--tenant", help="only this tenant")

    add_arg = add_command("land", _land, *source_flags)
    add_arg("--output", required=True, help="a new folder, or catalog:NAME")
    add_arg(
        "--buckets",
        type=int,
        default=NUM_BUCKETS,
        help="of headers and lines in a catalog",
    )

    streams_help = _format_job_list({name: job for name, (_, job) in STREAMS.items()})
    add_arg = add_command(
        "stream", _stream, "--source", "--warehouse", epilog=streams_help
    )
    add_arg("name", choices=STREAMS, metavar="name", help="one of those below")
    add_arg("--inbox", required=True, help="folder in which Parquet files arrive")
    add_arg(
        "--checkpoint",
        required=True,
        help="folder in which this job keeps its progress",
    )
    add_arg(
        "--every",
        help="keep running and look for files at this interval, such as '1 minute'",
    )
    add_arg("--files-per-increment", type=int)

    add_arg = add_command("status", _status, "--output")
    add_arg("--logs", required=True, help="folder with sync.log and its rotations")

    add_arg = add_command("ledger", _ledger, "--warehouse", "--output")
    add_arg("--reset", metavar="TABLE", help="make this table's next load start over")
    add_arg("--tenant", help="reset it for this tenant only")

    add_arg = add_command("tables", _tables, "--warehouse", "--output")
    add_arg(
        "--compact",
        metavar="TABLE",
        help="merge the small files that many loads have left",
    )
    add_arg(
        "--max-loads",
        type=int,
        default=1,
        help="compact only targets with more loads than this",
    )
    add_arg(
        "--expose",
        metavar="PREFIX",
        help="name all tables PREFIX_<tenant>.<table> from now on",
    )

    add_arg = add_command("files", _files, "--warehouse", "--output")
    add_arg("table")
    add_arg("--tenant", required=True)
    add_arg(
        "--superseded",
        action="store_true",
        help="print the files that it no longer needs",
    )

    add_arg = add_command("verify", _verify, *source_flags, "--warehouse", "--output")
    add_arg("table", choices=AGENDAS)

    add_arg = add_command(
        "report",
        _report,
        "--source",
        "--output",
        "--as-of",
        epilog=_format_job_list(REPORTS),
    )
    add_arg("name", choices=REPORTS, metavar="name", help="one of those below")
    add_arg("--logs", help="folder of log files, for the reports on run logs")
    return parser
