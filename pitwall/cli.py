"""Convert exported race files and analyse the timing feed with Spark."""

import argparse
from collections.abc import Sequence
from inspect import signature
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from pitwall.catalog import QUERIES, QUERY_GROUPS
from pitwall.jobs.convert import LOGS, RESULTS, FileKind, convert_to_csv
from pitwall.jobs.exports import export_combined_laps, export_sheets
from pitwall.jobs.feed_import import write_feed_tables
from pitwall.jobs.quarantine import quarantine_files, quarantine_logs
from pitwall.jobs.race_store import RaceStore
from pitwall.jobs.race_tables import convert_per_race, journal_of
from pitwall.jobs.rankings import record_corrections, write_completed_rankings
from pitwall.plans.logs.lines import ParsedLogs, parse_logs
from pitwall.session import build_session
from pitwall.sources.documents import get_current_documents
from pitwall.sources.folders import list_files
from pitwall.sources.inventory import is_table, read_deliveries
from pitwall.sources.lookups import LOOKUP_TABLES, write_sorted_by_race
from pitwall.sources.tables import read_table
from pitwall.streaming.files import watch_folder

FILE_TYPES = {"results": RESULTS, "logs": LOGS}

ARGUMENTS = {
    "kind": {"choices": FILE_TYPES, "help": "JSON result documents or logs"},
    "input": {
        "help": "a file, a glob or a folder of exported files, or a table of deliveries ending in .parquet"
    },
    "results": {"help": "the result documents, as files or as a table of deliveries"},
    "logs": {"help": "the logs, as files or as a table of deliveries"},
    "inbox": {"help": "the folder tree in which exported files arrive"},
    "output": {"help": "the folder to write to"},
    "store": {"help": "the folder of the maintained tables"},
    "batch": {"help": "a name for this run; reuse it only to retry the same run"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name that 'list' shows",
    },
    "data": {"help": "the folder that holds the tables as <name>.parquet"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running with a batch every INTERVAL, such as '30 seconds'",
    },
    "--per-race": {
        "action": "store_true",
        "help": "write files for each race, and leave other races' files alone",
    },
    "--resume": {
        "action": "store_true",
        "help": "with --per-race, skip the races that were finished from these files",
    },
    "--output": {
        "help": "write the rows to OUTPUT/result as Parquet, and a job's own tables beside it"
    },
}


def convert(args: argparse.Namespace) -> None:
    """Convert exported files to CSV tables."""
    file_type = FILE_TYPES[args.kind]
    if args.resume and not args.per_race:
        raise argparse.ArgumentError(None, "--resume needs --per-race")
    if args.per_race:
        convert_per_race(
            file_type, _read(file_type, args.input), args.output, args.resume
        )
        return
    row_counts = convert_to_csv(file_type, _read(file_type, args.input), args.output)
    row_counts.groupBy("table_name").sum("row_count").toDF("table", "rows").orderBy(
        "table"
    ).show(truncate=False)


def unfinished(args: argparse.Namespace) -> None:
    """Show the races whose --per-race conversion was interrupted, and fail if there are any."""
    races = journal_of(build_session(), FILE_TYPES[args.kind], args.output).unfinished()
    if count := races.count():
        races.show(truncate=False)
        raise SystemExit(f"Races to convert again: {count}")


def validate(args: argparse.Namespace) -> None:
    """Validate exported files without converting them, and copy invalid files to quarantine."""
    file_type = FILE_TYPES[args.kind]
    statuses = (quarantine_logs if file_type is LOGS else quarantine_files)(
        _read(file_type, args.input), args.output
    )
    group_cols = [name for name in ["status", "fault"] if name in statuses.columns]
    statuses.groupBy(*group_cols).count().orderBy(*group_cols).show()


def audit(args: argparse.Namespace) -> None:
    """Append to an audit trail the changes that redelivered results made to previously recorded rankings."""
    changes = record_corrections(_read(RESULTS, args.results), args.output)
    changes.groupBy("change").count().orderBy("change").show()


def recover(args: argparse.Namespace) -> None:
    """Write every race's final ranking, falling back to its log if no result document has one."""
    write_completed_rankings(*_read_results_and_logs(args), args.output).groupBy(
        "source"
    ).count().orderBy("source").show()


def combine(args: argparse.Namespace) -> None:
    """Write one CSV lap table from result documents and logs."""
    export_combined_laps(*_read_results_and_logs(args), args.output)


def sheets(args: argparse.Namespace) -> None:
    """Write a CSV lap sheet for each logged race."""
    export_sheets(parse_logs(_read(LOGS, args.logs)), args.output)


def import_files(args: argparse.Namespace) -> None:
    """Import exported files into a data directory so that the feed queries can run on them."""
    write_feed_tables(*_read_results_and_logs(args), args.output).show(truncate=False)


def update(args: argparse.Namespace) -> None:
    """Merge new and corrected files into maintained tables. Previously ingested files are skipped."""
    store = _open_store(args)
    batch_id = f"run-{args.batch}"
    if is_table(args.input):
        store.catch_up(_read(store.kind, args.input), batch_id)
        return
    files = list_files(store.spark, args.input, store.kind.pattern)
    if (first_file := next(files, None)) is None:
        raise _no_input_error(store.kind, args.input)
    store.take_in(chain([first_file], files), batch_id)


def watch(args: argparse.Namespace) -> None:
    """Merge files into maintained tables as they arrive."""
    watch_folder(args.inbox, _open_store(args), args.every)


def compact(args: argparse.Namespace) -> None:
    """Compact maintained tables into a new directory, dropping superseded rows."""
    _open_store(args).compact_to(args.output)


def arrange(args: argparse.Namespace) -> None:
    """Copy the races, entrants and compounds tables sorted by race, to enable data skipping in micro-batches."""
    for name in LOOKUP_TABLES:
        write_sorted_by_race(
            read_table(build_session(), args.data, name),
            f"{args.output}/{name}.parquet",
        )


def run(args: argparse.Namespace) -> None:
    """Run a query on a data directory and show or write its result."""
    query = QUERIES[args.query]
    options = (
        {"output_dir": args.output}
        if "output_dir" in signature(query).parameters
        else {}
    )
    result = query(build_session(), args.data, **options)
    if args.output:
        result.write.parquet(f"{args.output}/result", mode="overwrite")
    else:
        result.show()


def list_queries(_: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    for subject, queries in QUERY_GROUPS.items():
        print(subject)
        for query in queries:
            print(f"  {query.__name__:26}{query.__doc__.splitlines()[0]}")


def _read(file_type: FileKind, path: str) -> DataFrame:
    """Read the deliveries at ``path``. Raises on empty input so existing output is not overwritten with no rows."""
    try:
        deliveries = read_deliveries(build_session(), path, file_type.pattern)
    except AnalysisException as error:
        raise argparse.ArgumentError(
            None, f"cannot read {path}: {error.getCondition()}"
        ) from error
    if deliveries.isEmpty():
        raise _no_input_error(file_type, path)
    return deliveries


def _no_input_error(file_type: FileKind, path: str) -> argparse.ArgumentError:
    return argparse.ArgumentError(None, f"no {file_type.pattern} files in {path}")


def _read_results_and_logs(args: argparse.Namespace) -> tuple[DataFrame, ParsedLogs]:
    return get_current_documents(_read(RESULTS, args.results)), parse_logs(
        _read(LOGS, args.logs)
    )


def _open_store(args: argparse.Namespace) -> RaceStore:
    return RaceStore(build_session(), FILE_TYPES[args.kind], args.store)


COMMANDS = {
    "convert": (convert, ["kind", "input", "output", "--per-race", "--resume"]),
    "unfinished": (unfinished, ["kind", "output"]),
    "validate": (validate, ["kind", "input", "output"]),
    "audit": (audit, ["results", "output"]),
    "recover": (recover, ["results", "logs", "output"]),
    "combine": (combine, ["results", "logs", "output"]),
    "sheets": (sheets, ["logs", "output"]),
    "import": (import_files, ["results", "logs", "output"]),
    "update": (update, ["kind", "input", "store", "batch"]),
    "watch": (watch, ["kind", "inbox", "store", "--every"]),
    "compact": (compact, ["kind", "store", "output"]),
    "arrange": (arrange, ["data", "output"]),
    "run": (run, ["query", "data", "--output"]),
    "list": (list_queries, []),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exits with a usage message if arguments or input are missing."""
    parser = argparse.ArgumentParser(prog="pitwall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler, fail=subparser.error)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)
    try:
        args.action(args)
    except argparse.ArgumentError as error:
        args.fail(str(error))
