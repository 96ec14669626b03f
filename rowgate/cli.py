"""CLI for running batch and streaming jobs and validating files against a custom contract."""

import argparse
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from rowgate.contracts import Type, from_annotation, from_json_schema, to_json_schema
from rowgate.functions.times import Period
from rowgate.jobs import Job, get_all_jobs
from rowgate.operators.verdicts import (
    ACCEPTED,
    InvalidRowError,
    fault_summary,
    publish_all_or_nothing,
    store_verdicts,
)
from rowgate.session import get_session
from rowgate.sources.feeds import FEEDS, Feed
from rowgate.sources.files import FILE, validate_files
from rowgate.sources.scratch import scratch_scope
from rowgate.sources.store import Store
from rowgate.streaming.accounts import (
    AccountIngest,
    WindowedErrorCounts,
    RejectFixMatcher,
    StuckAccountTracker,
)
from rowgate.streaming.folders import FolderLoader
from rowgate.streaming.menus import MenuUpsert
from rowgate.streaming.settings import SettingsState

STREAMING_JOBS = {
    "account_ingest": AccountIngest,
    "error_windows": WindowedErrorCounts,
    "stuck_accounts": StuckAccountTracker,
    "reject_fix_match": RejectFixMatcher,
    "menu_upsert": MenuUpsert,
    "settings_state": SettingsState,
}

_CONTRACT_HELP = "a JSON Schema file, or module:name of a contract or dataclass"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    try:
        with scratch_scope():
            command(**args)
    except InvalidRowError as error:
        print(f"nothing was published: {error}", file=sys.stderr)
        return 1
    return 0


def contract(source: str) -> Type:
    """Load a contract from a JSON Schema file or a ``module:name`` reference."""
    try:
        if source.endswith(".json"):
            return from_json_schema(
                json.loads(Path(source).read_text(encoding="utf-8"))
            )
        resolved = pkgutil.resolve_name(source)
        return resolved if isinstance(resolved, Type) else from_annotation(resolved)
    except (OSError, ValueError, TypeError, ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def feed(table: str) -> Feed:
    """Look up a feed by table name."""
    feeds_by_table = {entry.table: entry for entry in FEEDS}
    if table not in feeds_by_table:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(feeds_by_table)}")
    return feeds_by_table[table]


def day(text: str) -> date:
    """Parse an ISO date such as ``2025-01-31``."""
    return date.fromisoformat(text)


def period(text: str) -> Period:
    """Parse a date range such as ``2025-01-01..2025-02-01``; either bound may be omitted."""
    start, end = (day(part) if part else None for part in text.split(".."))
    return start, end


# Maps a job parameter's type annotation to its argparse options.
_ARGPARSE_OPTIONS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": day},
    date | None: {"type": day},
    Type: {"type": contract},
    Sequence[date]: {"type": day, "nargs": "*"},
    Sequence[Period]: {"type": period, "nargs": "+"},
    Sequence[Feed]: {"type": feed, "nargs": "+"},
    Callable[[str], str]: {"type": pkgutil.resolve_name},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowgate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    _add_job_subparsers(add_command("run", _run_job))

    validate_parser = add_command("validate", _validate)
    validate_parser.add_argument(
        "--contract", required=True, type=contract, help=_CONTRACT_HELP
    )
    validate_parser.add_argument("--input", required=True, dest="path")
    validate_parser.add_argument(
        "--format", default="json", dest="file_format", help="json, csv, parquet..."
    )
    validate_parser.add_argument("--output-dir", required=True)
    validate_parser.add_argument(
        "--strict", action="store_true", help="convert nothing"
    )
    validate_parser.add_argument(
        "--fail-fast", action="store_true", help="publish all rows or none"
    )

    load_parser = add_command("load-folder", _load_folder)
    load_parser.add_argument(
        "--contract", required=True, type=contract, help=_CONTRACT_HELP
    )
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--every", help="keep running, with a batch per interval such as '1 minute'"
    )
    for subparser in (load_parser, stream_parser):
        subparser.add_argument("--landing-dir", required=True)
        subparser.add_argument("--output-dir", required=True)

    add_command("tables", _tables).add_argument("output_dir")
    add_command("schema", _print_schema).add_argument(
        "contract", type=contract, help=_CONTRACT_HELP
    )
    return parser


def _add_job_subparsers(run_parser: argparse.ArgumentParser) -> None:
    subparsers = run_parser.add_subparsers(required=True, metavar="job")
    for name, job in get_all_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result-dir", help="write the returned rows here instead of showing some"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation],
            )


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or get_session()


def _run_job(job: Job, result_dir: str | None, **parameters: Any) -> None:
    """Run a batch job on the tables in a directory."""
    result_df = job(_get_or_create_session(), **parameters)
    if result_dir is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(result_dir)


def _validate(
    contract: Type,
    path: str,
    file_format: str,
    output_dir: str,
    strict: bool,
    fail_fast: bool,
) -> None:
    """Validate files against a contract and write the accepted and quarantine tables."""
    store = Store(_get_or_create_session(), output_dir)
    validated_df = validate_files(
        store.spark, path, contract, file_format, strict=strict
    )
    if fail_fast:
        publish_all_or_nothing(store, ACCEPTED, validated_df, FILE)
        return
    fault_summary(store_verdicts(store, validated_df, [FILE])).sort(
        "faults", ascending=False
    ).show()


def _load_folder(contract: Type, landing_dir: str, output_dir: str) -> None:
    """Ingest each new JSON Lines file in a directory exactly once."""
    FolderLoader(_get_or_create_session(), output_dir, contract).load(landing_dir)


def _stream(name: str, every: str | None, landing_dir: str, output_dir: str) -> None:
    """Run a streaming job on Parquet files arriving in a landing directory."""
    job = STREAMING_JOBS[name](_get_or_create_session(), output_dir)
    job.start(job.watch(landing_dir), every).awaitTermination()


def _tables(output_dir: str) -> None:
    """List a job's current and unused table directories."""
    store = Store(_get_or_create_session(), output_dir)
    print(
        json.dumps(
            {"tables": store.folders(), "unused": store.unused_folders()}, indent=2
        )
    )


def _print_schema(contract: Type) -> None:
    """Print a contract as JSON Schema."""
    print(json.dumps(to_json_schema(contract), indent=2, default=str))
