"""Command-line interface for the corpus operators: ``python -m rowgate.llm <command> ...``."""

import argparse
from collections.abc import Sequence

from rowgate.llm import queries
from rowgate.llm.arc_conversion import convert_arc
from rowgate.llm.token_files import write_token_files
from rowgate.session import get_session
from rowgate.sources.scratch import scratch_scope

REPORTS = {
    "main-text": queries.page_main_text,
    "quality": queries.document_quality,
    "licenses": queries.document_licenses,
    "languages": queries.document_languages,
    "near-copies": queries.similar_documents,
    "dedup-lines": queries.deduplicated_lines,
    "leaks": queries.benchmark_leaks,
    "pack": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand. The output directory must not already exist."""
    args = _build_parser().parse_args(argv)
    spark = get_session()
    data_dir = args.data_dir
    output_dir = args.output_dir
    with scratch_scope():
        if args.command == "convert-arc":
            convert_arc(spark, data_dir, output_dir)
        elif args.command == "token-files":
            docs = queries.read_corpus(spark, data_dir)
            write_token_files(docs, output_dir, args.tokenizer, args.end_id)
        else:
            REPORTS[args.command](spark, data_dir).write.parquet(output_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m rowgate.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    handlers = REPORTS | {"convert-arc": convert_arc, "token-files": write_token_files}
    for name, handler in handlers.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument("--data-dir", required=True)
        subparser.add_argument("--output-dir", required=True)
        if handler is write_token_files:
            subparser.add_argument(
                "--tokenizer", required=True, help="a tokenizer's JSON file"
            )
            subparser.add_argument("--end-id", type=int, default=0)
    return parser


if __name__ == "__main__":
    main()
