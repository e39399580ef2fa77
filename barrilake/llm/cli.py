"""Run a corpus query over a folder of tables and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barrilake.llm import queries
from barrilake.session import build_session


def add_path_arguments(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="holds documents.parquet and the others",
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="must not exist yet"
    )
    return parser


def write_result(
    query: Callable[[SparkSession, str], DataFrame], args: argparse.Namespace
) -> None:
    query(build_session(f"barrilake {query.__name__}"), args.tables).write.parquet(
        args.output
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="barrilake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            add_path_arguments(
                subparsers.add_parser(name, help=inspect.getdoc(query))
            ).set_defaults(query=query)
    args = parser.parse_args(argv)
    write_result(args.query, args)
