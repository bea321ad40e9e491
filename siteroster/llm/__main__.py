"""Apply a training-data operator to the documents of a data folder and save its result."""

import argparse
import inspect
from collections.abc import Sequence

from siteroster.folders import Folder
from siteroster.llm import queries
from siteroster.session import build_session
from siteroster.sinks.snapshots import write_snapshot


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, save the result as a snapshot and print the output table's path."""
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="name", metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="the folder with the Parquet tables"
            )
            subparser.add_argument(
                "--output", required=True, help="the folder for the snapshots"
            )
    args = parser.parse_args(argv)
    spark = build_session()
    result_df = getattr(queries, args.name)(spark, args.data)
    print(
        write_snapshot({args.name: result_df}, Folder(spark, args.output))
        .part(args.name)
        .path
    )


if __name__ == "__main__":
    main()
