"""`python -m tickloom.llm QUERY --data FOLDER`: run a predefined corpus query."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getmembers, getmodule

from tickloom.llm import queries
from tickloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result to Parquet, or print its first rows."""
    queries_by_name = dict(
        getmembers(queries, lambda member: getmodule(member) is queries)
    )
    parser = ArgumentParser("python -m tickloom.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in queries_by_name.items():
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.add_argument("--data", required=True, help="the dataset folder")
        subparser.add_argument(
            "--output", help="new Parquet folder for the result (default: print)"
        )
    args = parser.parse_args(argv)

    result = queries_by_name[args.query](
        build_session(f"tickloom-{args.query}"), args.data
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
