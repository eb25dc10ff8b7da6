"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Sequence

from tickloom.cli.commands import COMMANDS
from tickloom.cli.options import OPTIONS, Invocation


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market-tick jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (action, option_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option_name in option_names:
            flag, kwargs = OPTIONS[option_name]
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(action=action, fail=subparser.error)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    args.action(Invocation(args))
