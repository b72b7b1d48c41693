"""Command-line interface. A TABLE is a catalog name, or a Parquet path if it contains a ``/``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from reelgauge.cli.commands import COMMANDS
from reelgauge.cli.options import Arguments
from reelgauge.errors import ReelgaugeError
from reelgauge.session import build_session

log = logging.getLogger("reelgauge")


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="reelgauge", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, parent_parsers in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subcommands.add_parser(
            name,
            parents=parent_parsers,
            help=handler.__doc__,
            description=handler.__doc__,
        ).set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 if its input is missing or invalid."""
    args = build_parser().parse_args(argv, Arguments())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    args.spark = SparkSession.getActiveSession() or build_session()
    try:
        args.run(args)
    except (ReelgaugeError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0
