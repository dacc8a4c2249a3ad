"""The ``footfall`` CLI. Each module registers subcommands whose ``handler`` takes a session and parsed arguments."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

import footfall
from footfall.cli import loads, maintenance, queries
from footfall.plans.quality.constraints import ConstraintError
from footfall.session import build_session

logger = logging.getLogger("footfall")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=footfall.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (loads, queries, maintenance):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit status 1 if the star schema fails constraint validation."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.handler(build_session(), arguments)
    except ConstraintError as error:
        logger.error("%s", error)
        return 1
    return 0
