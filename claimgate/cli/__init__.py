"""Command-line interface. Run `python -m claimgate <command> --help` for usage."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from claimgate.cli import contracts, ingestion, reports, upkeep
from claimgate.contracts.schema import ContractError
from claimgate.scratch import scratch_scope
from claimgate.session import build_session
from claimgate.streaming.runner import CheckpointMismatch

COMMANDS = (
    *contracts.COMMANDS,
    *ingestion.COMMANDS,
    *reports.COMMANDS,
    *upkeep.COMMANDS,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if an input is rejected or missing."""
    parser = argparse.ArgumentParser(
        prog="claimgate",
        fromfile_prefix_chars="@",
        epilog="@FILE reads further arguments, one per line.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        command.add_to(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("claimgate").setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.run(spark or build_session(), args)
    except (ContractError, CheckpointMismatch) as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    except FileNotFoundError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
