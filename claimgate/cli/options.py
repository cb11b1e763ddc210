"""Shared CLI option definitions, subcommand registration and output helpers."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from claimgate.contracts.claims import SUBJECT, TOPIC
from claimgate.contracts.compatibility import (
    DEFAULT_COMPATIBILITY_LEVEL,
    COMPATIBILITY_LEVELS,
)
from claimgate.operators.publishing import FAULT_KINDS
from claimgate.plans.table.archiving import RETENTION_DAYS
from claimgate.plans.table.upkeep import TARGET_FILE_BYTES
from claimgate.sources.topics import SEGMENT_ROWS
from claimgate.streaming.claim_tables import ClaimState, DecisionMatches, StatusTotals
from claimgate.streaming.quality_tables import ProviderSessions, RejectionAlerts
from claimgate.streaming.runner import BATCH_LIMIT, TRIGGER_SECONDS

Action = Callable[[SparkSession, argparse.Namespace], None]

LIVE_TABLES = {
    "claim-state": ClaimState,
    "status-totals": StatusTotals,
    "decision-matches": DecisionMatches,
    "provider-sessions": ProviderSessions,
    "rejection-alerts": RejectionAlerts,
}
FROM_SINKS = "sinks"


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def start(text: str) -> str | dict[int, int]:
    """Parse starting offsets, given as a named position or comma-separated PARTITION=OFFSET pairs."""
    if text in ("earliest", "latest", FROM_SINKS):
        return text
    return {
        int(partition): int(offset)
        for partition, offset in (pair.split("=") for pair in text.split(","))
    }


def setting(text: str) -> tuple[str, str]:
    """Parse a NAME=VALUE pair."""
    name, value = text.split("=", 1)
    return name, value


def _required_option(text: str) -> dict:
    return {"required": True, "help": text}


def _flag_option(text: str) -> dict:
    return {"action": "store_true", "help": text}


def _option_with_default(default: object, text: str, **kwargs) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{text} (default: %(default)s)",
        **kwargs,
    }


OPTIONS = {
    # Contracts
    "schema": {
        "nargs": "?",
        "help": "file with an Avro schema (default: the built-in schema of a claim event)",
    },
    "--compatibility": {
        "choices": COMPATIBILITY_LEVELS,
        "help": f"what the new version must keep (default: {DEFAULT_COMPATIBILITY_LEVEL})",
    },
    "--registry": _required_option(
        "address of a schema registry service, or a folder of its entries"
    ),
    "--subject": _option_with_default(SUBJECT, "subject of the contract"),
    "--all-versions": _flag_option(
        "accept every contract version, not only the latest"
    ),
    # Inputs and outputs
    "--topic": _required_option("a folder, or kafka://SERVERS/NAME?OPTION=VALUE"),
    "--table": _required_option("a folder, catalog:NAME or iceberg:NAME"),
    "--dead-letters": _required_option(
        "a folder, or kafka://SERVERS/NAME?OPTION=VALUE"
    ),
    "--letters": _required_option(
        "the dead letters to replay; those that still fail go to --dead-letters"
    ),
    "--source-topic": _option_with_default(
        TOPIC, "replay the letters about this topic"
    ),
    "--records": _required_option("typed claim records in Parquet"),
    "--quarantine": _required_option("folder for the rows that are set aside"),
    "--commits": {
        "help": "an exported commit history in Parquet, to use instead of the table's own"
    },
    "--logs": _required_option("a progress log, or a folder of them"),
    "--data": _required_option("folder of an extract"),
    "--rows": _option_with_default(100, "most rows to print"),
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of printing it"
    },
    # Streaming
    "live_table": {"choices": LIVE_TABLES},
    "--folder": _required_option(
        "folder of the live table, which also holds its checkpoint"
    ),
    "--checkpoint": _required_option("folder in which the stream keeps its place"),
    "--progress-log": {
        "help": "file that gets a line per micro-batch (default: progress.jsonl in the checkpoint)"
    },
    "--start": _option_with_default(
        "earliest",
        f"where a new checkpoint begins: earliest, latest, PARTITION=OFFSET,... or {FROM_SINKS}, which is just past "
        "what the table and the dead letters hold",
        type=start,
    ),
    "--trigger-seconds": _option_with_default(
        TRIGGER_SECONDS, "micro-batch interval", type=float
    ),
    "--batch-limit": _option_with_default(BATCH_LIMIT, "most messages per micro-batch"),
    "--partitions": {
        "type": int,
        "help": "partitions of a new checkpoint's state (default: one per core)",
    },
    "--drain": _flag_option("stop when the topic's present messages are read"),
    "--segment-rows": _option_with_default(
        SEGMENT_ROWS, "messages per file of a new topic folder"
    ),
    # Validation and deduplication
    "--clock": {"type": moment, "help": "an ISO 8601 time to use instead of now"},
    "--horizon-days": {
        "type": int,
        "help": "seek duplicates only this many days back and in the batch's own days (default: in the whole table)",
    },
    "--strict": _flag_option("fail on a malformed line instead of counting it"),
    # Fault injection and maintenance
    "--rate": {
        "type": float,
        "help": "most messages to send per second (default: no limit)",
    },
    "--fault-ratio": _option_with_default(
        0.0, "share of messages to corrupt, for a drill"
    ),
    "--fault-kinds": {
        "nargs": "+",
        "choices": FAULT_KINDS,
        "default": FAULT_KINDS,
        "help": "default: all",
    },
    "--seed": _option_with_default(0, "chooses the corrupted messages"),
    "--count": _option_with_default(5, "number of letters"),
    "--target-mb": _option_with_default(
        TARGET_FILE_BYTES >> 20, "file size to aim for"
    ),
    "--archive": _required_option("folder of the table that takes the old rows"),
    "--retention-days": _option_with_default(
        RETENTION_DAYS, "days before the clock's date that stay in the table"
    ),
    "--members": {
        "nargs": "+",
        "metavar": "ID",
        **_required_option("the member ids to erase; @FILE reads a long list"),
    },
    "job": {"help": "a name that the jobs command lists"},
    "--set": {
        "type": setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a job's setting",
    },
}
OUTPUT_OPTIONS = ("--rows", "--output")


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. The action's docstring is used as its help text."""

    name: str
    action: Action
    options: Sequence[str] = ()

    def add_to(self, subparsers) -> None:
        parser = subparsers.add_parser(
            self.name, help=self.action.__doc__, description=self.action.__doc__
        )
        parser.set_defaults(run=self.action)
        for option in self.options:
            parser.add_argument(option, **OPTIONS[option])


def print_summary(**metrics: object) -> None:
    """Print a command's summary metrics as a single line of JSON."""
    print(json.dumps(metrics))


def output_result(df: DataFrame, args: argparse.Namespace) -> None:
    """Print a DataFrame or write it to Parquet, according to the `OUTPUT_OPTIONS` arguments."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
