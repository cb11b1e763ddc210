"""Commands that look up, check and register contracts."""

from __future__ import annotations

import json
from argparse import Namespace

from pyspark.sql import SparkSession

from claimgate.cli.options import Command, print_summary
from claimgate.contracts.claims import get_initial_schema
from claimgate.sources.addresses import open_registry
from claimgate.sources.registry import TableRegistry
from claimgate.storage import Location


def _load_schema_text(spark: SparkSession, args: Namespace) -> str:
    return (
        Location(spark, args.schema).read_text()
        if args.schema
        else get_initial_schema()
    )


def show_latest(spark: SparkSession, args: Namespace) -> None:
    """Print the schema ID and version of the latest contract."""
    contract = open_registry(spark, args.registry).latest(args.subject)
    print_summary(id=contract.schema_id, version=contract.version)


def show_schema(spark: SparkSession, args: Namespace) -> None:
    """Print the Avro schema of the latest contract, as a starting point for the next version."""
    print(
        json.dumps(
            json.loads(
                open_registry(spark, args.registry).latest(args.subject).schema_text
            ),
            indent=2,
        )
    )


def check(spark: SparkSession, args: Namespace) -> None:
    """Check that a schema is compatible with the registered contract."""
    open_registry(spark, args.registry).check(
        _load_schema_text(spark, args), args.subject, args.compatibility
    )
    print("compatible")


def register(spark: SparkSession, args: Namespace) -> None:
    """Register a compatible schema as the next contract version in a file-based registry."""
    registry = open_registry(spark, args.registry)
    if not isinstance(registry, TableRegistry):
        raise SystemExit(
            "register with the service's own tools; check-contract can try a schema against it first"
        )
    contract = registry.register(
        _load_schema_text(spark, args), args.subject, args.compatibility
    )
    print_summary(id=contract.schema_id, version=contract.version)


COMMANDS = (
    Command("latest-contract", show_latest, ("--registry", "--subject")),
    Command("show-schema", show_schema, ("--registry", "--subject")),
    Command(
        "check-contract",
        check,
        ("schema", "--registry", "--subject", "--compatibility"),
    ),
    Command(
        "register-contract",
        register,
        ("schema", "--registry", "--subject", "--compatibility"),
    ),
)
