"""Maintenance commands that rewrite a Parquet table's date partitions. A running ingest job waits for them."""

from __future__ import annotations

from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from claimgate.cli.options import (
    LIVE_TABLES,
    OUTPUT_OPTIONS,
    Command,
    output_result,
    print_summary,
)
from claimgate.contracts.claims import claim_rules
from claimgate.plans.table import upkeep
from claimgate.plans.table.archiving import archive_old_partitions
from claimgate.plans.table.erasure import erase_members
from claimgate.sources.dead_letters import FileDeadLetterSink
from claimgate.sources.parquet_table import ParquetClaimsTable
from claimgate.storage import Location


def repair(spark: SparkSession, args: Namespace) -> None:
    """Move duplicate and invalid rows from a Parquet table to quarantine."""
    table = ParquetClaimsTable(spark, args.table)
    rules = claim_rules(args.clock or datetime.now(UTC))
    print_summary(
        removed_rows=upkeep.repair(table, Location(spark, args.quarantine), rules)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in a Parquet table."""
    print_summary(
        rewritten_days=upkeep.compact(
            ParquetClaimsTable(spark, args.table), args.target_mb << 20
        )
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive a Parquet table's old date partitions. Archived IDs are still used for deduplication."""
    table = ParquetClaimsTable(spark, args.table)
    archive_table = table.open_archive(Location(spark, args.archive))
    clock = args.clock or datetime.now(UTC)
    print_summary(
        moved_rows=archive_old_partitions(
            table, archive_table, clock, args.retention_days
        )
    )


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase members from a Parquet table, its archive and a DLQ directory. You must then delete the listed paths."""
    table = ParquetClaimsTable(spark, args.table)
    dlq_store = FileDeadLetterSink(spark, args.dead_letters).days
    if not dlq_store.location.exists():
        raise FileNotFoundError(f"there are no dead letters at {dlq_store.location}")
    output_result(erase_members(table, dlq_store, args.members), args)
    print_summary(
        to_delete=[
            str(store.replaced)
            for store in (*(tier.days for tier in table.tiers.values()), dlq_store)
        ]
    )


def compact_live_table(spark: SparkSession, args: Namespace) -> None:
    """Write a snapshot of a live table so that reads no longer merge its full changelog."""
    print_summary(
        rows=LIVE_TABLES[args.live_table](Location(spark, args.folder)).sink.compact()
    )


COMMANDS = (
    Command("repair", repair, ("--table", "--quarantine", "--clock")),
    Command("compact", compact, ("--table", "--target-mb")),
    Command(
        "archive", archive, ("--table", "--archive", "--retention-days", "--clock")
    ),
    Command(
        "erase", erase, ("--table", "--dead-letters", "--members", *OUTPUT_OPTIONS)
    ),
    Command("compact-live", compact_live_table, ("live_table", "--folder")),
)
