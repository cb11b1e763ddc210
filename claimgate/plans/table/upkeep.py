"""Repair and compact day partitions of a Parquet claims table. A running ingest job blocks during the rewrite."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimgate.contracts.claims import EVENT_ID, WRITE_ORDER, Rules, claim_rules
from claimgate.functions.columns import any_of, total
from claimgate.functions.times import utc_date
from claimgate.operators.dedupe import first_per_key
from claimgate.operators.joins import lookup_join
from claimgate.operators.summaries import side_by_side
from claimgate.operators.validation import (
    is_rejected,
    filter_valid_records,
    with_errors,
)
from claimgate.plans.ingestion.sandbox import Sandbox
from claimgate.scratch import materialize, materialize_with_metrics, scratch_scope
from claimgate.sources.claims_table import EVENT_DAY
from claimgate.sources.day_folders import repartition_by_day
from claimgate.sources.extract import AS_OF, Extract
from claimgate.sources.parquet_table import (
    ROW_ADDRESS,
    ParquetClaimsTable,
    with_event_day,
)
from claimgate.sources.stores import store_once
from claimgate.storage import Location

TARGET_FILE_BYTES = 128 * 1024 * 1024
DUPLICATE = "duplicate_event"

_ROWS_PER_WRITER = 2_000_000


def find_invalid_or_duplicate_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return rows that fail validation or duplicate an earlier valid write, with a `reason` column.

    `df` must include the `ROW_ADDRESS` columns. First writes are found using only the id, write order and address
    columns, and are joined back only for duplicated ids.
    """
    order_by = [*WRITE_ORDER, *ROW_ADDRESS]
    first_writes = first_per_key(
        filter_valid_records(df, rules).select(EVENT_ID, *order_by),
        [EVENT_ID],
        order_by,
        copies=F.count("*"),
    )
    duplicated_ids = first_writes.filter(F.col("copies") > 1).select(
        EVENT_ID, *(F.col(n).alias(f"first_{n}") for n in ROW_ADDRESS)
    )
    is_duplicate = any_of(F.col(name) != F.col(f"first_{name}") for name in ROW_ADDRESS)
    reason = F.when(is_rejected(), F.col("errors")).when(is_duplicate, DUPLICATE)
    joined = lookup_join(
        with_errors(df, rules), duplicated_ids, [EVENT_ID], ROW_ADDRESS
    )
    return joined.select(*df.columns, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


@scratch_scope()
def repair(table: ParquetClaimsTable, quarantine: Location, rules: Rules) -> int:
    """Move invalid and duplicate rows to `quarantine`, and return the number of rows moved.

    The first valid write of each event is kept. Only affected partitions are rewritten, and only after their
    rejected rows are quarantined. Safe to rerun after an interruption at any point.
    """
    with table.writing():
        df = table.read_with_addresses()
        rejected = materialize(find_invalid_or_duplicate_rows(df, rules))
        rejected_counts = table.days.count(rejected)
        if rejected_counts:
            store_once(rejected, quarantine, ROW_ADDRESS)
            table.withdraw_ids(rejected.filter(F.col("reason") != DUPLICATE))
            affected = df.filter(table.days.folder_name.isin(*rejected_counts))
            row_counts = table.days.count(affected)
            valid = affected.join(
                rejected.select(*ROW_ADDRESS), list(ROW_ADDRESS), "left_anti"
            )
            repartitioned = repartition_by_day(
                valid, EVENT_DAY, "event_ts", sum(row_counts.values()), like=affected
            )
            table.replace_days(
                repartitioned,
                {
                    folder: row_counts[folder] - count
                    for folder, count in rejected_counts.items()
                },
            )
    return sum(rejected_counts.values())


def repair_claims_table(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Return a copy of the claims table without the duplicates and invalid rows left by replays and null messages."""
    sandbox = Sandbox(spark, holding=Extract(spark, data_dir).stored)
    repair(sandbox.table, sandbox.folder / "quarantine", claim_rules(clock))
    return sandbox.table.read()


def _assign_writers(
    df: DataFrame, writer_counts: DataFrame, hash_cols: Sequence[str]
) -> DataFrame:
    """Repartition so each `group` in `writer_counts` has `writers` dedicated partitions, hashed on `hash_cols`.

    Rows in other groups are dropped. Groups are calendar days, so their cardinality stays low.
    """
    writer_ranges = writer_counts.withColumn(
        "first_writer",
        F.sum("writers").over(Window.orderBy("group")) - F.col("writers"),
    )
    writer_ranges, metrics = materialize_with_metrics(
        writer_ranges, writers=total("writers")
    )
    partition_id = F.col("first_writer") + F.pmod(
        F.xxhash64(*hash_cols), F.col("writers")
    )
    return df.join(F.broadcast(writer_ranges), "group").repartitionById(
        max(1, metrics["writers"]), partition_id.cast("int")
    )


@scratch_scope()
def compact(table: ParquetClaimsTable, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact day partitions that have more files than their size requires, and return how many were rewritten."""
    target_files = F.ceil(F.col("bytes") / target_bytes)
    day_folder = table.days.folder_name
    with table.writing():
        fragmented = table.day_sizes().filter(F.col("files") > target_files)
        writer_counts = materialize(
            fragmented.select(day_folder.alias("group"), target_files.alias("writers"))
        )
        folders = [row.group for row in writer_counts.collect()]
        if folders:
            df = table.read_with_addresses().filter(day_folder.isin(folders))
            # Each task writes one file, so a large day partition is split across one task per output file.
            repartitioned = _assign_writers(
                df.withColumn("group", day_folder), writer_counts, ROW_ADDRESS
            )
            table.replace_days(repartitioned, table.days.count(df))
    return len(folders)


@scratch_scope()
def _restore_as_committed(table: ParquetClaimsTable, stored: DataFrame) -> None:
    """Load rows with the file layout of daily commits: rows ingested on different days never share a file."""
    df = with_event_day(
        stored.select(
            "*", "_metadata.row_index", utc_date("ingested_at").alias("group")
        )
    )
    writer_counts = df.groupBy("group").agg(
        F.ceil(F.count("*") / _ROWS_PER_WRITER).alias("writers")
    )
    table.append_as_arranged(_assign_writers(df, writer_counts, ["row_index"]))


def compact_claims_table(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Restore the table with the small files from its daily commits, compact it, and report per-partition stats."""
    table = Sandbox(spark).table
    _restore_as_committed(table, Extract(spark, data_dir).stored)
    files_before = materialize(
        table.day_sizes().select(EVENT_DAY, F.col("files").alias("files_before"))
    )
    compact(table, target_bytes)
    files_after = table.day_sizes().select(
        EVENT_DAY, F.col("files").alias("files_after")
    )
    grouped_by_day = with_event_day(table.read()).groupBy(EVENT_DAY)
    partition_stats = grouped_by_day.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(EVENT_ID).alias("distinct_events"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return side_by_side(partition_stats, files_before, files_after, keys=[EVENT_DAY])
