"""Archive old day partitions of the claims table. Later loads do not reinsert archived events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.functions.times import utc_today
from claimgate.plans.gate.checks import valid_intake
from claimgate.plans.ingestion.sandbox import Sandbox
from claimgate.sources.claims_table import EVENT_DAY
from claimgate.sources.day_folders import to_epoch_day
from claimgate.sources.extract import AS_OF, Extract
from claimgate.sources.parquet_table import ParquetClaimsTable

RETENTION_DAYS = 30


def archive_old_partitions(
    table: ParquetClaimsTable,
    archive: ParquetClaimsTable,
    clock: datetime,
    retention_days: int = RETENTION_DAYS,
) -> int:
    """Move rows older than the retention cutoff to the archive, and return the number of rows moved.

    The cutoff is midnight UTC, `retention_days` before the date of `clock`. Partitions are dropped only after they
    are archived. Rerunning after an interruption skips rows already copied, preserving duplicate counts. Rows with
    a null `event_ts` stay in the table.
    """
    is_expired = (
        F.unix_date(EVENT_DAY) < to_epoch_day(utc_today(clock)) - retention_days
    )
    with table.writing(), archive.writing():
        expired = table.days.read().filter(is_expired)
        row_counts = table.days.count(expired)
        if row_counts:
            archived = archive.days.read().filter(
                archive.days.folder_name.isin(*row_counts)
            )
            archive.append(
                expired if archived.isEmpty() else expired.exceptAll(archived),
                sum(row_counts.values()),
                like=expired,
            )
            table.replace_days(expired.limit(0), dict.fromkeys(row_counts, 0))
    return sum(row_counts.values())


def archive_old_events(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = AS_OF,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Archive old partitions, load the intake, archive its late-arriving events, and return both storage tiers."""
    extract = Extract(spark, data_dir)
    sandbox = Sandbox(spark, holding=extract.stored)
    live = sandbox.table
    archive = sandbox.table.open_archive(sandbox.folder / "archive")
    archive_old_partitions(live, archive, clock, retention_days)
    live.insert_absent(
        valid_intake(extract, clock), clock, batch_rows=extract.intake.count()
    )
    archive_old_partitions(live, archive, clock, retention_days)
    return (
        live.read()
        .select(F.lit("live").alias("tier"), "*")
        .union(archive.read().select(F.lit("archive"), "*"))
    )
