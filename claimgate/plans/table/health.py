"""Read-only health checks for the claims table: duplicates, volume, latency, late data and inactive providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.contracts.claims import EVENT_ID, WRITE_ORDER
from claimgate.functions.times import hours_between, latency_seconds, utc_date, utc_hour
from claimgate.operators.groups import GroupedWindow, row_number
from claimgate.operators.quantiles import nearest_rank, rank_values, value_count
from claimgate.operators.summaries import side_by_side
from claimgate.plans.claims.events import clean_events
from claimgate.scratch import materialize_with_count, materialize_with_metrics
from claimgate.sources.claims_table import EVENT_DAY
from claimgate.sources.extract import Extract

LATENCY_TARGET_SECONDS = 30

_STATUS_COLUMNS = ("claim_status", "claims", "total_amount")
_STATUS_SORT_COLUMNS = ("rarity", "is_unnamed", "claim_status")


def count_rows(stored: DataFrame) -> DataFrame:
    """Count rows and distinct event ids. The two counts are equal in a healthy table."""
    return stored.agg(
        F.count("*").alias("claims"),
        F.count_distinct(EVENT_ID).alias("distinct_events"),
    )


def _status_sums(stored: DataFrame) -> DataFrame:
    status_totals = stored.groupBy("claim_status").agg(
        F.count("*").alias("claims"),
        F.round(F.sum("claim_amount"), 2).alias("total_amount"),
    )
    return status_totals.withColumns(
        {"rarity": -F.col("claims"), "is_unnamed": F.isnull("claim_status")}
    )


def sum_by_status(stored: DataFrame) -> DataFrame:
    """Return the row count and total amount per status, most frequent first. `claims` counts events, not claim ids."""
    return _status_sums(stored).orderBy(*_STATUS_SORT_COLUMNS).select(*_STATUS_COLUMNS)


def estimate_latency(stored: DataFrame) -> DataFrame:
    """Compute approximate percentiles of event-to-table latency, in seconds.

    `ingested_at` is set before the commit, so write time is excluded. Use `measure_commit_latency` to include it.
    """
    percentiles = F.percentile_approx(
        latency_seconds("event_ts", "ingested_at"), [0.5, 0.95]
    )
    return stored.agg(percentiles[0].alias("p50"), percentiles[1].alias("p95"))


def count_commits(spark: SparkSession, commits: DataFrame | None) -> DataFrame:
    """Count the table's commits. Each micro-batch adds one. The count is null if the table keeps no history."""
    if commits is None:
        return spark.sql("SELECT CAST(NULL AS BIGINT) AS snapshots")
    return commits.agg(F.count("*").alias("snapshots"))


def report_health(stored: DataFrame, commits: DataFrame | None) -> DataFrame:
    """Build the health report: table-level metrics in row 0, then one row per status."""
    table_metrics = side_by_side(
        count_rows(stored),
        estimate_latency(stored),
        count_commits(stored.sparkSession, commits),
    )
    # The table enforces no constraints, so status cardinality is unbounded.
    totals, count = materialize_with_count(_status_sums(stored))
    ranked = (
        GroupedWindow.by_sample(totals, [], _STATUS_SORT_COLUMNS, count=count)
        .with_columns(place=row_number())
        .rows
    )
    statuses = ranked.select(
        F.col("place").cast("int").alias("report_row"), *_STATUS_COLUMNS
    )
    return statuses.unionByName(
        table_metrics.withColumn("report_row", F.lit(0)), allowMissingColumns=True
    )


def table_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and distinct event counts, counts and amounts by status, latency percentiles and commit count."""
    extract = Extract(spark, data_dir)
    return report_health(extract.stored, extract.history)


def audit_partitions(stored: DataFrame, horizon_days: int = 3) -> DataFrame:
    """Count null ids, duplicates, late-arriving rows and future-dated rows per day partition."""
    df = stored.withColumn(EVENT_DAY, utc_date("event_ts"))
    days_late = F.datediff(utc_date("ingested_at"), EVENT_DAY)
    counts = {
        "row_count": F.count("*"),
        "null_ids": F.count_if(F.isnull(EVENT_ID)),
        "surplus_rows": F.count(EVENT_ID),
        "late_rows": F.count_if(days_late > 0),
        "beyond_horizon_rows": F.count_if(days_late > horizon_days),
        "early_rows": F.count_if(F.col("event_ts") > F.col("ingested_at")),
    }
    # To count duplicates, count all rows with an id, then subtract one per id from the partition of its first write.
    first_writes = (
        df.filter(F.isnotnull(EVENT_ID))
        .groupBy(EVENT_ID)
        .agg(
            F.min_by(EVENT_DAY, F.struct(*WRITE_ORDER)).alias(EVENT_DAY),
            F.lit(-1).alias("surplus_rows"),
        )
    )
    return (
        df.groupBy(EVENT_DAY)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .unionByName(first_writes.drop(EVENT_ID), allowMissingColumns=True)
        .groupBy(EVENT_DAY)
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def daily_table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, late rows and clock skew per day partition, to find days needing repair or restatement."""
    return audit_partitions(Extract(spark, data_dir).stored)


def measure_hourly_latency(stored: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per ingestion hour, and the share of rows that met the latency target."""
    latency = F.col("latency")
    latencies = stored.filter(F.isnotnull("event_ts")).select(
        utc_hour("ingested_at").alias("hour_start"),
        latency_seconds("event_ts", "ingested_at").alias("latency"),
    )
    ranked = rank_values(latencies, ["hour_start"], "latency")
    return ranked.groupBy("hour_start").agg(
        value_count().alias("row_count"),
        *(
            nearest_rank("latency", percent).alias(f"p{percent}")
            for percent in (50, 95, 99)
        ),
        F.max(latency).alias("max_latency"),
        (value_count(latency <= LATENCY_TARGET_SECONDS) / value_count()).alias(
            "within_30s_share"
        ),
    )


def latency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact event-to-table latency percentiles per ingestion hour."""
    return measure_hourly_latency(Extract(spark, data_dir).stored)


def find_inactive_providers(
    stored: DataFrame, min_events: int = 10, min_missed: float = 5
) -> DataFrame:
    """Find providers that, at their average rate, have missed at least `min_missed` events since their last one.

    Providers with fewer than `min_events` events are excluded because they have no baseline rate yet.
    Inactivity is measured up to the table's latest ingestion time, so a stopped job doesn't flag every provider.
    """
    active_hours = hours_between(F.min("ingested_at"), F.max("ingested_at"))
    provider_stats = (
        clean_events(stored, "provider_id", "ingested_at")
        .groupBy("provider_id")
        .agg(
            F.count("*").alias("events"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.try_divide(active_hours, F.count("*") - 1).alias("usual_gap_hours"),
        )
    )
    providers, metrics = materialize_with_metrics(
        provider_stats, latest=F.unix_micros(F.max("last_ingested_at"))
    )
    return (
        providers.filter(F.col("events") >= min_events)
        .withColumn(
            "silent_hours",
            hours_between(
                "last_ingested_at", F.timestamp_micros(F.lit(metrics["latest"]))
            ),
        )
        .withColumn("missed_events", F.try_divide("silent_hours", "usual_gap_hours"))
        .filter(F.col("missed_events") >= min_missed)
    )


def silent_providers(
    spark: SparkSession, data_dir: str, min_events: int = 10, min_missed: float = 5
) -> DataFrame:
    """Report providers whose feed appears to have stopped, which record-level validation cannot detect."""
    return find_inactive_providers(
        Extract(spark, data_dir).stored, min_events, min_missed
    )
