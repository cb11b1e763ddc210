"""Detect restarts and overloads with gaps-and-islands analysis of progress logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.functions.columns import total
from claimgate.operators.groups import GroupedWindow, previous, running_max
from claimgate.scratch import materialize_with_count
from claimgate.sources.extract import Extract
from claimgate.sources.progress_log import TOTAL_PHASE, parse_progress
from claimgate.streaming.runner import BATCH_LIMIT, TRIGGER_SECONDS


def _order_by_line(batches: DataFrame, *columns: str) -> GroupedWindow:
    """Build a window partitioned by log and ordered by line number.

    The parsed columns are materialized because both the window's blocks and their summaries read them.
    """
    parsed, count = materialize_with_count(
        batches.select("log_name", "line_no", *columns)
    )
    return GroupedWindow.by_range(parsed, ["log_name"], "line_no", count=count)


def split_runs(lines: DataFrame) -> DataFrame:
    """Split each log into runs. A new run starts when the batch id repeats ('retry') or decreases ('reset')."""
    batches = parse_progress(lines).filter(F.isnotnull("batch_id"))
    batch_id = F.col("batch_id")
    prev_id = F.col("id_before")
    start_kind = (
        F.when(prev_id.isNull(), "first")
        .when(batch_id == prev_id, "retry")
        .when(batch_id < prev_id, "reset")
    )
    is_run_start = start_kind.isNotNull()
    return (
        _order_by_line(batches, "batch_id", "ts", "num_input_rows")
        .with_columns(id_before=previous("batch_id"), ts_before=previous("ts"))
        .with_columns(first_line=running_max(F.when(is_run_start, F.col("line_no"))))
        .rows.groupBy("log_name", "first_line")
        .agg(
            F.max(start_kind).alias("start_kind"),
            F.count("*").alias("batches"),
            F.min(batch_id).alias("first_batch_id"),
            F.max(batch_id).alias("last_batch_id"),
            total("num_input_rows").alias("total_rows"),
            F.max(F.when(is_run_start, F.col("ts") - F.col("ts_before"))).alias(
                "downtime_s"
            ),
        )
    )


def progress_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the job runs in each log, showing retried batches, lost checkpoints and downtime."""
    return split_runs(Extract(spark, data_dir).progress_lines)


def find_overloads(
    lines: DataFrame,
    trigger_ms: int = TRIGGER_SECONDS * 1000,
    batch_limit: int = BATCH_LIMIT,
    min_batches: int = 3,
) -> DataFrame:
    """Find periods of at least `min_batches` consecutive batches that each exceeded the trigger interval."""
    overrun = F.nvl(F.col("duration_ms")[TOTAL_PHASE] - trigger_ms, F.lit(0))
    batches = parse_progress(lines).filter("is_batch").withColumn("overrun", overrun)
    is_slow = F.col("overrun") > 0
    return (
        _order_by_line(batches, "num_input_rows", "overrun")
        .with_columns(last_timely_line=running_max(F.when(~is_slow, F.col("line_no"))))
        .rows.filter(is_slow)
        .groupBy("log_name", "last_timely_line")
        .agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.count("*").alias("batches"),
            total("num_input_rows").alias("total_rows"),
            F.count_if(F.col("num_input_rows") >= batch_limit).alias("capped_batches"),
            F.sum("overrun").alias("overrun_ms"),
        )
        .filter(F.col("batches") >= min_batches)
        .drop("last_timely_line")
    )


def progress_overload_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods when the job fell behind because micro-batches exceeded the trigger interval."""
    return find_overloads(Extract(spark, data_dir).progress_lines)
