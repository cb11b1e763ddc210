"""Throughput and batch duration metrics for each deployment of the ingest job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimgate.operators.quantiles import (
    exclusive_decile,
    median,
    rank_values,
    value_count,
)
from claimgate.sources.extract import Extract
from claimgate.sources.progress_log import TOTAL_PHASE, parse_progress
from claimgate.streaming.runner import TRIGGER_SECONDS

# Below this R-squared, the slope is floating-point noise and is treated as zero.
_EPSILON = 1e-24


def _is_busy() -> Column:
    return F.col("num_input_rows") > 0


def summarize_progress(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return batch and row counts per log, with the median, maximum and p90 processing rate of non-empty batches.

    Null and zero rates are excluded. With `strict`, a malformed line fails the job instead of being counted.
    """
    rate = F.col("processed_rows_per_sec")
    counts = {
        "batches": F.count_if("is_batch"),
        "busy_batches": F.count_if(_is_busy()),
        "total_rows": F.sum(F.when(_is_busy(), F.col("num_input_rows"))),
    }
    parsed = parse_progress(lines, strict).withColumn(
        "rate", F.when(_is_busy() & (rate != 0), rate)
    )
    ranked = rank_values(
        parsed, ["log_name"], "rate", **counts, malformed=F.count_if("malformed")
    )
    return ranked.groupBy("log_name").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.round(median("rate"), 1).alias("rate_median"),
        F.round(F.max("rate"), 1).alias("rate_max"),
        F.round(exclusive_decile("rate", 9), 1).alias("rate_p90"),
        F.sum("malformed").alias("malformed_lines"),
    )


def progress_summary(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report throughput per progress log: batches, rows, and median, maximum and 90th-percentile rate."""
    return summarize_progress(Extract(spark, data_dir).progress_lines, strict)


def summarize_phase_durations(lines: DataFrame) -> DataFrame:
    """Aggregate non-empty batch durations by log and phase, with each phase's share of the total duration."""
    timings = (
        parse_progress(lines)
        .filter(_is_busy())
        .select("log_name", F.explode("duration_ms").alias("phase", "ms"))
    )
    phases = (
        rank_values(timings, ["log_name", "phase"], "ms", total_ms=F.sum("ms"))
        .groupBy("log_name", "phase")
        .agg(
            value_count().alias("batches"),
            F.sum("total_ms").alias("total_ms"),
            F.max("ms").alias("max_ms"),
            median("ms").alias("median_ms"),
        )
    )
    log_total_ms = F.max(F.when(F.col("phase") == TOTAL_PHASE, F.col("total_ms"))).over(
        Window.partitionBy("log_name")
    )
    return phases.withColumn("share", F.try_divide("total_ms", log_total_ms))


def progress_phase_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report micro-batch duration by phase for each deployment."""
    return summarize_phase_durations(Extract(spark, data_dir).progress_lines)


def fit_batch_time(
    lines: DataFrame, trigger_ms: int = TRIGGER_SECONDS * 1000
) -> DataFrame:
    """Fit a linear regression of duration on batch size per log, and estimate the rows per trigger interval."""
    batches = (
        parse_progress(lines)
        .filter(_is_busy())
        .withColumn("ms", F.col("duration_ms")[TOTAL_PHASE])
    )
    sxx, sxy, syy = (
        moment("ms", "num_input_rows")
        for moment in (F.regr_sxx, F.regr_sxy, F.regr_syy)
    )
    r_squared = F.try_divide(sxy * sxy, sxx * syy)
    slope = F.when(r_squared < _EPSILON, 0.0).otherwise(F.try_divide(sxy, sxx))
    intercept = F.avg("ms") - slope * F.avg("num_input_rows")
    return (
        batches.filter(F.isnotnull("ms"))
        .groupBy("log_name")
        .agg(
            F.count("*").alias("batches"),
            intercept.alias("fixed_ms"),
            slope.alias("ms_per_row"),
            r_squared.alias("r_squared"),
            F.when(slope > 0, F.try_divide(trigger_ms - intercept, slope)).alias(
                "rows_per_trigger"
            ),
        )
    )


def batch_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each deployment's fixed batch overhead, per-row cost, and the batch size that fits the trigger."""
    return fit_batch_time(Extract(spark, data_dir).progress_lines)
