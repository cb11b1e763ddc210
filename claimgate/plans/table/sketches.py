"""Persisted HyperLogLog sketches and Bloom filters for approximate queries without rescanning the claims table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.contracts.claims import EVENT_ID
from claimgate.functions.times import week_start, utc_date
from claimgate.operators.membership import BloomFilter
from claimgate.scratch import scratch
from claimgate.sources.extract import Extract
from claimgate.storage import save_table

SKETCH_COLUMNS = {
    "events": EVENT_ID,
    "claims": "claim_id",
    "members": "member_id",
    "providers": "provider_id",
}

# HyperLogLog with 2**14 buckets takes at most 16 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def build_daily_sketches(stored: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of each column in `SKETCH_COLUMNS` per ingestion day."""
    # Ids are hashed first because the sketch would ignore an empty string.
    sketches = (
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
        ).alias(name)
        for name, column in SKETCH_COLUMNS.items()
    )
    return stored.groupBy(utc_date("ingested_at").alias("day")).agg(
        F.count("*").alias("row_count"), *sketches
    )


def estimate_distinct(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct counts by merging the sketches from `build_daily_sketches`."""
    grain = (
        F.when(F.isnotnull("own_day"), "day")
        .when(F.isnotnull("week"), "week")
        .otherwise("all")
    )
    periods = (
        daily_sketches.withColumns({"week": week_start("day"), "own_day": F.col("day")})
        .rollup("week", "own_day")
        .agg(
            F.min("day").alias("first_day"),
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in SKETCH_COLUMNS
            ),
        )
    )
    period_start = F.coalesce("own_day", "week", "first_day")
    return periods.select(
        grain.alias("grain"),
        period_start.alias("period_start"),
        "row_count",
        *SKETCH_COLUMNS,
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events, claims, members and providers per day, week and overall from saved daily sketches."""
    return estimate_distinct(
        save_table(
            build_daily_sketches(Extract(spark, data_dir).stored),
            scratch(spark, "daily-sketches"),
        )
    )


def approx_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check intake event ids against a persisted Bloom filter of stored ids, so that few need a full lookup."""
    extract = Extract(spark, data_dir)
    bloom_filter = BloomFilter(scratch(spark, "seen-filter")).build(
        extract.stored, EVENT_ID
    )
    return bloom_filter.with_answer(
        extract.intake.select(EVENT_ID).dropna().distinct(), EVENT_ID, "maybe_stored"
    )
