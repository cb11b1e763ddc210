"""Deduplicate rows by key, and find the keys missing from a large table.

Duplicates are removed map-side before any shuffle, so even a hot key with a third of the rows shuffles only one row
per input partition. Aggregates get this from partial aggregation, and Spark applies a similar optimization to a
`row_number` that is immediately filtered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key according to `order_by`, plus any `aggregates` over all the key's rows."""
    return (
        _dedupe_by_aggregation(F.min, df, keys, order_by, aggregates)
        if aggregates
        else _dedupe_by_window(F.asc, df, keys, order_by)
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key according to `order_by`, plus any `aggregates` over all the key's rows."""
    return (
        _dedupe_by_aggregation(F.max, df, keys, order_by, aggregates)
        if aggregates
        else _dedupe_by_window(F.desc, df, keys, order_by)
    )


def _dedupe_by_window(
    direction: Callable, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def _dedupe_by_aggregation(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    row_columns = [name for name in df.columns if name not in aggregates]
    selected_row = agg_func(
        F.struct(
            *order_by, *(name for name in row_columns if name not in (*keys, *order_by))
        )
    )
    grouped = df.groupBy(*keys).agg(
        selected_row.alias("_row"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    return grouped.select(
        *(name if name in keys else f"_row.{name}" for name in row_columns), *aggregates
    )


def get_new_records(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key in `batch` that is not in `existing`, as an insert-only merge would add.

    Existing keys are unioned with the batch and always sort first. This combines deduplication and an anti-join in
    a single shuffle, with both inputs deduplicated map-side beforehand.
    """
    existing_keys = existing.select(*keys).withColumn("_is_new", F.lit(False))
    candidates = batch.withColumn("_is_new", F.lit(True)).unionByName(
        existing_keys, allowMissingColumns=True
    )
    return (
        first_per_key(candidates, keys, ["_is_new", *order_by])
        .filter("_is_new")
        .drop("_is_new")
    )
