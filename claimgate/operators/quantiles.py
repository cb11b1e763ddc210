"""Exact order statistics for groups of any size.

Spark's `percentile` and `median` collect all values of a group in one task. This module counts each distinct value,
derives ranks from the counts (in blocks for large groups), and selects the target ranks with a regular aggregation:

    ranked = rank_values(rows, ["hour"], "latency")
    ranked.groupBy("hour").agg(nearest_rank("latency", 95), median("latency"))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.functions.columns import total
from claimgate.functions.times import floor_div
from claimgate.operators.groups import GroupedWindow, group_sum, running_sum
from claimgate.scratch import materialize_with_count


def rank_values(
    rows: DataFrame, keys: Sequence[str], value_col: str, **partial_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct finite value of `value_col`, with that value's rank range.

    Null values form a row with an empty rank range. `partial_aggs` are additional aggregates per output row, so a
    report can compute its other metrics in the same pass.
    """
    counts = rows.groupBy(*keys, value_col).agg(
        F.count(value_col).alias("_copies"),
        *(agg_expr.alias(name) for name, agg_expr in partial_aggs.items()),
    )
    counts, row_count = materialize_with_count(counts)
    window = GroupedWindow.by_sample(counts, keys, [value_col], count=row_count)
    return window.with_columns(
        _last_rank=running_sum("_copies"), _values=group_sum("_copies")
    ).rows


def value_count(condition: Column | None = None) -> Column:
    """Aggregate function: count the non-null values in the group, optionally filtered by `condition`."""
    return total(
        "_copies" if condition is None else F.when(condition, F.col("_copies"))
    )


def at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate function: return the value at the 1-based `rank`, or null if there is none."""
    in_rank_range = (rank <= F.col("_last_rank")) & (
        rank > F.col("_last_rank") - F.col("_copies")
    )
    return F.max(F.when(in_rank_range, F.col(value_col)))


def nearest_rank(value_col: str, percentile: int) -> Column:
    """Aggregate function: return the smallest value with at least `percentile` percent of values at or below it."""
    return at_rank(value_col, floor_div(F.col("_values") * percentile + 99, 100))


def median(value_col: str) -> Column:
    """Aggregate function: return the middle value, or the mean of the two middle values."""
    count = F.col("_values")
    return (
        at_rank(value_col, floor_div(count + 1, 2)) / 2
        + at_rank(value_col, floor_div(count, 2) + 1) / 2
    )


def exclusive_decile(value_col: str, decile: int) -> Column:
    """Aggregate function: return the exclusive decile, which places the i-th of n values at i / (n + 1).

    Interpolates between adjacent values and extrapolates beyond the minimum and maximum in small samples. Returns
    null for fewer than two values.
    """

    def get_lower_rank(count: Column) -> Column:
        return F.greatest(
            F.lit(1), F.least(floor_div((count + 1) * decile, 10), count - 1)
        )

    rank = get_lower_rank(F.col("_values"))
    count = value_count()
    upper_weight = (count + 1) * decile - get_lower_rank(count) * 10
    return (
        at_rank(value_col, rank) * (10 - upper_weight)
        + at_rank(value_col, rank + 1) * upper_weight
    ) / 10
