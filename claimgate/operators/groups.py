"""Skew-tolerant window functions for groups of any size.

`Window.partitionBy(key)` sorts a whole group in one task, which stalls when one claim, member or log holds a third
of the data. This module splits each group into blocks. One window runs within each block, a second runs over one
summary row per block, and its result is joined back on key and block. The output is identical to that of a plain
window, and no task processes more of a group than one block or the summaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimgate.functions.times import floor_div
from claimgate.operators.joins import salt
from claimgate.scratch import materialize, materialize_with_metrics

BLOCK_ROWS = 100_000
"""Target number of rows per block. Smaller groups are not split."""

MAX_SPLIT_POINTS = 8192
"""Maximum number of sampled split points. Blocks grow beyond `BLOCK_ROWS` to stay within this limit."""

_SAMPLES_PER_BLOCK = 32
_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function decomposed into steps that can be computed block by block."""

    inside: Callable[[WindowSpec], Column]
    """Computes the block-local value, given the block's ordered window."""
    summary: Callable[[Column], Column]
    """Aggregates a block into the summary that other blocks need, given the rows' sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a block from its group's summaries, given their ordered window."""
    merge: Callable[[Column, Column], Column]
    """Combines the block-local value with the carried value, which may be null."""


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _full_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _offset_function(
    offset_func: Callable, edge: Callable, name: str
) -> BlockWindowFunction:
    # Wrap the value in a struct to distinguish a null in the adjacent row from no adjacent row in this block.
    wrapped = F.struct(F.col(name).alias("value"))
    return BlockWindowFunction(
        inside=lambda window: offset_func(wrapped).over(window),
        summary=lambda sort_key: edge(wrapped, sort_key),
        across=lambda summary, window: offset_func(summary).over(window),
        merge=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def _running_aggregate(
    agg_func: Callable, value: Column | str, merge: Callable[[Column, Column], Column]
) -> BlockWindowFunction:
    return BlockWindowFunction(
        inside=lambda window: agg_func(value).over(_running_frame(window)),
        summary=lambda _: agg_func(value),
        across=lambda summary, window: agg_func(summary).over(_preceding_frame(window)),
        merge=merge,
    )


def _group_aggregate(agg_func: Callable, value: Column | str) -> BlockWindowFunction:
    return BlockWindowFunction(
        inside=lambda window: agg_func(value).over(_full_frame(window)),
        summary=lambda _: agg_func(value),
        across=lambda summary, window: agg_func(summary).over(_full_frame(window)),
        merge=lambda local, carry: F.coalesce(carry, local),
    )


def previous(name: str) -> BlockWindowFunction:
    """Return the column's value in the previous row (`lag`), or null for a group's first row."""
    return _offset_function(F.lag, F.max_by, name)


def following(name: str) -> BlockWindowFunction:
    """Return the column's value in the next row (`lead`), or null for a group's last row."""
    return _offset_function(F.lead, F.min_by, name)


def running_sum(value: Column | str) -> BlockWindowFunction:
    """Return the cumulative sum, including the current row."""
    return _running_aggregate(
        F.sum, value, lambda local, carry: F.coalesce(local + carry, local, carry)
    )


def running_max(value: Column | str) -> BlockWindowFunction:
    """Return the cumulative maximum, including the current row."""
    return _running_aggregate(F.max, value, F.greatest)


def running_min(value: Column | str) -> BlockWindowFunction:
    """Return the cumulative minimum, including the current row."""
    return _running_aggregate(F.min, value, F.least)


def row_number() -> BlockWindowFunction:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_sum(value: Column | str) -> BlockWindowFunction:
    """Return the sum over the row's entire group."""
    return _group_aggregate(F.sum, value)


def group_min(value: Column | str) -> BlockWindowFunction:
    """Return the minimum over the row's entire group."""
    return _group_aggregate(F.min, value)


@dataclass(frozen=True)
class GroupedWindow:
    """Rows grouped by `keys` and sorted ascending by `order`. The `by_*` constructors choose how groups are split."""

    blocked: DataFrame
    """The rows with their block number. The column is null or absent for groups that were not split."""
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by_range(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: str,
        width: int | None = None,
        count: int | None = None,
    ) -> GroupedWindow:
        """Split at each multiple of `width` in an integer column that is unique within its group, such as an offset.

        `count` is an optional upper bound on the row count. If the rows fit in one block, they are not split.
        """
        if count is not None and count <= BLOCK_ROWS:
            return cls(rows, keys, [order_by])
        return cls(
            rows.withColumn(
                _BLOCK_COLUMN, floor_div(F.col(order_by), width or BLOCK_ROWS)
            ),
            keys,
            [order_by],
        )

    @classmethod
    def by_block(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        block: Column,
    ) -> GroupedWindow:
        """Split on a caller-supplied `block` number, which must be non-null and non-decreasing in sort order."""
        return cls(rows.withColumn(_BLOCK_COLUMN, block), keys, order_by)

    @classmethod
    def by_salt(
        cls, rows: DataFrame, keys: Sequence[str], salt_columns: Sequence[str]
    ) -> GroupedWindow:
        """Salt groups with a hash of `salt_columns`. Order is not preserved, so use only with `group_*` functions."""
        return cls(
            rows.withColumn(_BLOCK_COLUMN, salt(rows, salt_columns)),
            keys,
            [_BLOCK_COLUMN],
        )

    @classmethod
    def by_sample(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
        count: int | None = None,
    ) -> GroupedWindow:
        """Detect large groups by sampling and split them at evenly spaced points. Works with any sort key.

        The sample is drawn from `like`, if given: a DataFrame distributed like `rows` that is cheaper to scan.
        `count` is an optional upper bound on its row count. Both affect only load balancing, never the result. If
        there are no large groups, the plan is a single plain window.
        """
        like = rows if like is None else like
        split_points, max_points = _compute_split_points(
            like, keys, order_by, like.count() if count is None else count
        )
        if not max_points:
            return cls(rows, keys, order_by)
        blocked = rows.join(
            F.broadcast(split_points), _group_hash(keys) == F.col("_group"), "left"
        )
        blocked = blocked.withColumn(_BLOCK_COLUMN, F.when(F.isnotnull("_cuts"), 0))
        # An unrolled binary search counts the group's split points at or before each row.
        for bit in reversed(range(max_points.bit_length())):
            candidate_block = F.col(_BLOCK_COLUMN) + 2**bit
            should_advance = F.get("_cuts", candidate_block - 1) <= F.struct(*order_by)
            blocked = blocked.withColumn(
                _BLOCK_COLUMN,
                F.when(should_advance, candidate_block).otherwise(F.col(_BLOCK_COLUMN)),
            )
        return cls(materialize(blocked.drop("_group", "_cuts")), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop(_BLOCK_COLUMN)

    def with_columns(self, **window_funcs: BlockWindowFunction) -> GroupedWindow:
        """Add one column per window function."""
        if _BLOCK_COLUMN not in self.blocked.columns:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            results = {
                name: func.merge(func.inside(group_window), F.lit(None))
                for name, func in window_funcs.items()
            }
            return replace(self, blocked=self.blocked.withColumns(results))

        # A single struct join key makes the join null-safe and lets it reuse the window's shuffle.
        block_key = F.struct(*self.keys, _BLOCK_COLUMN).alias("_address")
        block_window = Window.partitionBy("_address").orderBy(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)
        local_df = self.blocked.select("*", block_key).withColumns(
            {name: func.inside(block_window) for name, func in window_funcs.items()}
        )
        carry_df = (
            self.blocked.filter(F.isnotnull(_BLOCK_COLUMN))
            .groupBy(*self.keys, _BLOCK_COLUMN)
            .agg(
                *(
                    func.summary(F.struct(*self.order)).alias(name)
                    for name, func in window_funcs.items()
                )
            )
            .select(
                block_key,
                *(
                    func.across(F.col(name), summary_window).alias(f"_taken_{name}")
                    for name, func in window_funcs.items()
                ),
            )
        )
        if not self.keys:
            # Use a sort-merge join: the window already sorted the rows, and even a tiny broadcast takes a memory page.
            carry_df = carry_df.hint("merge")
        merged_columns = (
            func.merge(F.col(name), F.col(f"_taken_{name}")).alias(name)
            for name, func in window_funcs.items()
        )
        return replace(
            self,
            blocked=local_df.join(carry_df, "_address", "left").select(
                *self.blocked.columns, *merged_columns
            ),
        )


def _group_hash(keys: Sequence[str]) -> Column:
    """Hash the group keys. Colliding groups share split points, which is safe: any sorted split points are valid."""
    return F.xxhash64(F.lit(0), *keys)


def _compute_split_points(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int
) -> tuple[DataFrame | None, int]:
    """Return each large group's sorted split points and the maximum number of points in any group.

    The total across all groups is capped at roughly `MAX_SPLIT_POINTS`.
    """
    if count <= BLOCK_ROWS:
        return None, 0
    block_rows = max(BLOCK_ROWS, count // MAX_SPLIT_POINTS)
    split_points = (
        rows.sample(min(1.0, _SAMPLES_PER_BLOCK / block_rows), seed=0)
        .select(_group_hash(keys).alias("_group"), F.struct(*order_by).alias("_cut"))
        .withColumn(
            "_place", F.row_number().over(Window.partitionBy("_group").orderBy("_cut"))
        )
        .filter(F.col("_place") % _SAMPLES_PER_BLOCK == 0)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
    )
    split_points, metrics = materialize_with_metrics(
        split_points, most=F.max(F.size("_cuts"))
    )
    return split_points, metrics["most"] or 0
