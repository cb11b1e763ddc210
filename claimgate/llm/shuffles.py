"""Ways to bring rows together that stay even when one key holds a third of them."""

import functools
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.functions.columns import total
from claimgate.operators import joins
from claimgate.scratch import materialize_with_metrics, scratch, scratch_scope
from claimgate.session import default_settings
from claimgate.storage import save_table

PART_ROWS = 10_000
"""A key with more rows than this is split over several tasks."""

MAX_SKEWED_KEYS = 100_000
"""The most keys that are split. Parts grow beyond `PART_ROWS` to stay within it."""

_BYTES_PER_CELL = 24
_SAMPLES_PER_RANGE = 100
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a function of a DataFrame that takes many steps, keep its result in scratch space, and free all the rest.

    Each step's shuffle files go as soon as the step is written, rather than at some later garbage collection.
    """

    @functools.wraps(job)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        result = scratch(rows.sparkSession, job.__name__.strip("_"))
        with scratch_scope(), default_settings(
            rows.sparkSession, _SHUFFLE_CLEANUP_CONF
        ):
            return save_table(job(rows, *args, **kwargs), result)

    return run


def summarize_groups(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """One row per key with its number of `members` and the aggregates, as `join_groups` takes it."""
    return rows.groupBy(key).agg(
        F.count("*").alias("members"),
        *(value.alias(n) for n, value in aggregates.items()),
    )


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, spread: Sequence[str]
) -> DataFrame:
    """Inner-join rows to summaries of their own groups, which have fixed-width columns and count their `members`.

    The summaries are measured, and broadcast if they are small. Otherwise only the keys with many members are
    scattered, by a hash of the `spread` columns, which suits tables in which most keys are rare.
    """
    groups, measured = materialize_with_metrics(
        groups, keys=F.count("*"), members=total("members")
    )
    if (
        measured["keys"] * len(groups.columns) * _BYTES_PER_CELL
        <= joins.MAX_BROADCAST_BYTES
    ):
        return rows.join(F.broadcast(groups), key)
    parts = F.ceil(
        F.col("members") / max(PART_ROWS, measured["members"] // MAX_SKEWED_KEYS)
    )
    split_keys = F.broadcast(
        groups.filter(parts > 1).select(key, parts.alias("_parts"))
    )
    part = F.nvl(F.pmod(F.xxhash64(*spread), "_parts"), F.lit(0))
    copies = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    scattered = rows.join(split_keys, key, "left").withColumn("_part", part)
    return scattered.join(copies, [key, "_part"]).drop("_part", "_parts")


@dataclass(frozen=True)
class Ranges:
    """Consecutive ranges of a whole number that hold about equally many rows, at most one per shuffle partition.

    `repartitionByRange` computes its whole input a second time to sample it. This reads the one column.
    """

    ends: Sequence[int]
    """The greatest value in each range. Each occurs in the rows."""

    @classmethod
    def of(cls, rows: DataFrame, value: Column) -> Self:
        count = get_shuffle_partitions(rows.sparkSession)
        fraction = min(1.0, _SAMPLES_PER_RANGE * count / max(1, rows.count()))
        values = rows.select(value.alias("value"))
        drawn = values.sample(fraction, seed=0).union(
            values.agg(F.nvl(F.max("value"), F.lit(0)))
        )
        sample = sorted(row.value for row in drawn.collect())
        return cls(
            sorted({sample[-1 - step * len(sample) // count] for step in range(count)})
        )

    def number(self, value: Column) -> Column:
        """The range that a value falls in, from 0, by binary search."""
        steps = F.lit([2**bit for bit in reversed(range(len(self.ends).bit_length()))])
        inner_ends = _constant_array(self.ends[:-1])
        return F.aggregate(
            steps,
            F.lit(0),
            lambda at, step: F.when(
                F.get(inner_ends, at + step - 1) < value, at + step
            ).otherwise(at),
        )

    def end(self, number: Column) -> Column:
        return F.get(_constant_array(self.ends), number)


def _constant_array(values: Sequence[int]) -> Column:
    # The optimizer folds this into one literal. `lit` would make a call into the JVM for each element.
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")
