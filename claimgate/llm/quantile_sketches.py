"""Mergeable quantile sketches stored as DataFrames (Masson, Rim and Lee, "DDSketch", 2019).

A sketch counts values in buckets whose bounds grow geometrically, so any quantile can be estimated within a fixed
relative error. Sketches merge by adding counts. Unlike with sampling-based sketches, the result doesn't depend on
merge order, so retries and repartitioning give the same quantiles.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -1_000_000


def build_sketch(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the `count` of values in each `bucket` per key. Values must be non-negative; nulls are ignored."""
    bucket = F.nvl(
        F.ceil(F.log(value_column) / math.log(_BUCKET_GROWTH_FACTOR)),
        F.lit(_ZERO_BUCKET),
    )
    return (
        df.filter(F.isnotnull(value_column))
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge finer-grained sketches, or a union of sketches, into one sketch per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each key's `count` and, for each named quantile q, the smallest bucket value whose CDF is at least q."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = (
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    estimates = (
        F.min(F.when(F.col("reached") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    )
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *estimates)
    )
