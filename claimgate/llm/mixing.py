"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), in built-in expressions only.

A source whose target is 1.4 times its size gives every document one certain copy. For the other 0.4, each document
gets an inclusion probability in proportion to its importance, and the documents are ranked by random odds divided by
their inclusion odds. The sample is the head of that ranking. Its size is fixed in words, so a source misses its
target by at most half a document, where independent draws would scatter.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.functions.columns import total, translate, uniform, with_columns_once
from claimgate.llm.corpus import WORD_PATTERN, nest_row, unnest_row, sanitize_text
from claimgate.operators.groups import GroupedWindow, row_number, running_sum
from claimgate.operators.joins import lookup_join
from claimgate.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_PROBABILITY_EPSILON = 1e-15


@dataclass(frozen=True)
class MixtureConfig:
    """What to draw. Sizes are in words."""

    weights: Mapping[str, float] | Sequence[float]
    """By source name, where others get none; or a list dealt in turn to the sources in code point order, null last."""
    volume: float = 1.0
    """The size of the mix, as a multiple of the corpus."""
    max_copies: int = 2
    """No document is taken more often. What a source can't give is shared among the others by weight."""
    importance: Callable[[Column], Column] = F.log1p
    """A document's claim on a further copy, given its size. By default, fragments have less of one than articles."""
    seed: int = 0


def plan_mix(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """One row per input row: `doc_id`, `size`, `source_size`, its source's `target`, words `taken`, and `copies`.

    The draw is a hash of the seed, id and text, so reruns agree, and rows that repeat within a source share their
    fate. A null source is a source. A text without words has size 0 and gets only the certain copies. Other columns
    are ignored.
    """
    drawn = materialize(
        docs.select(
            "doc_id",
            "source",
            *(value.alias(n) for n, value in _sampling_columns(mixture).items())
        )
    )
    planned = _with_copies(drawn, _build_source_plans(drawn, mixture), mixture)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", taken, "copies", "source"
    )


def mix(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Each row, with all its columns, as many times as `plan_mix` takes it."""
    drawn = materialize(
        docs.select(
            "source",
            *(value.alias(name) for name, value in _sampling_columns(mixture).items())
        )
    )
    again = with_columns_once(
        nest_row(docs, "doc_id", "source", "text"), **_sampling_columns(mixture)
    )
    planned = _with_copies(again, _build_source_plans(drawn, mixture), mixture)
    return unnest_row(
        planned.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        )
    )


def _sampling_columns(mixture: MixtureConfig) -> dict[str, Column]:
    return {
        "source_key": F.to_json(F.struct("source")),
        "size": F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("bigint"),
        "luck": uniform(mixture.seed, "doc_id", "text"),
    }


def _with_copies(
    drawn: DataFrame, plans: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    is_sampled = (F.col("size") > 0) & (_pareto_rank(mixture) <= F.col("last_rank"))
    copies = F.col("certain_copies") + F.when(is_sampled, 1).otherwise(0)
    return lookup_join(drawn, plans, ["source_key"], ["luck"]).withColumn(
        "copies", copies
    )


def _pareto_rank(mixture: MixtureConfig) -> Column:
    """The logarithm of a document's random odds over its inclusion odds. The least are sampled first."""
    return _log_odds(F.col("luck")) - _log_odds(
        F.col("inclusion_scale") * mixture.importance(F.col("size"))
    )


def _log_odds(chance: Column) -> Column:
    chance = F.least(
        F.greatest(chance, F.lit(_PROBABILITY_EPSILON)), F.lit(1 - _PROBABILITY_EPSILON)
    )
    return F.log(chance / (1 - chance))


def _build_source_plans(drawn: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Per source: its size and target, its `certain_copies`, and the `last_rank` that its sample reaches."""
    size = F.col("size")
    sources = drawn.groupBy("source_key", "source").agg(
        F.count("*").alias("documents"),
        F.sum(size).alias("source_size"),
        F.sum(size * mixture.importance(size)).alias("importance"),
    )
    certain = F.nvl(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    wanted = F.col("target") - certain * F.col("source_size")
    plans = _with_targets(sources, mixture).select(
        "source_key",
        "documents",
        "source_size",
        "target",
        certain.alias("certain_copies"),
        wanted.alias("sample_size"),
        F.nvl(F.try_divide(wanted, "importance"), F.lit(0.0)).alias("inclusion_scale"),
    )

    ranked = (
        lookup_join(drawn.filter(size > 0), plans, ["source_key"], ["luck"])
        .filter("sample_size > 0")
        .groupBy(
            "source_key",
            "documents",
            "sample_size",
            _pareto_rank(mixture).alias("rank"),
        )
        .agg(F.sum(size).alias("size"))
    )
    # The density of ranks is at most 1/4, so a source of n documents has blocks of at most about sqrt(n).
    block = F.floor(F.col("rank") * F.sqrt("documents") / 4)
    in_order = GroupedWindow.by_block(
        materialize(ranked), ["source_key"], ["rank"], block
    )
    sampled = in_order.with_columns(so_far=running_sum(size)).rows.filter(
        "so_far - size / 2 < sample_size"
    )
    return plans.join(
        sampled.groupBy("source_key").agg(F.max("rank").alias("last_rank")),
        "source_key",
        "left",
    )


def _with_targets(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add each `target`: the source's weight times a common level, or its limit if that is less."""
    weight = F.col("weight")
    limit = F.col("source_size") * float(mixture.max_copies)
    weighted = _with_weights(sources, mixture.weights).withColumn(
        "full_at", F.try_divide(limit, weight)
    )
    measures = {
        "count": F.count("*"),
        "size": total("source_size"),
        "weight": total(weight),
    }
    weighted, whole = materialize_with_metrics(weighted, **measures)

    # Sources fill up in the order of `full_at`. Each guess at how many do gives a level, and the highest is right.
    in_order = GroupedWindow.by_sample(
        weighted.filter(weight > 0), [], ["full_at", "source_key"], count=whole["count"]
    )
    sums = in_order.with_columns(
        limits=running_sum(limit), weights=running_sum(weight)
    ).rows
    volume_left = mixture.volume * whole["size"] - (F.col("limits") - limit)
    (level,) = sums.agg(
        F.max(volume_left / (whole["weight"] - F.col("weights") + weight))
    ).first()
    return weighted.withColumn("target", F.least(limit, weight * (level or 0.0)))


def _with_weights(
    sources: DataFrame, weights: Mapping[str, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        return sources.withColumn(
            "weight",
            F.nvl(translate(F.col("source"), weights).cast("double"), F.lit(0.0)),
        )
    sources, count = materialize_with_count(
        sources.withColumn("is_unnamed", F.isnull("source"))
    )
    numbered = GroupedWindow.by_sample(
        sources, [], ["is_unnamed", "source"], count=count
    ).with_columns(place=row_number())
    turn = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered.rows.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), turn)
    )
