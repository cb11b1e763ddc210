"""Outlier detection: flag valid claims that deviate from their peer groups for investigation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.contracts.claims import EVENT_ORDER, claim_rules
from claimgate.functions.columns import total
from claimgate.operators.dedupe import first_per_key
from claimgate.operators.groups import GroupedWindow, row_number
from claimgate.operators.joins import lookup_join
from claimgate.operators.validation import filter_valid_records
from claimgate.plans.claims.events import clean_events
from claimgate.plans.models.features import SOURCE_COLUMNS, with_features
from claimgate.scratch import materialize, materialize_with_metrics
from claimgate.sources.extract import AS_OF, Extract

# Comparison name -> (peer group column, value column). Price is compared by diagnosis first, then its residual
# by provider, and then the remaining residual against the member's other claims.
COMPARISONS = {
    "price_for_diagnosis": ("diagnosis_code", "log_amount"),
    "price_for_provider": ("provider_id", "price_for_diagnosis_excess"),
    "price_for_member": ("member_id", "price_for_provider_excess"),
    "delay_for_provider": ("provider_id", "log_delay"),
}

# Weight of the prior, in claims. Shrinks the statistics of small peer groups toward the global statistics.
_PRIOR_CLAIMS = 10
_MIN_VARIANCE = 1e-6


def compare_with_peers(
    claims: DataFrame, output_col: str, group_col: str, value_col: str
) -> DataFrame:
    """Add the residual from the peer group mean as `<output_col>_excess`, and its z-score as `output_col`.

    Uses leave-one-out statistics, so an outlier can't mask itself by shifting the mean or standard deviation.
    """
    value = F.col(value_col)
    sum_terms = {"_count": F.lit(1), "_sum": value, "_squares": value * value}
    group_stats, global_stats = materialize_with_metrics(
        claims.groupBy(group_col).agg(
            *(F.sum(term).alias(key) for key, term in sum_terms.items())
        ),
        **{key: total(key) for key in sum_terms},
    )
    prior_weight = _PRIOR_CLAIMS / max(1, global_stats["_count"])
    count, sum_values, sum_squares = (
        F.col(key) - term + prior_weight * global_stats[key]
        for key, term in sum_terms.items()
    )
    mean = sum_values / count
    stddev = F.sqrt(F.greatest(sum_squares / count - mean * mean, F.lit(_MIN_VARIANCE)))
    deviations = {
        f"{output_col}_excess": value - mean,
        output_col: (value - mean) / stddev,
    }
    return materialize(
        lookup_join(claims, group_stats, [group_col], ["claim_id"])
        .withColumns(deviations)
        .drop(*sum_terms)
    )


def score_claims(stored: DataFrame, clock: datetime) -> DataFrame:
    """Return each claim as first billed, with its `COMPARISONS` z-scores, a combined `score` and the top `reason`.

    The score is the L2 norm of the positive z-scores, so only higher prices and longer billing delays contribute.
    """
    valid = filter_valid_records(stored, claim_rules(clock))
    events = clean_events(valid, "claim_id", "member_id", "event_ts", *SOURCE_COLUMNS)
    claims = materialize(
        with_features(first_per_key(events, ["claim_id"], EVENT_ORDER))
    )
    for name, (group_col, value_col) in COMPARISONS.items():
        claims = compare_with_peers(claims, name, group_col, value_col)
    top_comparison = F.greatest(
        *(
            F.struct(F.col(name).alias("z"), F.lit(name).alias("name"))
            for name in COMPARISONS
        )
    )
    return claims.select(
        "claim_id",
        "member_id",
        *SOURCE_COLUMNS,
        F.exp(F.col("log_amount") - F.col("price_for_provider_excess")).alias(
            "usual_amount"
        ),
        *COMPARISONS,
        F.sqrt(sum(F.greatest(name, F.lit(0.0)) ** 2 for name in COMPARISONS)).alias(
            "score"
        ),
        top_comparison["name"].alias("reason"),
    )


def unusual_claims(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF, min_score: float = 3
) -> DataFrame:
    """Rank valid claims by outlier score across diagnosis, provider and member, and flag those above `min_score`."""
    scored = score_claims(Extract(spark, data_dir).stored, clock)
    score_window = GroupedWindow.by_sample(
        scored.withColumn("usualness", -F.col("score")), [], ["usualness", "claim_id"]
    )
    ranked = score_window.with_columns(lead_rank=row_number()).rows
    return ranked.select(
        "lead_rank", *scored.columns, (F.col("score") > min_score).alias("is_unusual")
    )
