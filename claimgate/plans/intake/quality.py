"""Profiling and data quality checks for a feed of typed records before it is loaded."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.contracts.claims import (
    ARRIVAL_ORDER,
    EVENT_ID,
    KAFKA_POSITION_COLUMNS,
    WRITE_ORDER,
    claim_rules,
)
from claimgate.functions.columns import bucketize, has_text, total
from claimgate.operators.dedupe import first_per_key
from claimgate.operators.joins import narrow_to
from claimgate.operators.summaries import share_of
from claimgate.operators.validation import has_error, is_rejected
from claimgate.plans.claims.events import clean_events, diagnosis_letter
from claimgate.plans.gate.checks import validate_intake, valid_intake
from claimgate.sources import schemas
from claimgate.sources.extract import AS_OF, Extract
from claimgate.storage import constant_frame

# Each amount bucket is labelled with its lower bound.
AMOUNT_BUCKETS = {"0": 10, "10": 100, "100": 1000, "1000": 10000}
DRIFT_COLUMNS = ("claim_status", "diagnosis_code", "claim_amount")


def score_providers(validated: DataFrame, error_codes: Sequence[str]) -> DataFrame:
    """Return each provider's rejection rate and most frequent error code, breaking ties by `error_codes` order.

    Exact duplicates count once, and records without a provider are grouped under an empty ID.
    """
    provider_id = (
        F.when(has_text("provider_id"), F.col("provider_id"))
        .otherwise("")
        .alias("provider_id")
    )
    records = validated.select(
        *KAFKA_POSITION_COLUMNS, provider_id, "errors"
    ).distinct()
    providers = records.groupBy("provider_id").agg(
        F.count("*").alias("records"),
        F.count_if(is_rejected()).alias("rejected"),
        F.array(*(F.count_if(has_error(code)) for code in error_codes)).alias(
            "per_code"
        ),
    )
    max_count = F.array_max("per_code")
    top_code = F.get(
        F.lit(list(error_codes)),
        F.array_position("per_code", max_count).cast("int") - 1,
    )
    return providers.select(
        "provider_id",
        "records",
        "rejected",
        (F.col("rejected") / F.col("records")).alias("rejected_share"),
        F.when(max_count > 0, top_code).alias("top_code"),
        max_count.alias("top_code_records"),
    )


def provider_quality_scorecard(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Report each provider's rejection rate and most frequently violated rule."""
    return score_providers(
        validate_intake(Extract(spark, data_dir), clock), list(claim_rules(clock))
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Count nulls and exact distinct values per column; for strings, add blank/padded/non-ASCII counts and max length.

    A single scan counts each distinct value, so string metrics are computed once per value rather than once per row.
    """
    dtypes = dict(records.dtypes)
    # Distinct values stay distinct when cast to string, except that adding zero normalises -0.0 to 0.0.
    converters = {"double": lambda value: value + 0.0, "timestamp": F.unix_micros}
    as_strings = [
        converters.get(dtype, lambda v: v)(F.col(name)).cast("string").alias(name)
        for name, dtype in dtypes.items()
    ]
    counts = (
        records.select(*as_strings)
        .unpivot([], None, "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )

    value = F.col("value")
    is_string = F.col("field_name").isin(
        *(name for name, dtype in dtypes.items() if dtype == "string")
    )

    def count_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    string_metrics = {
        "blank_count": count_where(F.trim(value) == ""),
        "padded_count": count_where(has_text(value) & (F.trim(value) != value)),
        "non_ascii_count": count_where(F.octet_length(value) > F.length(value)),
        "max_length": F.max(F.length(value)).cast("bigint"),
    }
    return (
        counts.unionByName(
            constant_frame(records.sparkSession, "field_name", list(dtypes)),
            allowMissingColumns=True,
        )
        .groupBy("field_name")
        .agg(
            total("count").alias("row_count"),
            count_where(value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            *(
                F.when(is_string, metric).alias(name)
                for name, metric in string_metrics.items()
            ),
        )
    )


def intake_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each contract field in the unvalidated feed."""
    return profile_fields(Extract(spark, data_dir).intake.drop(*ARRIVAL_ORDER))


def measure_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each bucket's contribution to the population stability index (PSI) for status, diagnosis and amount.

    Add-one smoothing keeps the contribution finite when a bucket appears in only one dataset.
    """
    features = {
        "status": F.col("claim_status"),
        "diagnosis": diagnosis_letter(),
        "amount": bucketize(F.col("claim_amount"), AMOUNT_BUCKETS, "10000"),
    }
    combined = baseline.select(*DRIFT_COLUMNS, F.lit(False).alias("is_new")).union(
        current.select(*DRIFT_COLUMNS, F.lit(True))
    )
    counts = (
        combined.withColumns(features)
        .unpivot("is_new", list(features), "feature", "bucket")
        .groupBy("feature", "bucket")
        .agg(
            F.count_if(~F.col("is_new")).alias("stored_count"),
            F.count_if("is_new").alias("new_count"),
        )
    )
    smoothed = counts.withColumns(
        {"was": F.col("stored_count") + 1, "now": F.col("new_count") + 1}
    )
    expected = share_of("was", "feature")
    actual = share_of("now", "feature")
    return smoothed.select(
        *counts.columns, ((actual - expected) * F.ln(actual / expected)).alias("drift")
    )


def intake_drift(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Measure drift between the feed's valid events and the stored history, to catch shifts that validation misses."""
    extract = Extract(spark, data_dir)
    valid = valid_intake(extract, clock).select(
        EVENT_ID, *DRIFT_COLUMNS, *ARRIVAL_ORDER
    )
    return measure_drift(
        clean_events(extract.stored, *DRIFT_COLUMNS),
        first_per_key(valid, [EVENT_ID], ARRIVAL_ORDER),
    )


def preview_load(
    valid: DataFrame, stored: DataFrame, batch_rows: int | None = None
) -> DataFrame:
    """Compare a batch with the table by event ID, and summarise its events by outcome and `differing_fields`.

    An insert-only load adds the 'new' events and silently drops the 'identical' and the 'changed' ones.
    """
    fields = [name for name in schemas.CLAIM.names if name != EVENT_ID]
    incoming = first_per_key(valid, [EVENT_ID], ARRIVAL_ORDER)
    first_writes = first_per_key(
        narrow_to(stored, valid, [EVENT_ID], batch_rows), [EVENT_ID], WRITE_ORDER
    )
    joined = incoming.join(
        first_writes.select(EVENT_ID, F.struct(*fields).alias("kept")), EVENT_ID, "left"
    )

    existing = F.col("kept")
    differing = F.concat_ws(
        ",",
        *(
            F.when(F.col(name) == existing[name], None).otherwise(name)
            for name in fields
        ),
    )
    outcome = (
        F.when(existing.isNull(), "new")
        .when(differing == "", "identical")
        .otherwise("changed")
    )
    return (
        joined.withColumn("outcome", outcome)
        .groupBy(
            "outcome",
            F.when(F.col("outcome") == "changed", differing).alias("differing_fields"),
        )
        .agg(F.count("*").alias("events"), F.sum("claim_amount").alias("total_amount"))
    )


def intake_load_preview(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Preview what loading the intake would insert, and which corrections to stored events it would drop."""
    extract = Extract(spark, data_dir)
    return preview_load(
        valid_intake(extract, clock), extract.stored, extract.intake.count()
    )
