"""Distribution of topic traffic across partitions, keys and contract versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimgate.contracts.claims import SUBJECT
from claimgate.functions.columns import total, translate
from claimgate.functions.times import utc_hour
from claimgate.functions.wire import frame_schema_id
from claimgate.operators.summaries import share_of
from claimgate.sources.extract import Extract
from claimgate.sources.registry import Registry

UNFRAMED = -1

# A frequent-items sketch of this size has a count error below 0.1% of the total.
_TRACKED_VALUES = 4000
_SKETCH_ERROR = 0.001


def measure_partition_skew(messages: DataFrame) -> DataFrame:
    """Compute each partition's load relative to the mean, and its most frequent key."""
    key_stats = messages.groupBy("kafka_partition", "msg_key").agg(
        F.count("*").alias("count"), F.sum(F.length("raw_value")).alias("bytes")
    )
    has_key = F.isnotnull("msg_key")
    count = F.col("count")
    top_key = F.min(
        F.when(has_key, F.struct((-count).alias("negated_count"), "msg_key"))
    )
    partitions = key_stats.groupBy("kafka_partition").agg(
        F.sum(count).alias("messages"),
        total("bytes").alias("value_bytes"),
        total(F.when(~has_key, count)).alias("unkeyed"),
        F.count("msg_key").alias("distinct_keys"),
        top_key["msg_key"].alias("top_key"),
        (-top_key["negated_count"] / F.sum(count)).alias("top_key_share"),
    )
    return partitions.withColumn(
        "load_ratio", F.col("messages") / F.avg("messages").over(Window.partitionBy())
    )


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how evenly keying by member distributes messages across the topic's partitions."""
    return measure_partition_skew(Extract(spark, data_dir).messages)


def count_schema_ids(
    messages: DataFrame, registry: Registry, subject: str = SUBJECT
) -> DataFrame:
    """Count messages by arrival hour and schema id, with each id's registry status. Payloads are not decoded."""
    schema_id = F.col("schema_id")
    versions_by_id = {
        contract.schema_id: contract.version for contract in registry.versions(subject)
    }
    schema_status = (
        F.when(schema_id == UNFRAMED, "unframed")
        .when(schema_id == registry.latest(subject).schema_id, "latest")
        .when(schema_id.isin(*versions_by_id), "older")
        .when(
            schema_id.isin(*(contract.schema_id for contract in registry.contracts)),
            "foreign",
        )
        .otherwise("unknown")
    )
    wire_schema_id = F.nvl(frame_schema_id(F.col("raw_value")), F.lit(UNFRAMED))
    counts = messages.groupBy(
        utc_hour("kafka_ts").alias("hour_start"), wire_schema_id.alias("schema_id")
    ).count()
    return counts.select(
        "hour_start",
        "schema_id",
        translate(schema_id, versions_by_id).alias("schema_version"),
        schema_status.alias("standing"),
        F.col("count").alias("messages"),
        share_of("count", "hour_start").alias("share"),
    )


def schema_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly message counts by schema id, to show when an old contract version is no longer in use."""
    extract = Extract(spark, data_dir)
    return count_schema_ids(extract.messages, extract.registry)


def find_hot_values(
    df: DataFrame, fields: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find all values with at least `min_share` of a field's non-null rows. Some just below may be included.

    Uses a single pass with a fixed-size sketch per field, so shuffle size does not grow with cardinality.
    """
    if min_share < 2 * _SKETCH_ERROR:
        raise ValueError(f"shares below {2 * _SKETCH_ERROR} need an exact count")
    threshold = min_share - _SKETCH_ERROR
    top_k = F.call_function(
        "approx_top_k",
        F.col("value"),
        F.lit(int(2 / threshold)),
        F.lit(_TRACKED_VALUES),
    )
    return (
        df.unpivot([], list(fields), "field_name", "value")
        .filter(F.isnotnull("value"))
        .groupBy("field_name")
        .agg(top_k.alias("top"), F.count("*").alias("total"))
        .select(
            "field_name", F.inline("top").alias("hot_value", "estimated_count"), "total"
        )
        .filter(F.col("estimated_count") >= threshold * F.col("total"))
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the message keys, members, providers and diagnosis codes that would skew partitions or joins."""
    extract = Extract(spark, data_dir)
    table_hot_values = find_hot_values(
        extract.stored, ["member_id", "provider_id", "diagnosis_code"]
    )
    return find_hot_values(extract.messages, ["msg_key"]).union(table_hot_values)
