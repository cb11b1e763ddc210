"""Dead letters: JSON records of rejected messages, with their error codes and original payload for replay."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from claimgate.contracts.claims import KAFKA_POSITION_COLUMNS
from claimgate.functions import strict_text
from claimgate.functions.columns import all_of, with_columns_once
from claimgate.operators.dedupe import first_per_key
from claimgate.sources import schemas

SOURCE_KEY_COLUMNS = ("source_topic", *KAFKA_POSITION_COLUMNS)
"""The columns that identify a dead letter's source message."""

# String fields are declared as variants so that a number or an object can be distinguished from a string.
_DEAD_LETTER_SCHEMA = schemas.struct_of(
    schemas.POSITION,
    errors=VariantType(),
    raw_value_b64=VariantType(),
    source_topic=VariantType(),
    failed_at=VariantType(),
)


def with_dead_letters(
    rejected: DataFrame, topic: str, failed_at: datetime
) -> DataFrame:
    """Add `source_topic` and the JSON `letter` to rejected messages. Null fields are serialized explicitly."""
    body = F.struct(
        F.split("errors", ",").alias("errors"),
        strict_text.to_base64("raw_value").alias("raw_value_b64"),
        *KAFKA_POSITION_COLUMNS,
        "source_topic",
        F.lit(failed_at.astimezone(UTC).isoformat().replace("+00:00", "Z")).alias(
            "failed_at"
        ),
    )
    body_json = F.to_json(body, {"ignoreNullFields": "false"})
    return rejected.withColumn("source_topic", F.lit(topic)).withColumn(
        "letter", body_json
    )


def extract_dead_letter_fields(dead_letters: DataFrame) -> DataFrame:
    """Extract the six fields written by `with_dead_letters`, joining the error codes with commas."""
    schema = """errors array<string>, raw_value_b64 string, kafka_partition int, kafka_offset bigint,
        source_topic string, failed_at timestamp_ltz"""
    parsed = dead_letters.select(
        F.inline(F.array(F.from_json("letter", schema, {"mode": "FAILFAST"})))
    )
    return parsed.withColumn("errors", F.array_join("errors", ","))


def parse_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Add `readable` and, where it is true, the `SOURCE_KEY_COLUMNS`, `codes`, `raw_value` and `failed_at`.

    A `letter` is readable if it is a single complete JSON object whose error codes, source key and timestamp are
    present and correctly typed, and whose payload is either absent or valid base64. Extra fields are ignored.
    """
    body = F.col("_body")
    encoded_payload = body["raw_value_b64"]
    string_columns = {
        f"_{name}": strict_text.parse_json_string(body[name])
        for name in ("raw_value_b64", "failed_at")
    }
    fields = {
        "source_topic": strict_text.parse_json_string(body["source_topic"]),
        **{name: body[name] for name in KAFKA_POSITION_COLUMNS},
        "codes": strict_text.parse_json_string_array(body["errors"]),
        "raw_value": strict_text.from_base64(F.col("_unbroken")),
        "failed_at": strict_text.parse_iso_timestamp(F.col("_failed_at")),
    }
    parsed = (
        strict_text.with_json_object(
            dead_letters, "_body", "letter", _DEAD_LETTER_SCHEMA
        )
        .withColumns(string_columns)
        .withColumn("_unbroken", strict_text.remove_line_breaks("_raw_value_b64"))
    )
    typed = with_columns_once(
        parsed,
        **fields,
        _bytes_absent=encoded_payload.isNull() | F.is_variant_null(encoded_payload),
    )
    is_payload_valid = F.col("_bytes_absent") | F.isnotnull("raw_value")
    is_readable = is_payload_valid & all_of(
        F.isnotnull(name) for name in fields if name != "raw_value"
    )
    return typed.select(
        *dead_letters.columns,
        is_readable.alias("readable"),
        *(F.when(is_readable, F.col(name)).alias(name) for name in fields),
    )


def deduplicate_dead_letters(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return the earliest readable dead letter per source message, with its occurrence count in `copies`.

    Keeps only `SOURCE_KEY_COLUMNS`, `dlq_offset` and the given `columns`, so payloads are shuffled only on request.
    """
    readable_df = parsed.filter("readable").select(
        *SOURCE_KEY_COLUMNS, "dlq_offset", *columns
    )
    return first_per_key(
        readable_df, SOURCE_KEY_COLUMNS, ["dlq_offset"], copies=F.count("*")
    )


def get_malformed_dead_letters(parsed: DataFrame) -> DataFrame:
    """Return the dead letters that `parse_dead_letters` could not parse, unchanged, for quarantine."""
    return parsed.filter(~F.col("readable")).select("dlq_offset", "letter")
