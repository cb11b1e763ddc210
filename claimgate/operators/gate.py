"""Decode and validate framed messages. Requires no shuffle and supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.contracts.claims import Rules
from claimgate.contracts.schema import Contract
from claimgate.functions import wire
from claimgate.functions.columns import with_columns_once
from claimgate.operators.evolution import evolve_record
from claimgate.operators.validation import failed_rule_codes

ENVELOPE_ERROR_CODES = ("bad_magic_byte", "schema_id_mismatch", "avro_decode_failed")
BAD_MAGIC_BYTE, SCHEMA_ID_MISMATCH, AVRO_DECODE_FAILED = ENVELOPE_ERROR_CODES


def with_frame_header(messages: DataFrame) -> DataFrame:
    """Add `magic_ok` and `schema_id`, read from the first five bytes of `raw_value`."""
    raw_value = F.col("raw_value")
    return messages.withColumns(
        {
            "magic_ok": wire.is_framed(raw_value),
            "schema_id": wire.frame_schema_id(raw_value),
        }
    )


def with_decoded_records(
    messages: DataFrame, contracts: Sequence[Contract]
) -> DataFrame:
    """Decode each `raw_value` with the contract matching its schema id. Access the result with `decoded_record`."""
    raw_value = F.col("raw_value")
    return with_columns_once(
        messages,
        **{
            _record_column_name(c): wire.decode_message(raw_value, c) for c in contracts
        },
    )


def decoded_record(contract: Contract) -> Column:
    """Return the decoded record in the contract's own schema, or null if the message does not decode under it."""
    return F.col(_record_column_name(contract))


def writer_schema_version(contracts: Sequence[Contract]) -> Column:
    """Return the version matching a message's schema id, or null. An id registered twice maps to the later version."""
    raw_value = F.col("raw_value")
    return F.coalesce(
        *(
            F.when(wire.matches_schema_id(raw_value, c), c.version)
            for c in reversed(contracts)
        )
    )


def _record_column_name(contract: Contract) -> str:
    return f"_schema_{contract.schema_id}"


def decode(messages: DataFrame, contracts: Sequence[Contract]) -> DataFrame:
    """Decode each `raw_value` with the contract matching its schema id, and evolve it to the last contract's fields.

    Also adds `schema_version` and `decode_error`, the first of `ENVELOPE_ERROR_CODES` that applies. On any error,
    all record fields are null. Pass a single contract to pin one version.
    """
    raw_value = F.col("raw_value")
    target = contracts[-1]
    version = writer_schema_version(contracts)
    record = F.coalesce(
        *(evolve_record(decoded_record(c), c, target) for c in reversed(contracts))
    )
    error = (
        F.when(F.isnotnull("_record"), None)
        .when(~wire.is_framed(raw_value), BAD_MAGIC_BYTE)
        .when(F.isnull("schema_version"), SCHEMA_ID_MISMATCH)
        .otherwise(AVRO_DECODE_FAILED)
    )
    decoded = with_decoded_records(messages, contracts).withColumns(
        {"schema_version": version, "_record": record}
    )
    return decoded.select(
        *messages.columns, "schema_version", error.alias("decode_error"), "_record.*"
    )


def check(
    messages: DataFrame, contracts: Sequence[Contract], rules: Rules
) -> DataFrame:
    """Run `decode` and add `errors`: the envelope error code if any, else the failed rule codes. Empty means valid."""
    return decode(messages, contracts).withColumn(
        "errors", F.coalesce("decode_error", failed_rule_codes(rules))
    )
