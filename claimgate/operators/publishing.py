"""Encode typed claim records as keyed messages, with optional fault injection to test the validation gate."""

from __future__ import annotations

import math
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.contracts.claims import EVENT_ID, KAFKA_POSITION_COLUMNS
from claimgate.contracts.schema import Contract
from claimgate.functions import wire
from claimgate.functions.columns import uniform
from claimgate.functions.times import utc_today

NO_FAULT = "none"
_IDENTITY_COLUMNS = (EVENT_ID, *KAFKA_POSITION_COLUMNS)

_BURST_SECONDS = 0.1

# Supported fault kinds and the values they inject.
FAULT_KINDS = (
    "negative_amount",
    "bad_diagnosis",
    "future_service_date",
    "garbage_bytes",
    "json_text",
    "unknown_schema_id",
)
FAULTY_KEY = "bad"
BAD_DIAGNOSIS = "not-a-code"
DAYS_AHEAD = 30
GARBAGE_BYTES = 40
UNKNOWN_SCHEMA_ID = 987654
UNKNOWN_BODY_BYTES = 30


def to_messages(records: DataFrame, contract: Contract) -> DataFrame:
    """Add `msg_key` and `raw_value` to contract-conforming records. Keying by member preserves per-member ordering."""
    return records.withColumns(
        {"msg_key": F.col("member_id"), "raw_value": wire.encode_message(contract)}
    )


def rate_limit(messages: DataFrame, rate: float) -> DataFrame:
    """Return `msg_key` and `raw_value`, throttled to at most `rate` messages per second for load testing.

    Runs one task per core, each emitting its partition in short bursts.
    """
    if rate <= 0:
        raise ValueError(f"the rate must be positive, not {rate}")
    num_partitions = messages.sparkSession.sparkContext.defaultParallelism
    burst_rows = math.ceil(_BURST_SECONDS * rate / num_partitions)

    def throttle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_send_time = time.monotonic()
        for batch in batches:
            for offset in range(0, len(batch), burst_rows):
                burst = batch.slice(offset, burst_rows)
                next_send_time = max(
                    next_send_time + len(burst) * num_partitions / rate,
                    time.monotonic(),
                )
                time.sleep(max(0.0, next_send_time - time.monotonic()))
                yield burst

    partitioned_messages = messages.select("msg_key", "raw_value").repartition(
        num_partitions
    )
    return partitioned_messages.mapInArrow(
        throttle_batches, partitioned_messages.schema
    )


@dataclass(frozen=True)
class Faults:
    """Corrupt each record with probability `ratio`, using a fault chosen uniformly from `kinds`."""

    ratio: float
    kinds: Sequence[str] = FAULT_KINDS
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.ratio <= 1:
            raise ValueError(
                f"the fault ratio must lie between 0 and 1, not {self.ratio}"
            )
        if not self.kinds or not set(self.kinds) <= set(FAULT_KINDS):
            raise ValueError(
                f"fault kinds must be some of {', '.join(FAULT_KINDS)}, not {list(self.kinds)}"
            )

    def _choice(self, salt: str, num_options: int) -> Column:
        return F.floor(
            uniform(self.seed, F.lit(salt), *_IDENTITY_COLUMNS) * num_options
        ).cast("int")

    def to_messages(
        self, records: DataFrame, contract: Contract, clock: datetime
    ) -> DataFrame:
        """Encode records, inject faults and add `fault_kind`. Selection depends only on seed, event id and position."""
        sampled_kind = F.get(
            F.lit(list(self.kinds)), self._choice("kind", len(self.kinds))
        )
        kind = F.col("fault_kind")

        def override_column(
            fault: str, column_name: str, value: Column
        ) -> dict[str, Column]:
            return {
                column_name: F.when(kind == fault, value).otherwise(F.col(column_name))
            }

        tagged_records = records.withColumn(
            "fault_kind",
            F.when(
                uniform(self.seed, *_IDENTITY_COLUMNS) < self.ratio, sampled_kind
            ).otherwise(NO_FAULT),
        )
        records_with_faults = tagged_records.withColumns(
            override_column("negative_amount", "claim_amount", -F.abs("claim_amount"))
            | override_column("bad_diagnosis", "diagnosis_code", F.lit(BAD_DIAGNOSIS))
            | override_column(
                "future_service_date",
                "service_date",
                F.lit(utc_today(clock) + timedelta(DAYS_AHEAD)),
            )
        )

        random_bytes = F.unhex(
            F.sha2(F.concat_ws(":", F.lit(self.seed), *_IDENTITY_COLUMNS), 512)
        )
        invalid_magic_byte = F.unhex(F.hex(self._choice("first byte", 255) + 1))
        unknown_header = F.lit(wire.header(UNKNOWN_SCHEMA_ID))
        payload = (
            F.when(
                kind == "garbage_bytes",
                F.concat(
                    invalid_magic_byte, F.substring(random_bytes, 1, GARBAGE_BYTES)
                ),
            )
            .when(
                kind == "json_text",
                F.to_json(F.struct("claim_id", "claim_amount")).cast("binary"),
            )
            .when(
                kind == "unknown_schema_id",
                F.concat(
                    unknown_header, F.substring(random_bytes, 1, UNKNOWN_BODY_BYTES)
                ),
            )
            .otherwise(F.col("raw_value"))
        )
        key = F.when(kind == NO_FAULT, F.col("msg_key")).otherwise(FAULTY_KEY)
        return to_messages(records_with_faults, contract).withColumns(
            {"msg_key": key, "raw_value": payload}
        )
