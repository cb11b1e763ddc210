"""Schema, topic names and business rules for claim events."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimgate.functions.columns import has_text
from claimgate.functions.times import to_timestamp_column, utc_date, utc_midnight

TOPIC = "claims.events"
DEAD_LETTER_TOPIC = "claims.events.dlq"
SUBJECT = "claims.events-value"

EVENT_ID = "claim_event_id"
ID_FIELDS = (EVENT_ID, "claim_id", "member_id", "provider_id")

# Columns that locate a message in its topic, and sort keys for arrival, write and event-time order.
KAFKA_POSITION_COLUMNS = ("kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("kafka_ts", *KAFKA_POSITION_COLUMNS)
WRITE_ORDER = ("ingested_at", *KAFKA_POSITION_COLUMNS)
EVENT_ORDER = ("event_ts", EVENT_ID)

# Business rule constraints: allowed statuses, maximum amount, diagnosis code format and clock skew tolerance.
STATUSES = ("SUBMITTED", "APPROVED", "DENIED", "PENDING_REVIEW")
MAX_AMOUNT = 1_000_000
DIAGNOSIS_PATTERN = r"[A-Z][0-9]{2}(\.[0-9A-Z]{1,4})?"
MAX_CLOCK_SKEW_SECONDS = 300

SUBMITTED, APPROVED, DENIED, PENDING_REVIEW = STATUSES
DECISION_STATUSES = (APPROVED, DENIED)

Rules = dict[str, Column]
"""Maps each error code, in reporting order, to the predicate that a valid record must satisfy."""


def get_initial_schema() -> str:
    """Return the claim event Avro schema that a new deployment registers as its first contract."""
    field_types = dict.fromkeys(ID_FIELDS, "string") | {
        "claim_status": {"type": "enum", "name": "Status", "symbols": STATUSES},
        "claim_amount": "double",
        "diagnosis_code": "string",
        "service_date": {"type": "int", "logicalType": "date"},
        "event_ts": {"type": "long", "logicalType": "timestamp-millis"},
    }
    fields = [
        {"name": name, "type": avro_type} for name, avro_type in field_types.items()
    ]
    return json.dumps({"type": "record", "name": "Claim", "fields": fields})


def is_valid_amount(max_amount: float = MAX_AMOUNT) -> Column:
    """Check that the amount is in (0, `max_amount`]. This also rejects NaN, which Spark orders above every number."""
    amount = F.col("claim_amount")
    return (amount > 0) & (amount <= max_amount)


def content_rules(max_amount: float = MAX_AMOUNT) -> Rules:
    """Return the time-independent business rules."""
    return {
        **{f"missing_{name}": has_text(name) for name in ID_FIELDS},
        "invalid_claim_status": F.col("claim_status").isin(*STATUSES),
        "invalid_claim_amount": is_valid_amount(max_amount),
        "invalid_diagnosis_code": F.col("diagnosis_code").rlike(
            rf"\A{DIAGNOSIS_PATTERN}\z"
        ),
    }


def claim_rules(
    clock: datetime | Column,
    max_amount: float = MAX_AMOUNT,
    max_skew_seconds: int = MAX_CLOCK_SKEW_SECONDS,
) -> Rules:
    """Return all business rules as of `clock`. There is no limit on event age."""
    now = to_timestamp_column(clock)
    skew_seconds = F.unix_seconds("event_ts") - F.unix_seconds(now)
    return content_rules(max_amount) | {
        "service_date_in_future": F.col("service_date") <= utc_date(now),
        "event_ts_in_future": skew_seconds <= max_skew_seconds,
    }


def earliest_valid_time() -> Column:
    """Return the earliest time at which a record passes the future date and timestamp checks in `claim_rules`."""
    skew_adjusted_ts = F.timestamp_seconds(
        F.unix_seconds("event_ts") - MAX_CLOCK_SKEW_SECONDS
    )
    return F.greatest(utc_midnight("service_date"), skew_adjusted_ts)
