"""Filtered, deduplicated views of the claims table, used by all claim analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.contracts.claims import (
    APPROVED,
    EVENT_ID,
    EVENT_ORDER,
    SUBMITTED,
    WRITE_ORDER,
    is_valid_amount,
)
from claimgate.operators.dedupe import first_per_key, last_per_key
from claimgate.operators.groups import GroupedWindow
from claimgate.sources import schemas


def has_status(*statuses: str) -> Column:
    """Return whether an event's status is one of `statuses`."""
    return F.col("claim_status").isin(*statuses)


def diagnosis_letter() -> Column:
    """Return the first character of the diagnosis code, which identifies its chapter."""
    return F.substring("diagnosis_code", 1, 1)


def filter_usable_rows(stored_events: DataFrame) -> DataFrame:
    """Drop rows with null claim fields or an invalid amount. These can occur as the table enforces no constraints."""
    return stored_events.dropna(subset=schemas.CLAIM.names).filter(is_valid_amount())


def clean_events(stored_events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate usable rows by event id, keeping the first write, and return the id and `columns`.

    Unused columns are pruned before the shuffle.
    """
    projected_events = filter_usable_rows(stored_events).select(
        *dict.fromkeys([EVENT_ID, *columns, *WRITE_ORDER])
    )
    return first_per_key(projected_events, [EVENT_ID], WRITE_ORDER).select(
        EVENT_ID, *columns
    )


def claim_timelines(stored_events: DataFrame, *columns: str) -> GroupedWindow:
    """Return a window over each claim's clean events in event-time order, with their status and `columns`."""
    events = clean_events(
        stored_events, "claim_id", "event_ts", "claim_status", *columns
    )
    return GroupedWindow.by_sample(
        events, ["claim_id"], EVENT_ORDER, like=stored_events
    )


def submissions(stored_events: DataFrame, *columns: str) -> DataFrame:
    """Return the first SUBMITTED event of each claim that has one."""
    events = clean_events(
        stored_events, "claim_id", "event_ts", "claim_status", *columns
    )
    return first_per_key(
        events.filter(has_status(SUBMITTED)).drop("claim_status"),
        ["claim_id"],
        EVENT_ORDER,
    )


def approved_claims(stored_events: DataFrame, *columns: str) -> DataFrame:
    """Return the latest event of each currently approved claim, with its amount and `columns`."""
    events = clean_events(
        stored_events, "claim_id", "event_ts", "claim_status", "claim_amount", *columns
    )
    return last_per_key(events, ["claim_id"], EVENT_ORDER).filter(has_status(APPROVED))
