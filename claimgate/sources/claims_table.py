"""The claims table: insert-only, one row per event, partitioned by the UTC day of `event_ts`."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimgate.contracts.claims import ARRIVAL_ORDER, EVENT_ID
from claimgate.contracts.compatibility import require_readable
from claimgate.contracts.schema import Contract, ContractError, Field
from claimgate.functions.times import to_timestamp_column, utc_date, utc_today
from claimgate.operators.dedupe import get_new_records
from claimgate.operators.joins import narrow_to
from claimgate.sources import schemas
from claimgate.sources.day_folders import DayFilter, to_epoch_day

EVENT_DAY = "event_day"


@dataclass(frozen=True)
class DedupHorizon:
    """A deduplication lookback window. It keeps lookups cheap at any table size, but can miss duplicates."""

    days: int
    """Days to look back from midnight UTC on the `clock` date."""
    batch_days: bool = True
    """Whether to also search the batch's own event dates. If disabled, replaying old events inserts duplicates."""

    def days_to_search(self, batch: DataFrame, clock: datetime) -> DayFilter:
        cutoff = to_epoch_day(utc_today(clock)) - self.days
        if not self.batch_days:
            return DayFilter(cutoff)
        old_days = (
            batch.select(F.unix_date(utc_date("event_ts")).alias("day"))
            .filter(F.col("day") < cutoff)
            .distinct()
        )
        return DayFilter(cutoff, frozenset(row.day for row in old_days.collect()))


class ClaimsTable(ABC):
    """Storage-independent interface to the claims table."""

    @abstractmethod
    def writing(self) -> AbstractContextManager[None]:
        """Hold the write lock within a `with` block, so no other writer can run between a check and an insert."""

    @abstractmethod
    def create(self, schema: StructType = schemas.CLAIMS_TABLE) -> Self:
        """Create the table if it does not exist."""

    @property
    @abstractmethod
    def schema(self) -> StructType:
        """The schema of the DataFrame returned by `read`."""

    @abstractmethod
    def read(self, days: DayFilter | None = None) -> DataFrame:
        """Read the table's current rows, optionally filtered to `days`."""

    @abstractmethod
    def append(
        self,
        df: DataFrame,
        batch_rows: int | None = None,
        like: DataFrame | None = None,
    ) -> int:
        """Append rows without any checks and return the number written.

        `batch_rows` is an optional upper bound on the row count, and `like` is the batch the rows came from. Both
        are only used to balance the write.
        """

    @abstractmethod
    def commits(self) -> DataFrame | None:
        """Return the commit history with the `schemas.COMMITS` schema, or None if the table does not track it."""

    @abstractmethod
    def _add_columns(self, fields: list[Field]) -> None:
        """Add columns without rewriting data. Existing rows return each field's default."""

    def stored_ids(self, days: DayFilter | None = None) -> DataFrame:
        """Return the event ids that must not be inserted again."""
        return self.read(days).select(EVENT_ID)

    def search(
        self,
        events: DataFrame,
        clock: datetime,
        horizon: DedupHorizon | None = None,
        batch_rows: int | None = None,
    ) -> DataFrame:
        """Return a superset of the stored ids that match `events`. Without a horizon, search the whole table.

        `batch_rows` is an optional upper bound on the size of `events`, used to avoid shuffling the table.
        """
        stored_ids = self.stored_ids(
            horizon.days_to_search(events, clock) if horizon else None
        )
        return narrow_to(stored_ids, events, [EVENT_ID], batch_rows)

    def new_rows(
        self,
        events: DataFrame,
        stored_ids: DataFrame,
        clock: datetime,
        order_by: Sequence[str] = ARRIVAL_ORDER,
    ) -> DataFrame:
        """Return the first event by `order_by` for each id not in `stored_ids`, as table rows ingested at `clock`."""
        schema, input_cols = self.schema, events.columns
        batch = events.select(
            *(name for name in input_cols if name in (*schema.names, *order_by))
        )
        null_cols = {
            field.name: F.lit(None).cast(field.dataType)
            for field in schema
            if field.name not in input_cols
        }
        new_events = get_new_records(batch, stored_ids, [EVENT_ID], order_by)
        return new_events.withColumns(
            null_cols | {"ingested_at": to_timestamp_column(clock)}
        ).select(*schema.names)

    def insert(
        self,
        new_rows: DataFrame,
        batch_rows: int | None = None,
        like: DataFrame | None = None,
    ) -> int:
        """Append `new_rows`, which must have been identified within the same `writing` block."""
        return self.append(new_rows, batch_rows, like)

    def insert_absent(
        self,
        events: DataFrame,
        clock: datetime,
        horizon: DedupHorizon | None = None,
        batch_rows: int | None = None,
    ) -> int:
        """Insert events not found by `search` and return their count. Rows are never updated (first write wins)."""
        with self.writing():
            new_rows = self.new_rows(
                events, self.search(events, clock, horizon, batch_rows), clock
            )
            return self.insert(new_rows, batch_rows, like=events)

    def evolve(self, current: Contract, target: Contract) -> None:
        """Check that `target` is backward compatible with `current`, then apply it with `adopt`."""
        require_readable(target, current)
        self.adopt(target)

    def adopt(self, target: Contract) -> None:
        """Update the table schema to accept rows of `target`, or raise and leave the table unchanged.

        New fields are added with the contract's default or null, and columns of dropped fields are retained. Renames
        and type changes need a rewrite, so even compatible ones are rejected: migrate to a new table with `evolve_rows`.
        """
        column_types = {column.name: column.dataType for column in self.schema}
        for field in target.fields:
            existing_name = field.name_among(column_types)
            if existing_name and (
                existing_name != field.name
                or column_types[existing_name] != field.spark_type
            ):
                raise ContractError(
                    f"{field.name}: renaming or retyping a column needs a rewrite of the table"
                )
        new_fields = [
            field for field in target.fields if field.name not in column_types
        ]
        if new_fields:
            self._add_columns(new_fields)
