"""Exact streaming deduplication whose cost scales with micro-batch size rather than table size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgate.contracts.claims import EVENT_ID
from claimgate.operators.joins import narrow_to
from claimgate.sources.parquet_table import ParquetClaimsTable
from claimgate.storage import save_table
from claimgate.streaming.runner import CheckpointMismatch, StreamSettings


class EventIdState:
    """Tracks a table's event ids in the state store of the stream that writes to it.

    The stream records each id that it accepts. Ids written to the table in any other way, before or during a run, are
    staged in a checkpoint subdirectory, which the stream reads as a second source. The table itself is scanned
    only when a micro-batch is retried, or contains an id whose row was deleted by a repair.
    """

    def __init__(self, table: ParquetClaimsTable, settings: StreamSettings):
        self._table = table
        self._inbox = settings.checkpoint / "known-ids"
        self._note = settings.checkpoint / "known-commits"
        self._drains = settings.drain
        self._in_transit: list[DataFrame] = []
        self._planned_earlier = {
            int(path.name) for path in settings.checkpoint.glob("offsets/[0-9]*")
        }
        self._inbox.make_folder()
        with table.writing():
            self._catch_up()

    def seen_before(self, valid_df: DataFrame) -> DataFrame:
        """Return an update-mode stream of each micro-batch's ids already seen in the table or an earlier batch."""
        ids = valid_df.select(EVENT_ID)
        staged_ids = valid_df.sparkSession.readStream.schema(ids.schema).parquet(
            f"{self._inbox}/*"
        )
        all_ids = ids.withColumn("at", F.unix_micros(F.current_timestamp())).union(
            staged_ids.withColumn("at", F.lit(0))
        )
        flagged_ids = all_ids.groupBy(EVENT_ID).agg(
            (F.min("at") < F.max("at")).alias("is_repeat")
        )
        return flagged_ids.filter("is_repeat").select(EVENT_ID)

    def stored_among(
        self, batch_id: int, valid_df: DataFrame, seen_ids: DataFrame, row_count: int
    ) -> DataFrame:
        """Return stored ids, including at least all those that occur in the micro-batch.

        Call this, insert the rows, and call `note_commits` within a single `writing` block of the table.
        """
        newly_staged = self._catch_up()
        # An availableNow stream lists its sources only once, so ids staged during the run never reach its state.
        self._in_transit = (
            [*self._in_transit, *newly_staged] if self._drains else newly_staged
        )
        if batch_id in self._planned_earlier or self._table.has_withdrawn_any(valid_df):
            return narrow_to(self._table.stored_ids(), valid_df, [EVENT_ID], row_count)
        stored_ids = seen_ids
        for pending_ids in self._in_transit:
            stored_ids = stored_ids.union(
                narrow_to(pending_ids, valid_df, [EVENT_ID], row_count)
            )
        return stored_ids

    def note_commits(self) -> None:
        """Record the latest snapshot id, marking all ids committed so far as in the state store or staged for it."""
        self._note.write_text(str(self._table.last_snapshot_id))

    def _catch_up(self) -> list[DataFrame]:
        """Stage and return the ids added by other writers."""
        synced_snapshot_id = self._note.read_text() if self._note.exists() else ""
        if (
            synced_snapshot_id
            and int(synced_snapshot_id) > self._table.last_snapshot_id
        ):
            raise CheckpointMismatch(
                f"{self._note.parent} knows of commits that {self._table.location} doesn't have"
            )
        new_ids = self._table.ids_added_since(
            int(synced_snapshot_id) if synced_snapshot_id else None
        )
        if new_ids is None:
            return []
        # State store inserts are faster when the keys are sorted.
        staged_ids = save_table(
            new_ids.sortWithinPartitions(EVENT_ID), self._inbox / uuid.uuid4().hex
        )
        self.note_commits()
        return [staged_ids]
