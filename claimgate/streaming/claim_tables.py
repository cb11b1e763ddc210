"""Live tables built from valid claim events, deduplicated by event id keeping the first arrival."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.contracts.claims import (
    ARRIVAL_ORDER,
    DECISION_STATUSES,
    DENIED,
    EVENT_ID,
    EVENT_ORDER,
    SUBMITTED,
)
from claimgate.functions.times import (
    floor_div,
    to_timestamp_column,
    to_micros,
    micros_between,
    utc_hour,
)
from claimgate.operators.validation import is_rejected
from claimgate.scratch import scratch_scope
from claimgate.storage import Location
from claimgate.streaming.live_table import LiveTable, deduplicate_stream
from claimgate.streaming.replay import Replay


class EventTable(LiveTable):
    """A live table that can be updated by either a stream or batch jobs, but not both."""

    FIELDS: ClassVar[Sequence[str]]
    """Required event columns, in addition to the event id and timestamp."""

    @abstractmethod
    def fold(self, events: DataFrame) -> DataFrame:
        """Aggregate a deduplicated event stream into the updated rows that `changes` returns."""

    def changes(self, validated_df: DataFrame) -> DataFrame:
        events = validated_df.filter(~is_rejected()).select(
            *EVENT_ORDER, *self.FIELDS, *ARRIVAL_ORDER
        )
        return self.fold(deduplicate_stream(events, EVENT_ID))

    @scratch_scope()
    def load(self, events: DataFrame) -> None:
        """Apply a batch of valid events, skipping any that were already applied."""
        events = events.select(*EVENT_ORDER, *self.FIELDS, *ARRIVAL_ORDER)
        replay = Replay(self.location, schema=events.schema).add(events)
        with self.following(
            replay.settings.read(replay).withColumn("errors", F.lit("")),
            replay.settings,
        ) as query:
            replay.feed(query)


class StatusTotals(EventTable):
    """Event counts and claim amounts, aggregated by UTC hour of `event_ts` and status."""

    FIELDS = ("claim_status", "claim_amount")
    COLUMNS = "hour_start timestamp, claim_status string, events bigint, total_amount double, max_amount double"
    KEYS = ("hour_start", "claim_status")

    def fold(self, events: DataFrame) -> DataFrame:
        return events.groupBy(
            utc_hour("event_ts").alias("hour_start"), "claim_status"
        ).agg(
            F.count("*").alias("events"),
            F.sum("claim_amount").alias("total_amount"),
            F.max("claim_amount").alias("max_amount"),
        )


class ClaimState(EventTable):
    """The latest state of each claim. An older, late-arriving event is counted but doesn't overwrite newer values."""

    FIELDS = ("claim_id", "member_id", "provider_id", "claim_status", "claim_amount")
    COLUMNS = """claim_id string, member_id string, provider_id string, claim_status string, claim_amount double,
        last_event_id string, last_event_ts timestamp, first_event_ts timestamp, events bigint, ever_denied boolean,
        submitted_at timestamp, inserted_at timestamp, updated_at timestamp"""
    KEYS = ("claim_id",)

    def fold(self, events: DataFrame) -> DataFrame:
        status = F.col("claim_status")
        by_claim = events.withColumn("now", F.current_timestamp()).groupBy("claim_id")
        state_df = by_claim.agg(
            F.max(
                F.struct(
                    *EVENT_ORDER,
                    *(name for name in self.FIELDS if name not in self.KEYS),
                )
            ).alias("latest"),
            F.min("event_ts").alias("first_event_ts"),
            F.count("*").alias("events"),
            F.bool_or(status == DENIED).alias("ever_denied"),
            F.min(F.when(status == SUBMITTED, F.col("event_ts"))).alias("submitted_at"),
            F.min("now").alias("inserted_at"),
            F.max("now").alias("updated_at"),
        )
        column_renames = {EVENT_ID: "last_event_id", "event_ts": "last_event_ts"}
        return state_df.select("*", "latest.*").withColumnsRenamed(column_renames)


class DecisionMatches(EventTable):
    """Matches each submission to the first decision on the same claim within `deadline` after it.

    A decision may arrive any time before or after its submission, so a claim's events are kept in state, bucketed
    into periods of length `deadline`. Only the first decision of the next period can match a submission.
    """

    FIELDS = ("claim_id", "claim_status")
    COLUMNS = """submission_id string, claim_id string, submitted_at timestamp, decision_id string,
        decided_at timestamp, decision string"""
    KEYS = ("submission_id",)

    def __init__(self, location: Location, deadline: timedelta = timedelta(hours=24)):
        super().__init__(location)
        self.deadline = deadline

    def fold(self, events: DataFrame) -> DataFrame:
        status = F.col("claim_status")
        in_period = F.col("periods_back") == 0
        event = F.struct(*EVENT_ORDER, "claim_status", "arrived_at")
        period = floor_div(F.unix_micros("event_ts"), to_micros(self.deadline)) - F.col(
            "periods_back"
        )
        periods_df = (
            events.filter(status.isin(SUBMITTED, *DECISION_STATUSES))
            .withColumn("arrived_at", F.current_timestamp())
            .withColumn(
                "periods_back",
                F.explode(
                    F.when(status == SUBMITTED, F.lit([0])).otherwise(F.lit([0, 1]))
                ),
            )
            .groupBy("claim_id", period.alias("period"))
            .agg(
                F.collect_list(F.when(status == SUBMITTED, event)).alias("submissions"),
                F.sort_array(
                    F.collect_list(F.when(in_period & (status != SUBMITTED), event))
                ).alias("decisions"),
                F.min(F.when(~in_period, event)).alias("first_of_next"),
                F.max("arrived_at").alias("now"),
            )
        )

        def with_next_decision(submission: Column) -> Column:
            next_decision = F.coalesce(
                _first_at_or_after(F.col("decisions"), submission["event_ts"]),
                "first_of_next",
            )
            return F.struct(
                submission.alias("submission"), next_decision.alias("following")
            )

        within_deadline = micros_between(
            "submission.event_ts", "following.event_ts"
        ) <= to_micros(self.deadline)
        return (
            periods_df.select(
                "claim_id",
                "now",
                F.inline(F.transform("submissions", with_next_decision)),
            )
            .withColumn("match", F.when(within_deadline, F.col("following")))
            .filter("now IN (submission.arrived_at, match.arrived_at)")
            .select(
                F.col("submission.claim_event_id").alias("submission_id"),
                "claim_id",
                F.col("submission.event_ts").alias("submitted_at"),
                F.col("match.claim_event_id").alias("decision_id"),
                F.col("match.event_ts").alias("decided_at"),
                F.col("match.claim_status").alias("decision"),
            )
        )

    def outcomes(self, as_of: datetime) -> DataFrame:
        """Return the matches with an `outcome`: the decision if any, otherwise 'OVERDUE' or 'WAITING' at `as_of`."""
        is_overdue = micros_between(
            "submitted_at", to_timestamp_column(as_of)
        ) > to_micros(self.deadline)
        outcome = F.coalesce(
            "decision", F.when(is_overdue, "OVERDUE").otherwise("WAITING")
        )
        return self.read().withColumn("outcome", outcome).drop("decision")


def _first_at_or_after(events: Column, timestamp: Column) -> Column:
    """Binary search a sorted array for the first event at or after `timestamp`."""
    bits = F.sequence(F.floor(F.log2(F.size(events) + 1)), F.lit(0))

    def advance_index(index: Column, bit: Column) -> Column:
        next_index = index + F.pow(2, bit).cast("int")
        return F.when(
            F.get(events, next_index - 1)["event_ts"] < timestamp, next_index
        ).otherwise(index)

    return F.get(events, F.aggregate(bits, F.lit(0), advance_index))
