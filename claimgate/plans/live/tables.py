"""Populate each live table from an extract, and read it once all input is processed."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.contracts.claims import claim_rules
from claimgate.functions.times import to_timestamp_column
from claimgate.operators import gate
from claimgate.operators.validation import with_errors
from claimgate.plans.claims.events import filter_usable_rows
from claimgate.plans.gate.checks import valid_intake
from claimgate.scratch import scratch, scratch_scope
from claimgate.sources import schemas
from claimgate.sources.extract import AS_OF, Extract
from claimgate.storage import save_table
from claimgate.streaming.claim_tables import ClaimState, DecisionMatches, StatusTotals
from claimgate.streaming.live_table import LiveTable
from claimgate.streaming.quality_tables import ProviderSessions, RejectionAlerts
from claimgate.streaming.replay import BACKLOG_BATCH_ROWS, Replay


@scratch_scope()
def _stream_from_intake(
    table: LiveTable, extract: Extract, clock: datetime, batch_limit: int
) -> None:
    replay = Replay(table.location, batch_limit, schemas.INTAKE).add(extract.intake)
    with table.following(
        with_errors(replay.settings.read(replay), claim_rules(clock)), replay.settings
    ) as query:
        replay.feed(query)


def _stream_from_topic(
    table: LiveTable, replay: Replay, extract: Extract, clock: datetime
) -> None:
    validated = gate.check(
        replay.settings.read(replay), [extract.registry.latest()], claim_rules(clock)
    )
    with table.following(validated, replay.settings) as query:
        replay.feed(query)


def claim_state_upsert(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Build each claim's current state from the stored events, upsert the intake, and label each row's change type."""
    extract = Extract(spark, data_dir)
    state = ClaimState(scratch(spark, "claim-state"))
    state.load(
        filter_usable_rows(extract.stored).withColumnRenamed("ingested_at", "kafka_ts")
    )
    built_at = to_timestamp_column(datetime.now(UTC))
    state.load(valid_intake(extract, clock))
    change_kind = (
        F.when(F.col("inserted_at") > built_at, "inserted")
        .when(F.col("updated_at") > built_at, "updated")
        .otherwise("unchanged")
    )
    columns_to_drop = ("ever_denied", "submitted_at", "inserted_at", "updated_at")
    return state.read().withColumn("change_kind", change_kind).drop(*columns_to_drop)


def stream_claim_state(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = AS_OF,
    batch_limit: int = BACKLOG_BATCH_ROWS,
) -> DataFrame:
    """Track each claim's current status from the topic, restarting the stream about halfway through."""
    extract = Extract(spark, data_dir)
    folder = scratch(spark, "claim-state")
    arrival_micros = F.unix_micros("kafka_ts")
    is_first_half = (
        arrival_micros
        < extract.messages.agg(F.percentile_approx(arrival_micros, 0.5)).first()[0]
    )
    with scratch_scope():
        replay = Replay(folder, batch_limit)
        for condition in (is_first_half, ~is_first_half):
            _stream_from_topic(
                ClaimState(folder),
                replay.add(extract.messages.filter(condition)),
                extract,
                clock,
            )
    columns_to_drop = (
        "member_id",
        "provider_id",
        "first_event_ts",
        "inserted_at",
        "updated_at",
    )
    return ClaimState(folder).read().drop(*columns_to_drop)


def stream_status_totals(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = AS_OF,
    batch_limit: int = BACKLOG_BATCH_ROWS,
) -> DataFrame:
    """Aggregate a stream into hourly counts and amounts per status, counting each event once, however late."""
    totals = StatusTotals(scratch(spark, "status-totals"))
    _stream_from_intake(totals, Extract(spark, data_dir), clock, batch_limit)
    return totals.read()


def stream_decision_match(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = AS_OF,
    batch_limit: int = BACKLOG_BATCH_ROWS,
) -> DataFrame:
    """Match each streamed submission to the decision that follows within a day, or report it as unmatched."""
    matches = DecisionMatches(scratch(spark, "decision-matches"))
    _stream_from_intake(matches, Extract(spark, data_dir), clock, batch_limit)
    return matches.outcomes(clock)


def stream_provider_sessions(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = AS_OF,
    batch_limit: int = BACKLOG_BATCH_ROWS,
) -> DataFrame:
    """Group each provider's records into upload sessions, to trace a burst of bad records to one upload."""
    sessions = ProviderSessions(scratch(spark, "provider-sessions"))
    _stream_from_intake(sessions, Extract(spark, data_dir), clock, batch_limit)
    return save_table(sessions.read(), sessions.location / "sessions")


def stream_rejection_alerts(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = AS_OF,
    batch_limit: int = BACKLOG_BATCH_ROWS,
    min_messages: int = 20,
    max_share: float = 0.1,
) -> DataFrame:
    """Compute the rejection rate over sliding one-hour windows, and flag the windows where it spikes."""
    extract = Extract(spark, data_dir)
    alerts = RejectionAlerts(
        scratch(spark, "rejection-alerts"), min_messages, max_share
    )
    with scratch_scope():
        _stream_from_topic(
            alerts,
            Replay(alerts.location, batch_limit).add(extract.messages),
            extract,
            clock,
        )
    return alerts.read()
