"""Tests for streaming tables: retries, lost checkpoints, late records, and per-batch I/O."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from claimgate.contracts.claims import claim_rules
from claimgate.operators.validation import filter_valid_records, with_errors
from claimgate.sources import schemas
from claimgate.sources.extract import AS_OF, Extract
from claimgate.streaming.claim_tables import ClaimState, DecisionMatches, StatusTotals
from claimgate.streaming.quality_tables import ProviderSessions, RejectionAlerts
from claimgate.streaming.replay import Replay
from claimgate.streaming.runner import CheckpointMismatch
from tests.compare import assert_same_rows, collect_rows, sql_rows
from tests.extracts import claim, make_df

START = AS_OF - timedelta(days=20)


@pytest.fixture(autouse=True)
def two_state_stores(session_settings):
    session_settings({"spark.sql.shuffle.partitions": "2"})


def arriving(spark, *overrides: dict):
    """Build an intake DataFrame with one event per dict of overrides, arriving one second apart."""
    positions = (
        {"kafka_offset": n, "kafka_ts": START + timedelta(seconds=n)}
        for n in range(len(overrides))
    )
    rows = [
        claim(claim_event_id=f"e{pos['kafka_offset']}", kafka_partition=0, **pos)
        for pos in positions
    ]
    return make_df(
        spark,
        [row | override for row, override in zip(rows, overrides, strict=True)],
        schemas.INTAKE,
    )


def follow(table, replay: Replay) -> None:
    with table.following(
        with_errors(replay.settings.read(replay), claim_rules(AS_OF)), replay.settings
    ) as query:
        replay.feed(query)


@pytest.mark.parametrize(
    "kind",
    [StatusTotals, ClaimState, DecisionMatches, ProviderSessions, RejectionAlerts],
)
def test_new_checkpoint_is_rejected_without_modifying_table(spark, folder, kind):
    events = arriving(spark, *[{"claim_status": "SUBMITTED"}] * 3)
    follow(kind(folder), Replay(folder / "first", 3, schemas.INTAKE).add(events))
    rows_before = collect_rows(kind(folder).read())
    with pytest.raises(CheckpointMismatch, match="another checkpoint"):
        follow(kind(folder), Replay(folder / "second", 1, schemas.INTAKE).add(events))
    assert rows_before
    assert_same_rows(kind(folder).read(), rows_before)


def test_stale_restored_checkpoint_is_rejected(spark, folder):
    replay = Replay(folder, 1, schemas.INTAKE).add(arriving(spark, {}, {}))
    follow(StatusTotals(folder), replay)
    metadata = (replay.settings.checkpoint / "metadata").read_text()
    (replay.rewind(folder / "restored").settings.checkpoint / "metadata").create_text(
        metadata
    )
    with pytest.raises(StreamingQueryException, match="is older than"):
        follow(StatusTotals(folder), replay)


def test_batches_write_only_changed_rows_without_reading_table(
    spark, folder, session_settings
):
    session_settings({"spark.sql.shuffle.partitions": "1"})
    events = arriving(spark, *({"claim_id": f"c{i % 100}"} for i in range(110)))
    table = ClaimState(folder)
    replay = Replay(folder, 2, schemas.INTAKE)
    follow(table, replay.add(events.filter("kafka_offset < 2")))
    # Temporarily corrupt the first batch's files so that any batch that reads the table fails.
    first_batch_files = {
        path: path.read_bytes()
        for path in Path(folder.path).glob("table/changes/*/part-*")
    }
    for path in first_batch_files:
        path.write_bytes(b"damaged for the test")
    follow(table, replay.add(events.filter("kafka_offset >= 2")))
    for path, content in first_batch_files.items():
        path.write_bytes(content)

    batch_counts = (
        spark.read.parquet(f"{folder}/table/changes").groupBy("batch").count().collect()
    )
    assert dict(batch_counts) == dict.fromkeys(range(55), 2)
    assert dict(table.read().select("claim_id", "events").collect()) == {
        f"c{n}": 1 + (n < 10) for n in range(100)
    }


def test_match_is_rewritten_only_when_earlier_decision_arrives(spark, folder):
    def make_event(status: str, hours: float) -> dict:
        return {"claim_status": status, "event_ts": START + timedelta(hours=hours)}

    steps = [
        ("SUBMITTED", 0),
        ("DENIED", 24.01),
        ("APPROVED", 24),
        ("DENIED", -1),
        ("DENIED", 0),
        ("APPROVED", 5),
    ]
    follow(
        DecisionMatches(folder),
        Replay(folder, 1, schemas.INTAKE).add(
            arriving(spark, *(make_event(*s) for s in steps))
        ),
    )
    changes = (
        spark.read.parquet(f"{folder}/table/changes")
        .select("batch", "decision_id")
        .collect()
    )
    assert dict(changes) == {0: None, 2: "e2", 4: "e4"}


def test_late_records_merge_and_extend_stored_sessions(spark, awkward, folder):
    intake = Extract(spark, awkward).intake
    replay = Replay(folder, schema=schemas.INTAKE)
    for predicate in ("kafka_offset % 3 = 0", "kafka_offset % 3 = 1", "true"):
        replay.add(intake.filter(predicate))
    follow(ProviderSessions(folder), replay)
    assert_same_rows(
        ProviderSessions(folder).read(), sql_rows(awkward, "stream_provider_sessions")
    )


def test_claim_state_load_is_idempotent(spark, awkward, folder):
    events = filter_valid_records(Extract(spark, awkward).intake, claim_rules(AS_OF))
    ClaimState(folder).load(events)
    first_load_rows = collect_rows(ClaimState(folder).read())
    ClaimState(folder).load(events)
    assert_same_rows(ClaimState(folder).read(), first_load_rows)
