"""Test that micro-batch task and file counts scale with batch size and cores, even in a session tuned for large tables."""

from dataclasses import replace
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from claimgate import storage
from claimgate.plans.ingestion.sandbox import Sandbox, drain
from claimgate.sources import day_folders, schemas
from claimgate.sources.claims_table import ClaimsTable
from claimgate.sources.dead_letters import FileDeadLetterSink
from claimgate.sources.extract import AS_OF
from claimgate.streaming.claim_tables import ClaimState
from claimgate.streaming.known_ids import EventIdState
from claimgate.streaming.replay import Replay, with_arrival_index
from claimgate.streaming.runner import StreamSettings
from tests.extracts import V2, claim, encode, make_df, message
from tests.test_streaming import (
    make_alternating_messages,
    collect_offsets,
    make_resent_messages,
)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@pytest.fixture
def cores(spark, session_settings) -> int:
    """Set shuffle partitions well above the session's core count and return the core count."""
    session_settings({SHUFFLE_PARTITIONS: "40"})
    return spark.sparkContext.defaultParallelism


def test_stream_uses_one_partition_per_core_and_preserves_session_config(spark, cores):
    settings = Sandbox(spark).ingest(
        make_alternating_messages(spark, range(4)), [V2], AS_OF
    )
    assert settings.checkpoint.count("state/0/[0-9]*") == cores
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "40"


def test_shuffle_partitions_scale_with_batch_limit_up_to_session_setting(
    spark, folder, cores
):
    partition_counts = [
        StreamSettings(folder, batch_limit=limit).shuffle_width(spark)
        for limit in (1, 2_000_000, 10**9)
    ]
    assert partition_counts == [cores, 20, 40]
    assert StreamSettings(folder, partitions=64).shuffle_width(spark) == 64


def test_restart_with_different_partition_count_preserves_checkpoint_state(
    spark, cores
):
    sandbox = Sandbox(spark)
    job = sandbox.ingestion([V2], AS_OF)
    replay = Replay(sandbox.folder)
    drain(job, replay.add(make_resent_messages(spark, 0, *"abcdef")))
    replay.settings = replace(replay.settings, partitions=3)
    drain(job, replay.add(make_resent_messages(spark, 10, *"abcdefg")))
    assert collect_offsets(sandbox.table.read()) == [*range(6), 16]
    assert replay.settings.checkpoint.count("state/0/[0-9]*") == cores


def test_sinks_read_micro_batch_with_one_task_per_core(spark, cores, monkeypatch):
    sandbox = Sandbox(spark)
    new_rows = ClaimsTable.new_rows
    send = FileDeadLetterSink.send
    task_counts = {}

    def spy_new_rows(table, events_df, stored_ids_df, *args):
        task_counts.update(
            events=events_df.rdd.getNumPartitions(),
            stored_ids=stored_ids_df.rdd.getNumPartitions(),
        )
        return new_rows(table, events_df, stored_ids_df, *args)

    def spy_send(sink, rejected_df, *args):
        task_counts.update(rejected=rejected_df.rdd.getNumPartitions())
        return send(sink, rejected_df, *args)

    monkeypatch.setattr(ClaimsTable, "new_rows", spy_new_rows)
    monkeypatch.setattr(FileDeadLetterSink, "send", spy_send)
    sandbox.ingest(make_alternating_messages(spark, range(4)), [V2], AS_OF)
    assert task_counts == {"events": cores, "stored_ids": cores, "rejected": cores}
    assert (
        collect_offsets(sandbox.table.read()),
        collect_offsets(sandbox.dead_letters.stored()),
    ) == ([0, 2], [1, 3])


def test_large_micro_batch_writes_one_file_per_low_volume_day(spark, monkeypatch):
    monkeypatch.setattr(day_folders, "SMALL_BATCH_ROWS", 100)
    records = (
        claim(claim_event_id=f"e{n}", event_ts=AS_OF - timedelta(days=n % 10))
        for n in range(200)
    )
    sandbox = Sandbox(spark)
    sandbox.ingest(
        make_df(
            spark,
            [message(n, encode(r)) for n, r in enumerate(records)],
            schemas.MESSAGES,
        ),
        [V2],
        AS_OF,
    )
    assert collect_offsets(sandbox.table.read()) == list(range(200))
    assert len(sandbox.table.read().inputFiles()) == 10


@pytest.mark.parametrize("busy_time", [AS_OF, None])
def test_large_micro_batch_is_evenly_partitioned(spark, session_settings, busy_time):
    session_settings({"spark.sql.adaptive.enabled": "false"})
    row_id = F.col("id")
    skewed_ts = F.when(row_id % 2 == 0, F.lit(busy_time)).otherwise(
        F.lit(AS_OF - timedelta(days=1))
    )
    event_ts = F.when(
        row_id < 100, F.timestamp_seconds((row_id % 20 - 10) * 86400)
    ).otherwise(skewed_ts)
    df = spark.range(500_000).withColumns(
        {"kafka_partition": F.lit(0), "kafka_offset": row_id, "event_ts": event_ts}
    )
    repartitioned_df = day_folders.repartition_by_day(df, "day", "event_ts", 500_000)
    partition_sizes = [
        row["count"]
        for row in repartitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert repartitioned_df.rdd.getNumPartitions() == 10
    assert partition_sizes == pytest.approx([50_000] * 10, rel=0.02)
    assert sum(partition_sizes) == 500_000


def test_state_is_seeded_with_sorted_stored_ids(spark, folder):
    ids = [f"e{n:02d}" for n in range(40)]
    stored_df = make_df(
        spark,
        [claim(claim_event_id=event_id) for event_id in reversed(ids)],
        schemas.CLAIMS_TABLE,
    )
    EventIdState(Sandbox(spark, holding=stored_df).table, StreamSettings(folder))
    assert [
        row.claim_event_id
        for row in spark.read.parquet(f"{folder}/known-ids/*").collect()
    ] == ids


def test_both_claim_state_operators_use_one_partition_per_core(spark, folder, cores):
    state = ClaimState(folder)
    kafka_metadata = {"kafka_ts": AS_OF, "kafka_partition": 0, "kafka_offset": 0}
    state.load(make_df(spark, [claim() | kafka_metadata], schemas.INTAKE))
    assert [
        folder.count(f"checkpoint/state/{operator}/[0-9]*") for operator in (0, 1)
    ] == [cores, cores]
    assert state.read().first().events == 1


def test_arrival_index_joins_block_offsets_without_broadcast(
    spark, small_blocks, capsys
):
    messages_df = make_df(
        spark,
        [message(offset, None) for offset in reversed(range(200))],
        schemas.MESSAGES,
    )
    indexed_df = with_arrival_index(messages_df, 200).select("kafka_offset", "place")
    assert sorted(indexed_df.collect()) == [(offset, offset) for offset in range(200)]
    indexed_df.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan
    assert "Broadcast" not in plan


def test_upsert_does_not_observe_row_counts(spark, folder, monkeypatch):
    monkeypatch.setattr(storage, "Observation", Mock(wraps=storage.Observation))
    state = ClaimState(folder)
    kafka_metadata = {"kafka_ts": AS_OF, "kafka_partition": 0}
    for offset in range(2):
        state.load(
            make_df(
                spark,
                [
                    claim(claim_event_id=f"e{offset}", kafka_offset=offset)
                    | kafka_metadata
                ],
                schemas.INTAKE,
            )
        )
    assert storage.Observation.call_count == 0
    assert [row.events for row in state.read().collect()] == [2]


def test_append_batch_size_excludes_rejected_messages(spark, monkeypatch):
    sandbox = Sandbox(spark)
    monkeypatch.setattr(sandbox.table, "append", Mock(wraps=sandbox.table.append))
    sandbox.ingest(
        make_alternating_messages(spark, [1, 3, 5, 7, 8, 9]), [V2], AS_OF, batch_limit=3
    )
    assert [call.args[1] for call in sandbox.table.append.call_args_list] == [0, 1]
    assert (
        collect_offsets(sandbox.table.read()),
        collect_offsets(sandbox.dead_letters.stored()),
    ) == ([8], [1, 3, 5, 7, 9])
