"""Test that dead-letter deduplication runs only where offsets may overlap and keeps broadcasts to a minimum."""

from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from claimgate.contracts.claims import KAFKA_POSITION_COLUMNS, TOPIC
from claimgate.plans.ingestion.drills import bad_data_drill
from claimgate.sources import dead_letters, schemas
from claimgate.sources.dead_letters import FileDeadLetterSink
from claimgate.sources.extract import AS_OF
from tests.extracts import make_df, message


def send(spark, sink: FileDeadLetterSink, *positions: tuple[int, int]) -> int:
    messages_df = make_df(
        spark,
        [message(offset, None, partition) for partition, offset in positions],
        schemas.MESSAGES,
    )
    return sink.send(
        messages_df.withColumn("errors", F.lit("bad_magic_byte")), TOPIC, AS_OF
    )


def test_batch_is_broadcast_only_when_partition_rewinds_to_written_offset(
    spark, folder, monkeypatch
):
    sink = FileDeadLetterSink(spark, folder)
    broadcast_spy = Mock(wraps=dead_letters.narrow_to)
    monkeypatch.setattr(dead_letters, "narrow_to", broadcast_spy)
    assert send(spark, sink, (0, 1), (1, 100)) == 2
    assert send(spark, sink, (0, 3), (1, 101), (2, 0)) == 3
    assert broadcast_spy.call_count == 0

    assert send(spark, sink, (0, 3), (1, 102)) == 1
    assert send(spark, sink, (0, 1), (0, 2)) == 1
    assert broadcast_spy.call_count == 2
    written_positions = sorted(sink.stored().select(*KAFKA_POSITION_COLUMNS).collect())
    assert written_positions == [
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 100),
        (1, 101),
        (1, 102),
        (2, 0),
    ]


def test_message_with_null_partition_is_dead_lettered(spark, folder):
    sink = FileDeadLetterSink(spark, folder)
    assert send(spark, sink, (None, 1), (0, 1)) == 2
    assert send(spark, sink, (None, 2)) == 1


def test_bad_data_drill_matches_dead_letters_to_messages_without_broadcast(
    spark, awkward_files, capsys
):
    report_df = bad_data_drill(spark, awkward_files)
    report_rows = report_df.collect()
    report_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sum(row.dead_lettered for row in report_rows) > 0
    assert [row.misrouted for row in report_rows] == [0] * 7


@pytest.fixture
def write(monkeypatch) -> Mock:
    """Spy on `append_parquet` to record dead-letter writes."""
    monkeypatch.setattr(
        dead_letters, "append_parquet", Mock(wraps=dead_letters.append_parquet)
    )
    return dead_letters.append_parquet


def test_batches_with_interleaved_offsets_are_deduplicated_without_broadcast(
    spark, folder, write, capsys
):
    sink = FileDeadLetterSink(spark, folder)
    assert send(spark, sink, (0, 1), (0, 3), (0, 5)) == 3
    assert send(spark, sink, (0, 2), (0, 3), (0, 4)) == 2
    write.call_args.args[0].explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(sink.stored().select(*KAFKA_POSITION_COLUMNS).collect()) == [
        (0, offset) for offset in range(1, 6)
    ]


def test_small_batch_against_large_sink_broadcasts_only_batch_keys(
    spark, folder, write, capsys
):
    sink = FileDeadLetterSink(spark, folder)
    assert send(spark, sink, *((0, offset) for offset in range(1, 101))) == 100
    assert send(spark, sink, (0, 0), (0, 1)) == 1
    write.call_args.args[0].explain()
    broadcast_joins = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert ["LeftSemi" in join for join in broadcast_joins] == [True]


@pytest.mark.parametrize("days", [1, 3])
def test_write_task_and_file_counts_match_number_of_days(spark, folder, write, days):
    messages = [
        message(offset, None) | {"kafka_ts": AS_OF - timedelta(days=offset % days)}
        for offset in range(12)
    ]
    rejected_df = make_df(spark, messages, schemas.MESSAGES).withColumn(
        "errors", F.lit("bad_magic_byte")
    )
    sink = FileDeadLetterSink(spark, folder)
    assert sink.send(rejected_df, TOPIC, AS_OF) == 12
    assert write.call_args.args[0].rdd.getNumPartitions() == days
    assert len(sink.stored().inputFiles()) == days
