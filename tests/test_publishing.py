"""Tests for publishing, fault injection and the bad-data drill."""

import json
import math
import time
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from claimgate.contracts.claims import KAFKA_POSITION_COLUMNS, STATUSES
from claimgate.operators.publishing import FAULT_KINDS, NO_FAULT, Faults, rate_limit
from claimgate.plans.gate.publishing import inject_faults, publish, publish_claims
from claimgate.plans.ingestion.drills import bad_data_drill
from claimgate.sources import schemas
from claimgate.sources.extract import AS_OF, Extract
from claimgate.sources.topics import FileTopic
from tests.compare import (
    assert_same_rows,
    group_rows,
    collect_rows,
    sql_rows,
    table_rows,
)
from tests.extracts import V2, claim, encode, make_df

FIELD_FAULTS = {
    NO_FAULT: lambda record: {},
    "negative_amount": lambda record: {"claim_amount": -record["claim_amount"]},
    "bad_diagnosis": lambda record: {"diagnosis_code": "not-a-code"},
    "future_service_date": lambda record: {"service_date": date(2026, 4, 9)},
}
FAULT_ERROR_CODES = {
    NO_FAULT: None,
    "negative_amount": "invalid_claim_amount",
    "bad_diagnosis": "invalid_diagnosis_code",
    "future_service_date": "service_date_in_future",
    "garbage_bytes": "bad_magic_byte",
    "json_text": "bad_magic_byte",
    "unknown_schema_id": "schema_id_mismatch",
}


def position(row: dict) -> tuple:
    return tuple(row[name] for name in KAFKA_POSITION_COLUMNS)


def fits(record: dict) -> bool:
    return record["claim_status"] in STATUSES and all(
        record[name] is not None for name in schemas.CLAIM.names
    )


def valid_by_position(data_dir: str) -> dict[tuple, dict]:
    valid_positions = {
        position(row)
        for row in sql_rows(data_dir, "validate_claims")
        if not row["errors"]
    }
    return {
        position(row): row
        for row in table_rows(data_dir, "claim_intake")
        if position(row) in valid_positions
    }


def assert_uniform_faults(
    counts: dict[str, int], num_records: int, ratio: float
) -> None:
    expected = num_records * ratio / len(FAULT_KINDS)
    assert all(
        abs(counts.get(kind, 0) - expected) <= 5 * math.sqrt(expected) + 1
        for kind in FAULT_KINDS
    )


def test_published_bytes_match_reference_encoding(spark, data_dir):
    records = filter(fits, table_rows(data_dir, "claim_intake"))
    expected = [
        {"msg_key": record["member_id"], "value_hex": encode(record).hex().upper()}
        for record in records
    ]
    assert_same_rows(publish_claims(spark, data_dir), expected)


def test_publish_partitions_by_member_and_quarantines_failed_records(
    spark, awkward, folder
):
    records = table_rows(awkward, "claim_intake")
    topic = FileTopic(spark, folder / "topic").create()
    for _ in range(2):
        result = publish(Extract(spark, awkward).intake, V2, topic, folder / "aside")
    assert (result.produced, result.failed) == (
        sum(map(fits, records)),
        sum(not fits(row) for row in records),
    )
    assert spark.read.parquet((folder / "aside").path).count() == 2 * result.failed
    messages = collect_rows(topic.read())
    assert len(set(map(position, messages))) == 2 * result.produced
    for rows in group_rows(messages, "kafka_partition").values():
        assert sorted(row["kafka_offset"] for row in rows) == list(range(len(rows)))
    assert all(
        len({row["kafka_partition"] for row in rows}) == 1
        for rows in group_rows(messages, "msg_key").values()
    )


@pytest.mark.parametrize("ratio", [0.02, 0.6])
def test_each_payload_matches_its_fault_kind(spark, data_dir, ratio):
    records = valid_by_position(data_dir)
    messages = collect_rows(inject_faults(spark, data_dir, faults=Faults(ratio)))
    assert sorted(map(position, messages)) == sorted(records)
    assert_uniform_faults(
        Counter(row["fault_kind"] for row in messages), len(records), ratio
    )
    for row in messages:
        record = records[position(row)]
        kind = row["fault_kind"]
        payload = bytes.fromhex(row["value_hex"])
        assert row["msg_key"] == (record["member_id"] if kind == NO_FAULT else "bad")
        if kind in FIELD_FAULTS:
            assert payload == encode(record | FIELD_FAULTS[kind](record))
        elif kind == "garbage_bytes":
            assert (payload[0] > 0, len(payload)) == (True, 41)
        elif kind == "json_text":
            assert isinstance(json.loads(payload), dict)
        else:
            assert (payload[:5], len(payload)) == (b"\x00" + (987654).to_bytes(4), 35)


def test_fault_injection_is_deterministic_for_given_seed(spark):
    rows = [
        claim(claim_event_id=f"e{n}", kafka_partition=0, kafka_offset=n)
        for n in range(300)
    ]
    df = make_df(spark, rows, schemas.INTAKE)

    def inject(source_df, seed):
        messages = Faults(0.5, ["json_text", "garbage_bytes"], seed).to_messages(
            source_df, V2, AS_OF
        )
        return sorted(
            messages.select("kafka_offset", "fault_kind", "raw_value").collect()
        )

    assert (
        inject(df, 1)
        == inject(df.orderBy(F.desc("kafka_offset")).repartition(7), 1)
        != inject(df, 2)
    )
    assert {row.fault_kind for row in inject(df, 1)} == {
        NO_FAULT,
        "json_text",
        "garbage_bytes",
    }


@pytest.mark.parametrize(
    "settings",
    [{"ratio": 1.5}, {"ratio": 0.1, "kinds": ["typo"]}, {"ratio": 0.1, "kinds": []}],
)
def test_invalid_fault_settings_are_rejected(settings):
    with pytest.raises(ValueError, match="fault"):
        Faults(**settings)


def test_messages_are_dead_lettered_if_and_only_if_faulty(spark, data_dir):
    results = {row.fault_kind: row for row in bad_data_drill(spark, data_dir).collect()}
    records = valid_by_position(data_dir)
    assert results.keys() == FAULT_ERROR_CODES.keys()
    assert sum(row.messages for row in results.values()) == len(records)
    assert_uniform_faults(
        {kind: row.messages for kind, row in results.items()}, len(records), 0.05
    )
    for kind, row in results.items():
        dlq_count = 0 if kind == NO_FAULT else row.messages
        assert (row.dead_lettered, row.misrouted, row.errors) == (
            dlq_count,
            0,
            FAULT_ERROR_CODES[kind] if dlq_count else None,
        )


def test_rate_limit_throttles_without_dropping_messages(spark):
    messages = spark.range(60_000).selectExpr(
        "'key' AS msg_key", "CAST(CAST(id AS STRING) AS BINARY) AS raw_value"
    )
    start_time = time.monotonic()
    counts = (
        rate_limit(messages, rate=30_000)
        .agg(F.count("*"), F.count_distinct("raw_value"))
        .first()
    )
    assert counts == (60_000, 60_000)
    assert time.monotonic() - start_time >= 2
