"""Tests for the physical plan properties that keep jobs fast on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from claimgate.operators import dedupe, joins
from claimgate.plans import discover_jobs
from claimgate.plans.claims.events import clean_events
from claimgate.scratch import materialize
from claimgate.session import repartition_small_scan
from claimgate.sources.extract import Extract

JOBS = discover_jobs()


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_validation_uses_no_python_udfs_or_shuffles(spark, awkward, plan_of):
    plan = plan_of(JOBS["validate_claims"](spark, awkward))
    assert not re.search("Python|Exchange", plan)


@pytest.mark.parametrize(
    "name",
    ["check_messages", "decode_multi_version", "rejection_share", "split_claims"],
)
def test_each_message_is_decoded_once(spark, awkward, plan_of, name):
    assert plan_of(JOBS[name](spark, awkward)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name", ["dead_letter_daily_codes", "poison_payloads", "batch_time_model"]
)
def test_json_is_parsed_once(spark, awkward, plan_of, name):
    assert plan_of(JOBS[name](spark, awkward)).count("from_json") == 1


def test_reports_prune_unused_columns(spark, awkward, plan_of):
    assert "raw_value" not in plan_of(JOBS["offset_gaps"](spark, awkward))


def test_partial_deduplication_runs_before_shuffle(spark, awkward, plan_of):
    extract = Extract(spark, awkward)
    new_df = dedupe.get_new_records(
        extract.intake, extract.stored, ["claim_event_id"], ["kafka_ts"]
    )
    for plan in map(plan_of, (clean_events(extract.stored, "claim_id"), new_df)):
        assert plan.count("Exchange") == 1
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan
        )


@pytest.mark.parametrize(
    ("batch_rows", "broadcasts"),
    [(100, 1), (joins.MAX_BROADCAST_KEYS + 1, 0), (None, 0)],
)
def test_batch_is_broadcast_only_when_known_to_be_small(
    spark, awkward, plan_of, batch_rows, broadcasts
):
    extract = Extract(spark, awkward)
    filtered_df = joins.narrow_to(
        extract.stored, extract.intake, ["claim_event_id"], batch_rows
    )
    assert plan_of(filtered_df).count("BroadcastExchange") == broadcasts


@pytest.mark.parametrize(
    ("rows", "files", "shuffles"), [(100, 1, 0), (100_000, 1, 1), (100_000, 8, 0)]
)
def test_only_large_scans_with_few_partitions_are_repartitioned(
    spark, plan_of, rows, files, shuffles
):
    scan_df = materialize(spark.range(rows, numPartitions=files))
    assert (
        plan_of(repartition_small_scan(scan_df, ["id"])).count("Exchange") == shuffles
    )


@pytest.mark.parametrize(
    ("text_bytes", "broadcasts"), [(10, 1), (joins.MAX_BROADCAST_BYTES // 64, 0)]
)
def test_lookup_broadcast_depends_on_in_memory_size(
    spark, plan_of, session_settings, text_bytes, broadcasts
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(64).selectExpr(
        "id", f"repeat(CAST(id % 10 AS STRING), {text_bytes}) AS text"
    )
    assert (
        plan_of(joins.lookup_join(spark.range(100), lookup_df, ["id"], ["id"])).count(
            "BroadcastExchange"
        )
        == broadcasts
    )
