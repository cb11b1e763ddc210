"""Test jobs on small synthetic datasets against hand-calculated expected results."""

import json
import math
from datetime import UTC, date, datetime, timedelta

import pytest

from claimgate.contracts.claims import APPROVED, DENIED, SUBMITTED
from claimgate.plans import discover_jobs
from claimgate.sources.extract import AS_OF
from tests import extracts
from tests.compare import assert_same_rows
from tests.extracts import FOREIGN_CONTRACT, V1, V2, claim, encode, letter, message

JOBS = discover_jobs()
MARCH = date(2026, 3, 1)
JANUARY = date(2026, 1, 1)


def hour(hours: float, seconds: float = 0) -> datetime:
    """Return a timestamp relative to midnight UTC on Monday, 2026-03-02, eight days before the `AS_OF` date."""
    return datetime(2026, 3, 2, tzinfo=UTC) + timedelta(hours=hours, seconds=seconds)


def stored(*overrides: dict) -> list[dict]:
    """Build table rows or intake records, each with a unique event ID and offset unless overridden."""
    defaults = {
        "event_ts": hour(0),
        "ingested_at": hour(9),
        "kafka_ts": hour(9),
        "kafka_partition": 0,
    }
    return [
        claim(claim_event_id=f"e{i}", kafka_offset=i, **defaults) | fields
        for i, fields in enumerate(overrides)
    ]


def sent(*overrides: dict) -> list[dict]:
    """Build `stored` rows as Kafka messages keyed by member ID. A `contract` override selects the writer schema."""
    return [
        {"msg_key": row["member_id"], "raw_value": encode(row, row.get("contract", V2))}
        | row
        for row in stored(*overrides)
    ]


def build_dlq_rows(*payloads: str) -> list[dict]:
    return [
        {"dlq_offset": offset, "dlq_ts": AS_OF, "letter": payload}
        for offset, payload in enumerate(payloads)
    ]


def build_log_rows(*batches: dict) -> list[dict]:
    return [
        {"log_name": "log", "line_no": i, "line_text": json.dumps(batch)}
        for i, batch in enumerate(batches, 1)
    ]


def build_claim_event(
    claim_id: str, status: str, hours: float, amount: float = 100.0, **overrides
) -> dict:
    return {
        "claim_id": claim_id,
        "claim_status": status,
        "event_ts": hour(hours),
        "claim_amount": amount,
    } | overrides


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a helper for asserting a job's output rows.

    The helper compares all columns unless `columns` specifies a space-separated subset.
    """

    def write_tables(**tables: list[dict]):
        data_dir = extracts.write(tmp_path, **tables)

        def assert_output(
            job_name: str, expected: list[tuple], columns: str = "*", **job_kwargs
        ) -> None:
            result_df = JOBS[job_name](spark, data_dir, **job_kwargs).select(
                *columns.split()
            )
            assert_same_rows(
                result_df,
                [dict(zip(result_df.columns, row, strict=True)) for row in expected],
            )

        return assert_output

    return write_tables


OTHER_PROVIDER_AND_DATE = {"provider_id": "PRV2", "service_date": date(2026, 1, 31)}
SAMPLE_CLAIM_EVENTS = stored(
    build_claim_event("A", SUBMITTED, 0),
    build_claim_event("A", DENIED, 2),
    build_claim_event("A", APPROVED, 6, 80.0),
    build_claim_event("B", SUBMITTED, 3),
    build_claim_event("B", SUBMITTED, 4, 120.0),
    build_claim_event("C", SUBMITTED, 1, 50.0, **OTHER_PROVIDER_AND_DATE),
    build_claim_event("C", APPROVED, 5, 20.0, **OTHER_PROVIDER_AND_DATE),
    build_claim_event("D", APPROVED, 7, 30.0, member_id="MBR2", diagnosis_code="I10"),
    build_claim_event("a later copy", DENIED, 8, claim_event_id="e0"),
    build_claim_event("without an amount", SUBMITTED, 8, None),
)
EXPECTED_CLAIM_REPORTS = {
    "claim_status_history": [
        ("A", 1, SUBMITTED, hour(0), hour(2), 1, 100.0),
        ("A", 2, DENIED, hour(2), hour(6), 1, 100.0),
        ("A", 3, APPROVED, hour(6), None, 1, 80.0),
        ("B", 1, SUBMITTED, hour(3), None, 2, 120.0),
        ("C", 1, SUBMITTED, hour(1), hour(5), 1, 50.0),
        ("C", 2, APPROVED, hour(5), None, 1, 20.0),
        ("D", 1, APPROVED, hour(7), None, 1, 30.0),
    ],
    "status_transitions": [
        ("START", SUBMITTED, 3, 0.75, None),
        ("START", APPROVED, 1, 0.25, None),
        (SUBMITTED, DENIED, 1, 1 / 3, 2.0),
        (SUBMITTED, SUBMITTED, 1, 1 / 3, 1.0),
        (SUBMITTED, APPROVED, 1, 1 / 3, 4.0),
        (DENIED, APPROVED, 1, 1.0, 4.0),
    ],
    "open_claim_aging": [("PRV1", "8-14", 1, 120.0, 8)],
    "provider_decision_report": [
        ("PRV1", 2, 200.0, 1, 1, 1.0, 1, 2.0),
        ("PRV2", 1, 50.0, 1, 0, 0.0, 0, 4.0),
    ],
    "reporting_lag_triangle": [
        (date(2026, 2, 23), 0, 3, 230.0, 230.0, 1.0),
        (date(2026, 1, 26), 4, 1, 50.0, 50.0, 1.0),
    ],
    "approved_amount_rollup": [
        (3, MARCH, "E", "E11.9", 1, 1, 80.0),
        (3, MARCH, "I", "I10", 1, 1, 30.0),
        (3, JANUARY, "E", "E11.9", 1, 1, 20.0),
        (2, MARCH, "E", None, 1, 1, 80.0),
        (2, MARCH, "I", None, 1, 1, 30.0),
        (2, JANUARY, "E", None, 1, 1, 20.0),
        (1, MARCH, None, None, 2, 2, 110.0),
        (1, JANUARY, None, None, 1, 1, 20.0),
        (0, None, None, None, 3, 2, 130.0),
    ],
    "duplicate_billing": [("B", "A", 100.0, True, 3.0)],
    "member_rolling_amount": [
        ("MBR1", date(2026, 1, 31), 20.0, 1, 20.0, 20.0),
        ("MBR1", MARCH, 80.0, 2, 100.0, 100.0),
        ("MBR2", MARCH, 30.0, 1, 30.0, 30.0),
    ],
    "top_providers_by_diagnosis": [
        ("E11.9", 1, "PRV1", 1, 80.0, 0.8),
        ("E11.9", 2, "PRV2", 1, 20.0, 0.2),
        ("I10", 1, "PRV1", 1, 30.0, 1.0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_CLAIM_REPORTS)
def test_claim_reports_match_expected_rows(given, name):
    given(claim_events=SAMPLE_CLAIM_EVENTS)(name, EXPECTED_CLAIM_REPORTS[name])


def test_sequence_checks_flag_inconsistent_claims(given):
    events = stored(
        build_claim_event("sound", SUBMITTED, 0),
        build_claim_event("sound", APPROVED, 0),
        build_claim_event("unasked", DENIED, 0),
        build_claim_event("generous", SUBMITTED, 1),
        build_claim_event("generous", APPROVED, 0, 100.01),
        build_claim_event("moved", SUBMITTED, -25),
        build_claim_event("moved", DENIED, 0, provider_id="PRV2", diagnosis_code="I10"),
    )
    expected = [
        ("unasked", 1, "never_submitted"),
        ("generous", 2, "decided_before_submission,approved_above_billed"),
        ("moved", 2, "submitted_before_service,provider_changed,service_changed"),
    ]
    given(claim_events=events)("claim_sequence_checks", expected)


def test_id_variants_map_to_most_frequent_spelling(given):
    members = ["mbr1", "mbr1", " MBR1\n", "MBR 1", "É1", "é1"]
    events = stored(
        *({"member_id": member} for member in members),
        {"member_id": "x", "provider_id": "prv1"},
    )
    expected = [
        ("member_id", " MBR1\n", 1, "mbr1", 2),
        ("provider_id", "prv1", 1, "PRV1", 6),
    ]
    given(claim_events=events)("id_spelling_variants", expected)


def test_only_formatting_errors_are_repairable(given):
    codes = ["e11.9\n", "R４２", "S72001A", "11.9", "I10"]
    statuses = [
        {"claim_status": "pending review"},
        {"claim_status": "denied", "claim_amount": 0.0},
    ]
    assert_output = given(
        claim_intake=stored(*({"diagnosis_code": code} for code in codes), *statuses)
        * 2
    )
    fixes = [
        (0, APPROVED, "E11.9"),
        (1, APPROVED, "R42"),
        (2, APPROVED, "S72.001A"),
        (5, "PENDING_REVIEW", "E11.9"),
    ]
    assert_output(
        "repairable_records", fixes, "kafka_offset claim_status diagnosis_code"
    )


def test_limit_change_only_affects_records_passing_other_rules(given):
    future = {"event_ts": AS_OF + timedelta(seconds=600)}
    high_amount = {"claim_amount": 2e6}
    assert_output = given(
        claim_intake=stored(
            {}, future, high_amount, future | high_amount, {"claim_amount": None}
        )
        * 2
    )
    expected = [
        ("max_amount", 100, 0, 0, 1),
        ("max_amount", 2_000_000, 2, 1, 0),
        ("max_skew_seconds", 600, 2, 1, 0),
    ]
    assert_output("rule_limit_impact", expected, amounts=[100, 2_000_000], skews=[600])


def test_flags_providers_inactive_for_five_times_their_typical_interval(given):
    hours = {"quiet": [0, 2, 4], "slow": [0, 3, 6], "busy": [12, 13, 14], "new": [0, 1]}
    events = stored(
        *(
            {"provider_id": name, "ingested_at": hour(h)}
            for name, times in hours.items()
            for h in times
        )
    )
    given(claim_events=events)(
        "silent_providers", [("quiet", 3, hour(4), 2.0, 10.0, 5.0)], min_events=3
    )


def test_reports_schema_adoption_by_provider_and_hour(given):
    cases = [
        ("done", V1, 0),
        ("done", V2, 1),
        ("mixed", V2, 1),
        ("mixed", V1, 1),
        ("behind", V1, 1),
    ]
    messages = sent(
        *(
            {"provider_id": name, "contract": contract, "kafka_ts": hour(h)}
            for name, contract, h in cases
        )
    )
    invalid_messages = [message(8, encode(claim(), FOREIGN_CONTRACT)), message(9, None)]
    assert_output = given(
        claim_messages=[
            *messages,
            *(msg | {"kafka_ts": hour(2)} for msg in invalid_messages),
        ]
    )
    expected_statuses = [
        ("done", 1, 1, hour(0), hour(1), "upgraded"),
        ("mixed", 1, 1, hour(1), hour(1), "mixed"),
        ("behind", 1, 0, hour(1), None, "not_started"),
    ]
    expected_adoption = [
        (hour(0), 7, 1, "older", 1, 1.0),
        (hour(1), 7, 1, "older", 2, 0.5),
        (hour(1), 12, 2, "latest", 2, 0.5),
        (hour(2), 9, None, "foreign", 1, 0.5),
        (hour(2), -1, None, "unframed", 1, 0.5),
    ]
    assert_output("provider_upgrade_status", expected_statuses)
    assert_output("schema_adoption", expected_adoption)


def test_reports_only_positive_clock_skew(given):
    skews = [
        ("fast", -5),
        ("fast", 10),
        ("fast", 300),
        ("fast", 301),
        ("fast", 900),
        ("exact", 0),
    ]
    messages = sent(
        *(
            {"provider_id": name, "event_ts": hour(9, skew_seconds)}
            for name, skew_seconds in skews
        )
    )
    given(claim_messages=messages)("sender_clock_skew", [("fast", 5, 4, 2, 300.5, 900)])


def test_classifies_claims_split_across_partitions(given):
    cases = {
        "renamed": {"member_id": "MBR2"},
        "unkeyed": {"msg_key": None},
        "widened": {},
    }
    base_rows = ({"claim_id": name} for name in [*cases, "whole", "whole"])
    messages = sent(
        *base_rows,
        *(
            {"claim_id": name, "kafka_partition": 1} | fields
            for name, fields in cases.items()
        ),
    )
    expected = [
        ("renamed", 2, 2, 0, "member_changed"),
        ("unkeyed", 2, 2, 1, "wrong_key"),
        ("widened", 2, 2, 0, "partitioner"),
    ]
    given(claim_messages=messages)("split_claims", expected)


def test_reports_consumer_lag_backlog_expiry_and_partition_skew(given):
    def make_msg(
        offset: int, ttl_seconds: int, partition: int = 0, key: str | None = "b"
    ) -> dict:
        kafka_ts = AS_OF - timedelta(days=7, seconds=-ttl_seconds)
        return message(offset, b"12345", partition) | {
            "kafka_ts": kafka_ts,
            "msg_key": key,
        }

    messages = [
        make_msg(0, -99),
        make_msg(1, 100, key="a"),
        make_msg(5, 200, key=None),
        make_msg(0, 4000, 1),
        make_msg(1, -1, 1),
    ]
    assert_output = given(claim_messages=messages, claim_events=stored({}))
    assert_output(
        "consumer_lag",
        [(0, 0, 5, 2, 10, 7 * 86400 - 100), (1, None, 1, 2, 10, 7 * 86400 + 1)],
    )
    one_hour = timedelta(hours=1)
    expected = [
        (AS_OF - one_hour, 1, 1, -1, None),
        (AS_OF, 2, 3, 100, 0.03),
        (AS_OF + one_hour, 1, 4, 4000, 0.001),
    ]
    assert_output("backlog_expiry", expected)
    assert_output(
        "partition_skew",
        [(0, 3, 15, 1, 2, "a", 1 / 3, 1.2), (1, 2, 10, 0, 1, "b", 1.0, 0.8)],
    )


def test_reports_duplicate_and_late_events(given):
    assert_output = given(
        claim_messages=sent(
            {"event_ts": hour(1), "kafka_ts": hour(1, 59)},
            {"event_ts": hour(0), "kafka_ts": hour(2)},
            {"claim_event_id": "e0", "event_ts": hour(1), "kafka_ts": hour(3)},
            {
                "claim_event_id": "e0",
                "event_ts": hour(1),
                "kafka_ts": hour(48),
                "claim_amount": 7.0,
            },
        )
    )
    assert_output("conflicting_duplicates", [("e0", 3, 2, "claim_amount", 0, 0)])
    assert_output("event_disorder", [("minute", 1, 0, 0.5), ("day", 1, 1, 0.5)])
    assert_output("horizon_sizing", [(0, 1, 1, 0.5), (2, 1, 0, 1.0)])


def test_load_jobs_handle_new_changed_duplicate_and_invalid_records(given):
    feed = stored(
        {},
        {"claim_amount": 5.0},
        {"claim_amount": 2.0},
        {"claim_event_id": "e2"},
        {"claim_id": " "},
    )
    assert_output = given(
        claim_events=stored({}, {"event_ts": AS_OF}), claim_intake=feed
    )
    preview = [
        ("identical", None, 1, 125.5),
        ("changed", "claim_amount,event_ts", 1, 5.0),
        ("new", None, 1, 2.0),
    ]
    assert_output("intake_load_preview", preview)
    load_summary = [
        ("stored", APPROVED, 3, 132.5),
        ("repeat", APPROVED, 1, 125.5),
        ("rejected", "ANY", 1, None),
    ]
    assert_output("load_intake_with_quarantine", load_summary)
    assert_output(
        "merge_with_horizon", [("e0", 0), ("e2", 2)], "claim_event_id kafka_offset"
    )
    assert_output(
        "evolve_claims_table",
        [("e0", 125.5), ("e1", 125.5), ("e2", 2.0)],
        "claim_event_id claim_amount",
    )
    tiers = [("archive", "e0"), ("live", "e1"), ("archive", "e2")]
    assert_output("archive_old_events", tiers, "tier claim_event_id", retention_days=7)
    assert_output(
        "claim_state_upsert",
        [("CLM1", "e1", 3, "updated")],
        "claim_id last_event_id events change_kind",
    )


def test_reports_data_quality_of_unvalidated_intake(given):
    feed = stored(
        {"claim_status": DENIED},
        {"provider_id": " ", "claim_id": " é"},
        {"provider_id": None},
    )
    assert_output = given(claim_intake=feed, claim_events=stored({}))
    assert_output(
        "provider_quality_scorecard",
        [("PRV1", 1, 0, 0.0, None, 0), ("", 2, 2, 1.0, "missing_provider_id", 2)],
    )
    status_drift = [
        ("status", APPROVED, 1, 0, math.log(2) / 3),
        ("status", DENIED, 0, 1, math.log(2) / 3),
    ]
    assert_output(
        "intake_drift",
        [*status_drift, ("diagnosis", "E", 1, 1, 0.0), ("amount", "100", 1, 1, 0.0)],
    )
    profile = [
        ("claim_event_id", 3, 0, 3, 0, 0, 0, 2),
        ("claim_id", 3, 0, 2, 0, 1, 1, 4),
        ("member_id", 3, 0, 1, 0, 0, 0, 4),
        ("provider_id", 3, 1, 2, 1, 0, 0, 4),
        ("claim_status", 3, 0, 2, 0, 0, 0, 8),
        ("diagnosis_code", 3, 0, 1, 0, 0, 0, 5),
        ("place_of_service", 3, 3, 0, 0, 0, 0, None),
        *(
            (name, 3, 0, 1, None, None, None, None)
            for name in ("claim_amount", "service_date", "event_ts")
        ),
    ]
    assert_output("intake_field_profile", profile)


def test_ingest_jobs_handle_mixed_schema_versions_and_duplicates(given):
    after_upgrade = {"kafka_ts": hour(72)}
    messages = sent(
        {}, {"contract": V1}, after_upgrade | {"claim_event_id": "e1"}, after_upgrade
    )
    assert_output = given(claim_messages=messages, claim_events=stored({}))
    columns = "claim_event_id kafka_offset"
    assert_output("batch_backfill_claims", [("e1", 2), ("e3", 3)], columns)
    assert_output("stream_contract_upgrade", [("e1", 1), ("e3", 3)], columns)
    assert_output(
        "stream_ingest_restart", [("e0", 0), ("e1", 2), ("e3", 3), (None, 1)], columns
    )


def test_reports_runs_overload_periods_and_phase_durations_from_progress_log(given):
    batches = [(0, 6000, 50_000), (1, 7000, 10), (1, 5001, 20), (0, 5000, 0)]
    lines = (
        {
            "ts": i * i,
            "batch_id": batch_id,
            "num_input_rows": rows,
            "duration_ms": {"triggerExecution": ms, "write": 9},
        }
        for i, (batch_id, ms, rows) in enumerate(batches)
    )
    assert_output = given(progress_lines=build_log_rows(*lines))
    runs = [
        (1, "first", 2, 0, 1, 50_010, None),
        (3, "retry", 1, 1, 1, 20, 3.0),
        (4, "reset", 1, 0, 0, 0, 5.0),
    ]
    assert_output("progress_runs", [("log", *run) for run in runs])
    assert_output("progress_overload_spells", [("log", 1, 3, 3, 50_030, 1, 3001)])
    phases = [
        ("triggerExecution", 3, 18_001, 7000, 6000.0, 1.0),
        ("write", 3, 27, 9, 9.0, 27 / 18_001),
    ]
    assert_output("progress_phase_times", [("log", *phase) for phase in phases])


FAILED_AT = datetime(2026, 3, 1, tzinfo=UTC)
EARLY_EVENTS = sent(
    {},
    {"contract": V1},
    {"event_ts": AS_OF + timedelta(seconds=301)},
    {"contract": V1, "claim_amount": 0.0},
)
EARLY_DLQ_ROWS = build_dlq_rows(
    *(
        letter(row["raw_value"], kafka_offset=row["kafka_offset"])
        for row in EARLY_EVENTS
    )
)
