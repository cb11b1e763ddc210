"""Test that sketches, samples and approximate reports stay within their error bounds of the exact results."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from claimgate.contracts.claims import DECISION_STATUSES, EVENT_ID, SUBMITTED
from claimgate.plans.claims.audit import audit_sample, sample_decisions
from claimgate.plans.claims.spending import PRICE_PERCENTILES, approx_amount_quantiles
from claimgate.plans.table.health import table_health_report
from claimgate.plans.table.sketches import (
    SKETCH_COLUMNS,
    approx_distinct_counts,
    approx_seen_filter,
)
from claimgate.plans.topic.traffic import approx_hot_keys
from claimgate.sources.extract import Extract
from tests.compare import group_rows, collect_rows, sql_rows, table_rows


def assert_near_rank(
    value, sorted_values: list, quantile: float, tolerance: float
) -> None:
    """Assert that `value` occurs at a relative rank within `tolerance` of `quantile`, allowing one extra position."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    allowed_error = tolerance * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - allowed_error
        <= quantile * len(sorted_values)
        <= max_rank + allowed_error
    )


def test_health_report(spark, data_dir):
    events = table_rows(data_dir, "claim_events")
    summary, *status_rows = sorted(
        collect_rows(table_health_report(spark, data_dir)),
        key=lambda row: row["report_row"],
    )
    assert (
        summary["report_row"],
        summary["claim_status"],
        summary["total_amount"],
    ) == (0, None, None)
    assert summary["claims"] == len(events)
    assert summary["distinct_events"] == len({row[EVENT_ID] for row in events} - {None})
    assert summary["snapshots"] == len(table_rows(data_dir, "table_commits"))
    timestamped_events = (row for row in events if row["event_ts"])
    lag_seconds = sorted(
        math.floor(r["ingested_at"].timestamp()) - math.floor(r["event_ts"].timestamp())
        for r in timestamped_events
    )
    for name, quantile in (("p50", 0.5), ("p95", 0.95)):
        if lag_seconds:
            assert_near_rank(summary[name], lag_seconds, quantile, 0.001)
        else:
            assert summary[name] is None

    by_status = group_rows(events, "claim_status")
    expected_order = sorted(
        by_status, key=lambda status: (-len(by_status[status]), status is None, status)
    )
    assert [(row["report_row"], row["claim_status"]) for row in status_rows] == list(
        enumerate(expected_order, 1)
    )
    for row in status_rows:
        amounts = [
            r["claim_amount"]
            for r in by_status[row["claim_status"]]
            if r["claim_amount"] is not None
        ]
        assert row["claims"] == len(by_status[row["claim_status"]])
        assert row["total_amount"] == (
            pytest.approx(sum(amounts), abs=0.0051, nan_ok=True) if amounts else None
        )


def test_approx_amount_quantiles(spark, data_dir):
    submitted = (
        row
        for row in sql_rows(data_dir, "clean_events")
        if row["claim_status"] == SUBMITTED
    )
    by_code = group_rows(submitted, "diagnosis_code")
    estimates = collect_rows(approx_amount_quantiles(spark, data_dir))
    assert sorted(row["diagnosis_code"] for row in estimates) == sorted(by_code)
    for row in estimates:
        amounts = sorted(
            event["claim_amount"] for event in by_code[row["diagnosis_code"]]
        )
        assert (row["events"], row["min_amount"], row["max_amount"]) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for percentile in PRICE_PERCENTILES:
            assert_near_rank(row[f"p{percentile}"], amounts, percentile / 100, 0.01)


def test_approx_distinct_counts(spark, data_dir):
    events = [
        row | {"day": row["ingested_at"].date()}
        for row in table_rows(data_dir, "claim_events")
    ]
    first_day = min((row["day"] for row in events), default=None)
    by_period = (
        group_rows(events, lambda row: ("day", row["day"]))
        | group_rows(
            events, lambda row: ("week", row["day"] - timedelta(row["day"].weekday()))
        )
        | group_rows(events, lambda row: ("all", first_day))
    )
    estimates = collect_rows(approx_distinct_counts(spark, data_dir))
    assert sorted((row["grain"], row["period_start"]) for row in estimates) == sorted(
        by_period
    )
    for row in estimates:
        period_events = by_period[row["grain"], row["period_start"]]
        assert row["row_count"] == len(period_events)
        for name, column in SKETCH_COLUMNS.items():
            exact_count = len({r[column] for r in period_events} - {None})
            assert abs(row[name] - exact_count) <= (
                0.05 * exact_count + 2 if exact_count else 0
            )


def test_approx_hot_keys(spark, data_dir):
    event_sources = dict.fromkeys(
        ("member_id", "provider_id", "diagnosis_code"), "claim_events"
    )
    table_by_field = {"msg_key": "claim_messages"} | event_sources
    estimates_by_field = group_rows(
        collect_rows(approx_hot_keys(spark, data_dir)), "field_name"
    )
    assert estimates_by_field.keys() <= table_by_field.keys()
    for field, table in table_by_field.items():
        counts = Counter(
            row[field] for row in table_rows(data_dir, table) if row[field] is not None
        )
        total, hot_keys = counts.total(), estimates_by_field.get(field, [])
        assert {value for value, count in counts.items() if count >= 0.01 * total} <= {
            row["hot_value"] for row in hot_keys
        }
        for row in hot_keys:
            assert row["total"] == total
            assert counts[row["hot_value"]] >= 0.005 * total
            assert (
                abs(row["estimated_count"] - counts[row["hot_value"]]) <= 0.005 * total
            )


def test_seen_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, data_dir
):
    stored_ids, incoming_ids = (
        {row[EVENT_ID] for row in table_rows(data_dir, name)}
        for name in ("claim_events", "claim_intake")
    )
    results = approx_seen_filter(spark, data_dir).collect()
    assert sorted(event_id for event_id, _ in results) == sorted(incoming_ids - {None})
    assert all(seen is True for event_id, seen in results if event_id in stored_ids)
    assert (
        sum(seen for event_id, seen in results if event_id not in stored_ids)
        <= 0.02 * len(incoming_ids - stored_ids) + 5
    )


def test_audit_sample_is_uniform_within_strata(spark, data_dir):
    decisions = (
        row
        for row in sql_rows(data_dir, "clean_events")
        if row["claim_status"] in DECISION_STATUSES
    )
    strata = group_rows(
        decisions, lambda row: (row["claim_status"], row["diagnosis_code"][:1])
    )
    samples = group_rows(
        collect_rows(audit_sample(spark, data_dir)),
        lambda row: (row["claim_status"], row["diagnosis_letter"]),
    )
    assert samples.keys() == strata.keys()
    ranks_by_column = {"event_ts": [], "claim_amount": [], EVENT_ID: []}
    for stratum, rows in samples.items():
        events, sampled_amounts = strata[stratum], {
            row[EVENT_ID]: row["claim_amount"] for row in rows
        }
        assert sorted(row["draw_no"] for row in rows) == list(
            range(1, min(len(events), 25) + 1)
        )
        assert {(row["stratum_size"], row["weight"]) for row in rows} == {
            (len(events), len(events) / len(sampled_amounts))
        }
        assert (
            sampled_amounts.items()
            <= {event[EVENT_ID]: event["claim_amount"] for event in events}.items()
        )
        for column, relative_ranks in ranks_by_column.items():
            ranked = enumerate(
                sorted(events, key=lambda event: (event[column], event[EVENT_ID]))
            )
            relative_ranks += [
                (rank + 0.5) / len(events)
                for rank, event in ranked
                if event[EVENT_ID] in sampled_amounts
            ]
    for relative_ranks in filter(None, ranks_by_column.values()):
        assert abs(statistics.mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
            len(relative_ranks)
        )


def test_audit_sample_depends_on_seed_but_not_row_order_or_partitioning(spark, awkward):
    events_df = Extract(spark, awkward).stored
    baseline, shuffled, reseeded = (
        sorted(sample_decisions(df, 5, seed).collect())
        for df, seed in (
            (events_df, 1),
            (events_df.orderBy(F.desc("event_ts")).repartition(5), 1),
            (events_df, 2),
        )
    )
    assert baseline == shuffled != reseeded
