"""Evaluate the models on held-out claims. All claims in this module are synthetic."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest

from claimgate.contracts.claims import (
    APPROVED,
    DECISION_STATUSES,
    DENIED,
    EVENT_ID,
    EVENT_ORDER,
    SUBMITTED,
)
from claimgate.plans.models.amounts import claim_amount_model
from claimgate.plans.models.denial_risk import (
    denial_risk_model,
    predict_denials,
    evaluate_predictions,
)
from claimgate.plans.models.features import CUTOFF
from claimgate.plans.models.segments import SEGMENT_FEATURES, provider_segments
from claimgate.plans.models.unusual import unusual_claims
from claimgate.sources.extract import AS_OF, Extract
from tests import extracts
from tests.compare import assert_same_rows, group_rows, collect_rows, sql_rows

OVERPRICED_CLAIM_ID = "c10"
DAYS_LATE = {"c20": 100, "c2999": 400}


def make_synthetic_events() -> list[dict]:
    """Generate claim events with provider and diagnosis effects, plus injected price and delay outliers."""
    rng, events = random.Random(7), []
    provider_effects, code_effects = (
        [rng.gauss(0, std) for _ in range(count)]
        for std, count in ((0.6, 60), (0.8, 20))
    )
    for i in range(3000):
        claim_id = f"c{i}"
        provider = rng.randrange(60)
        code = rng.randrange(20)
        submitted_at = CUTOFF + timedelta(hours=rng.randrange(-900, 300))
        log_amount = (
            5
            + provider_effects[provider]
            + code_effects[code]
            + rng.gauss(0, 0.3)
            + 4 * (claim_id == OVERPRICED_CLAIM_ID)
        )
        delay_days = DAYS_LATE.get(claim_id) or rng.randrange(1, 4)
        is_denied = rng.random() < 1 / (
            1 + math.exp(1 - 2 * provider_effects[provider])
        )
        claim_fields = {
            "claim_id": claim_id,
            "member_id": f"m{rng.randrange(500)}",
            "provider_id": f"p{provider}",
            "diagnosis_code": f"{'AB'[code % 2]}{code:02d}",
            "claim_amount": math.exp(log_amount),
            "service_date": submitted_at.date() - timedelta(delay_days),
            "kafka_partition": 0,
            "ingested_at": AS_OF,
        }
        for hours, status in enumerate((SUBMITTED, DENIED if is_denied else APPROVED)):
            event_fields = {
                EVENT_ID: f"e{len(events)}",
                "kafka_offset": len(events),
                "claim_status": status,
            }
            events.append(
                claim_fields
                | event_fields
                | {"event_ts": submitted_at + timedelta(hours=hours)}
            )
    lineage_only = {"kafka_partition": 1, "kafka_offset": 0, "ingested_at": AS_OF}
    return [
        *events,
        events[0],
        lineage_only,
        events[2] | lineage_only | {"kafka_offset": 1, "claim_amount": math.nan},
    ]


@pytest.fixture(scope="module")
def made_up(tmp_path_factory) -> str:
    return extracts.write(
        tmp_path_factory.mktemp("made-up"), claim_events=make_synthetic_events()
    )


@pytest.fixture(params=["made_up", "sample"])
def learnable(request) -> str:
    return request.getfixturevalue(request.param)


def submissions_since_cutoff(data_dir: str) -> dict[str, dict]:
    return {
        row["claim_id"]: row
        for row in sql_rows(data_dir, "submissions")
        if row["event_ts"] >= CUTOFF
    }


def roc_area(positives: list[float], negatives: list[float]) -> float:
    negatives = sorted(negatives)
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


def test_denial_risk_auc_and_calibration_on_holdout(spark, learnable):
    risk = {
        row.claim_id: row.denial_probability
        for row in denial_risk_model(spark, learnable).collect()
    }
    assert risk.keys() == submissions_since_cutoff(learnable).keys()
    decisions = (
        row
        for row in sql_rows(learnable, "clean_events")
        if row["claim_status"] in DECISION_STATUSES
    )
    outcomes = {
        claim_id: min(rows, key=lambda row: [row[name] for name in EVENT_ORDER])[
            "claim_status"
        ]
        for claim_id, rows in group_rows(decisions, "claim_id").items()
    }
    denied, approved = (
        [risk[c] for c in risk if outcomes.get(c) == status]
        for status in (DENIED, APPROVED)
    )
    assert roc_area(denied, approved) >= 0.7
    assert statistics.mean(denied + approved) == pytest.approx(
        len(denied) / len(denied + approved), abs=0.05
    )

    metrics = evaluate_predictions(
        predict_denials(Extract(spark, learnable).stored)
    ).first()
    assert metrics.roc_area == pytest.approx(roc_area(denied, approved), abs=0.002)


def test_amount_model_beats_geometric_mean_baseline_on_holdout(spark, learnable):
    rows = claim_amount_model(spark, learnable).collect()
    holdout = submissions_since_cutoff(learnable)
    assert {row.claim_id: row.claim_amount for row in rows} == {
        c: row["claim_amount"] for c, row in holdout.items()
    }
    train_amounts = (
        row["claim_amount"]
        for row in sql_rows(learnable, "submissions")
        if row["event_ts"] < CUTOFF
    )
    baseline = statistics.geometric_mean(train_amounts)
    error = math.hypot(*(math.log(row.excess_ratio) for row in rows))
    assert error <= 0.8 * math.hypot(
        *(math.log(row.claim_amount / baseline) for row in rows)
    )


@pytest.mark.parametrize(
    ("model", "prediction", "changed_status", "change"),
    [
        (denial_risk_model, "denial_probability", APPROVED, {"claim_status": DENIED}),
        (claim_amount_model, "expected_amount", SUBMITTED, {"claim_amount": 7.0}),
    ],
)
def test_post_cutoff_data_does_not_leak(
    spark, made_up, tmp_path, model, prediction, changed_status, change
):
    def should_change(event: dict) -> bool:
        return (
            event.get("claim_status") == changed_status and event["event_ts"] >= CUTOFF
        )

    changed_dir = extracts.write(
        tmp_path,
        claim_events=[
            e | change if should_change(e) else e for e in make_synthetic_events()
        ],
    )
    before, after = (
        dict(model(spark, path).select("claim_id", prediction).collect())
        for path in (made_up, changed_dir)
    )
    assert before == pytest.approx(after, rel=1e-6)


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize(
    "cutoff", [AS_OF - timedelta(5), extracts.EPOCH.replace(year=1000)]
)
def test_predictions_are_valid_with_little_or_no_training_data(
    spark, request, data, cutoff
):
    data_dir = request.getfixturevalue(data)
    holdout_count = sum(
        row["event_ts"] >= cutoff for row in sql_rows(data_dir, "submissions")
    )
    risks, amounts = (
        model(spark, data_dir, cutoff).collect()
        for model in (denial_risk_model, claim_amount_model)
    )
    assert len(risks) == len(amounts) == holdout_count
    assert all(0 <= row.denial_probability <= 1 for row in risks)
    assert all(0 < row.expected_amount < math.inf for row in amounts)


def lag_days(event: dict) -> float:
    return (event["event_ts"].date() - event["service_date"]) / timedelta(days=1)


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def best_kmeans_inertia(points: np.ndarray, num_restarts: int = 200) -> float:
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(num_restarts):
        centroids = points[rng.choice(len(points), 4)]
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array(
                [points[labels == label].mean(0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, compute_inertia(points, labels))
    return best_inertia


@pytest.mark.parametrize("data", ["made_up", "sample", "awkward", "empty"])
def test_provider_segments_have_near_optimal_inertia(spark, request, data):
    data_dir = request.getfixturevalue(data)
    providers = collect_rows(provider_segments(spark, data_dir))
    segments = np.array([row.pop("segment") for row in providers])
    expected = [
        {
            "provider_id": provider,
            "mean_log_amount": statistics.mean(
                math.log(event["claim_amount"]) for event in events
            ),
            "denied_share": statistics.fmean(
                event["claim_status"] == DENIED for event in events
            ),
            "median_lag_days": statistics.median(map(lag_days, events)),
        }
        for provider, events in group_rows(
            sql_rows(data_dir, "clean_events"), "provider_id"
        ).items()
        if len(events) >= 20
    ]
    assert_same_rows(providers, expected)
    assert set(segments) <= {0, 1, 2, 3}
    if len(providers) >= 50:
        features = np.array(
            [[row[name] for name in SEGMENT_FEATURES] for row in providers]
        )
        scaled_features = features / np.where(features.std(0) > 0, features.std(0), 1)
        assert compute_inertia(scaled_features, segments) <= 1.2 * best_kmeans_inertia(
            scaled_features
        )


def test_injected_outliers_rank_highest_in_unusual_claims(spark, made_up):
    leads = sorted(unusual_claims(spark, made_up).collect())
    assert [lead.lead_rank for lead in leads] == list(range(1, 3001))
    reasons = {lead.claim_id: lead.reason[:5] for lead in leads[:3]}
    assert reasons == {OVERPRICED_CLAIM_ID: "price"} | dict.fromkeys(DAYS_LATE, "delay")
    assert [DAYS_LATE[claim_id] for claim_id in reasons if claim_id in DAYS_LATE] == [
        400,
        100,
    ]
    assert 3 <= sum(lead.is_unusual for lead in leads) < 300


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (denial_risk_model, "denial_probability"),
        (claim_amount_model, "expected_amount"),
    ],
)
def test_unseen_providers_get_same_prediction(spark, tmp_path, model, prediction):
    events = make_synthetic_events()
    holdout_event = events[0] | {"event_ts": CUTOFF, "service_date": CUTOFF.date()}
    events += [
        holdout_event | dict.fromkeys([EVENT_ID, "claim_id", "provider_id"], f"new{i}")
        for i in range(500)
    ]
    predictions_df = model(spark, extracts.write(tmp_path, claim_events=events)).filter(
        "claim_id LIKE 'new%'"
    )
    assert [
        row["count"] for row in predictions_df.groupBy(prediction).count().collect()
    ] == [500]


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_every_valid_claim_gets_finite_score(spark, request, data):
    data_dir = request.getfixturevalue(data)
    leads = unusual_claims(spark, data_dir).collect()
    valid_claim_ids = {
        row["claim_id"] for row in sql_rows(data_dir, "repair_claims_table")
    }
    assert sorted(lead.claim_id for lead in leads) == sorted(valid_claim_ids)
    assert all(0 <= lead.score < math.inf for lead in leads)
