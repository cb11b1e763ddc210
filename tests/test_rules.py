"""Boundary-value tests for the claim validation rules."""

import math
from datetime import date, timedelta, timezone

import pytest

from claimgate.contracts.claims import ID_FIELDS, STATUSES, claim_rules
from claimgate.operators.validation import (
    split_by_validity,
    filter_valid_records,
    with_errors,
)
from claimgate.sources import schemas
from claimgate.sources.extract import AS_OF
from tests.extracts import EPOCH, claim, make_df


def ahead(seconds: float):
    return AS_OF + timedelta(seconds=seconds)


# Maps each field to (error code, valid values, invalid values).
BOUNDARIES = {
    **{
        name: (f"missing_{name}", ["x", " x ", "\t", " "], [None, "", "   "])
        for name in ID_FIELDS
    },
    "claim_status": (
        "invalid_claim_status",
        list(STATUSES),
        ["approved", "UNKNOWN", "DENIED ", "", None],
    ),
    "claim_amount": (
        "invalid_claim_amount",
        [5e-324, 0.01, 1.0, 99999.99, 1e6],
        [0.0, -0.0, -0.01, -5.0, 1000000.01, math.nan, math.inf, -math.inf, None],
    ),
    "diagnosis_code": (
        "invalid_diagnosis_code",
        ["A00", "E11.9", "I10", "J45.909", "S72.001A", "Z00.00"],
        [
            "",
            "e11.9",
            "11.9",
            "E1",
            "E11.",
            "E11.12345",
            "not-a-code",
            "E11.9 ",
            "E11.9\n",
            "\nE11.9",
            "E١١",
            None,
        ],
    ),
    "service_date": (
        "service_date_in_future",
        [date(2026, 3, 10), date(1, 1, 1)],
        [date(2026, 3, 11), None],
    ),
    "event_ts": (
        "event_ts_in_future",
        [EPOCH, ahead(240), ahead(300), ahead(300.999)],
        [ahead(301), ahead(600), None],
    ),
}
CASES = [
    ({field: value}, expected)
    for field, (code, valid_values, invalid_values) in BOUNDARIES.items()
    for expected, values in (("", valid_values), (code, invalid_values))
    for value in values
] + [
    (
        {"diagnosis_code": "x", "claim_amount": -1.0, "claim_id": ""},
        "missing_claim_id,invalid_claim_amount,invalid_diagnosis_code",
    ),
    (dict.fromkeys(BOUNDARIES), ",".join(code for code, _, _ in BOUNDARIES.values())),
]


@pytest.fixture(scope="module")
def records(spark):
    return make_df(
        spark,
        [claim(**overrides, kafka_offset=n) for n, (overrides, _) in enumerate(CASES)],
        schemas.INTAKE,
    )


@pytest.fixture(scope="module")
def errors(records):
    return dict(
        with_errors(records, claim_rules(AS_OF))
        .select("kafka_offset", "errors")
        .collect()
    )


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=[ascii(overrides) for overrides, _ in CASES]
)
def test_rules_return_expected_error_codes(errors, number):
    assert errors[number] == CASES[number][1]


def test_each_record_is_either_valid_or_invalid(records):
    def collect_offsets(df):
        return sorted(row.kafka_offset for row in df.select("kafka_offset").collect())

    valid_df, invalid_df = split_by_validity(with_errors(records, claim_rules(AS_OF)))
    assert collect_offsets(valid_df) == collect_offsets(
        filter_valid_records(records, claim_rules(AS_OF))
    )
    assert collect_offsets(invalid_df) == [
        n for n, (_, expected) in enumerate(CASES) if expected
    ]
    assert valid_df.count() + invalid_df.count() == len(CASES)


def test_rules_use_utc_for_current_date(records, errors):
    local_as_of = AS_OF.astimezone(timezone(timedelta(hours=13)))
    validated_df = with_errors(records, claim_rules(local_as_of))
    assert dict(validated_df.select("kafka_offset", "errors").collect()) == errors
