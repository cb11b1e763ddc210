"""Tests for wire-format framing and the Avro codec. All corrupt payloads are synthetic."""

import json
import math
import struct
from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimgate.contracts.claims import claim_rules
from claimgate.contracts.schema import Contract
from claimgate.functions import wire
from claimgate.functions.avro_batches import FieldSpec, read_records, write_records
from claimgate.operators import gate
from claimgate.plans.gate.decode_failures import (
    count_decode_failures,
    decode_failure_causes,
)
from claimgate.sources import schemas
from claimgate.sources.extract import AS_OF
from tests.compare import assert_same_rows, collect_rows, sql_rows
from tests.extracts import (
    EPOCH,
    FOREIGN_CONTRACT,
    V1,
    V2,
    claim,
    encode,
    make_df,
    message,
    schema_text,
    text,
    encode_varint,
)

# The default `claim()` record, serialized by the Apache Avro Java library.
GOLDEN_BODY = "0a6576742d3108434c4d31084d4252310850525631020000000000605f400a4531312e39c2c00280c698849b67"

VALID_MESSAGE = encode(claim())
WIRE_HEADER_CASES = {
    "null": (None, gate.BAD_MAGIC_BYTE),
    "empty": (b"", gate.BAD_MAGIC_BYTE),
    "header only": (VALID_MESSAGE[:5], gate.BAD_MAGIC_BYTE),
    "other first byte": (b"\x01" + VALID_MESSAGE[1:], gate.BAD_MAGIC_BYTE),
    "json text": (b'{"claim_id": "x"}', gate.BAD_MAGIC_BYTE),
    "older version": (encode(claim(), V1), gate.SCHEMA_ID_MISMATCH),
    "other subject": (encode(claim(), FOREIGN_CONTRACT), gate.SCHEMA_ID_MISMATCH),
    "last byte cut": (VALID_MESSAGE[:-1], gate.AVRO_DECODE_FAILED),
    "negative length": (
        encode(claim(), claim_id=encode_varint(-3)),
        gate.AVRO_DECODE_FAILED,
    ),
    "huge length": (
        encode(claim(), claim_id=encode_varint(2**63 - 1)),
        gate.AVRO_DECODE_FAILED,
    ),
    "enum index too high": (
        encode(claim(), claim_status=encode_varint(4)),
        gate.AVRO_DECODE_FAILED,
    ),
    "enum index negative": (
        encode(claim(), claim_status=encode_varint(-1)),
        gate.AVRO_DECODE_FAILED,
    ),
    "enum index that wraps": (
        encode(claim(), claim_status=encode_varint(2**32)),
        gate.AVRO_DECODE_FAILED,
    ),
    "union index": (
        encode(claim(), place_of_service=encode_varint(2)),
        gate.AVRO_DECODE_FAILED,
    ),
    "eleven-byte long": (
        encode(claim(), event_ts=b"\x80" * 10 + b"\x00"),
        gate.AVRO_DECODE_FAILED,
    ),
    "long that overflows": (
        encode(claim(), event_ts=b"\x80" * 9 + b"\x02"),
        gate.AVRO_DECODE_FAILED,
    ),
    "stray UTF-8 byte": (
        encode(claim(), member_id=text(b"\xff")),
        gate.AVRO_DECODE_FAILED,
    ),
    "overlong UTF-8": (
        encode(claim(), member_id=text(b"\xc0\x80")),
        gate.AVRO_DECODE_FAILED,
    ),
    "surrogate": (
        encode(claim(), place_of_service=encode_varint(1) + text(b"\xed\xa0\x80")),
        gate.AVRO_DECODE_FAILED,
    ),
    "date before year 1": (
        encode(claim(), service_date=encode_varint(-719163)),
        gate.AVRO_DECODE_FAILED,
    ),
    "time after year 9999": (
        encode(claim(), event_ts=encode_varint(253402300800000)),
        gate.AVRO_DECODE_FAILED,
    ),
    "trailing bytes": (VALID_MESSAGE + b"\xff\x00", ""),
    "padded integer": (encode(claim(), claim_status=b"\x82\x80\x00"), ""),
    "long text": (encode(claim(claim_id="é" * 40_000)), ""),
    "year 1": (
        encode(claim(service_date=date.min, event_ts=datetime(1, 1, 1, tzinfo=UTC))),
        "",
    ),
    "year 9999": (encode(claim(service_date=date.max)), "service_date_in_future"),
    "two rules": (
        encode(claim(claim_id=" ", claim_amount=math.nan)),
        "missing_claim_id,invalid_claim_amount",
    ),
}


def build_messages_df(spark, payloads):
    return make_df(
        spark,
        [message(offset, payload) for offset, payload in enumerate(payloads)],
        schemas.MESSAGES,
    )


@pytest.fixture(scope="module")
def envelope_errors(spark):
    validated_df = gate.check(
        build_messages_df(
            spark, [payload for payload, _ in WIRE_HEADER_CASES.values()]
        ),
        [V2],
        claim_rules(AS_OF),
    )
    return dict(
        zip(
            WIRE_HEADER_CASES,
            (
                row.errors
                for row in validated_df.orderBy("kafka_offset")
                .select("errors")
                .collect()
            ),
        )
    )


@pytest.mark.parametrize("case", WIRE_HEADER_CASES)
def test_validation_returns_single_envelope_error_or_rule_errors(envelope_errors, case):
    assert envelope_errors[case] == WIRE_HEADER_CASES[case][1]


def test_decode_failures_are_counted_by_field_and_cause(spark):
    v1_payload = encode(claim(), V1, provider_id=encode_varint(-1))
    failures = count_decode_failures(
        build_messages_df(
            spark, [v1_payload, *(payload for payload, _ in WIRE_HEADER_CASES.values())]
        ),
        [V1, V2],
    ).collect()
    assert {
        (row.schema_version, row.field_name, row.flaw): row.messages for row in failures
    } == {
        (1, "provider_id", "negative_length"): 1,
        (2, "claim_id", "negative_length"): 1,
        (2, "claim_id", "cut_short"): 1,
        (2, "member_id", "invalid_utf8"): 2,
        (2, "claim_status", "bad_index"): 2,
        (2, "claim_status", "overlong_integer"): 1,
        (2, "service_date", "out_of_calendar"): 1,
        (2, "event_ts", "overlong_integer"): 2,
        (2, "event_ts", "out_of_calendar"): 1,
        (2, "place_of_service", "cut_short"): 1,
        (2, "place_of_service", "bad_index"): 1,
        (2, "place_of_service", "invalid_utf8"): 1,
    }
    assert sum(row.share for row in failures) == pytest.approx(1)


def test_failure_cause_counts_reconcile_with_decode_failures(spark, data_dir):
    counts_by_version = Counter()
    for row in decode_failure_causes(spark, data_dir).collect():
        counts_by_version[row.schema_version] += row.messages
    failed_rows = (
        row
        for row in sql_rows(data_dir, "decoded_messages")
        if row["decode_error"] == gate.AVRO_DECODE_FAILED
    )
    assert counts_by_version == Counter(row["schema_version"] for row in failed_rows)


def test_schema_id_is_unsigned(spark):
    headers_df = gate.with_frame_header(
        build_messages_df(spark, [b"\x00\xff\xff\xff\xffx", None])
    ).orderBy("kafka_offset")
    assert headers_df.select("magic_ok", "schema_id").collect() == [
        (True, 2**32 - 1),
        (False, None),
    ]


@pytest.mark.parametrize(
    ("contract", "place", "expected"),
    [
        (V1, None, f"0000000007{GOLDEN_BODY}"),
        (V2, None, f"000000000c{GOLDEN_BODY}00"),
        (V2, "11", f"000000000c{GOLDEN_BODY}02043131"),
    ],
)
def test_encoding_matches_golden_bytes(spark, contract, place, expected):
    records_df = make_df(spark, [claim(place_of_service=place)], V2.spark_schema)
    assert records_df.select(wire.encode_message(contract)).first()[0].hex() == expected
    assert encode(claim(place_of_service=place), contract).hex() == expected


def test_encoding_floors_timestamps_and_canonicalizes_nan(spark):
    negative_nan = struct.unpack(">d", bytes.fromhex("fff8000000000001"))[0]
    record = claim(
        event_ts=EPOCH - timedelta(microseconds=1), claim_amount=negative_nan
    )
    encoded = (
        make_df(spark, [record], V2.spark_schema)
        .select(wire.encode_message(V2))
        .first()[0]
    )
    assert encoded == encode(
        record,
        event_ts=encode_varint(-1),
        claim_amount=bytes.fromhex("000000000000F87F"),
    )


def test_decoding_corrupt_messages_matches_java_avro(spark):
    valid_payload = encode(claim(place_of_service="11"))
    truncated = [valid_payload[:end] for end in range(6, len(valid_payload) + 1)]
    mutated = [
        valid_payload[:i] + bytes([byte]) + valid_payload[i + 1 :]
        for i in range(5, len(valid_payload))
        for byte in (0, 3, 8, 0x7E)
    ]
    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(avro.Schema.Parser().parse(V2.schema_text))
    decoder_factory = avro.io.DecoderFactory.get()

    def decode_with_java(payload):
        try:
            record = reader.read(None, decoder_factory.binaryDecoder(payload[5:], None))
        except (Py4JJavaError, PySparkException):
            return None
        values = json.loads(record.toString())
        # Java replaces invalid UTF-8 with U+FFFD and accepts out-of-range dates; our decoder rejects both.
        dates_in_range = (
            -719162 <= values["service_date"] <= 2932896
            and -62135596800000 <= values["event_ts"] < 2.534e14
        )
        return values if dates_in_range and "�" not in str(values) else None

    decoded_df = gate.decode(
        build_messages_df(spark, truncated + mutated), [V2]
    ).withColumns(
        {
            "service_date": F.unix_date("service_date"),
            "event_ts": F.unix_millis("event_ts"),
        }
    )
    rows = collect_rows(decoded_df)
    for row in rows:
        actual = (
            None
            if row["decode_error"]
            else {name: row[name] for name in V2.field_names}
        )
        assert actual == decode_with_java(row["raw_value"])
    assert {row["decode_error"] for row in rows} == {None, gate.AVRO_DECODE_FAILED}


def test_all_supported_types_round_trip(spark):
    types = {
        "flag": "boolean",
        "small": ["int", "null"],
        "large": "long",
        "single": ["null", "float"],
        "blob": "bytes",
        "colour": [
            "null",
            {"type": "enum", "name": "Colour", "symbols": ["RED", "BLUE"]},
        ],
        "seen": ["null", {"type": "long", "logicalType": "timestamp-micros"}],
    }
    fields = [{"name": name, "type": avro_type} for name, avro_type in types.items()]
    contract = Contract(
        "other",
        1,
        2**31 + 5,
        json.dumps({"type": "record", "name": "R", "fields": fields}),
    )
    records = [
        dict(
            zip(
                types,
                (
                    True,
                    -(2**31),
                    2**63 - 1,
                    1.5,
                    b"\xff\x00",
                    "BLUE",
                    EPOCH - timedelta(microseconds=1),
                ),
            )
        ),
        dict(zip(types, (False, None, -(2**63), None, b"", None, None))),
    ]
    encoded_df = make_df(spark, records, contract.spark_schema).select(
        wire.encode_message(contract).alias("raw_value")
    )
    assert_same_rows(gate.decode(encoded_df, [contract]).select(*types), records)


def test_older_versions_resolve_to_latest_schema(spark):
    reduced_enum = {
        "type": "enum",
        "name": "Status",
        "symbols": ["SUBMITTED", "DENIED"],
        "default": "SUBMITTED",
    }
    latest = Contract(
        V1.subject,
        3,
        20,
        schema_text(
            member_id=None,
            patient_id={"type": "string", "aliases": ["member_id"]},
            claim_status={"type": reduced_enum},
            lines={"type": "int", "default": 1},
            note={"type": "string", "default": "it's \\ é"},
        ),
    )
    decoded_df = gate.decode(
        build_messages_df(spark, [encode(claim(), V1), b"junk"]), [V1, V2, latest]
    ).orderBy("kafka_offset")
    rows = decoded_df.select(
        "schema_version", "patient_id", "claim_status", "lines", "note"
    ).collect()
    assert [tuple(row) for row in rows] == [
        (1, "MBR1", "SUBMITTED", 1, "it's \\ é"),
        (None,) * 5,
    ]


RECORD_LAYOUT = [
    FieldSpec("text", "bytes"),
    FieldSpec("number", "long", null_branch=0),
    FieldSpec("amount", "double"),
    FieldSpec("day", "int", null_branch=1),
]
ARROW_TYPES = (pa.binary(), pa.int64(), pa.float64(), pa.int32())
RECORD_STRATEGY = st.tuples(
    st.binary(max_size=200),
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.floats(allow_nan=False),
    st.none() | st.integers(-(2**31), 2**31 - 1),
)


@settings(deadline=None, database=None)
@given(st.lists(RECORD_STRATEGY, min_size=1))
def test_batch_codec_matches_reference_encoding(records):
    expected_bodies = [
        text(raw)
        + (
            encode_varint(0)
            if number is None
            else encode_varint(1) + encode_varint(number)
        )
        + struct.pack("<d", amount)
        + (encode_varint(1) if day is None else encode_varint(0) + encode_varint(day))
        for raw, number, amount, day in records
    ]
    columns = [
        pa.array(values, arrow_type)
        for values, arrow_type in zip(zip(*records), ARROW_TYPES)
    ]
    assert write_records(columns, RECORD_LAYOUT).to_pylist() == expected_bodies
    assert [
        tuple(row.values())
        for row in read_records(pa.array(expected_bodies), RECORD_LAYOUT).to_pylist()
    ] == records


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.binary(max_size=30) | st.just(bytes(10) + b"\x02"), min_size=1
    )
)
def test_arbitrary_bytes_do_not_raise_or_affect_other_records(bodies):
    batch = pa.array(bodies, pa.binary())
    decoded_individually = [
        read_records(batch.slice(n, 1), RECORD_LAYOUT).to_pylist()[0]
        for n in range(len(bodies))
    ]
    assert repr(read_records(batch, RECORD_LAYOUT).to_pylist()) == repr(
        decoded_individually
    )
