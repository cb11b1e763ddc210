"""Test schema compatibility, the schema registry, and the impact of contract changes on existing data."""

import io
import json
from contextlib import suppress
from urllib.error import HTTPError

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from claimgate.contracts.claims import get_initial_schema
from claimgate.contracts.compatibility import (
    COMPATIBILITY_LEVELS,
    find_conflicts,
    is_record_schema,
)
from claimgate.contracts.schema import Contract, ContractError
from claimgate.operators.evolution import evolve_rows
from claimgate.plans.gate.contract_change import (
    assess_proposals,
    contract_change_impact,
)
from claimgate.sources import schemas
from claimgate.sources.addresses import open_registry
from claimgate.sources.extract import Extract
from claimgate.sources.registry import TableRegistry
from tests.compare import assert_same_rows, collect_rows, sql_rows
from tests.extracts import (
    PLACE_OF_SERVICE_FIELD,
    STATUS_TYPE,
    V1,
    V2,
    claim,
    encode,
    entry,
    make_df,
    message,
    schema_text,
)


def draft(**field_overrides) -> str:
    return schema_text(**{"place_of_service": PLACE_OF_SERVICE_FIELD} | field_overrides)


def renamed(**attributes) -> str:
    return json.dumps(json.loads(draft()) | attributes)


THREE_STATUSES = STATUS_TYPE | {"symbols": ["SUBMITTED", "APPROVED", "DENIED"]}
RENAMED_STATUS = STATUS_TYPE | {"name": "State"}
DRAFTS = {
    "unchanged": (draft(), True),
    "reordered": (renamed(fields=json.loads(draft())["fields"][::-1]), True),
    "dropped field": (draft(diagnosis_code=None), True),
    "new field with default": (draft(lines={"type": "int", "default": 1}), True),
    "new list with default": (
        draft(tags={"type": {"type": "array", "items": "string"}, "default": []}),
        True,
    ),
    "new field without default": (draft(payer={"type": "string"}), False),
    "new nullable field without default": (
        draft(payer={"type": ["null", "string"]}),
        False,
    ),
    "default removed": (draft(place_of_service={"type": ["null", "string"]}), True),
    "renamed with alias": (
        draft(member_id=None, patient_id={"type": "string", "aliases": ["member_id"]}),
        True,
    ),
    "renamed without alias": (
        draft(member_id=None, patient_id={"type": "string"}),
        False,
    ),
    "amount as text": (draft(claim_amount={"type": "string"}), False),
    "amount as float": (draft(claim_amount={"type": "float"}), False),
    "amount in a union": (
        draft(claim_amount={"type": ["null", "string", "double"]}),
        True,
    ),
    "text as bytes": (draft(diagnosis_code={"type": "bytes"}), True),
    "date as long": (draft(service_date={"type": "long"}), True),
    "time as int": (draft(event_ts={"type": "int"}), False),
    "null no longer allowed": (
        draft(place_of_service={"type": "string", "default": "00"}),
        False,
    ),
    "optional text as optional int": (
        draft(place_of_service={"type": ["null", "int"], "default": None}),
        False,
    ),
    "symbol added": (
        draft(
            claim_status={
                "type": STATUS_TYPE | {"symbols": ["VOID", *STATUS_TYPE["symbols"]]}
            }
        ),
        True,
    ),
    "symbol lost": (draft(claim_status={"type": THREE_STATUSES}), False),
    "symbol lost with default": (
        draft(claim_status={"type": THREE_STATUSES | {"default": "DENIED"}}),
        True,
    ),
    "symbol lost inside a union": (
        draft(claim_status={"type": ["null", THREE_STATUSES]}),
        False,
    ),
    "enum as text": (draft(claim_status={"type": "string"}), False),
    "enum renamed with alias": (
        draft(claim_status={"type": RENAMED_STATUS | {"aliases": ["Status"]}}),
        True,
    ),
    "record renamed with alias": (renamed(name="Bill", aliases=["Claim"]), True),
}
# The Avro specification requires matching names, although the Java reader does not enforce this.
NAME_CLASHES = {
    "enum renamed": (draft(claim_status={"type": RENAMED_STATUS}), False),
    "record renamed": (renamed(name="Bill"), False),
}


def parse_avro_schema(spark, schema_json):
    return spark._jvm.org.apache.avro.Schema.Parser().parse(schema_json)


@pytest.mark.parametrize("case", DRAFTS | NAME_CLASHES)
def test_compatibility_check_matches_java_avro_library(spark, case):
    schema_json, is_compatible = (DRAFTS | NAME_CLASHES)[case]
    check_compatibility = (
        spark._jvm.org.apache.avro.SchemaCompatibility.checkReaderWriterCompatibility
    )
    java_result = (
        check_compatibility(
            parse_avro_schema(spark, schema_json),
            parse_avro_schema(spark, V2.schema_text),
        )
        .getType()
        .toString()
    )
    assert (java_result == "COMPATIBLE") == is_compatible
    assert (not find_conflicts(schema_json, V2)) == is_compatible


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        draft()[:-9],
        '"string"',
        "[]",
        json.dumps(STATUS_TYPE),
        renamed(fields=None),
        draft(payer={"type": "text"}),
        draft(lines={"type": "int", "default": "one"}),
        renamed(fields=json.loads(draft())["fields"][:1] * 2),
    ],
)
def test_rejects_invalid_record_schemas(spark, text):
    assert not is_record_schema(spark, text)


def test_unreadable_counts_match_avro_deserialization_failures(spark):
    samples = [
        (contract, encode(claim(claim_status=status, place_of_service=place), contract))
        for contract in (V1, V2)
        for status in ("DENIED", "PENDING_REVIEW", "PENDING_REVIEW")
        for place in (None, "11")
    ]
    avro = spark._jvm.org.apache.avro
    reader_class = avro.generic.GenericDatumReader
    decoder_factory = avro.io.DecoderFactory.get()
    generic_data = avro.generic.GenericData()
    generic_data.setFastReaderEnabled(False)

    def is_unreadable(reader_schema, writer_contract, payload):
        try:
            reader = reader_class(
                parse_avro_schema(spark, writer_contract.schema_text),
                parse_avro_schema(spark, reader_schema),
                generic_data,
            )
            reader.read(None, decoder_factory.binaryDecoder(payload[5:], None))
        except (Py4JJavaError, PySparkException):
            return True
        return False

    draft_schemas = [*(schema_json for schema_json, _ in DRAFTS.values()), None]
    proposals_df = make_df(
        spark,
        [{"proposal_id": n, "schema_text": s} for n, s in enumerate(draft_schemas)],
        schemas.PROPOSALS,
    )
    messages = [
        message(n, payload)
        for n, payload in enumerate(
            [*(payload for _, payload in samples), None, encode(claim())[:20]]
        )
    ]
    expected = [
        {
            "proposal_id": n,
            "verdict": "compatible" if is_compatible else "incompatible",
            "messages": len(samples),
            "unreadable": sum(
                is_unreadable(schema_json, *sample) for sample in samples
            ),
        }
        for n, (schema_json, is_compatible) in enumerate(DRAFTS.values())
    ] + [
        {
            "proposal_id": len(DRAFTS),
            "verdict": "invalid",
            "messages": len(samples),
            "unreadable": None,
        }
    ]
    result_df = assess_proposals(
        proposals_df, [V1, V2], make_df(spark, messages, schemas.MESSAGES)
    )
    assert_same_rows(result_df, expected)


def test_every_proposal_is_assessed_against_all_decodable_messages(spark, data_dir):
    rows = collect_rows(contract_change_impact(spark, data_dir))
    decodable_count = sum(
        row["decode_error"] is None for row in sql_rows(data_dir, "decoded_messages")
    )
    assert len(rows) == Extract(spark, data_dir).proposals.count()
    assert all(row["messages"] == decodable_count for row in rows)
    assert all(
        (row["unreadable"] is None) == (row["verdict"] == "invalid") for row in rows
    )


def test_registry_accepts_only_backward_compatible_versions(spark, folder):
    registry = TableRegistry(spark, folder / "registry")
    with pytest.raises(ContractError, match="not registered"):
        registry.latest()
    first = registry.register(V1.schema_text)
    second = registry.register(V2.schema_text)
    assert registry.register(json.dumps(json.loads(V2.schema_text), indent=2)) == second
    with pytest.raises(ContractError, match="claim_amount"):
        registry.register(DRAFTS["amount as text"][0])
    with pytest.raises(ContractError, match="tags"):
        registry.register(DRAFTS["new list with default"][0])
    other_contract = registry.register(DRAFTS["amount as text"][0], "other-subject")

    assert TableRegistry(spark, folder / "registry").versions() == [first, second]
    assert [(c.version, c.schema_id) for c in (first, second, other_contract)] == [
        (1, 1),
        (2, 2),
        (1, 3),
    ]


@pytest.mark.parametrize(
    ("case", "accepted_at"),
    [
        ("new field with default", set(COMPATIBILITY_LEVELS)),
        ("dropped field", {"BACKWARD", "BACKWARD_TRANSITIVE", "NONE"}),
        ("new field without default", {"FORWARD", "FORWARD_TRANSITIVE", "NONE"}),
        (
            "default removed",
            {"BACKWARD", "FORWARD", "FORWARD_TRANSITIVE", "FULL", "NONE"},
        ),
        ("amount as text", {"NONE"}),
    ],
)
def test_schema_change_is_accepted_at_expected_compatibility_levels(
    spark, empty, case, accepted_at
):
    registry = Extract(spark, empty).registry
    accepted_levels = set()
    for level in COMPATIBILITY_LEVELS:
        with suppress(ContractError):
            registry.check(DRAFTS[case][0], level=level)
            accepted_levels.add(level)
    assert accepted_levels == accepted_at


def test_initial_schema_matches_v1():
    assert json.loads(get_initial_schema()) == json.loads(V1.schema_text)


@pytest.fixture
def service(monkeypatch):
    """Mock an HTTP schema registry that contains version 1."""
    versions_url = f"https://registry.example/subjects/{V1.subject}/versions"
    responses = {
        versions_url: "[1]",
        f"{versions_url}/1": entry(V1),
        "https://registry.example/subjects": json.dumps([V1.subject]),
    }

    def fake_urlopen(url, timeout):
        if url not in responses:
            raise HTTPError(url, 404, "Not Found", None, None)
        return io.StringIO(responses[url])

    monkeypatch.setattr("claimgate.sources.registry.urlopen", fake_urlopen)


def test_http_registry_lists_versions_and_checks_compatibility(spark, service):
    registry = open_registry(spark, "https://registry.example/")
    assert registry.versions() == registry.contracts == [V1]
    with pytest.raises(ContractError, match="not registered"):
        registry.latest("other-subject")
    with pytest.raises(ContractError, match="claim_amount"):
        registry.check(DRAFTS["amount as text"][0])
    assert registry.check(V1.schema_text) == V1
    assert registry.check(V2.schema_text).version == 2


def test_evolve_rows_fills_defaults_and_preserves_other_columns(spark):
    schema = schemas.struct_of(V1.spark_schema, schemas.POSITION)
    v1_df = make_df(spark, [claim(kafka_partition=3, kafka_offset=4)], schema)
    assert_same_rows(
        evolve_rows(v1_df, V1, V2), [claim(kafka_partition=3, kafka_offset=4)]
    )
    with pytest.raises(ContractError, match="claim_amount"):
        evolve_rows(v1_df, V1, Contract(V1.subject, 2, 8, DRAFTS["amount as text"][0]))
