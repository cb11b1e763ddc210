"""Builders for small test extracts. All claims, IDs and corrupted bytes are synthetic."""

from __future__ import annotations

import base64
import json
import math
import random
import struct
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimgate.contracts.claims import STATUSES, SUBJECT, TOPIC
from claimgate.contracts.schema import Contract
from claimgate.sources import schemas
from claimgate.sources.extract import AS_OF

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
TABLES = {
    "claim_messages": schemas.MESSAGES,
    "claim_intake": schemas.INTAKE,
    "claim_events": schemas.CLAIMS_TABLE,
    "dead_letters": schemas.DEAD_LETTERS,
    "table_commits": schemas.COMMITS,
    "progress_lines": schemas.PROGRESS_LINES,
    "contract_registry": schemas.REGISTRY,
    "contract_proposals": schemas.PROPOSALS,
}

STATUS_TYPE = {"type": "enum", "name": "Status", "symbols": list(STATUSES)}
V1_TYPES = dict.fromkeys(schemas.CLAIM.names, "string") | {
    "claim_status": STATUS_TYPE,
    "claim_amount": "double",
    "service_date": {"type": "int", "logicalType": "date"},
    "event_ts": {"type": "long", "logicalType": "timestamp-millis"},
}
PLACE_OF_SERVICE_FIELD = {"type": ["null", "string"], "default": None}


def schema_text(**overrides: dict | None) -> str:
    """Return the version 1 Avro schema as JSON, with fields replaced or added. Pass None to drop a field."""
    fields = {
        name: {"type": avro_type} for name, avro_type in V1_TYPES.items()
    } | overrides
    avro_fields = [{"name": name, **field} for name, field in fields.items() if field]
    return json.dumps({"type": "record", "name": "Claim", "fields": avro_fields})


V1 = Contract(SUBJECT, 1, 7, schema_text())
V2 = Contract(SUBJECT, 2, 12, schema_text(place_of_service=PLACE_OF_SERVICE_FIELD))
FOREIGN_CONTRACT = Contract(
    "payments.events-value", 1, 9, schema_text(claim_status=None)
)


def claim(**overrides) -> dict:
    """Build a valid claim event, with optional field overrides or additions."""
    values = (
        "evt-1",
        "CLM1",
        "MBR1",
        "PRV1",
        "APPROVED",
        125.5,
        "E11.9",
        date(2026, 3, 1),
        AS_OF,
    )
    return (
        dict(zip(schemas.CLAIM.names, values, strict=True))
        | {"place_of_service": None}
        | overrides
    )


def encode_varint(number: int) -> bytes:
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    encoded = bytearray()
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(128 + low_bits)
    return bytes([*encoded, zigzag])


def text(value: str | bytes) -> bytes:
    raw = value.encode() if isinstance(value, str) else value
    return encode_varint(len(raw)) + raw


def encode(record: dict, contract: Contract = V2, **raw_fields: bytes) -> bytes:
    """Encode a framed Avro message without an Avro library. `raw_fields` overrides the bytes of individual fields."""
    encoders = {
        "claim_status": lambda status: encode_varint(STATUSES.index(status)),
        "claim_amount": lambda amount: struct.pack(
            "<d", math.nan if math.isnan(amount) else amount
        ),
        "service_date": lambda day: encode_varint((day - EPOCH.date()).days),
        "event_ts": lambda timestamp: encode_varint(
            (timestamp - EPOCH) // timedelta(milliseconds=1)
        ),
        "place_of_service": lambda place: (
            encode_varint(0) if place is None else encode_varint(1) + text(place)
        ),
    }
    fields = (
        raw_fields[n] if n in raw_fields else encoders.get(n, text)(record[n])
        for n in contract.field_names
    )
    return struct.pack(">bI", 0, contract.schema_id) + b"".join(fields)


def message(offset: int, payload: bytes | None, partition: int = 0) -> dict:
    kafka_ts = AS_OF - timedelta(hours=1) + timedelta(milliseconds=offset)
    return dict(
        zip(
            schemas.MESSAGES.names,
            (None, payload, partition, offset, kafka_ts),
            strict=True,
        )
    )


def letter(payload: bytes = b"x", **overrides) -> str:
    """Build a dead-letter record as JSON, with optional field overrides. Pass Ellipsis to omit a field."""
    fields = {
        "errors": ["bad_magic_byte"],
        "raw_value_b64": base64.b64encode(payload).decode(),
        "kafka_partition": 0,
        "kafka_offset": 1,
        "source_topic": TOPIC,
        "failed_at": "2026-03-01T00:00:00Z",
    }
    return json.dumps(
        {
            name: value
            for name, value in (fields | overrides).items()
            if value is not ...
        }
    )


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def entry(contract: Contract) -> str:
    """Return the schema registry's JSON response for a contract."""
    return json.dumps(
        {
            "version": contract.version,
            "id": contract.schema_id,
            "schema": contract.schema_text,
        }
    )


def write(folder: Path, **tables: list[dict]) -> str:
    """Write an extract as Parquet files. Omitted tables are empty, except for the registry."""
    entries = [
        {"subject": c.subject, "schema_version": c.version, "entry": entry(c)}
        for c in (V2, FOREIGN_CONTRACT, V1)
    ]
    for name, schema in TABLES.items():
        rows = tables.get(name, entries if name == "contract_registry" else [])
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


class _EdgeCaseGenerator:
    """Generates low-cardinality test data so that ties, duplicates and boundary values are common."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def mostly(self, default, *alternatives, odds: float = 0.04):
        return self.pick(*alternatives) if self.random.random() < odds else default

    def key(self, prefix: str, cardinality: int) -> str | None:
        valid_key = self.mostly(
            f"{prefix}{self.random.randrange(cardinality)}", f"{prefix}-hot", odds=0.33
        )
        return self.mostly(
            valid_key,
            None,
            "",
            "  ",
            "\t",
            " ",
            f" {prefix}1",
            prefix.upper(),
            "～",
            "\U0001f600",
        )

    def moment(self) -> datetime:
        days = self.pick(0, 0, 1, 1, 2, 3, 4, 7, 8, 15, 31, 70)
        half_hours = self.random.randrange(34)
        return AS_OF - timedelta(
            days=days,
            minutes=30 * half_hours,
            microseconds=self.mostly(0, 1, -1, 1000, odds=0.2),
        )

    def claim(self) -> dict:
        future_timestamps = [
            AS_OF + timedelta(seconds=seconds) for seconds in (300, 300.999, 301)
        ]
        pre_epoch_timestamps = [
            EPOCH - timedelta(microseconds=1500),
            datetime(1500, 6, 1, tzinfo=UTC),
        ]
        service_date = AS_OF.date() - timedelta(self.pick(0, 1, 7, 29, 30, 68, 69))
        return {
            "claim_event_id": self.key("e", 700),
            "claim_id": self.key("c", 120),
            "member_id": self.key("m", 200),
            "provider_id": self.key("p", 8),
            "claim_status": self.mostly(
                self.pick("SUBMITTED", *STATUSES), None, "approved"
            ),
            "claim_amount": self.mostly(
                self.pick(0.01, 10.0, 99.99, 100.0, 2500.5, 1e6),
                None,
                0.0,
                -0.0,
                -5.0,
                1e6 + 1,
                math.nan,
                math.inf,
            ),
            "diagnosis_code": self.mostly(
                self.pick("A00", "A00", "A00.1", "S72.001A"), None, "", "e11", "A00\n"
            ),
            "service_date": self.mostly(
                service_date,
                None,
                date(2026, 3, 11),
                date(1969, 12, 31),
                date(1400, 1, 1),
            ),
            "event_ts": self.mostly(
                self.moment(),
                None,
                *future_timestamps,
                *pre_epoch_timestamps,
                odds=0.08,
            ),
            "place_of_service": self.pick(None, "11", ""),
        }

    def raw(self) -> bytes | None:
        record = {
            name: claim()[name] if value in (None, "approved") else value
            for name, value in self.claim().items()
        }
        valid = encode(record, self.pick(V2, V2, V2, V1))
        invalid = [
            encode(record, FOREIGN_CONTRACT),
            encode(record, claim_id=text(b"\xed\xa0\x80")),
            encode(record, claim_status=encode_varint(4)),
            encode(record, member_id=encode_varint(-1)),
            encode(record, event_ts=encode_varint(2**62)),
            encode(record, place_of_service=encode_varint(2)),
            valid[: self.random.randrange(len(valid))],
            b"\x00\xff\xff\xff\xffx",
        ]
        return self.mostly(
            valid,
            None,
            b"",
            valid[:5],
            b"{}",
            valid + b"tail",
            encode(claim()),
            *invalid,
            odds=0.25,
        )

    def position(self) -> dict:
        return {
            "kafka_partition": self.pick(0, 0, 1, 2),
            "kafka_offset": 2**32 - 50 + self.random.randrange(130),
        }

    def arrivals(self, count: int) -> list[dict]:
        """Generate unique Kafka positions with offset gaps and unordered timestamps. Partition 3 is never consumed."""
        positions = self.random.sample(
            [(partition, n) for partition in range(4) for n in range(count // 3)], count
        )
        return [
            {
                "kafka_partition": p,
                "kafka_offset": 2**32 - 50 + n,
                "kafka_ts": self.moment(),
            }
            for p, n in positions
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=30) + [rows[0]] * 60

    def letter(self) -> str | None:
        payload = self.raw()
        encoded = (
            None
            if payload is None
            else base64.encodebytes(payload)
            .decode()
            .replace("\n", self.pick("", "\r\n"))
        )
        record = letter(
            **self.position(),
            errors=self.mostly(
                self.pick(["a"], ["b", "a"], ["b", "b"], []),
                None,
                "a",
                [1],
                ["a", None],
            ),
            raw_value_b64=self.mostly(encoded, ..., "AAA", "A=AA", 1234),
            source_topic=self.mostly(
                TOPIC, "claims.events.staging", "Claims.Events", 5, None, odds=0.15
            ),
            failed_at=self.mostly(
                self.moment().isoformat(),
                "2026-03-01T23:30:00-05:00",
                "2026-03-01T10:00:00",
                "soon",
            ),
        )
        return self.mostly(
            record,
            None,
            "ping",
            record[:-1],
            record + record,
            f"[{record}]",
            f" {record}\r",
            odds=0.1,
        )

    def commits(self, count: int) -> list[dict]:
        ids = self.random.sample(range(-1000, 1000), count)
        parents = [
            self.mostly(
                ids[n - 1], None, 5000, ids[n - 2], ids[n - 3], ids[7], odds=0.1
            )
            for n in range(count)
        ]
        # Include a self-referencing commit, a three-commit cycle, a descendant of that cycle and a root commit.
        parents[:6] = [ids[0], ids[3], ids[1], ids[2], ids[3], None]
        rows = [
            (
                commit_id,
                parent_id,
                self.moment(),
                "append",
                self.pick(None, 0, 7),
                self.pick(None, 2),
            )
            for commit_id, parent_id in zip(ids, parents, strict=True)
        ]
        return [dict(zip(schemas.COMMITS.names, row, strict=True)) for row in rows]

    def progress_line(self, line_no: int) -> str:
        durations = {
            "addBatch": self.pick(1, 20, 1.5, "3", None),
            "triggerExecution": self.pick(0, 5000, *range(5001, 5012)),
        }
        fields = {
            "ts": self.mostly(1000 + 5.5 * line_no, None, "late", ...),
            "batch_id": self.mostly(line_no, 0, line_no - 1, None, 2.0, "4", odds=0.08),
            "num_input_rows": self.mostly(
                self.pick(0, 10, 700, 49999, 50000), None, -1, 1.5, True, ...
            ),
            "processed_rows_per_sec": self.mostly(
                self.random.randrange(1, 90) * 10, 0, None, math.nan, math.inf, -20.0
            ),
            "duration_ms": self.mostly(durations, None, 7, [1], {}, ...),
        }
        line = json.dumps(
            {name: value for name, value in fields.items() if value is not ...}
        )
        return self.mostly(
            line,
            "",
            " \t",
            line[:40],
            line + "\r",
            line + line,
            "[]",
            "{}",
            "null",
            odds=0.12,
        )


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    gen = _EdgeCaseGenerator(seed)
    lineage_keys = dict.fromkeys(
        (*gen.position().values(), gen.moment()) for _ in range(700)
    )
    events = [
        gen.claim() | dict(zip(schemas.LINEAGE.names, lineage, strict=True))
        for lineage in lineage_keys
    ]
    proposals = [schema_text(), schema_text(claim_amount={"type": "string"}), None, "{"]
    return {
        "claim_messages": [
            {"msg_key": gen.key("m", 5), "raw_value": gen.raw()} | meta
            for meta in gen.arrivals(600)
        ],
        "claim_intake": gen.with_copies(
            [gen.claim() | meta for meta in gen.arrivals(600)]
        ),
        "claim_events": gen.with_copies(events),
        "dead_letters": [
            {"dlq_offset": 900 - 3 * n, "dlq_ts": AS_OF, "letter": gen.letter()}
            for n in range(300)
        ],
        "table_commits": gen.commits(200),
        "progress_lines": [
            {
                "log_name": name,
                "line_no": line_no,
                "line_text": gen.progress_line(line_no),
            }
            for name, num_lines in (("long", 300), ("short", 4), ("single", 1))
            for line_no in range(1, num_lines + 1)
        ]
        + [{"log_name": "blank", "line_no": 1, "line_text": ""}],
        "contract_proposals": [
            {"proposal_id": n, "schema_text": proposal}
            for n, proposal in enumerate(proposals)
        ],
    }
