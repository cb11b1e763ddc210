"""Explicit schemas for every input. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampType()


def struct_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    extra_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType(
        [field for schema in base_schemas for field in schema] + extra_fields
    )


def with_day(schema: StructType, day_column: str) -> StructType:
    """Return `schema` with a date partition column appended."""
    return struct_of(schema, **{day_column: DateType()})


POSITION = struct_of(kafka_partition=_INT, kafka_offset=_LONG)
LINEAGE = struct_of(POSITION, ingested_at=_TIME)
CLAIM = struct_of(
    claim_event_id=_TEXT,
    claim_id=_TEXT,
    member_id=_TEXT,
    provider_id=_TEXT,
    claim_status=_TEXT,
    claim_amount=DoubleType(),
    diagnosis_code=_TEXT,
    service_date=DateType(),
    event_ts=_TIME,
)

MESSAGES = struct_of(
    struct_of(msg_key=_TEXT, raw_value=BinaryType()), POSITION, kafka_ts=_TIME
)
INTAKE = struct_of(struct_of(CLAIM, place_of_service=_TEXT), POSITION, kafka_ts=_TIME)
CLAIMS_TABLE = struct_of(CLAIM, LINEAGE)
DEAD_LETTERS = struct_of(dlq_offset=_LONG, dlq_ts=_TIME, letter=_TEXT)
COMMITS = struct_of(
    snapshot_id=_LONG,
    parent_id=_LONG,
    committed_at=_TIME,
    commit_kind=_TEXT,
    added_records=_LONG,
    added_files=_LONG,
)
PROGRESS_LINES = struct_of(log_name=_TEXT, line_no=_LONG, line_text=_TEXT)
REGISTRY = struct_of(subject=_TEXT, schema_version=_INT, entry=_TEXT)
PROPOSALS = struct_of(proposal_id=_LONG, schema_text=_TEXT)
BINARY_FILES = struct_of(
    path=_TEXT, modificationTime=_TIME, length=_LONG, content=BinaryType()
)
