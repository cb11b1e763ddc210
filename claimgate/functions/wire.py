"""The wire format: magic byte 0, a 4-byte big-endian schema id, then one record in Avro binary encoding."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from claimgate.contracts.schema import Contract
from claimgate.functions import avro_batches
from claimgate.functions.columns import all_of

# Pickle by value so that executors need NumPy and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(avro_batches)

MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5

_DECODE_ERROR_SCHEMA = StructType(
    [StructField("field_name", StringType()), StructField("flaw", StringType())]
)


def header(schema_id: int) -> bytes:
    """Build the 5-byte message header for a schema id."""
    return MAGIC_BYTE + schema_id.to_bytes(4, "big")


def _starts_with(message: Column, prefix: bytes) -> Column:
    return (F.length(message) > HEADER_BYTES) & (
        F.substring(message, 1, len(prefix)) == F.lit(prefix)
    )


def is_framed(message: Column) -> Column:
    """Check whether a message has the magic byte, a schema id and a non-empty payload. Never null."""
    return message.isNotNull() & _starts_with(message, MAGIC_BYTE)


def frame_schema_id(message: Column) -> Column:
    """Extract the unsigned schema id, or null if the message isn't framed."""
    return F.when(
        is_framed(message),
        F.conv(F.hex(F.substring(message, 2, 4)), 16, 10).try_cast("bigint"),
    )


def matches_schema_id(message: Column, contract: Contract) -> Column:
    """Check whether a message is framed with the contract's schema id."""
    return _starts_with(message, header(contract.schema_id))


def decode_message(message: Column, contract: Contract) -> Column:
    """Decode a message into a struct, or null if it is malformed or was written with another schema.

    Strings must be UTF-8, enum indexes must be in range, and dates and timestamps must fall in the years 1 to 9999.
    """
    field_specs = _build_field_specs(contract)

    @F.arrow_udf(contract.spark_schema)
    def read_avro(payloads: pa.Array) -> pa.Array:
        return avro_batches.read_records(payloads, field_specs)

    return read_avro(_body(message, contract))


def first_decode_error(message: Column, contract: Contract) -> Column:
    """Return the first decode error in a message of this contract as a (`field_name`, `flaw`) struct, or null."""
    field_specs = _build_field_specs(contract)

    @F.arrow_udf(_DECODE_ERROR_SCHEMA)
    def diagnose_avro(payloads: pa.Array) -> pa.Array:
        return avro_batches.find_decode_errors(payloads, field_specs)

    return diagnose_avro(_body(message, contract))


def conforms_to_contract(contract: Contract) -> Column:
    """Check whether a row can be encoded: required fields are non-null and enum values are valid. Never null."""
    not_null_checks = [
        F.isnotnull(field.name) for field in contract.fields if not field.optional
    ]
    enum_fields = (field for field in contract.fields if field.symbols)
    return all_of(
        [
            *not_null_checks,
            *(
                F.isnull(field.name) | F.col(field.name).isin(*field.symbols)
                for field in enum_fields
            ),
        ]
    )


def encode_message(contract: Contract) -> Column:
    """Encode and frame a row that passes `conforms_to_contract`. Timestamps are floored to the contract's precision."""
    field_specs = _build_field_specs(contract)

    @F.arrow_udf(BinaryType())
    def write_avro(record: pa.Array) -> pa.Array:
        return avro_batches.write_records(record.flatten(), field_specs)

    record = F.struct(*contract.field_names).cast(contract.spark_schema)
    return F.concat(F.lit(header(contract.schema_id)), write_avro(record))


def _build_field_specs(contract: Contract) -> list[avro_batches.FieldSpec]:
    return [
        avro_batches.FieldSpec(f.name, f.kind, f.logical, f.symbols, f.null_branch)
        for f in contract.fields
    ]


def _body(message: Column, contract: Contract) -> Column:
    # A UDF runs on every row even inside `when`, so null out its input instead.
    return F.when(
        matches_schema_id(message, contract), F.substr(message, F.lit(HEADER_BYTES + 1))
    )
