"""Vectorized Avro binary encoding and decoding of flat records, one field at a time across an Arrow batch.

Replaces `from_avro` and `to_avro`, which require a package not bundled with Spark and accept invalid UTF-8 and
out-of-range dates. This module has no `claimgate` imports so that it can be serialized with a UDF.
"""

from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DECODE_ERROR_CODES = (
    "cut_short",
    "overlong_integer",
    "negative_length",
    "bad_index",
    "invalid_utf8",
    "out_of_calendar",
)
(
    CUT_SHORT,
    OVERLONG_INTEGER,
    NEGATIVE_LENGTH,
    BAD_INDEX,
    INVALID_UTF8,
    OUT_OF_CALENDAR,
) = range(len(DECODE_ERROR_CODES))

_INTEGER_BITS = {"int": 32, "long": 64}
_FIXED_WIDTH = {"boolean": "u1", "float": "<f4", "double": "<f8"}

# Epoch days for 0001-01-01 and 10000-01-01, and the number of units per day for each logical type.
_FIRST_DAY, _END_DAY = -719_162, 2_932_897
_UNITS_PER_DAY = {
    "date": 1,
    "timestamp-millis": 86_400_000,
    "timestamp-micros": 86_400_000_000,
}
_MICROS_PER_UNIT = {"timestamp-millis": 1000, "timestamp-micros": 1}


class FieldSpec(NamedTuple):
    """The name and Avro type information needed to encode or decode a field."""

    name: str
    kind: str
    logical: str | None = None
    symbols: tuple[str, ...] = ()
    null_branch: int | None = None
    """The index of null in the field's two-branch union, or None for a required field."""


class _BatchReader:
    """Decoder with one read offset per record. Malformed records get an error code and are not read further."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary())
        _, offsets_buffer, data = payloads.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(payloads) + 1, payloads.offset * 8
        )
        self.buffer = data if data is not None else pa.py_buffer(b"")
        self.data = np.frombuffer(self.buffer, np.uint8)
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]
        self.sound = payloads.is_valid().to_numpy(zero_copy_only=False)
        self.flaws = np.full(len(payloads), -1)

    def reject(self, rows: np.ndarray, error_code: int) -> None:
        rows = rows[self.sound[rows]]
        self.sound[rows], self.flaws[rows] = False, error_code

    def require(
        self, active: np.ndarray, condition: np.ndarray, error_code: int
    ) -> None:
        self.reject(np.flatnonzero(active & ~condition), error_code)

    def integers(self, active: np.ndarray, bits: int) -> np.ndarray:
        zigzag = np.zeros(len(self.at), np.uint64)
        rows = np.flatnonzero(active & self.sound)
        for shift in range(0, bits, 7):
            in_bounds = self.at[rows] < self.end[rows]
            self.reject(rows[~in_bounds], CUT_SHORT)
            rows = rows[in_bounds]
            byte = self.data[self.at[rows]]
            self.at[rows] += 1
            zigzag[rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            if shift + 7 > bits:
                self.reject(rows[byte >= 1 << (bits - shift)], OVERLONG_INTEGER)
            rows = rows[byte >= 0x80]
            if not rows.size:
                break
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
            np.int64
        )

    def indexes(self, active: np.ndarray, choices: int) -> np.ndarray:
        index = self.integers(active, 32)
        self.require(active, (index >= 0) & (index < choices), BAD_INDEX)
        return index

    def skip(self, active: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Advance the active records by `lengths` bytes and return the starting offsets."""
        self.require(active, lengths <= self.end - self.at, CUT_SHORT)
        start = self.at
        self.at = start + np.where(active & self.sound, lengths, 0)
        return start

    def byte_strings(self, active: np.ndarray) -> pa.Array:
        lengths = self.integers(active, 64)
        self.require(active, lengths >= 0, NEGATIVE_LENGTH)
        start = self.skip(active, lengths)
        # View the batch buffer as an array of alternating values and gaps so Arrow can copy the values with `take`.
        offsets = np.column_stack([start, self.at]).ravel()
        slices = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), self.buffer],
        )
        return slices.take(pa.array(np.arange(0, len(offsets), 2), mask=~active)).cast(
            pa.binary()
        )

    def texts(self, active: np.ndarray) -> pa.Array:
        raw = self.byte_strings(active)
        with suppress(pa.ArrowInvalid):
            return raw.cast(pa.string())
        non_ascii_rows = np.flatnonzero(
            pc.invert(pc.string_is_ascii(raw.view(pa.string()))).fill_null(False)
        )
        invalid_rows = non_ascii_rows[
            [not _is_utf8(value) for value in raw.take(non_ascii_rows).to_pylist()]
        ]
        self.reject(invalid_rows, INVALID_UTF8)
        return (pc.if_else(self.sound, raw, None) if invalid_rows.size else raw).view(
            pa.string()
        )

    def fixed_width(self, active: np.ndarray, dtype: str) -> np.ndarray:
        values = np.zeros(len(self.at), dtype)
        start = self.skip(active, values.itemsize)
        rows = np.flatnonzero(active & self.sound)
        values[rows] = (
            self.data[start[rows, None] + np.arange(values.itemsize)]
            .view(dtype)
            .ravel()
        )
        return values

    def calendar(self, active: np.ndarray, spec: FieldSpec) -> pa.Array:
        units = self.integers(active, _INTEGER_BITS[spec.kind])
        per_day = _UNITS_PER_DAY[spec.logical]
        self.require(
            active,
            (units >= _FIRST_DAY * per_day) & (units < _END_DAY * per_day),
            OUT_OF_CALENDAR,
        )
        null_mask = ~(active & self.sound)
        if spec.logical == "date":
            return pa.array(units.astype(np.int32), pa.date32(), mask=null_mask)
        return pa.array(
            units * _MICROS_PER_UNIT[spec.logical],
            pa.timestamp("us", "UTC"),
            mask=null_mask,
        )

    def field(self, spec: FieldSpec) -> pa.Array:
        active = self.sound.copy()
        if spec.null_branch is not None:
            active &= self.indexes(active, 2) != spec.null_branch
        if spec.logical:
            return self.calendar(active, spec)
        if spec.kind in ("string", "bytes"):
            return (
                self.texts(active)
                if spec.kind == "string"
                else self.byte_strings(active)
            )
        if spec.kind == "enum":
            index = self.indexes(active, len(spec.symbols))
            return pa.array(spec.symbols, pa.string()).take(
                pa.array(index, mask=~(active & self.sound))
            )
        if spec.kind in _INTEGER_BITS:
            bits = _INTEGER_BITS[spec.kind]
            return pa.array(
                self.integers(active, bits).astype(f"int{bits}"), mask=~active
            )
        values = self.fixed_width(active, _FIXED_WIDTH[spec.kind])
        if spec.kind == "boolean":
            self.require(active, values <= 1, BAD_INDEX)
            values = values.astype(bool)
        return pa.array(values, mask=~active)


def _is_utf8(raw: bytes) -> bool:
    try:
        raw.decode()
    except UnicodeDecodeError:
        return False
    return True


def read_records(payloads: pa.Array, field_specs: list[FieldSpec]) -> pa.StructArray:
    """Decode a non-empty batch into structs. Null or malformed payloads yield null; trailing bytes are ignored."""
    reader = _BatchReader(payloads)
    columns = [reader.field(spec) for spec in field_specs]
    return pa.StructArray.from_arrays(
        columns, [spec.name for spec in field_specs], mask=pa.array(~reader.sound)
    )


def find_decode_errors(
    payloads: pa.Array, field_specs: list[FieldSpec]
) -> pa.StructArray:
    """Return the first failing `field_name` and error code (`flaw`) for each malformed payload, otherwise null."""
    reader = _BatchReader(payloads)
    fields_read = np.zeros(len(payloads), int)
    for spec in field_specs:
        reader.field(spec)
        fields_read += reader.sound
    no_error = reader.flaws < 0
    field_names = pa.array([spec.name for spec in field_specs]).take(
        pa.array(fields_read, mask=no_error)
    )
    error_codes = pa.array(DECODE_ERROR_CODES).take(
        pa.array(reader.flaws, mask=no_error)
    )
    return pa.StructArray.from_arrays(
        [field_names, error_codes], ["field_name", "flaw"], mask=pa.array(no_error)
    )


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _encode_varints(values: pa.Array | np.ndarray) -> pa.Array:
    values = np.asarray(values).astype(np.int64)
    zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
    max_bits = int(zigzag.max(initial=1)).bit_length()
    shifted = zigzag[:, None] >> np.arange(0, max_bits, 7, dtype=np.uint64)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    varint_bytes = (shifted & np.uint64(0x7F)).astype(np.uint8) | (
        (shifted > 0x7F).astype(np.uint8) << 7
    )
    return _build_binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))


def _encode_field(column: pa.Array, spec: FieldSpec) -> list[pa.Array]:
    if spec.kind in ("string", "bytes"):
        filled = column.cast(pa.binary()).fill_null(b"")
        return [_encode_varints(pc.binary_length(filled)), filled]
    if spec.kind == "enum":
        return [
            _encode_varints(
                pc.index_in(column, pa.array(spec.symbols, pa.string())).fill_null(0)
            )
        ]
    if spec.kind in _INTEGER_BITS:
        units = np.asarray(column.cast(f"int{_INTEGER_BITS[spec.kind]}").fill_null(0))
        return [_encode_varints(units // _MICROS_PER_UNIT.get(spec.logical, 1))]
    values = np.array(column.cast(pa.float64()).fill_null(0.0))
    values[np.isnan(values)] = np.nan  # Normalize NaNs to a single bit pattern.
    values = values.astype(_FIXED_WIDTH[spec.kind])
    return [_build_binary_array(values, np.full(len(values), values.itemsize))]


def write_records(columns: list[pa.Array], field_specs: list[FieldSpec]) -> pa.Array:
    """Encode each row as an Avro payload. Required fields must not be null, and enum values must be valid symbols."""
    parts = []
    for column, spec in zip(columns, field_specs, strict=True):
        encoded = _encode_field(column, spec)
        if spec.null_branch is not None:
            not_null = column.is_valid()
            parts.append(
                _encode_varints(
                    pc.if_else(not_null, 1 - spec.null_branch, spec.null_branch)
                )
            )
            encoded = [pc.if_else(not_null, part, b"") for part in encoded]
        parts += encoded
    return pc.binary_join_element_wise(*parts, b"")
