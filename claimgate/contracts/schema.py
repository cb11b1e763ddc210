"""The contract model: one version of a subject's Avro schema and its mapping to Spark types."""

from __future__ import annotations

import json
from collections.abc import Container
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SPARK_TYPES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
    "enum": StringType(),
    "date": DateType(),
    "timestamp-millis": TimestampType(),
    "timestamp-micros": TimestampType(),
}

# Logical types that change a column's type, mapped to the SQL function that converts the underlying value.
# Per the Avro spec, any other logical type is read as its underlying type.
_LOGICAL_TYPES = {
    ("int", "date"): "date_from_unix_date",
    ("long", "timestamp-millis"): "timestamp_millis",
    ("long", "timestamp-micros"): "timestamp_micros",
}


class ContractError(ValueError):
    """Raised when a contract is missing, unsupported or incompatible with another."""


@dataclass(frozen=True)
class Field:
    """A field of a flat record: a primitive or an enum, optionally in a union with null."""

    name: str
    kind: str
    logical: str | None = None
    enum_name: str | None = None
    symbols: tuple[str, ...] = ()
    fallback_symbol: str | None = None
    null_branch: int | None = None
    aliases: tuple[str, ...] = ()
    default: object = None

    @property
    def optional(self) -> bool:
        return self.null_branch is not None

    @property
    def spark_type(self) -> DataType:
        return SPARK_TYPES[self.logical or self.kind]

    @property
    def default_sql(self) -> str:
        """The default value as a constant SQL expression of the field's type, or NULL if there is no default."""
        if self.default is None:
            value_sql = "NULL"
        elif self.logical:
            value_sql = (
                f"{_LOGICAL_TYPES[self.kind, self.logical]}({int(self.default)})"
            )
        else:
            # Use a hex literal to avoid escaping. Avro encodes bytes defaults as code points 0 to 255.
            encoded = str(self.default).encode(
                "latin-1" if self.kind == "bytes" else "utf-8"
            )
            value_sql = f"CAST(X'{encoded.hex()}' AS STRING)"
        return f"CAST({value_sql} AS {self.spark_type.simpleString()})"

    def name_among(self, names: Container[str]) -> str | None:
        """Resolve this field against another version's field names, trying its name first and then its aliases."""
        return next(
            (name for name in (self.name, *self.aliases) if name in names), None
        )


@dataclass(frozen=True)
class Contract:
    """A version of a subject's schema. Messages reference it by the `schema_id` assigned at registration."""

    subject: str
    version: int
    schema_id: int | None
    schema_text: str

    @cached_property
    def record_name(self) -> str:
        return json.loads(self.schema_text)["name"]

    @cached_property
    def fields(self) -> tuple[Field, ...]:
        return tuple(
            _parse_field(field) for field in json.loads(self.schema_text)["fields"]
        )

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def spark_schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.spark_type) for field in self.fields]
        )


def get_union_branches(avro_type) -> list[dict]:
    """Return a type's union branches, normalized to dicts. A non-union type is treated as a single branch."""
    branches = avro_type if isinstance(avro_type, list) else [avro_type]
    return [
        branch if isinstance(branch, dict) else {"type": branch} for branch in branches
    ]


def _parse_field(field: dict) -> Field:
    branches = get_union_branches(field["type"])
    types = [branch["type"] for branch in branches]
    non_null_types = [branch for branch in branches if branch["type"] != "null"]
    is_union = isinstance(field["type"], list)
    if (
        len(non_null_types) != 1
        or str(non_null_types[0]["type"]) not in SPARK_TYPES
        or is_union != ("null" in types)
    ):
        raise ContractError(
            f"field {field['name']}: only primitives and enums, optionally with null, are supported"
        )
    value_type = non_null_types[0]
    logical_type = value_type.get("logicalType")
    return Field(
        name=field["name"],
        kind=value_type["type"],
        logical=(
            logical_type
            if (value_type["type"], logical_type) in _LOGICAL_TYPES
            else None
        ),
        enum_name=value_type.get("name"),
        symbols=tuple(value_type.get("symbols", ())),
        fallback_symbol=value_type.get("default"),
        null_branch=types.index("null") if is_union else None,
        aliases=tuple(field.get("aliases", ())),
        default=field.get("default"),
    )
