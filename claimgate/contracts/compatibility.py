"""Compatibility checks between reader and writer schemas, based on Avro's schema resolution rules."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from claimgate.contracts.schema import (
    Contract,
    ContractError,
    Field,
    get_union_branches,
)
from claimgate.functions.columns import any_of

# Schema registry compatibility levels. BACKWARD: the new version can read data written with the previous one.
# FORWARD: the reverse. FULL: both. TRANSITIVE: checked against all previous versions.
COMPATIBILITY_LEVELS = (
    "BACKWARD",
    "BACKWARD_TRANSITIVE",
    "FORWARD",
    "FORWARD_TRANSITIVE",
    "FULL",
    "FULL_TRANSITIVE",
    "NONE",
)
DEFAULT_COMPATIBILITY_LEVEL = "BACKWARD"

# Maps each writer type to the reader types that Avro can promote it to.
_TYPE_PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}


@dataclass(frozen=True)
class SchemaConflict:
    """An incompatibility that affects records whose `field` is in `values`, or all records if `values` is empty."""

    field: str
    reason: str
    values: tuple[str | None, ...] = ()

    def __str__(self) -> str:
        return f"{self.field}: {self.reason}"

    def affects(self, record: Mapping[str, Column]) -> Column:
        if not self.values:
            return F.lit(True)
        return any_of(record[self.field].eqNullSafe(value) for value in self.values)


def is_record_schema(spark: SparkSession, schema_text: str | None) -> bool:
    """Check whether the text is a valid Avro record schema, using the Avro library bundled with Spark."""
    try:
        if json.loads(schema_text)["type"] != "record":
            return False
        getattr(spark._jvm, "org.apache.avro.Schema$Parser")().parse(schema_text)
    except (TypeError, ValueError, KeyError, Py4JJavaError, PySparkException):
        return False
    return True


def find_conflicts(reader_schema_text: str, writer: Contract) -> list[SchemaConflict]:
    """Return the conflicts that prevent a valid record schema from reading `writer` data; empty if compatible."""
    reader_schema = json.loads(reader_schema_text)
    if not _matches_name_or_alias(reader_schema, writer.record_name):
        return [
            SchemaConflict(
                reader_schema["name"],
                f"the record is called {writer.record_name} and has no such alias",
            )
        ]
    enums = {
        _short_name(enum["name"]): enum for enum in _find_declared_enums(reader_schema)
    }
    writer_fields = {field.name: field for field in writer.fields}
    conflicts = []
    for field in reader_schema["fields"]:
        writer_field = next(
            (
                writer_fields[name]
                for name in (field["name"], *field.get("aliases", ()))
                if name in writer_fields
            ),
            None,
        )
        if writer_field:
            branches = [
                enums.get(_short_name(branch["type"]), branch)
                for branch in get_union_branches(field["type"])
            ]
            conflicts += _find_field_conflicts(writer_field, branches)
        elif "default" not in field:
            conflicts.append(
                SchemaConflict(field["name"], "a new field needs a default")
            )
    return conflicts


def require_readable(reader: Contract, writer: Contract) -> None:
    """Raise a `ContractError` listing every incompatible field unless `reader` can read all `writer` records."""
    conflicts = find_conflicts(reader.schema_text, writer)
    if conflicts:
        reasons = "; ".join(map(str, conflicts))
        raise ContractError(
            f"version {reader.version} can't read records of version {writer.version} ({reasons})"
        )


def require_compatible(
    candidate: Contract, previous_versions: Sequence[Contract], level: str
) -> None:
    """Raise a `ContractError` unless `candidate` is compatible with `previous_versions` (oldest first) at `level`."""
    if level not in COMPATIBILITY_LEVELS:
        raise ValueError(
            f"the compatibility level must be one of {', '.join(COMPATIBILITY_LEVELS)}, not {level}"
        )
    direction, _, transitive = level.partition("_")
    for version in previous_versions if transitive else previous_versions[-1:]:
        if direction in ("BACKWARD", "FULL"):
            require_readable(candidate, version)
        if direction in ("FORWARD", "FULL"):
            require_readable(version, candidate)


def _find_field_conflicts(
    writer_field: Field, branches: list[dict]
) -> Iterator[SchemaConflict]:
    reader_types = [branch["type"] for branch in branches]
    if writer_field.optional and "null" not in reader_types:
        yield SchemaConflict(writer_field.name, "null is no longer allowed", (None,))
    if writer_field.kind == "enum":
        match = next(
            (
                b
                for b in branches
                if b["type"] == "enum"
                and _matches_name_or_alias(b, writer_field.enum_name)
            ),
            None,
        )
        readable_symbols = (
            ()
            if match is None
            else writer_field.symbols if "default" in match else match["symbols"]
        )
        missing_symbols = tuple(
            symbol for symbol in writer_field.symbols if symbol not in readable_symbols
        )
        if missing_symbols:
            yield SchemaConflict(
                writer_field.name,
                f"{', '.join(missing_symbols)} can no longer be read",
                missing_symbols,
            )
    elif not any(
        kind in reader_types
        for kind in (writer_field.kind, *_TYPE_PROMOTIONS.get(writer_field.kind, ()))
    ):
        yield _TypeConflict(
            writer_field.name,
            f"{writer_field.kind} can't be read as {' or '.join(reader_types)}",
        )


class _TypeConflict(SchemaConflict):
    """A type mismatch, which only affects records where the field is not null."""

    def affects(self, record: Mapping[str, Column]) -> Column:
        return record[self.field].isNotNull()


def _short_name(name: str) -> str:
    return name.rpartition(".")[2]


def _matches_name_or_alias(named_type: dict, name: str) -> bool:
    return _short_name(name) in map(
        _short_name, (named_type["name"], *named_type.get("aliases", ()))
    )


def _find_declared_enums(avro_type) -> Iterator[dict]:
    """Recursively yield the enums declared in a type, since later fields may reference them by name."""
    for branch in get_union_branches(avro_type):
        if branch["type"] == "enum":
            yield branch
        elif branch["type"] == "record":
            for field in branch["fields"]:
                yield from _find_declared_enums(field["type"])
        elif branch["type"] in ("array", "map"):
            yield from _find_declared_enums(
                branch["items" if branch["type"] == "array" else "values"]
            )
