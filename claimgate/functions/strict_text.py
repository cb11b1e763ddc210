"""Strict parsing of JSON, ISO 8601 timestamps and base64. Malformed input yields null and never fails a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from claimgate.functions.columns import with_columns_once

_END_MARK = "_end_mark"
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"


def with_json_object(
    df: DataFrame,
    output_col: str,
    input_col: str,
    schema: StructType,
    allow_nan: bool = False,
) -> DataFrame:
    """Parse `input_col` into the struct `output_col`, which is null unless the input is exactly one JSON object.

    `from_json` ignores anything after the object's closing brace. To detect trailing content, the input is parsed as
    the first of two array elements. The second, a sentinel holding the input's hash, is only reached if there is none.
    Unquoted NaN and Infinity aren't valid JSON, but `allow_nan` accepts them for writers that emit them.
    """
    sentinel = F.xxhash64(input_col)
    wrapped = F.concat(
        F.lit("["),
        input_col,
        F.lit(f',{{"{_END_MARK}":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    element_schema = StructType([*schema, StructField(_END_MARK, LongType())])
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
    }
    parsed = F.from_json(
        F.when(F.col(input_col).rlike(r"\A\s*\{"), wrapped),
        ArrayType(element_schema),
        options,
    )
    is_valid = (F.size(output_col) == 2) & (F.get(output_col, 1)[_END_MARK] == sentinel)
    return with_columns_once(df, **{output_col: parsed}).withColumn(
        output_col, F.when(is_valid, F.get(output_col, 0))
    )


def parse_json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string. A string-typed field would also accept numbers and objects."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def parse_json_integer(value: Column) -> Column:
    """Return a variant's value if it is a JSON integer that fits in a bigint."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def parse_json_string_array(value: Column) -> Column:
    """Return a variant's elements if it is a JSON array containing only strings."""
    items = value.try_cast("array<string>")
    is_string_array = F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(is_string_array & ~F.exists(items, lambda item: item.isNull()), items)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with `Z` or an offset, in basic or extended format."""
    extended = F.replace(
        F.regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8"),
        F.lit(":."),
        F.lit(":00."),
    )
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), extended.try_cast("timestamp_ltz")
    )


def remove_line_breaks(text: Column | str) -> Column:
    """Remove CR and LF characters, which some encoders insert into base64."""
    return F.replace(F.replace(text, F.lit("\r")), F.lit("\n"))


def to_base64(raw: Column | str) -> Column:
    """Encode bytes as standard padded base64 without line breaks."""
    return F.replace(F.base64(raw), F.lit("\r\n"))


def from_base64(text: Column) -> Column:
    """Decode standard padded base64 that has no line breaks."""
    return F.when(
        (F.octet_length(text) % 4 == 0) & text.rlike(_BASE64_PATTERN), F.unbase64(text)
    )
