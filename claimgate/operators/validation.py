"""Apply business rules to typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.contracts.claims import Rules
from claimgate.functions.columns import all_of


def failed_rule_codes(rules: Rules) -> Column:
    """Return comma-separated codes of failed rules (empty for a valid record). A null condition counts as a failure."""
    return F.concat_ws(
        ",",
        *(F.when(condition, None).otherwise(code) for code, condition in rules.items()),
    )


def with_errors(records: DataFrame, rules: Rules) -> DataFrame:
    """Add an `errors` column with each record's `failed_rule_codes`."""
    return records.withColumn("errors", failed_rule_codes(rules))


def filter_valid_records(records: DataFrame, rules: Rules) -> DataFrame:
    """Return records that pass every rule, using a plain filter to allow predicate pushdown."""
    return records.filter(all_of(rules.values()))


def is_rejected() -> Column:
    """Return whether a validated record's `errors` column contains any code."""
    return F.col("errors") != ""


def has_error(code: str) -> Column:
    """Return whether a validated record's `errors` column contains `code`."""
    return F.find_in_set(F.lit(code), "errors") > 0


def split_by_validity(validated_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (accepted, rejected) by their `errors` column. Each record appears in exactly one output."""
    return validated_records.filter(~is_rejected()).drop(
        "errors"
    ), validated_records.filter(is_rejected())
