"""Schema evolution: convert data from one contract version to another."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.contracts.compatibility import require_readable
from claimgate.contracts.schema import Contract


def _evolve_columns(record: Mapping[str, Column], target: Contract) -> list[Column]:
    """Map a record to the `target` schema: match fields by name or alias, promote types and default missing fields."""
    columns = []
    for field in target.fields:
        source_name = field.name_among(record)
        value = (
            record[source_name].cast(field.spark_type)
            if source_name
            else F.expr(field.default_sql)
        )
        if source_name and field.fallback_symbol:
            value = F.when(
                ~value.isin(*field.symbols), field.fallback_symbol
            ).otherwise(value)
        columns.append(value.alias(field.name))
    return columns


def evolve_record(record: Column, current: Contract, target: Contract) -> Column:
    """Convert a struct from the `current` schema to the `target` schema, preserving nulls."""
    if current.fields == target.fields:
        return record
    evolved_columns = _evolve_columns(
        {name: record[name] for name in current.field_names}, target
    )
    return F.when(record.isNotNull(), F.struct(*evolved_columns))


def evolve_rows(df: DataFrame, current: Contract, target: Contract) -> DataFrame:
    """Convert rows from the `current` schema to `target`, keeping extra columns. Raise on a breaking change."""
    require_readable(target, current)
    extra_columns = [name for name in df.columns if name not in current.field_names]
    return df.select(
        *_evolve_columns({name: F.col(name) for name in current.field_names}, target),
        *extra_columns,
    )
