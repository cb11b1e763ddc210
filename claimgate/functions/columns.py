"""Column expression helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIFORM_STEPS = 2**53


def has_text(value: Column | str) -> Column:
    """Return true unless the value is null, empty or only spaces. Tabs and no-break spaces count as text."""
    return F.isnotnull(value) & (F.trim(value) != "")


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true if there are none."""
    return _combine_balanced(list(conditions) or [F.lit(True)], and_)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none."""
    return _combine_balanced(list(conditions) or [F.lit(False)], or_)


def _combine_balanced(
    terms: Sequence[Column], combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine terms into a balanced expression tree; a chain of thousands would overflow the planner's stack."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return combine(
        _combine_balanced(terms[:middle], combine),
        _combine_balanced(terms[middle:], combine),
    )


def translate(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small dictionary, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*(F.lit(part) for pair in mapping.items() for part in pair)), key
    )


def bucketize(value: Column, upper_bounds: Mapping[str, float], default: str) -> Column:
    """Return the label of the first bucket whose exclusive upper bound exceeds the value, or else `default`."""
    return F.coalesce(
        *(F.when(value < bound, label) for label, bound in upper_bounds.items()),
        F.lit(default),
    )


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a number in [0, 1) that is stable across retries and repartitioning."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(_UNIFORM_STEPS))
        / _UNIFORM_STEPS
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Referencing it in a lambda would recompute it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_columns_once(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate expensive expressions, such as parsing, only once.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference.
    It can't do that to the output of a generator, so the values are passed through a single-row generator.
    """
    other_cols = [name for name in rows.columns if name not in exprs]
    return rows.withColumns(exprs).select(
        *other_cols, F.inline_outer(F.array(F.struct(*exprs)))
    )
