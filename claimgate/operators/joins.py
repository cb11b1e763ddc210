"""Skew-tolerant joins for large tables. The other side is broadcast only when it is known to be small."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.functions.columns import total
from claimgate.scratch import materialize_with_metrics

MAX_BROADCAST_KEYS = 500_000
"""Maximum number of keys to broadcast. Each is sent as an 8-byte hash, regardless of key length."""

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
"""Maximum in-memory size of a broadcast lookup table."""

_BYTES_PER_CELL = 16
_SALT_COLUMN = "_salt"


def narrow_to(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], batch_rows: int | None
) -> DataFrame:
    """Cheaply prefilter a large table to the keys in a batch of at most `batch_rows` rows.

    If the batch is known to be small, its key hashes are broadcast to filter the table during the scan, without
    shuffling the table. Otherwise the table is returned unchanged. Matching rows are always kept, but false
    positives are possible, so the caller must still compare the actual keys.
    """
    if batch_rows is None or batch_rows > MAX_BROADCAST_KEYS:
        return stored
    key_hash = F.xxhash64(*keys)
    return stored.join(
        F.broadcast(batch.select(key_hash.alias("_hash"))),
        key_hash == F.col("_hash"),
        "left_semi",
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_columns: Sequence[str]
) -> DataFrame:
    """Left-join `rows` to a flat table with one row per key, tolerating skew from hot or null join keys.

    The table is materialized, and broadcast if its estimated size is small. Otherwise the join is salted with a
    hash of `salt_columns`, and each lookup row is replicated only to the salt values that occur for its key. In
    that case `rows` is scanned twice, so it should be cheap to read.
    """
    return LookupTable.of(table, keys).add_to(rows, salt_columns)


@dataclass(frozen=True)
class LookupTable:
    """The lookup side of a `lookup_join`, materialized and sized once for reuse across joins."""

    table: DataFrame
    keys: list[str]
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        table, metrics = materialize_with_metrics(
            table, bytes=total(_estimate_row_bytes(table))
        )
        return cls(table, list(keys), metrics["bytes"] <= MAX_BROADCAST_BYTES)

    def add_to(self, rows: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.keys, "left")
        salted_rows = rows.withColumn(_SALT_COLUMN, salt(rows, salt_columns))
        salted_lookup = (
            salted_rows.select(*self.keys, _SALT_COLUMN)
            .distinct()
            .join(self.table, self.keys)
        )
        return salted_rows.join(salted_lookup, [*self.keys, _SALT_COLUMN], "left").drop(
            _SALT_COLUMN
        )


def salt(rows: DataFrame, salt_columns: Sequence[str]) -> Column:
    """Hash `salt_columns` into a salt, with a few distinct values per shuffle partition."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(*salt_columns), F.lit(4 * num_partitions))


def _estimate_row_bytes(rows: DataFrame) -> Column:
    byte_lengths = (
        F.nvl(F.octet_length(name), F.lit(0))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    )
    return sum(byte_lengths, F.lit(_BYTES_PER_CELL * len(rows.columns)))
