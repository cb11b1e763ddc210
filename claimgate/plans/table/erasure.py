"""Erase member data from the claims table and from dead letters, which retain raw message payloads."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.functions.columns import any_of, evaluate_once
from claimgate.functions.times import utc_date
from claimgate.operators.letters import parse_dead_letters
from claimgate.operators.summaries import side_by_side
from claimgate.plans.ingestion.sandbox import Sandbox
from claimgate.scratch import materialize
from claimgate.sources import schemas
from claimgate.sources.day_folders import DayPartitionedStore
from claimgate.sources.extract import Extract
from claimgate.sources.locks import exclusively
from claimgate.sources.parquet_table import ParquetClaimsTable
from claimgate.storage import append_parquet


def erase_from_table(table: ParquetClaimsTable, members: Sequence[str]) -> DataFrame:
    """Delete rows whose trimmed `member_id` is in `members`, ignoring ASCII case, and return an audit report."""
    is_target_member = _is_in_ids(
        _ascii_lower(F.trim("member_id").cast("binary")), _lowercase_ids(members)
    )
    with table.writing():
        return _erase(
            table.days,
            lambda df: df.withColumn("is_erased", is_target_member),
            table.replace_days,
        )


def erase_from_dead_letters(
    dlq_store: DayPartitionedStore, members: Sequence[str]
) -> DataFrame:
    """Delete readable dead letters whose raw payload contains an id in `members`, and return an audit report.

    Matching ignores ASCII case. Payloads are searched as bytes because most were rejected for being undecodable or
    in another format.
    """
    ids = _lowercase_ids(members)

    def contains_any_id(payload: Column) -> Column:
        # One lookup per byte offset and distinct id length, regardless of the number of ids.
        def contains_id_of_length(length: int) -> Column:
            def matches_at(start: Column) -> Column:
                return _is_in_ids(
                    F.substring(payload, start, F.lit(length)),
                    {id_ for id_ in ids if len(id_) == length},
                )

            return F.exists(
                F.sequence(
                    F.lit(1), F.greatest(F.length(payload) - length + 1, F.lit(1))
                ),
                matches_at,
            )

        return any_of(map(contains_id_of_length, set(map(len, ids))))

    def flag_rows(df: DataFrame) -> DataFrame:
        parsed = parse_dead_letters(df.select(F.struct("*").alias("stored"), "letter"))
        is_erased = F.isnotnull("raw_value") & evaluate_once(
            _ascii_lower(F.col("raw_value")), contains_any_id
        )
        return parsed.select(
            "stored.*", F.when(F.col("readable"), is_erased).alias("is_erased")
        )

    with exclusively(dlq_store.location, on_entry=dlq_store.finish_replacements):
        return _erase(dlq_store, flag_rows, dlq_store.replace)


def _lowercase_ids(members: Sequence[str]) -> set[bytes]:
    if isinstance(members, str) or not all(member.strip() for member in members):
        raise ValueError(
            "the members to erase must be a list of ids, none of them blank"
        )
    return {member.encode().lower() for member in members}


def _ascii_lower(raw: Column) -> Column:
    """Lowercase the ASCII letters in a binary column, leaving all other bytes unchanged."""
    return F.encode(
        F.translate(F.decode(raw, "ISO-8859-1"), ascii_uppercase, ascii_lowercase),
        "ISO-8859-1",
    )


def _is_in_ids(raw: Column, ids: set[bytes]) -> Column:
    return F.isnotnull(raw) & raw.isin(*ids)


def _erase(
    store: DayPartitionedStore,
    flag_rows: Callable[[DataFrame], DataFrame],
    replace_partitions: Callable[[DataFrame, dict[str, int]], None],
) -> DataFrame:
    """Delete the rows that `flag_rows` flags as `is_erased`, and return audit counts for every day partition.

    A null flag means the row is unreadable. Only affected partitions are rewritten. The files that contained erased
    rows are moved to `store.replaced`.
    """
    is_erased = F.col("is_erased")
    day = F.col(store.day_column).alias("record_day")
    counts_before = materialize(
        flag_rows(store.read())
        .groupBy(day, store.folder_name.alias("folder"))
        .agg(
            F.count("*").alias("records_before"),
            F.count_if(is_erased).alias("erased"),
            F.count_if(is_erased.isNull()).alias("unreadable"),
        )
    )
    remaining_counts = dict(
        counts_before.filter("erased > 0")
        .selectExpr("folder", "records_before - erased")
        .collect()
    )
    if remaining_counts:
        affected = flag_rows(
            store.read().filter(store.folder_name.isin(*remaining_counts))
        )
        replace_partitions(
            affected.filter(~is_erased.eqNullSafe(True)).hint(
                "rebalance", store.day_column
            ),
            remaining_counts,
        )
    counts_after = store.read().groupBy(day).agg(F.count("*").alias("records_after"))
    report = side_by_side(counts_before, counts_after, keys=["record_day"]).fillna(
        {"records_after": 0}
    )
    return materialize(
        report.select(
            "record_day", "records_before", "erased", "records_after", "unreadable"
        )
    )


def erase_members(
    table: ParquetClaimsTable, dlq_store: DayPartitionedStore, members: Sequence[str]
) -> DataFrame:
    """Erase members from the table, its archive and the dead letters, and return an audit report per `store`.

    Safe to rerun after an interruption.
    """
    report = erase_from_dead_letters(dlq_store, members).select(
        F.lit("dead_letter").alias("store"), "*"
    )
    for name, tier in table.tiers.items():
        report = report.union(erase_from_table(tier, members).select(F.lit(name), "*"))
    return report


def erase_member_records(
    spark: SparkSession, data_dir: str, members: Sequence[str] = ("MBR000000999",)
) -> DataFrame:
    """Erase members from copies of the table and the dead letters, and return an audit report per store and day."""
    extract = Extract(spark, data_dir)
    sandbox = Sandbox(spark, holding=extract.stored)
    dlq_store = DayPartitionedStore(
        sandbox.folder / "letters", schemas.DEAD_LETTERS, "letter_day"
    )
    partitioned = extract.dead_letters.withColumn(
        "letter_day", utc_date("dlq_ts")
    ).hint("rebalance", "letter_day")
    append_parquet(partitioned, dlq_store.location, ["letter_day"])

    report = erase_members(sandbox.table, dlq_store, members)
    for store in (sandbox.table.days, dlq_store):
        sandbox.folder.remove_inside(store.replaced)
    return report
