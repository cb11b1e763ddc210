"""Fixity auditing of WARC archives using Merkle trees.

Records are the leaves. The levels above are ordered offset ranges, regions of ranges, files, file hash buckets
(`shelf`), and the root. Each site builds the tree for its own replica. Equal roots mean byte-identical replicas.
Otherwise, the audit follows only the mismatched branches down to the corrupt records, without rereading the archives.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.functions.times import floor_div
from claimgate.llm.warc import scan_records
from claimgate.operators.joins import narrow_to
from claimgate.scratch import materialize_with_count
from claimgate.storage import Location, save_table

RANGE_BYTES = 128 << 10
REGION_BYTES = 128 << 20
FILE_BUCKETS = 4096

NODE_KEY_COLUMNS = ["shelf", "file", "region", "range", "offset"]
"""A node at depth d is keyed by the first d of these columns."""


@dataclass(frozen=True)
class MerkleTree:
    """A Merkle tree persisted as one Parquet table per depth. It can be kept as a baseline for later audits."""

    folder: Location

    @classmethod
    def build(cls, spark: SparkSession, archive: str, folder: str | Location) -> Self:
        """Build the archive's tree in a new folder. An empty archive still has a root, and empty files are ignored."""
        tree = cls(Location(spark, folder))
        key_exprs = {
            "shelf": F.pmod(F.crc32("file"), F.lit(FILE_BUCKETS)),
            "region": floor_div(F.col("offset"), REGION_BYTES),
            "range": floor_div(F.col("offset"), RANGE_BYTES),
        }
        nodes = save_table(
            scan_records(spark, archive).withColumns(key_exprs),
            tree._table(len(NODE_KEY_COLUMNS)),
        )
        for depth, child_key in reversed(list(enumerate(NODE_KEY_COLUMNS))):
            # Include each child's key in the hash, so that moved or swapped bytes also change the root.
            children = F.to_json(
                F.sort_array(F.collect_list(F.struct(child_key, "sha256")))
            )
            parents = nodes.groupBy(*NODE_KEY_COLUMNS[:depth]).agg(
                F.sha2(children, 256).alias("sha256")
            )
            nodes = save_table(parents, tree._table(depth))
        return tree

    def _table(self, depth: int) -> Location:
        return self.folder / f"depth_{depth}"

    def nodes(self, depth: int) -> DataFrame:
        return self.folder.spark.read.parquet(self._table(depth).path)

    @property
    def root(self) -> str:
        return self.nodes(0).first()["sha256"]


def audit(expected: MerkleTree, actual: MerkleTree) -> DataFrame:
    """Return one row per record that differs between two replicas, or no rows if they are identical.

    `finding` is 'altered', 'missing' or 'unexpected', depending on what `actual` has at that `file` and `offset`.
    Inserted or deleted bytes shift the file's later records, which are then reported as both missing and unexpected.
    """
    mismatches, count = _find_mismatched_nodes(expected.nodes(0), actual.nodes(0), 0)
    for depth in range(1, len(NODE_KEY_COLUMNS) + 1):
        children = [
            _filter_child_nodes(tree.nodes(depth), mismatches, count, depth - 1)
            for tree in (expected, actual)
        ]
        mismatches, count = _find_mismatched_nodes(*children, depth)

    finding = (
        F.when(F.isnull("actual"), "missing")
        .when(F.isnull("expected"), "unexpected")
        .otherwise("altered")
    )
    id_cols = (
        F.coalesce(f"expected.{name}", f"actual.{name}").alias(name)
        for name in ("record_id", "url")
    )
    diff_cols = (
        F.col(f"{side}.{n}").alias(f"{side}_{n}")
        for side in ("expected", "actual")
        for n in ("length", "sha256")
    )
    return mismatches.select(
        "file", "offset", finding.alias("finding"), *id_cols, *diff_cols
    )


def _filter_child_nodes(
    nodes: DataFrame, parents: DataFrame, count: int, parent_depth: int
) -> DataFrame:
    keys = NODE_KEY_COLUMNS[:parent_depth]
    if not count or not keys:
        return nodes.filter(F.lit(count > 0))
    # The IN list has at most `FILE_BUCKETS` values. Predicate pushdown lets Parquet skip the nodes of intact files.
    candidate_nodes = nodes.filter(
        F.col("shelf").isin(parents.agg(F.collect_set("shelf")).first()[0])
    )
    return narrow_to(candidate_nodes, parents, keys, count).join(
        parents, keys, "left_semi"
    )


def _find_mismatched_nodes(
    expected: DataFrame, actual: DataFrame, depth: int
) -> tuple[DataFrame, int]:
    """Return the nodes at `depth` that have different hashes or exist on only one side, and their count."""
    keys = NODE_KEY_COLUMNS[:depth]
    node = F.struct(*(name for name in expected.columns if name not in keys))
    combined = expected.select(*keys, node.alias("expected")).unionByName(
        actual.select(*keys, node.alias("actual")), allowMissingColumns=True
    )
    paired = combined.groupBy(*keys).agg(
        F.max("expected").alias("expected"), F.max("actual").alias("actual")
    )
    return materialize_with_count(
        paired.filter(~F.col("expected.sha256").eqNullSafe(F.col("actual.sha256")))
    )
