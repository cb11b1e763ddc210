"""Graph algorithms built on joins and aggregates. Each pass is materialized to shared storage to truncate lineage."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgate.operators import groups
from claimgate.operators.groups import GroupedWindow, group_min
from claimgate.operators.joins import LookupTable, lookup_join, narrow_to
from claimgate.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_PATH_COLUMNS = ("node", "top", "parent", "length", "weight")
_JUMPS_PER_PASS = 3
_NODES_PER_CUT = 8
_ITERATIONS_PER_WRITE = 10
_POOL_NODE_ID = -1


@dataclass(frozen=True)
class Forest:
    """Paths from every node to its root, computed by pointer jumping. Each pass quadruples the path length.

    A large forest is first split into short segments, which need few passes. The cut nodes form a contracted forest
    an eighth of the size, which is resolved recursively. Cost therefore scales with node count and barely with depth.
    """

    paths: DataFrame
    """Each row is the path from `node` up to `top`; `parent` is the next node on that path, or null at a root."""
    passes: Sequence[DataFrame]
    cuts: DataFrame | None = None
    """The cut nodes: each `node` that was detached from its `parent`."""
    above: Forest | None = None
    """The contracted forest, which holds the remaining path of each cut node."""

    @classmethod
    def trace(cls, nodes: DataFrame) -> Forest:
        """Follow `parent` from each unique `node`, summing `weight`. A node with a null or unknown parent is a root."""
        paths = nodes.withColumns(
            {"top": F.col("node"), "length": F.lit(1).cast("bigint")}
        )
        return cls._complete(paths, nodes.count(), level=0)

    @classmethod
    def _complete(cls, paths: DataFrame, node_count: int, level: int) -> Forest:
        if node_count <= groups.BLOCK_ROWS:
            passes = _jump_to_roots(paths)
            return cls(passes[-1].drop("landings"), passes)

        node, parent = F.col("node"), F.col("parent")
        is_cut = parent.isNotNull() & (
            F.pmod(F.xxhash64(F.lit(level), node), F.lit(_NODES_PER_CUT)) == 0
        )
        cut_updates = {
            "parent": F.when(~is_cut, parent),
            "top": F.when(is_cut, node).otherwise(F.col("top")),
        }
        passes = _jump_to_roots(paths.withColumns(cut_updates))
        segments = passes[-1].drop("landings")

        # A cut node represents the path from its parent to the next cut, or becomes a self-loop if that hits a cycle.
        cuts, node_count = materialize_with_count(
            paths.filter(is_cut).select("node", "parent", "top")
        )
        contracted_paths = _build_parent_path_lookup(segments, cuts, node_count).add_to(
            cuts, ["node"]
        )
        contracted_paths = contracted_paths.select(
            "node",
            F.when(F.isnull("upper_parent"), F.col("upper_top"))
            .otherwise(node)
            .alias("parent"),
            F.coalesce("upper_top", "top").alias("top"),
            *(
                F.nvl(f"upper_{name}", F.lit(0)).alias(name)
                for name in ("length", "weight")
            ),
        )
        contracted_forest = cls._complete(
            materialize(contracted_paths), node_count, level + 1
        )

        linked_segments = segments.withColumns(
            {"on_cycle": parent, "parent": F.col("top")}
        )
        full_paths = _concat_paths(
            _build_parent_path_lookup(
                contracted_forest.paths, linked_segments, None
            ).add_to(linked_segments, ["node"])
        )
        return cls(
            full_paths.withColumn("parent", F.coalesce("on_cycle", "parent")).drop(
                "on_cycle"
            ),
            passes,
            cuts,
            contracted_forest,
        )

    @cached_property
    def nodes(self) -> DataFrame:
        """The nodes with their `root`, `depth` and `path_weight`, which are null if no root is reachable."""
        results = {
            "root": F.col("top"),
            "depth": F.col("length") - 1,
            "path_weight": F.col("weight"),
        }
        resolved_columns = {
            name: F.when(F.isnull("parent"), value) for name, value in results.items()
        }
        nodes = self.paths.withColumns(resolved_columns).drop(
            "top", "length", "weight", "parent"
        )
        return materialize(nodes) if self.above else nodes

    def ancestors(self, nodes: DataFrame) -> DataFrame:
        """Return each `node` and its ancestors by replaying the passes, as any distance is a sum of one jump per pass."""
        nodes = nodes.select("node")
        if self.above:
            segment_roots = nodes.join(self.passes[-1], "node").select(
                F.col("top").alias("node")
            )
            nodes = nodes.union(
                self.above.ancestors(segment_roots)
                .join(self.cuts, "node")
                .select("parent")
            )
        for paths in reversed(self.passes):
            joined = nodes.join(paths.filter(F.size("landings") > 1), "node", "left")
            nodes = joined.select(
                F.explode(F.nvl("landings", F.array("node"))).alias("node")
            )
        return nodes.join(self.passes[-1], "node", "left_semi")


def _jump_to_roots(paths: DataFrame) -> list[DataFrame]:
    """Return the paths after each pointer-jumping pass. `landings` lists the start nodes of the subpaths it joined."""
    passes, unresolved_count = [], None
    while True:
        paths, metrics = materialize_with_metrics(
            _extend_paths(paths, unresolved_count), unfinished=F.count("parent")
        )
        passes.append(paths)
        # Each pass resolves at least one path while any can still reach a root. The rest are on or lead into a cycle.
        if metrics["unfinished"] in (0, unresolved_count):
            return passes
        unresolved_count = metrics["unfinished"]


def _extend_paths(paths: DataFrame, unresolved_count: int | None) -> DataFrame:
    initial_paths = paths.withColumn("landings", F.array("node"))
    extended_paths = initial_paths.filter(F.isnotnull("parent"))
    parent_lookup = _build_parent_path_lookup(paths, extended_paths, unresolved_count)
    visited_nodes = F.nvl2(
        "upper_node", F.concat("landings", F.array("upper_node")), "landings"
    )
    for jump in range(_JUMPS_PER_PASS):
        if jump and not parent_lookup.is_small:
            extended_paths = materialize(extended_paths)
        extended_paths = _concat_paths(
            parent_lookup.add_to(extended_paths, ["node"]).withColumn(
                "landings", visited_nodes
            )
        )
    return extended_paths.unionByName(initial_paths.filter(F.isnull("parent")))


def _build_parent_path_lookup(
    paths: DataFrame, children: DataFrame, child_count: int | None
) -> LookupTable:
    """Build a lookup of the paths that start at any `parent` in `children`. `child_count` is None if unknown."""
    # The join key can be heavily skewed: many rows may share one parent, or be resolved and so share the null key.
    parent_paths = paths.select(
        F.col("node").alias("parent"),
        *(F.col(name).alias(f"upper_{name}") for name in _PATH_COLUMNS),
    )
    return LookupTable.of(
        narrow_to(parent_paths, children, ["parent"], child_count), ["parent"]
    )


def _concat_paths(paths: DataFrame) -> DataFrame:
    """Concatenate each path with its parent path, held in the `upper_*` columns of the same row."""
    merged_columns = {
        "top": F.coalesce("upper_top", "top"),
        "parent": F.col("upper_parent"),
        "length": F.col("length") + F.nvl("upper_length", F.lit(0)),
        "weight": F.try_add("weight", F.nvl("upper_weight", F.lit(0))),
    }
    return paths.withColumns(merged_columns).drop(
        *(f"upper_{name}" for name in _PATH_COLUMNS)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the minimum node of its `component`, omitting that minimum.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never increase the edge count and converge in few passes even on long chains.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")
    previous_metrics = None
    while True:
        edges, metrics = materialize_with_metrics(
            edges.filter(high != low).distinct(),
            count=F.count("*"),
            hash=F.bit_xor(F.xxhash64(high, low)),
        )
        if metrics == previous_metrics or not metrics["count"]:
            return edges.toDF("node", "component")
        previous_metrics = metrics

        # Large star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        symmetric_edges = edges.union(edges.select(low, high)).toDF("node", "other")
        neighbours = _with_min_neighbour(
            symmetric_edges, "node", "other", 2 * metrics["count"]
        ).filter(F.col("other") > F.col("node"))
        edges = neighbours.select(
            F.col("other").alias("high"), F.least("node", min_neighbour).alias("low")
        )
        # Small star: connect each node and its smaller neighbours to the minimum among them.
        neighbours = _with_min_neighbour(edges, "high", "low", metrics["count"])
        edges = neighbours.select(
            F.when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )


def _with_min_neighbour(
    edges: DataFrame, node: str, neighbour: str, edge_count: int
) -> DataFrame:
    return (
        GroupedWindow.by_sample(edges, [node], [neighbour], count=edge_count)
        .with_columns(least=group_min(neighbour))
        .rows
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each `node`'s `inflow`, `outflow` and PageRank `score` from `source`, `target` and `weight` edges.

    An edge of weight 0 only declares its nodes. Dangling nodes (no outflow) distribute their score over all nodes.
    They behave identically, so they are lumped into one pool node until the last iteration (Ipsen and Selee, 2007).
    Each iteration is then one join and one aggregate with no global sum in between, and Spark reuses one shuffle of
    the edges across many iterations.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    edges = materialize(edges)
    weight, zero = F.col("weight"), F.lit(0)
    endpoints = edges.select("source", zero, weight, F.lit(1)).union(
        edges.select("target", weight, zero, zero)
    )
    nodes, metrics = materialize_with_metrics(
        endpoints.toDF("node", "inflow", "outflow", "fan_out")
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in ("inflow", "outflow", "fan_out")))
        .withColumn(
            "lump",
            F.when(F.col("outflow") > 0, F.monotonically_increasing_id()).otherwise(
                _POOL_NODE_ID
            ),
        ),
        count=F.count("*"),
    )
    node_count = max(1, metrics["count"])

    # To avoid skew, shard the edges of high-degree nodes (especially the pool) and replicate the score to each shard.
    pool_shards = math.ceil(node_count / groups.BLOCK_ROWS)
    shard_count = F.when(F.col("lump") == _POOL_NODE_ID, pool_shards).otherwise(
        F.ceil(F.col("fan_out") / groups.BLOCK_ROWS)
    )
    nodes = nodes.withColumn("shards", shard_count)
    outgoing_edges = lookup_join(
        edges.filter(weight > 0),
        nodes.withColumnRenamed("node", "source"),
        ["source"],
        ["target"],
    )
    transitions = outgoing_edges.select(
        "target", "lump", "shards", damping * weight / F.col("outflow"), F.lit(0.0)
    ).union(
        nodes.select(
            "node",
            *map(
                F.lit,
                (
                    _POOL_NODE_ID,
                    pool_shards,
                    damping / node_count,
                    (1 - damping) / node_count,
                ),
            ),
        )
    )
    transitions = transitions.toDF("node", "sender", "shard", "gain", "base")
    transitions = materialize(
        transitions.withColumn("shard", F.pmod(F.xxhash64("node"), "shard"))
    )
    transitions = materialize(
        lookup_join(transitions, nodes.drop("fan_out"), ["node"], ["sender"])
    )

    scores = nodes.groupBy("lump", "shards").agg(
        (F.count("*") / node_count).alias("score")
    )
    replica_columns = (
        F.col("lump").alias("sender"),
        F.explode(F.sequence(zero, F.col("shards") - 1)).alias("shard"),
        "score",
    )
    next_score = F.sum(F.col("gain") * F.col("score") + F.col("base")).alias("score")
    for iteration in range(1, iterations):
        scores = (
            scores.select(*replica_columns)
            .join(transitions, ["sender", "shard"])
            .groupBy("lump", "shards")
            .agg(next_score)
        )
        if iteration % _ITERATIONS_PER_WRITE == 0:
            scores = materialize(scores)
    return (
        scores.select(*replica_columns)
        .join(transitions, ["sender", "shard"])
        .groupBy("node", "inflow", "outflow")
        .agg(next_score)
    )
