"""Cluster near-duplicate texts from LSH band keys, with exact verification and without enumerating a bucket's pairs.

Two texts have an edge if they share a band and their exact similarity meets the threshold. Only the connected
components matter, so pairs that are already connected can be skipped:

1. Deduplicate identical texts.
2. Compare each text with the leader of each of its buckets. This takes linear time and connects a group of
   near-duplicates of any size.
3. In buckets that are still oversized, such as those of templated pages, prune the texts that have too much unique
   content to match any other. Compare the rest with the most representative of them. This is also linear.
4. Where a bucket still spans several components, compare every cross-component pair, so that no match is missed.

Comparisons run in cells of bounded size. A task receives a cell's texts once and returns only the edges that
merge two components.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.llm.batches import rebatch_by_size
from claimgate.llm.shingles import HashSequences, WeightedSets
from claimgate.llm.shuffles import join_groups, summarize_groups
from claimgate.operators.graphs import connected_components
from claimgate.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

TILE_WORDS = 250_000
"""Buckets are split into tiles of about this many words. A cell holds one or two tiles."""

LARGE_BUCKET_TILES = 2
"""A bucket is oversized if the texts outside its largest component exceed this many tiles. Affects only performance."""

_MIN_LOAD = 500
"""Minimum load of a text in words, which bounds the number of texts per tile. The maximum load is one tile."""

_ROUNDING_TOLERANCE = 1e-9
_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria, based on the case-insensitive Jaccard similarity of word shingles."""

    threshold: float = 0.8
    shingle_words: int = 5
    weighted: bool = False
    """Whether a shingle gets a higher weight when it is repeated within a text."""

    def sets(self, words: HashSequences) -> WeightedSets:
        return WeightedSets.of(words.shingles(self.shingle_words), self.weighted)


TextSource = Callable[[DataFrame, int], DataFrame]
"""Takes a subset of the items and its row count, and returns each `item` with its `text` at least once."""


def cluster_near_duplicates(
    items: DataFrame, fetch_texts: TextSource, similarity: Similarity
) -> DataFrame:
    """Return the items that have a near-duplicate, each labelled with its `component`.

    `items` is a materialized table with a unique `item` id, a `digest` shared by identical texts, a `size` in words,
    a list of `bands`, and any columns `fetch_texts` needs to look up the text. Those lookup columns are passed through.
    """
    digests = items.select("item", "digest")
    duplicate_groups = summarize_groups(
        digests, "digest", original=F.min("item")
    ).filter("members > 1")
    duplicates = (
        join_groups(digests, duplicate_groups, "digest", ["item"])
        .filter("item != original")
        .select("item", "original")
    )
    duplicates = materialize(duplicates)

    load = F.least(F.greatest("size", F.lit(_MIN_LOAD)), F.lit(TILE_WORDS)).alias(
        "load"
    )
    banded = items.join(duplicates, "item", "left_anti").select(
        "item", load, F.explode("bands").alias("bucket")
    )
    buckets = summarize_groups(
        banded, "bucket", leader=F.min("item"), bucket_load=F.sum("load")
    ).filter("members > 1")
    collisions = materialize(join_groups(banded, buckets, "bucket", ["item"]))

    item_keys = items.drop("digest", "size", "bands")
    candidates, count = materialize_with_count(
        item_keys.join(collisions, "item", "left_semi")
    )
    texts = materialize(fetch_texts(candidates, count).dropDuplicates(["item"]))
    components = connected_components(
        _verify(_build_leader_cells(collisions), texts, similarity).union(duplicates)
    )
    components = _link_followers(
        collisions.filter("members > 2 AND item != leader"),
        components,
        texts,
        similarity,
    )
    roots = components.select("component").distinct().select("component", "component")
    return item_keys.join(components.union(roots).toDF("item", "component"), "item")


def _link_followers(
    followers: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Update the components with all edges between followers (non-leader members) of the same bucket."""

    def merge_components(current_components: DataFrame, cells: DataFrame) -> DataFrame:
        new_edges, count = materialize_with_count(_verify(cells, texts, similarity))
        return (
            connected_components(current_components.union(new_edges))
            if count
            else current_components
        )

    is_oversized = F.col("mixed_tiles") > LARGE_BUCKET_TILES
    unresolved, metrics = materialize_with_metrics(
        _find_unresolved_followers(followers, components),
        crowded=F.count_if(is_oversized),
    )
    if metrics["crowded"]:
        candidates = materialize(
            _prune_candidates(unresolved.filter(is_oversized), texts, similarity)
        )
        components = merge_components(components, _build_leader_cells(candidates))
        unresolved = _find_unresolved_followers(
            unresolved.filter(~is_oversized).unionByName(
                candidates, allowMissingColumns=True
            ),
            components,
        )
    return merge_components(components, _build_remaining_cells(unresolved))


def _count_tiles(load: Column) -> Column:
    return F.ceil(load / TILE_WORDS)


def _assign_tile(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("item"), num_tiles)


def _build_leader_cells(collisions: DataFrame) -> DataFrame:
    """Build cells that pair each leader, as the probe, with one tile of its followers from any bucket."""
    followers = (
        collisions.filter("item != leader")
        .groupBy("leader", "item")
        .agg(F.max(_count_tiles(F.col("bucket_load"))).alias("tiles"))
        .withColumn("cell", F.xxhash64("leader", _assign_tile(F.col("tiles"))))
    )
    endpoints = (
        F.struct(F.col(name).alias("item"), F.lit(name == "leader").alias("is_probe"))
        for name in ("item", "leader")
    )
    return (
        followers.select("cell", F.inline(F.array(*endpoints)))
        .distinct()
        .withColumn("component", F.col("item"))
    )


def _find_unresolved_followers(
    followers: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the followers in multi-component buckets, each with its `component` and its bucket's tile counts."""
    followers = materialize(
        followers.select("bucket", "item", "load")
        .join(components.toDF("item", "component"), "item", "left")
        .withColumn("component", F.nvl("component", "item"))
    )
    # If the largest component exceeds one tile, it gets dedicated tiles that are never paired with each other.
    dedicated_load = F.when(F.max("load") > TILE_WORDS, F.max("load")).otherwise(0)
    unresolved_buckets = (
        followers.groupBy("bucket", "component")
        .agg(F.count("*").alias("members"), F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            F.sum("members").alias("members"),
            F.max_by("component", "load").alias("largest"),
            _count_tiles(dedicated_load).alias("own_tiles"),
            _count_tiles(F.sum("load") - dedicated_load).alias("mixed_tiles"),
        )
        .filter("components > 1")
    )
    return join_groups(
        followers, unresolved_buckets.drop("components"), "bucket", ["item"]
    )


def _prune_candidates(
    crowded: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the texts in oversized buckets that could match another component, as followers of a new `leader`.

    A shingle is shared if it occurs in at least two components; otherwise it counts towards a text's `own` weight.
    The similarity of a and b is at most shared(a) / (total(a) + own(b)), which gives each text an `allowance`: an
    upper bound on the `own` weight of any match. The text with the highest allowance becomes the bucket's leader,
    and texts whose `own` weight exceeds that allowance can't have a match in the bucket.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            sets = similarity.sets(HashSequences.of_words(batch["text"]))
            row_idx = sets.elements.owners
            hashes = sets.elements.values.view(np.int64)
            id_cols = batch.select(["item", "component"]).take(row_idx).columns
            columns = [
                *id_cols,
                np.bincount(row_idx, sets.weights)[row_idx],
                hashes,
                sets.weights,
            ]
            yield pa.record_batch(
                columns, ["item", "component", "total", "shingle", "weight"]
            )

    members = materialize(crowded.select("item", "component").distinct()).join(
        texts, "item"
    )
    schema = (
        "item bigint, component bigint, total double, shingle bigint, weight double"
    )
    shingles = members.mapInArrow(explode_shingles, schema)
    shared = summarize_groups(
        shingles, "shingle", is_shared=F.min("component") < F.max("component")
    ).filter("is_shared")
    allowance = F.sum("weight") / (
        similarity.threshold - 2 * _ROUNDING_TOLERANCE
    ) - F.max("total")
    item_weights = (
        join_groups(shingles, shared.drop("is_shared"), "shingle", ["item"])
        .groupBy("item")
        .agg(
            (F.max("total") - F.sum("weight")).alias("own"),
            allowance.alias("allowance"),
        )
    )
    candidates = materialize(
        crowded.select("bucket", "item", "load").join(
            item_weights.filter("allowance >= 0"), "item"
        )
    )
    leader = F.max_by("item", F.struct("allowance", "item"))
    buckets = summarize_groups(
        candidates,
        "bucket",
        leader=leader,
        most=F.max("allowance"),
        bucket_load=F.sum("load"),
    )
    return join_groups(candidates, buckets, "bucket", ["item"]).filter(
        "item != leader AND own <= most"
    )


def _build_remaining_cells(unresolved: DataFrame) -> DataFrame:
    """Build cells that cover every pair of texts in a bucket that aren't connected yet."""
    own_tiles = F.col("own_tiles")
    mixed_tiles = F.col("mixed_tiles")
    in_largest = F.col("component") == F.col("largest")
    in_dedicated_tile = in_largest & (own_tiles > 0)
    tile = F.when(in_dedicated_tile, mixed_tiles + _assign_tile(own_tiles)).otherwise(
        _assign_tile(mixed_tiles)
    )
    partner_tiles = F.sequence(
        F.lit(0),
        F.when(in_dedicated_tile, mixed_tiles).otherwise(mixed_tiles + own_tiles) - 1,
    )
    # Across two tiles, all texts in the lower one are probes. Within a tile, only those outside the largest component.
    is_probe = (F.col("tile") < F.col("partner")) | (
        (F.col("tile") == F.col("partner")) & ~in_largest
    )
    return unresolved.select(
        "*", tile.alias("tile"), F.explode(partner_tiles).alias("partner")
    ).select(
        F.xxhash64(
            "bucket", F.least("tile", "partner"), F.greatest("tile", "partner")
        ).alias("cell"),
        "item",
        is_probe.alias("is_probe"),
        "component",
    )


class _CellMember(NamedTuple):
    cell: int
    component: int
    is_probe: bool
    shingles: np.ndarray
    weights: np.ndarray


def _verify(cells: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare each probe with all other texts in its cell, and return the edges found between components."""

    def iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[_CellMember]:
        for batch in rebatch_by_size(batches, "text"):
            labels = zip(
                *(
                    batch[name].to_pylist()
                    for name in ("cell", "component", "is_probe")
                ),
                strict=True,
            )
            sets = similarity.sets(HashSequences.of_words(batch["text"])).split()
            yield from (
                _CellMember(*label, *weighted_set)
                for label, weighted_set in zip(labels, sets, strict=True)
            )

    def verify_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_cell = groupby(iter_members(batches), attrgetter("cell"))
        edges = (
            edge
            for _, cell in by_cell
            for edge in _find_spanning_edges(list(cell), similarity.threshold)
        )
        for edge_batch in batched(edges, _LINKS_PER_BATCH):
            yield pa.record_batch(
                list(np.array(edge_batch, np.int64).T), ["one", "other"]
            )

    partitioned = (
        cells.join(texts, "item")
        .drop("item")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return partitioned.mapInArrow(verify_cells, "one bigint, other bigint")


def _find_spanning_edges(
    cell: Sequence[_CellMember], threshold: float
) -> Iterator[tuple[int, int]]:
    components = np.array([member.component for member in cell])
    member_idx = np.repeat(
        np.arange(len(cell)), [len(member.shingles) for member in cell]
    )
    weights = np.concatenate([member.weights for member in cell])
    totals = np.bincount(member_idx, weights)
    shingles = np.concatenate([member.shingles for member in cell])
    _, shingle_idx, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_idx] > 1
    member_idx = member_idx[is_shared]
    shingle_idx = shingle_idx[is_shared]
    weights = weights[is_shared]
    offsets = np.searchsorted(member_idx, np.arange(len(cell) + 1))

    probe_weights = np.zeros(len(doc_freqs))
    for probe in (i for i, member in enumerate(cell) if member.is_probe):
        in_other_component = components != components[probe]
        if not in_other_component.any():
            return
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_weights[shingle_idx[probe_slice]] = weights[probe_slice]
        intersection = np.bincount(
            member_idx, np.minimum(probe_weights[shingle_idx], weights), len(cell)
        )
        probe_weights[shingle_idx[probe_slice]] = 0
        is_match = (
            intersection / (totals + totals[probe] - intersection)
            >= threshold - _ROUNDING_TOLERANCE
        )
        if matched_components := set(
            components[is_match & in_other_component].tolist()
        ):
            yield from ((components[probe], other) for other in matched_components)
            components[
                [component in matched_components for component in components.tolist()]
            ] = components[probe]
