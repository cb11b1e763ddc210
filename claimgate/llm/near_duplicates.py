"""Near-duplicate detection using LSH banding of DartMinHash signatures, followed by exact verification.

Similarity is the case-insensitive weighted Jaccard similarity of five-word shingles. A shorter text has a single
shingle, so it matches only texts with the same words, and all texts without words are duplicates of each other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgate.llm.batches import map_text_batches, struct_array
from claimgate.llm.corpus import (
    DOCUMENT_KEY,
    nest_row,
    document_key_columns,
    unnest_row,
    with_texts,
)
from claimgate.llm.linking import Similarity, cluster_near_duplicates
from claimgate.llm.shingles import HashSequences
from claimgate.llm.shuffles import join_groups, stored_result, summarize_groups
from claimgate.llm.signatures import LshBanding, dart_minhash
from claimgate.operators.joins import lookup_join
from claimgate.scratch import materialize

SIMILARITY = Similarity(threshold=0.8, shingle_words=5, weighted=True)

RECALL = 0.9999
"""Probability that two documents exactly at the threshold share a band. More similar pairs are missed far less often."""

MAX_COORDINATES = 128


def find_duplicate_clusters(
    docs: DataFrame, similarity: Similarity = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `is_representative` for each input row.

    A cluster is a connected component of near-duplicates, and `class_id` is its minimum `doc_id` (null if it has
    none). Each cluster has exactly one representative row, even with duplicate rows. Other columns are ignored.
    """
    return _classify(docs, similarity, recall).drop(*DOCUMENT_KEY)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """Return the representative row of each cluster from `find_duplicate_clusters`, with all its columns.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    dedup_decisions = (
        _classify(docs, similarity, recall)
        .filter("class_size > 1")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.bool_or("is_representative").alias("stays"), F.count("*").alias("repeats")
        )
        .filter("NOT stays OR repeats > 1")
    )
    flagged = lookup_join(
        nest_row(docs, *document_key_columns()), dedup_decisions, DOCUMENT_KEY, ["rank"]
    )
    return unnest_row(
        flagged.filter(F.isnull("stays")).unionByName(
            flagged.filter("stays").dropDuplicates(DOCUMENT_KEY)
        )
    )


@stored_result
def _classify(docs: DataFrame, similarity: Similarity, recall: float) -> DataFrame:
    banding = LshBanding.tuned(similarity.threshold, recall, MAX_COORDINATES)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        words = HashSequences.of_words(texts)
        signatures = dart_minhash(similarity.sets(words), banding.coordinates)
        return struct_array(
            digest=words.digests(),
            size=words.counts.astype(np.int32),
            bands=banding.keys(signatures),
        )

    def fetch_texts(items: DataFrame, count: int) -> DataFrame:
        return with_texts(items, docs, count).select("item", "text")

    signature = map_text_batches(
        compute_signatures, "struct<digest: binary, size: int, bands: array<bigint>>"
    ).alias("signature")
    signatures_df = docs.select("doc_id", *document_key_columns(), signature).select(
        "doc_id", *DOCUMENT_KEY, "signature.*"
    )
    items = materialize(
        signatures_df.withColumn("item", F.monotonically_increasing_id())
    )
    components = materialize(cluster_near_duplicates(items, fetch_texts, similarity))
    clusters = summarize_groups(
        components, "component", first=F.min(F.struct(*DOCUMENT_KEY, "item", "doc_id"))
    )
    clusters = clusters.selectExpr(
        "component", "members", "first.item AS first_item", "first.doc_id AS first_id"
    )
    assignments = join_groups(
        components.select("item", "component"), clusters, "component", ["item"]
    )
    return items.join(assignments, "item", "left").select(
        "doc_id",
        *DOCUMENT_KEY,
        F.coalesce("first_id", "doc_id").alias("class_id"),
        F.coalesce("members", F.lit(1)).alias("class_size"),
        (F.coalesce("first_item", "item") == F.col("item")).alias("is_representative"),
    )
