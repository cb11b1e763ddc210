"""Exact token counts from a histogram of tokenized document lengths.

The corpus is tokenized once. A corpus of T tokens has fewer than sqrt(2 T) + 1 distinct lengths, so all subsequent
queries run against a small table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgate.functions.columns import total
from claimgate.llm.tokens import Vocabulary
from claimgate.operators.groups import GroupedWindow, running_sum
from claimgate.scratch import materialize_with_metrics


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the `documents` of each `length` in tokens, excluding end-of-document tokens.

    Every row is counted, including duplicates, and null or blank text has length 0. Only `text` is read.
    """
    return (
        docs.select(vocabulary.length().alias("length"))
        .groupBy("length")
        .agg(F.count("*").alias("documents"))
    )


def length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums to a histogram, or to a union of histograms, treating each `length` as a context limit.

    - `longer_documents` counts the documents that exceed the limit, and `longer_tokens` is their total token count.
    - `truncated_tokens` is the size of the corpus after truncating every document to the limit.
    - `quantile` is the fraction of documents that fit within the limit.
    - `total_documents` and `total_tokens` describe the whole corpus.
    """
    length = F.col("length")
    documents = F.col("documents")
    histogram, metrics = materialize_with_metrics(
        histogram.groupBy("length").agg(F.sum("documents").alias("documents")),
        lengths=F.count("*"),
        documents=total("documents"),
        tokens=total(length * documents),
    )
    descending_window = GroupedWindow.by_range(
        histogram.withColumn("shortness", -length),
        [],
        "shortness",
        count=metrics["lengths"],
    )
    suffix_sums = descending_window.with_columns(
        as_long=running_sum(documents), their_tokens=running_sum(length * documents)
    )
    total_documents, total_tokens = (
        F.lit(metrics[name]).cast("bigint") for name in ("documents", "tokens")
    )
    longer_documents = F.col("as_long") - documents
    longer_tokens = F.col("their_tokens") - length * documents
    return suffix_sums.rows.select(
        "length",
        "documents",
        longer_documents.alias("longer_documents"),
        longer_tokens.alias("longer_tokens"),
        (total_tokens - longer_tokens + length * longer_documents).alias(
            "truncated_tokens"
        ),
        F.try_divide(total_documents - longer_documents, total_documents).alias(
            "quantile"
        ),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def truncation_stats(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `longer_documents` and `truncated_tokens` for each context `limit`. An empty corpus yields no rows."""
    exploded = profile.withColumn(
        "limit", F.explode(F.lit(sorted(set(limits))).cast("array<bigint>"))
    )
    within_limit = F.col("length") <= F.col("limit")
    longer_documents = F.min(
        F.when(within_limit, F.col("longer_documents")).otherwise(
            F.col("total_documents")
        )
    )
    untruncated_tokens = F.max(
        F.when(within_limit, F.col("total_tokens") - F.col("longer_tokens")).otherwise(
            0
        )
    )
    return exploded.groupBy("limit").agg(
        longer_documents.alias("longer_documents"),
        (untruncated_tokens + F.col("limit") * longer_documents).alias(
            "truncated_tokens"
        ),
    )


def length_quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, for each probability (`share`), the smallest `length` covering at least that fraction of documents."""
    exploded = profile.withColumn(
        "share", F.explode(F.lit(sorted({float(p) for p in probabilities})))
    )
    return (
        exploded.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )
