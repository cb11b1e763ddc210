"""Substring deduplication: remove text that already appears in an earlier document.

Paragraphs (lines) get MinHash signatures, are joined on LSH bands tuned for high recall, verified by exact Jaccard
similarity and clustered into connected components. Each cluster is kept only in its earliest document.

Paragraph matching misses passages that are embedded in a longer paragraph or that span short lines. To catch these,
each sliding window of words also gets a single-coordinate MinHash, called its anchor. Adjacent windows usually share
an anchor, so there are few of them. Only windows whose anchors collide are compared, and those that match an earlier
document word for word are also removed. Identical windows have identical anchors, so there are no false negatives.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.llm.batches import (
    enumerate_runs,
    list_array,
    counts_to_offsets,
    map_text_batches,
    rebatch_by_size,
    struct_array,
)
from claimgate.llm.corpus import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    nest_row,
    document_key_columns,
    unnest_row,
    sanitize_text,
    with_texts,
)
from claimgate.llm.linking import Similarity, cluster_near_duplicates
from claimgate.llm.shingles import HashSequences
from claimgate.llm.shuffles import join_groups, stored_result, summarize_groups
from claimgate.llm.signatures import LshBanding, minhash
from claimgate.scratch import materialize, materialize_with_count

MIN_WORDS = 50
"""Shorter paragraphs and passages are always kept, so headings and stock phrases aren't treated as duplicates."""

SIMILARITY = Similarity(threshold=0.8, shingle_words=5)

RECALL = 0.999
"""Probability that two paragraphs exactly at the similarity threshold match in at least one band."""

MAX_COORDINATES = 64


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: Similarity = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """Return every row with duplicate spans removed from `text`, adding `removed_words` and `removed_spans`.

    Spans are [start, stop) in code points of the original text. Word matching is case-insensitive. Only a document
    with a lower id counts as earlier, so repeats within one document are kept, and rows with the same id (including
    null) are never deduplicated against each other. Text without duplicates is unchanged, even if it is null.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    duplicates = repeated_paragraphs(docs, min_words, similarity, recall).union(
        repeated_passages(docs, min_words)
    )
    spans = duplicates.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    docs_with_spans = nest_row(docs, *document_key_columns()).join(
        spans, DOCUMENT_KEY, "left"
    )
    deduplicated = docs_with_spans.withColumn(
        "cut",
        _cut(F.when(F.isnotnull("spans"), sanitize_text("row.text")), F.col("spans")),
    )
    return unnest_row(
        deduplicated,
        text=F.coalesce("cut.text", "row.text"),
        removed_words=F.coalesce("cut.words", F.lit(0)),
        removed_spans=F.coalesce("cut.spans", F.array()),
    )


@stored_result
def repeated_paragraphs(
    docs: DataFrame, min_words: int, similarity: Similarity, recall: float
) -> DataFrame:
    """Find paragraphs whose cluster first appears in an earlier document.

    Returns the `DOCUMENT_KEY` and word span [`start`, `stop`) of each one.
    """
    banding = LshBanding.tuned(similarity.threshold, recall, MAX_COORDINATES)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        lines = pc.split_pattern(texts, "\n")
        text_idx, line_idx = enumerate_runs(lines.value_lengths().to_numpy())
        words = HashSequences.of_words(lines.flatten())
        starts = words.offsets[:-1] - words.offsets[np.arange(len(line_idx)) - line_idx]
        has_min_words = words.counts >= min_words
        words = words.select(has_min_words)
        signatures = struct_array(
            line=line_idx[has_min_words].astype(np.int32),
            start=starts[has_min_words].astype(np.int32),
            size=words.counts.astype(np.int32),
            digest=words.digests(),
            bands=banding.keys(
                minhash(words.shingles(similarity.shingle_words), banding.coordinates)
            ),
        )
        return list_array(
            signatures, np.bincount(text_idx[has_min_words], minlength=len(texts))
        )

    def get_paragraph_texts(paragraphs: DataFrame, count: int) -> DataFrame:
        requested_lines = paragraphs.groupBy(*DOCUMENT_KEY).agg(
            F.collect_list(F.struct("item", "line")).alias("wanted")
        )
        doc_lines = with_texts(requested_lines, docs, count).select(
            "wanted", F.split("text", "\n").alias("lines")
        )
        return doc_lines.select("lines", F.inline("wanted")).select(
            "item", F.get("lines", "line").alias("text")
        )

    schema = "array<struct<line: int, start: int, size: int, digest: binary, bands: array<bigint>>>"
    paragraph_signatures = docs.select(
        *document_key_columns(), F.inline(map_text_batches(compute_signatures, schema))
    )
    items = materialize(
        paragraph_signatures.withColumn("item", F.monotonically_increasing_id())
    )
    clustered = materialize(
        cluster_near_duplicates(
            items.withColumn("stop", F.col("start") + F.col("size")),
            get_paragraph_texts,
            similarity,
        )
    )
    return _exclude_first_document(clustered, "component")


@stored_result
def repeated_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Find spans covering every run of `min_words` words that appears in an earlier document.

    Returns the same columns as `repeated_paragraphs`.
    """

    def compute_anchors(texts: pa.Array) -> pa.Array:
        words = HashSequences.of_words(texts)
        anchor_spans = _find_anchor_spans(words, min_words)
        return struct_array(
            whole=words.digests(),
            size=words.counts.astype(np.int32),
            stretches=anchor_spans,
        )

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            windows = HashSequences.of_words(batch["text"]).windows(min_words)
            span_starts, span_lengths = (
                field.to_numpy() for field in batch["stretches"].flatten().flatten()
            )
            span_idx, offset_in_span = enumerate_runs(span_lengths)
            row_idx = pc.list_parent_indices(batch["stretches"]).to_numpy()[span_idx]
            starts = span_starts[span_idx] + offset_in_span
            hashes = windows.values[windows.offsets[row_idx] + starts].view(np.int64)
            columns = [
                *batch.select(DOCUMENT_KEY).take(row_idx).columns,
                starts.astype(np.int32),
                hashes,
            ]
            yield pa.record_batch(columns, [*DOCUMENT_KEY, "start", "window"])

    schema = "struct<whole: binary, size: int, stretches: array<struct<anchor: bigint, first: int, count: int>>>"
    doc_anchors = docs.select(
        *document_key_columns(),
        map_text_batches(compute_anchors, schema).alias("found"),
    ).select(*DOCUMENT_KEY, "found.*")
    doc_anchors = materialize(doc_anchors).filter(F.col("size") >= min_words)

    # Among identical texts, only the first is compared window by window. The rest are handled as exact duplicates.
    anchor_spans = doc_anchors.select(*DOCUMENT_KEY, F.inline("stretches"))
    shared_anchors = summarize_groups(
        anchor_spans, "anchor", is_shared=F.min("text_hash") < F.max("text_hash")
    ).filter("is_shared")
    candidates, num_candidates = materialize_with_count(
        join_groups(
            anchor_spans, shared_anchors.drop("is_shared"), "anchor", DOCUMENT_KEY
        )
        .groupBy("text_hash")
        .agg(
            F.min("rank").alias("rank"),
            F.collect_set(F.struct("first", "count")).alias("stretches"),
        )
    )
    windows = with_texts(candidates, docs, num_candidates).mapInArrow(
        hash_windows, "rank bigint, text_hash bigint, start int, window bigint"
    )
    windows = materialize(windows).withColumn("stop", F.col("start") + min_words)
    full_text_spans = doc_anchors.select(
        *DOCUMENT_KEY, "whole", F.lit(0).alias("start"), F.col("size").alias("stop")
    )
    return _exclude_first_document(full_text_spans, "whole").union(
        _exclude_first_document(windows, "window")
    )


def _exclude_first_document(spans: DataFrame, key: str) -> DataFrame:
    shared_keys = summarize_groups(
        spans, key, earliest=F.min("rank"), latest=F.max("rank")
    ).filter("earliest < latest")
    duplicates = join_groups(
        spans, shared_keys.drop("latest"), key, DOCUMENT_KEY
    ).filter("rank > earliest")
    return duplicates.select(*DOCUMENT_KEY, "start", "stop")


def _find_anchor_spans(words: HashSequences, window_size: int) -> pa.Array:
    """Return each text's runs of consecutive windows with the same `anchor`, a window's minimum half-window hash."""
    half_windows = words.windows(window_size // 2)
    rolling_min = half_windows.values
    width = 1
    target_width = window_size - window_size // 2 + 1
    while width < target_width:
        step = min(width, target_width - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    text_idx, window_starts = enumerate_runs(
        np.maximum(words.counts - window_size + 1, 0)
    )
    anchors = rolling_min[half_windows.offsets[text_idx] + window_starts]
    run_starts = np.flatnonzero((window_starts == 0) | (anchors != np.roll(anchors, 1)))
    anchor_spans = struct_array(
        anchor=anchors[run_starts].view(np.int64),
        first=window_starts[run_starts].astype(np.int32),
        count=np.diff(run_starts, append=len(anchors)).astype(np.int32),
    )
    return list_array(
        anchor_spans, np.bincount(text_idx[run_starts], minlength=len(words.counts))
    )


def _cut(text: Column, word_spans: Column) -> Column:
    span_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
    result_type = pa.struct(
        {"text": pa.string(), "words": pa.int64(), "spans": pa.list_(span_type)}
    )

    @F.arrow_udf(
        "struct<text: string, words: bigint, spans: array<struct<start: int, stop: int>>>"
    )
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
        offsets = counts_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
        results = [None] * len(texts)
        for row_idx in np.flatnonzero(np.diff(offsets)):
            row_slice = slice(offsets[row_idx], offsets[row_idx + 1])
            results[row_idx] = _remove_word_spans(
                texts[row_idx].as_py(),
                _merge_spans(starts[row_slice], stops[row_slice]),
            )
        return pa.array(results, result_type)

    return remove_spans(text, word_spans)


def _merge_spans(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_gap = starts[1:] > stops[:-1]
    return list(
        zip(
            starts[np.append(True, is_gap)].tolist(),
            stops[np.append(is_gap, True)].tolist(),
            strict=True,
        )
    )


def _remove_word_spans(
    text: str, word_spans: list[tuple[int, int]]
) -> tuple[str, int, list[tuple[int, int]]]:
    """Return the remaining text, the number of words removed, and the removed character spans.

    Only one of the two separators around each span is kept, preferring one that contains a line break.
    """
    # Separators and words alternate, beginning and ending with a separator that may be empty.
    parts = re.split(f"({WORD_PATTERN})", text)
    offsets = counts_to_offsets(np.fromiter(map(len, parts), np.int64, len(parts)))
    retained_parts, removed_spans, cursor = [], [], 0
    for start, stop in word_spans:
        before_idx, after_idx = 2 * start, 2 * stop
        ends_line = "\n" in parts[after_idx] and "\n" not in parts[before_idx]
        keep_trailing_sep = start > 0 and (ends_line or after_idx == len(parts) - 1)
        char_start, char_stop = (
            (offsets[before_idx], offsets[after_idx])
            if keep_trailing_sep
            else (offsets[before_idx + 1], offsets[after_idx + 1])
        )
        retained_parts.append(text[cursor:char_start])
        removed_spans.append((char_start, char_stop))
        cursor = char_stop
    return (
        "".join([*retained_parts, text[cursor:]]),
        sum(stop - start for start, stop in word_spans),
        removed_spans,
    )
