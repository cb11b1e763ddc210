"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length.

Uses minimum bin slack packing (Gupta and Ho, 1999, as modified by Fleszar and Hindi, 2002): each sequence starts with
the longest remaining chunk, and a subset-sum search over the remaining lengths finds the best fit for the rest.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgate.llm.batches import rebatch_by_size
from claimgate.llm.shuffles import get_shuffle_partitions
from claimgate.llm.tokens import END_ID, ID, Vocabulary

SEQUENCE_LENGTH = 4096

POOL_TOKENS = 8_000_000
"""Chunks are packed in random pools of about this many tokens. At most one sequence per pool runs out of chunks."""

_DOCUMENTS_PER_TASK = 5_000
_SEQUENCES_PER_TASK = 2**36
_PIECES_PER_BATCH = 256


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Return one row per chunk: `doc_id`, `piece`, `start`, `length`, `ids`, `sequence_id` and sequence `offset`.

    Each document is encoded as its token ids plus `end_id`, so a null or empty text is one token. Every row is
    packed, including duplicates and rows with a null id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    pool_bytes = POOL_TOKENS * ID.itemsize

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for pool in rebatch_by_size(batches, "ids", pool_bytes):
            bin_ids, offsets = pack_min_bin_slack(pool["length"].to_numpy(), capacity)
            pool = pool.append_column(
                "sequence_id", next_sequence_id + bin_ids
            ).append_column("offset", offsets)
            next_sequence_id += bin_ids.max() + 1
            # Avoid holding a full pool in executor or Python worker memory while the next one is buffered.
            yield from pa.table(pool).to_batches(_PIECES_PER_BATCH)
            del pool

    chunks = _split_into_chunks(
        docs.select("doc_id", vocabulary.ids(end_id=end_id).alias("ids")), capacity
    )
    num_partitions = max(
        1,
        min(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil(docs.count() / _DOCUMENTS_PER_TASK),
        ),
    )
    # Round-robin partitioning avoids key skew. Sorting by hash mixes the lengths and keeps pools stable on task retry.
    shuffled = chunks.repartition(num_partitions).sortWithinPartitions(
        F.xxhash64("doc_id", "piece"), "ids"
    )
    schema = shuffled.withColumns(
        dict.fromkeys(["sequence_id", "offset"], F.lit(None).cast("bigint"))
    ).schema
    return shuffled.mapInArrow(pack_partition, schema)


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: its `ids`, total `length`, and its chunks' `doc_ids` and `offsets`, in order."""
    sequences = chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id"))).alias("pieces"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        F.sum("length").alias("length"),
    )
    return sequences.selectExpr(
        "sequence_id",
        "ids",
        "length",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _split_into_chunks(encoded: DataFrame, capacity: int) -> DataFrame:
    num_tokens = (F.length("ids") / ID.itemsize).cast("bigint")
    starts = F.sequence(F.lit(0).cast("bigint"), num_tokens - 1, F.lit(capacity))
    first_byte = (F.col("start") * ID.itemsize + 1).cast("int")
    return encoded.select(
        "*", F.posexplode_outer(starts).alias("piece", "start")
    ).select(
        "doc_id",
        "piece",
        "start",
        F.least(num_tokens - F.col("start"), F.lit(capacity)).alias("length"),
        F.substring("ids", first_byte, F.lit(capacity * ID.itemsize)).alias("ids"),
    )


def pack_min_bin_slack(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based bin index and offset in that bin. Lengths must be between 1 and `capacity`."""
    length_counts = np.bincount(lengths).tolist()
    available_mask = sum(
        1 << length for length, count in enumerate(length_counts) if count
    )
    slots, bin_id = [], 0
    while available_mask:
        longest = available_mask.bit_length() - 1
        available_mask = _consume_length(length_counts, available_mask, longest)
        offset = longest
        slots.append((longest, bin_id, 0))
        for length in find_best_fit_subset(
            length_counts, available_mask, capacity - longest
        ):
            available_mask = _consume_length(length_counts, available_mask, length)
            slots.append((length, bin_id, offset))
            offset += length
        bin_id += 1

    # Chunks of equal length are interchangeable, so sorting both by length matches chunks to slots.
    slots = np.array(slots, np.int64).reshape(-1, 3)
    assignments = np.empty_like(slots)
    assignments[np.argsort(lengths, kind="stable")] = slots[
        np.argsort(slots[:, 0], kind="stable")
    ]
    return assignments[:, 1], assignments[:, 2]


def _consume_length(length_counts: list[int], available_mask: int, length: int) -> int:
    length_counts[length] -= 1
    return available_mask if length_counts[length] else available_mask ^ (1 << length)


def find_best_fit_subset(
    length_counts: list[int], available_mask: int, room: int
) -> list[int]:
    """Return the available lengths with the largest sum that doesn't exceed `room`, preferring longer chunks.

    `length_counts` counts the chunks of each length, and bit n of `available_mask` is set if any has length n.
    Likewise, bit n of `slack_mask` is set if some subset of the chunks tried so far leaves a slack of n.
    """
    slack_mask, history = 1 << room, []
    untried_mask = available_mask & ((2 << room) - 1)
    # Stop as soon as there is an exact fit, or one more chunk would complete one.
    while untried_mask and not slack_mask & (untried_mask | 1):
        length = untried_mask.bit_length() - 1
        untried_mask ^= 1 << length
        for _ in range(min(length_counts[length], room // length)):
            history.append((length, slack_mask))
            slack_mask |= slack_mask >> length

    if slack_mask & 1 or not untried_mask:
        slack = (slack_mask & -slack_mask).bit_length() - 1
        subset = []
    else:
        slack = (slack_mask & untried_mask).bit_length() - 1
        subset = [slack]
    for length, previous_slack_mask in reversed(history):
        if slack == room:
            break
        if not previous_slack_mask >> slack & 1:
            subset.append(length)
            slack += length
    return subset[::-1]
