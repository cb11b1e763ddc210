"""Store a corpus as a single stream of token ids, in grammar-compressed shards that support random access.

A token store is a directory with two Parquet tables. `shards` has one row per shard of whole documents, sorted by
`doc_id` across files. Each row holds a Re-Pair grammar as little-endian arrays, plus the document ids and lengths.
`parts` holds each partition's start offset in the stream. It is written last, so it also marks the store as complete.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimgate.functions.columns import total
from claimgate.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    counts_to_offsets,
    rebatch_by_size,
)
from claimgate.llm.corpus import rank
from claimgate.llm.grammar import Grammar
from claimgate.llm.shuffles import Ranges
from claimgate.llm.tokens import END_ID, ID, Vocabulary
from claimgate.storage import parquet_writer

SHARD_TOKENS = 1_000_000
"""Approximate shard size in tokens. Shards always end on a document boundary."""

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "symbol_bytes": pa.int32(),
        "terminals": pa.binary(),
        "rules": pa.binary(),
        "expansion_lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)

# By default Parquet checks its buffer sizes only every 100 rows, which is too infrequent for rows this large.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}


def write_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write each row's token ids, followed by `end_id`, to a new store. Only `doc_id` and `text` are read.

    Null or empty text produces only `end_id`. Rows with the same `doc_id` are all written, ordered by their encoded
    bytes, and rows with a null `doc_id` come last. Empty input produces an empty store.
    """

    def compress_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in rebatch_by_size(batches, "ids", shard_tokens * ID.itemsize):
            shard = _build_shard(batch) | {
                "part": TaskContext.get().partitionId(),
                "start_in_part": tokens_written,
            }
            tokens_written += shard["n_tokens"]
            yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)

    partitioner = Ranges.of(docs, rank())
    shards = (
        docs.select(
            F.col("doc_id").cast("bigint"), vocabulary.ids(end_id=end_id).alias("ids")
        )
        .repartitionById(len(partitioner.ends), partitioner.number(rank()))
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), "ids")
        .mapInArrow(compress_shards, from_arrow_schema(_SHARD_SCHEMA))
    )
    parquet_writer(shards).options(**_LARGE_ROW_WRITE_OPTIONS).save(f"{path}/shards")

    # There is at most one row per shuffle partition, so an unpartitioned window and a later broadcast are both safe.
    partition_sizes = (
        _read_shards(docs.sparkSession, path)
        .groupBy("part")
        .agg(total("n_tokens").alias("size"))
    )
    start_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    parquet_writer(
        partition_sizes.select("part", start_offset.alias("part_start"))
    ).save(f"{path}/parts")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as one row per document: `doc_id`, its `start` offset in the stream, `n_tokens` and `ids`."""

    def decompress_shards(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            offsets = counts_to_offsets(shard["doc_lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(_load_grammar(shard).expand(), offsets),
                }
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _read_shards_with_offsets(spark, path).mapInArrow(decompress_shards, schema)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Decode only the token `ids` in [start, stop), returning one row per shard with its own `start` offset."""

    def decompress_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            slice_start = max(start, shard["start"])
            ids = _load_grammar(shard).expand(
                slice_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch({"start": [slice_start], "ids": [ids.tobytes()]})

    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    # Literal bounds on a stored column allow predicate pushdown, so Parquet can skip all other files.
    part_bounds = (
        F.max(F.when(F.col("part_start") <= offset, F.col("part")))
        for offset in (max(start, 0), stop)
    )
    part_filter = F.col("part").between(
        *_read_parts(spark, path).agg(*part_bounds).first()
    )
    return (
        _read_shards_with_offsets(spark, path)
        .where(part_filter & overlaps)
        .mapInArrow(decompress_range, "start bigint, ids binary")
    )


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("part int, part_start bigint").parquet(f"{path}/parts")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(f"{path}/shards")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    shards = _read_shards(spark, path).join(
        F.broadcast(_read_parts(spark, path)), "part"
    )
    return shards.withColumn("start", F.col("part_start") + F.col("start_in_part"))


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row_idx, 1).to_pylist()[0]
        for batch in batches
        for row_idx in range(len(batch))
    )


def _build_shard(batch: pa.RecordBatch) -> dict:
    content, offsets = get_bytes_and_offsets(batch["ids"])
    ids = content.view(ID)
    grammar = Grammar.compress(ids)
    symbol_dtype = np.dtype("<u2") if len(grammar.lengths) <= 2**16 else ID
    return {
        "n_tokens": len(ids),
        "doc_ids": batch["doc_id"].to_pylist(),
        "doc_lengths": np.diff(offsets) // ID.itemsize,
        "symbol_bytes": symbol_dtype.itemsize,
        "terminals": grammar.terminals.astype(ID).tobytes(),
        "rules": grammar.rules.astype(symbol_dtype).tobytes(),
        "expansion_lengths": grammar.lengths.astype(ID).tobytes(),
        "sequence": grammar.sequence.astype(symbol_dtype).tobytes(),
    }


def _load_grammar(shard: dict) -> Grammar:
    symbol_dtype = f"<u{shard['symbol_bytes']}"
    return Grammar(
        terminals=np.frombuffer(shard["terminals"], ID),
        rules=np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        lengths=np.frombuffer(shard["expansion_lengths"], ID),
        sequence=np.frombuffer(shard["sequence"], symbol_dtype),
    )
