"""Helpers for Arrow batches within a task, sized to bound memory usage and fit in the CPU cache."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimgate.llm.corpus import sanitize_text

SLICE_BYTES = 1 << 20

_ROW_BYTES = 256
"""Fixed overhead added to each row's size, which also bounds the row count of a slice."""


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorized function that maps non-null texts to one value each. Texts are never split or truncated."""

    @F.arrow_udf(return_type)
    def apply_in_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_size(
            (pa.record_batch({"text": texts}) for texts in arrays), "text", slice_bytes
        ):
            yield func(batch["text"])

    return apply_in_batches(sanitize_text(text))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's rows into batches, each ending with the row at which `column` reaches `target_bytes`."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = counts_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                len(batch),
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
            )
            pending.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                full_batch = pa.concat_batches(pending)
                pending = []
                remaining_bytes = target_bytes
                yield full_batch
    if pending:
        yield pa.concat_batches(pending)
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, along with its value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at the given element offsets, without copying it."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build a list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
