"""Arrow and NumPy helpers for processing text on executors in size-bounded slices."""

from __future__ import annotations

import contextlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 2**20

TextKernel = Callable[[pa.StringArray], pa.Array]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def map_texts(
    make_kernel: Callable[[], TextKernel],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to the `text` column as an Arrow UDF. `make_kernel` runs once per task."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            yield pa.concat_arrays(
                [kernel(texts) for texts in iter_text_slices(batch, slice_bytes)]
            )
        # The Python worker outlives the task and would otherwise retain the batches' memory.
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply_kernel, result_type)(sanitize_text())


@contextlib.contextmanager
def batches_of(spark: SparkSession, batch_bytes: int) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to about `batch_bytes`."""
    previous_value = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, batch_bytes)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_value)


def iter_text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.StringArray]:
    """Yield slices of whole texts, each at most `slice_bytes` excluding its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    for start, stop in itertools.pairwise([0, *split_points, len(texts)]):
        yield texts[start:stop].cast(pa.string())


def to_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and their offsets into it."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets, without copying the bytes."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split on ASCII whitespace, returning the non-empty words and each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `values`, with a leading 0."""
    return np.cumulative_sum(values, dtype=np.int64, include_initial=True)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - prefix_sums(ends - starts)[:-1])[range_ids],
    )
