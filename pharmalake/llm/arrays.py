"""NumPy views of Arrow string arrays, for vectorized batch processing within tasks.

Variable-length rows are stored as one flat array plus `offsets`: row `i` spans `offsets[i]:offsets[i + 1]`.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import pharmalake
from pharmalake.session import apply_defaults

# Pickle helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(pharmalake)

SLICE_BYTES = 2**20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batch size: a task holds several copies in the JVM and Python, and large batches bring no benefit."""
    apply_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and row offsets of a string array. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and row offsets. Inverse of `to_utf8_buffers`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def iter_row_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `SLICE_BYTES`, so memory use depends on the longest text, not Spark's batch size."""
    _, offsets = to_utf8_buffers(texts)
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their text column."""
    return (batch[rows] for batch in batches for rows in iter_row_slices(batch[column]))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column and the matching rows of any other columns."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[rows] for column in columns))
                for rows in iter_row_slices(columns[0])
            ]
        )

    return arrow_udf(apply_to_slices, return_type)


def build_byte_mask(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in `members`."""
    return np.isin(np.arange(256), list(members))


IS_SPACE = build_byte_mask(b" \t\n\v\f\r")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_per_row(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each row's values with a ufunc such as `np.add`. Empty rows yield 0."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    reduced = ufunc.reduceat(values, offsets[non_empty_rows])
    result = np.zeros(len(offsets) - 1, reduced.dtype)
    result[non_empty_rows] = reduced
    return result


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return splitmix64(
            uint64_view[positions]
            << (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
        )

    hashes = hash_blocks(starts, lengths) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_block_counts)
    block_offsets = 8 * span_indices(
        np.ones_like(extra_block_counts), extra_block_counts
    )
    block_hashes = hash_blocks(
        starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
    ) + block_offsets.astype(np.uint64)
    hashes[long_spans] += reduce_per_row(
        np.add, splitmix64(block_hashes), lengths_to_offsets(extra_block_counts)
    )
    return hashes
