"""Batch text into chunks of a few megabytes for Python workers, and convert between Arrow and flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

CHUNK_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to ``CHUNK_BYTES``, unless it is already configured.

    By default a batch can reach 64 MB, and the JVM holds several copies of it off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def sanitize_text(column: Column | str) -> Column:
    """Normalize input text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice a string or binary array into chunks of about ``chunk_bytes`` bytes. Values are never split."""
    return slice_by_weight(
        pc.binary_length(values).fill_null(0).to_numpy(), chunk_bytes
    )


def slice_by_weight(weights: np.ndarray | list[int], limit: int) -> Iterator[slice]:
    """Return slices weighing at most ``limit``, excluding their last item. Empty input yields one empty slice."""
    split_points = np.flatnonzero(np.diff(sizes_to_offsets(weights)[:-1] // limit)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(weights)])
    )


def chunked_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    *,
    side_by_side: bool = False,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each chunk of a column; see ``chunks``.

    By default, results are streamed chunk by chunk, which requires a Python worker for each use in a query.
    With ``side_by_side``, UDFs buffer a full batch of results instead and share one worker.
    """

    def iterator_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (func(batch[chunk]) for batch in batches for chunk in chunks(batch))

    def scalar_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(iterator_udf(iter([batch]))))

    return arrow_udf(scalar_udf if side_by_side else iterator_udf, return_type)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_segments(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of ``values`` into one binary value, preserving its in-memory byte layout."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(packed: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat numeric array and its segment offsets. This is the inverse of ``pack``."""
    packed = packed.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    if (np.diff(offsets) % itemsize).any():
        raise ValueError(f"Packed numbers take {itemsize} bytes each")
    return (
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype),
        (offsets - offsets[0]) // itemsize,
    )
