"""Run NumPy code over Arrow batches of texts, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from wearcast.functions.values import column
from wearcast.session import ship_package

SLICE_BYTES = 2**20


def unique_column_name(existing_names: Sequence[str], base_name: str) -> str:
    """Return a temporary column name that is not in ``existing_names``, ignoring their case."""
    lowercase_names = {name.lower() for name in existing_names}
    while base_name in lowercase_names:
        base_name += "_"
    return base_name


def sanitize_text(name: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD in a text column."""
    return coalesce(make_valid_utf8(column(name)), lit(""))


def make_batch_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of its string or list arguments.

    Each slice holds about ``slice_bytes``, exceeding that only to complete its last row, so the
    memory usage of ``func`` scales with the largest row rather than the session's batch size.
    """
    ship_package(spark)

    def apply_to_slices(*arrays: pa.Array) -> pa.Array:
        row_slices = slice_by_bytes(arrays, slice_bytes)
        return pa.concat_arrays(
            [func(*(array[row_slice] for array in arrays)) for row_slice in row_slices]
        )

    return arrow_udf(apply_to_slices, return_type)


def slice_by_bytes(arrays: Sequence[pa.Array], slice_bytes: int) -> list[slice]:
    """Return consecutive row slices that each total about ``slice_bytes`` across all arrays."""
    sizes = sum(_row_sizes(array) for array in arrays) + 1
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids)) + 1
    return [slice(*bounds) for bounds in pairwise([0, *starts.tolist(), len(sizes)])]


def _row_sizes(array: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_nested(array.type) else pc.binary_length
    )
    return length_func(array).fill_null(0).to_numpy().astype(np.int64)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, including the end offset."""
    _, offset_buffer, data_buffer = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return zero-copy slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert the sizes of contiguous groups to start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the offsets of contiguous groups."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
