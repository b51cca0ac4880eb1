"""Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_SIZE = 2**22

Converter = Callable[[pa.Array], pa.Array]


def make_sliced_udf(
    converter_factory: Callable[[], Converter],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF for string or list columns with working memory independent of batch size.

    `converter_factory` is called once per task. The converter receives about `slice_size` bytes or
    list elements at a time and must return one value per row.
    """

    def convert_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = None
        for batch in batches:
            convert = convert or converter_factory()
            yield from map(convert, bounded_slices(batch, slice_size))

    return arrow_udf(convert_slices, return_type)


def bounded_slices(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `size` bytes or elements, excluding their first row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    for start, end in pairwise(run_offsets(end_offsets // size)):
        yield values.slice(start, end - start)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1], True])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths of contiguous ranges to start offsets, followed by the final end offset."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def compress_array(values: np.ndarray) -> bytes:
    """Serialize an array to zstd-compressed bytes, prefixed with the uncompressed size."""
    raw = values.tobytes()
    return len(raw).to_bytes(4, "little") + pa.compress(raw, "zstd", asbytes=True)


def decompress_array(compressed: bytes, dtype: type) -> np.ndarray:
    """Restore an array from the output of `compress_array`."""
    size = int.from_bytes(compressed[:4], "little")
    return np.frombuffer(
        pa.decompress(compressed[4:], size, "zstd", asbytes=True), dtype
    )


def to_python_list(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()
