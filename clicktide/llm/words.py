"""Vectorized word splitting and n-gram hashing for batches of texts stored as flat arrays."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from clicktide.llm.batches import lengths_to_offsets, to_python_list, concat_ranges

# The base must be odd so that its powers are invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


class WordBatch(NamedTuple):
    """Concatenated texts split into words. Text `i` spans words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    byte_bounds: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, to_python_list(self.vocabulary)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[
            self.codes
        ]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of every `width`-word window within a text."""
        window_counts = np.maximum(self.counts() - width + 1, 0)
        return concat_ranges(self.bounds[:-1], window_counts), np.repeat(
            np.arange(len(window_counts)), window_counts
        )


def sanitize_text(text: Column | str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 sequences."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: spaces, tabs, line breaks and form feeds."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and byte offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_slices(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split bytes at `offsets` and dictionary-encode the slices as (indices, dictionary)."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    is_delimiter: Callable[[np.ndarray], np.ndarray] = is_space,
) -> WordBatch:
    """Split texts into words at the bytes matched by `is_delimiter`."""
    data, byte_bounds = utf8_bytes(texts)
    in_word = ~is_delimiter(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[byte_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    codes, vocabulary = dictionary_encode_slices(
        data[in_word], lengths_to_offsets(ends - starts)
    )
    bounds = np.searchsorted(starts, byte_bounds)
    return WordBatch(data, byte_bounds, bounds, starts, ends, codes, vocabulary)


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a position-independent rolling hash for each window of 64-bit `values`."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_HASH_BASE, len(values)), out=prefix_sums[1:])
    hashes = (prefix_sums[starts + lengths] - prefix_sums[starts]) * _powers(
        _INVERSE_HASH_BASE, len(values)
    )[starts]
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_BASE)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
