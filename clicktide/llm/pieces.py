"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from clicktide.llm.batches import (
    SLICE_SIZE,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
)
from clicktide.llm.tokenizer_files import read_tokenizer
from clicktide.llm.word_cache import TOKEN_ID_DTYPE, WordCache, splits_before_spaces
from clicktide.llm.words import sanitize_text

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORDS_PER_CALL = 256


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each `text`, append `eos_id` and split into pieces of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (0-based), `start` (token offset in the document),
    `length` and `ids` as little-endian 32-bit integers. Only a document's first piece may be shorter
    than `capacity`. `tokenizer` is the path to a JSON tokenizer; its special tokens are not added.

    Null or empty text yields only `eos_id`. Every row is processed regardless of its id, and other
    columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = read_tokenizer(docs.sparkSession, tokenizer)
    by_word = splits_before_spaces(json.loads(tokenizer_json))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches):
        encoder = None
        for batch in batches:
            encoder = encoder or _build_word_cache(tokenizer_bc.value, by_word)
            row_offset = 0
            for texts in bounded_slices(batch["text"], SLICE_SIZE):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], eos_id)
                lengths = np.diff(offsets) + 1
                yield _split_token_ids(
                    batch["doc_id"].slice(row_offset, len(texts)),
                    ids,
                    lengths,
                    capacity,
                )
                row_offset += len(texts)

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _build_word_cache(tokenizer_json: str, by_word: bool) -> WordCache:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: list[str]) -> list[bytes]:
        encoded = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            encoded += [
                ids[a:b]
                for a, b in pairwise((offsets * TOKEN_ID_DTYPE.itemsize).tolist())
            ]
        return encoded

    return WordCache(encode_texts, by_word)


def _split_token_ids(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // capacity)
    doc_indices = np.repeat(np.arange(len(lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    offsets = (lengths_to_offsets(ends - starts) * TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )
