"""Streaming byte-pair encoding (BPE) and incremental UTF-8 decoding.

Later input can change earlier tokens only through a chain of merges of increasing rank, each of
which extends one token further back. The longest such chain in a merge list defines its lookahead
(based on Berglund and van der Merwe, 2023). A token that ends at least that far before the latest
symbol is final, so a word of any length can be encoded with a fixed-size buffer.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from clicktide.llm.batches import (
    Converter,
    bounded_slices,
    lengths_to_offsets,
    make_sliced_udf,
    concat_ranges,
)
from clicktide.llm.tokenizer_files import read_tokenizer
from clicktide.llm.word_cache import WordCache, splits_before_spaces
from clicktide.llm.words import sanitize_text

_IDS_PER_SLICE = 2**19
_BYTES_PER_STEP = 2**16
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")
# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}


@dataclass(frozen=True)
class Transducer:
    """Applies BPE merges to a stream of token ids. Token lengths are measured in base symbols."""

    ranks: dict[tuple[int, int], int]
    results: list[int]
    lengths: dict[int, int]
    lookahead: int
    buffer_size: int

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> Transducer:
        """Build a transducer from ``(left, right, result)`` merges ordered by rank."""
        last_rank_by_token = {
            result: rank for rank, (_, _, result) in enumerate(merges)
        }
        lengths: dict[int, int] = {}
        # Maximum distance a change can have propagated backward on reaching the start of a token.
        max_distance: dict[int, int] = defaultdict(int)
        for rank, (left, right, result) in enumerate(merges):
            if (
                max(last_rank_by_token.get(left, -1), last_rank_by_token.get(right, -1))
                >= rank
            ):
                raise ValueError(
                    f"merge {rank} uses a later merge's token; no lookahead is safe"
                )
            lengths[result] = lengths.get(left, 1) + lengths.get(right, 1)
            max_distance[left] = max(
                max_distance[left], max_distance[right] + lengths.get(left, 1)
            )
            max_distance[result] = max(max_distance[result], max_distance[left])
        lookahead = max(max_distance.values(), default=0)
        ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
        buffer_size = 2 * (lookahead + max(lengths.values(), default=1))
        return cls(
            ranks, [result for _, _, result in merges], lengths, lookahead, buffer_size
        )

    def tokens(self, symbols: Iterable[int]) -> Iterator[int]:
        """Yield the tokens of one word, emitting finalized tokens whenever the buffer fills."""
        symbols, buffer = iter(symbols), []
        while True:
            buffer += islice(symbols, self.buffer_size - len(buffer))
            if len(buffer) < self.buffer_size:
                yield from self._merged(buffer)
                return
            consumed = 0
            for token in self._merged(buffer.copy()):
                if consumed + self.lengths.get(token, 1) > len(buffer) - self.lookahead:
                    break
                consumed += self.lengths.get(token, 1)
                yield token
            del buffer[:consumed]

    def _merged(self, tokens: list[int]) -> list[int]:
        get_rank = self.ranks.get
        no_merge_rank = len(self.results)
        ranks = list(map(get_rank, zip(tokens, tokens[1:]), repeat(no_merge_rank)))
        while ranks and (rank := min(ranks)) < no_merge_rank:
            idx = ranks.index(rank)
            tokens[idx] = token = self.results[rank]
            del tokens[idx + 1], ranks[idx]
            if idx:
                ranks[idx - 1] = get_rank((tokens[idx - 1], token), no_merge_rank)
            if idx < len(ranks):
                ranks[idx] = get_rank((token, tokens[idx + 1]), no_merge_rank)
        return tokens


class TextDecoder:
    """Incremental UTF-8 decoder that buffers an incomplete trailing character."""

    def __init__(self) -> None:
        self.pending = b""

    def feed(self, data: bytes) -> str:
        """Return the characters completed by `data`, replacing invalid bytes with U+FFFD."""
        data = self.pending + data
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self.pending = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush any incomplete character and reset the decoder for the next text."""
        remaining, self.pending = self.pending, b""
        return remaining.decode(errors="replace")


class BytePairCodec:
    """Column functions that encode and decode text using a JSON BPE tokenizer definition.

    If `readable` is true, decoding concatenates the bytes that the tokens represent and replaces
    end-of-word suffixes with spaces. Otherwise it returns the tokens separated by spaces.
    `readable` defaults to true only if the tokenizer has a decoder.
    """

    def __init__(
        self, spark: SparkSession, tokenizer: str, readable: bool | None = None
    ) -> None:
        definition = json.loads(read_tokenizer(spark, tokenizer))
        _validate_tokenizer(definition)
        vocab = definition["model"]["vocab"]
        merges = definition["model"].pop("merges")
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self.transducer = Transducer.of(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._readable = (
            definition["decoder"] is not None if readable is None else readable
        )
        self._definition = spark.sparkContext.broadcast(definition)
        self._merges = spark.sparkContext.broadcast(vars(self.transducer))

    def encode(self, text: Column | str) -> Column:
        """Encode text as ids without adding tokens, padding or truncating. Null yields no ids."""
        return make_sliced_udf(self._encoder(), "array<int>")(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text, including special tokens. Null and unknown ids are skipped."""
        ids = (col(ids) if isinstance(ids, str) else ids).cast("array<int>")
        return make_sliced_udf(self._decoder(), "string", _IDS_PER_SLICE)(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one Python UDF, returning a struct of `ids` and `decoded`."""
        make_encoder = self._encoder()
        make_decoder = self._decoder()

        def make_converter() -> Converter:
            encode, decode = make_encoder(), make_decoder()

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                decoded = pa.concat_arrays(
                    [*map(decode, bounded_slices(ids, _IDS_PER_SLICE))]
                )
                return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

            return encode_and_decode

        return make_sliced_udf(make_converter, "struct<ids:array<int>,decoded:string>")(
            sanitize_text(text)
        )

    def _encoder(self) -> Callable[[], Converter]:
        definition = self._definition
        merges = self._merges
        return lambda: _Encoder(definition.value, Transducer(**merges.value)).encode

    def _decoder(self) -> Callable[[], Converter]:
        definition = self._definition
        readable = self._readable
        return lambda: _Decoder(definition.value, readable).decode


def _validate_tokenizer(definition: dict) -> None:
    model = definition["model"]
    decoder = definition["decoder"] or {"type": "ByteLevel"}
    unsupported = {model["type"], decoder["type"]} - {"BPE", "ByteLevel"}
    unsupported |= {option for option in _UNSUPPORTED_OPTIONS if model.get(option)}
    for token in definition["added_tokens"]:
        unsupported |= {flag for flag in _UNSUPPORTED_TOKEN_FLAGS if token[flag]}
    if unsupported:
        raise ValueError(
            f"the tokenizer uses what is not supported: {sorted(unsupported)}"
        )


class _Encoder:
    """Pre-tokenizes texts into words and applies the BPE merges to each uncached word."""

    def __init__(self, definition: dict, transducer: Transducer) -> None:
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(definition | overrides))
        self._normalizer = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer
        self._transducer = transducer
        self._vocabulary = definition["model"]["vocab"]
        self._word_end = definition["model"].get("end_of_word_suffix") or ""
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._cache = WordCache(self._encode_all, splits_before_spaces(definition))

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._cache.encode(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        return [self._ids(text).tobytes() for text in texts]

    def _ids(self, text: str) -> array:
        ids = array("I")
        for part in self._at_special.split(text):
            if part in self._special:
                ids.append(self._special[part])
                continue
            if self._normalizer:
                part = self._normalizer.normalize_str(part)
            for word, _ in (
                self._splitter.pre_tokenize_str(part) if self._splitter else [(part, 0)]
            ):
                ids.extend(self._transducer.tokens(self._symbols(word)))
        return ids

    def _symbols(self, word: str) -> Iterator[int]:
        for symbol in map(self._vocabulary.get, word[:-1]):
            if symbol is not None:
                yield symbol
        if (
            word
            and (last_symbol := self._vocabulary.get(word[-1] + self._word_end))
            is not None
        ):
            yield last_symbol


class _Decoder:
    """Maps token ids to bytes and feeds them to a `TextDecoder` in fixed-size chunks."""

    def __init__(self, definition: dict, readable: bool) -> None:
        self._readable = readable
        self._word_end = definition["model"].get("end_of_word_suffix") or ""
        tokens = {
            token_id: token for token, token_id in definition["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"] for token in definition["added_tokens"]
        }
        self._unknown = max(tokens, default=-1) + 1
        token_bytes = [
            self._spell(tokens[i]) if i in tokens else b"" for i in range(self._unknown)
        ]
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._lengths = np.array([*map(len, token_bytes), 0])
        self._starts = lengths_to_offsets(self._lengths)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        data = self._bytes[
            concat_ranges(self._starts[ids], self._lengths[ids])
        ].tobytes()
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        offsets = lengths_to_offsets(self._lengths[ids])[
            lengths_to_offsets(counts)
        ].tolist()
        texts = [self._text(data[start:stop]) for start, stop in pairwise(offsets)]
        return pa.array(texts, pa.string())

    def _spell(self, token: str) -> bytes:
        if not self._readable:
            return b" " + token.encode()
        stem = token.removesuffix(self._word_end)
        raw = (
            bytes(map(_CHAR_TO_BYTE.get, stem))
            if set(stem) <= _CHAR_TO_BYTE.keys()
            else stem.encode()
        )
        return raw + b" " * (stem != token)

    def _text(self, data: bytes) -> str:
        data = data if self._readable else data.removeprefix(b" ")
        decoder = TextDecoder()
        offsets = range(0, len(data), _BYTES_PER_STEP)
        parts = [
            decoder.feed(data[offset : offset + _BYTES_PER_STEP]) for offset in offsets
        ]
        return "".join(parts) + decoder.finish()
