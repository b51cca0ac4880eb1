"""Per-word token ID caching for tokenizers whose tokens never cross a word boundary."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from clicktide.llm.batches import lengths_to_offsets, to_python_list, concat_ranges
from clicktide.llm.words import dictionary_encode_slices, is_space, utf8_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHE_BYTES = 96 * 2**20
_BYTES_PER_ENTRY = 120
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Pipeline steps of public tokenizers that process each word independently.
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def splits_before_spaces(config: dict) -> bool:
    """Check whether a tokenizer config is known to give the same IDs when encoding word by word."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return [] if component is None else component.get(key, [component])

    normalizers = get_steps(config["normalizer"], "normalizers")
    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    remaining_steps = [
        step for step in pre_tokenizers if step != _WORD_SPLIT_PRE_TOKENIZER
    ]
    return (
        all(step in _WORD_LEVEL_NORMALIZERS for step in normalizers)
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in remaining_steps
        )
        and any(
            step == _WORD_SPLIT_PRE_TOKENIZER or step.get("use_regex", True)
            for step in pre_tokenizers[:1]
        )
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )


class WordCache:
    """Size-limited cache of token IDs, keyed by word including its leading whitespace.

    `encode_batch` takes a list of texts and returns the token IDs of each as bytes. If `by_word`
    is false, it is only called with whole texts.
    """

    def __init__(
        self, encode_batch: Callable[[list[str]], list[bytes]], by_word: bool
    ) -> None:
        self._encode_all = encode_batch
        self._by_word = by_word
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets of each text."""
        data, text_offsets = utf8_bytes(texts)
        boundaries = (
            _find_word_boundaries(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        codes, words = dictionary_encode_slices(data, boundaries)
        encoded = self._encoded(to_python_list(words))
        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // TOKEN_ID_DTYPE.itemsize
        )
        indices = concat_ranges(lengths_to_offsets(lengths)[codes], lengths[codes])
        token_ids = np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE)[indices]
        return (
            token_ids,
            lengths_to_offsets(lengths[codes])[
                np.searchsorted(boundaries, text_offsets)
            ],
        )

    def _encoded(self, words: list[bytes]) -> list[bytes]:
        if self._size > _MAX_CACHE_BYTES:
            self._known, self._size = {}, 0
        misses = [word for word in words if word not in self._known]
        token_ids = self._encode_all([word.decode() for word in misses])
        self._known.update(zip(misses, token_ids))
        self._size += (
            sum(map(len, misses))
            + sum(map(len, token_ids))
            + _BYTES_PER_ENTRY * len(misses)
        )
        return list(map(self._known.__getitem__, words))


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which texts can safely be split.

    These are text boundaries, whitespace that definitely does not follow other whitespace, and
    periods or commas that follow an ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    previous_lower = data[:-1] | 0x20
    current = data[1:]
    after_letter = (previous_lower >= ord("a")) & (previous_lower <= ord("z"))
    is_boundary[1:-1] = after_letter & ((current == ord(".")) | (current == ord(",")))
    space_offsets = np.flatnonzero(is_space(current) & (data[:-1] > 0x20)) + 1
    is_ambiguous = (data[space_offsets - 1] >= 0x80) & np.isin(
        data[space_offsets - 2], _WIDE_SPACE_BYTES
    )
    is_boundary[space_offsets[~is_ambiguous]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
