"""Text composition statistics that are largely independent of language and length."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from clicktide.llm.batches import to_python_list, run_offsets
from clicktide.llm.words import WordBatch, rolling_hashes, split_words

# Character classes: Unicode category prefixes, followed by groups of common prose punctuation.
_UNICODE_CATEGORIES = (("Ll", "Lo", "Lm", "M"), ("Lu", "Lt"), "N", "Z", "P", "S", "C")
_PUNCTUATION_GROUPS = ("\n\r", ".。", ",;:、，", "!?")
_N_CHAR_CLASSES = len(_UNICODE_CATEGORIES) + len(_PUNCTUATION_GROUPS)
_REPEAT_NGRAM_SIZES = (4, 10)
N_STATISTICS = _N_CHAR_CLASSES + len(_REPEAT_NGRAM_SIZES) + 7


def make_statistics_extractor() -> Callable[[pa.Array], np.ndarray]:
    """Return a function that computes `N_STATISTICS` features for each complete, non-null text."""
    categories = [
        unicodedata.category(chr(code_point)) for code_point in range(0x20000)
    ]
    category_to_class = {
        name: [*map(name.startswith, _UNICODE_CATEGORIES)].index(True)
        for name in set(categories)
    }
    char_classes = np.array([category_to_class[name] for name in categories], np.uint8)
    for class_id, chars in enumerate(_PUNCTUATION_GROUPS, len(_UNICODE_CATEGORIES)):
        char_classes[[*map(ord, chars)]] = class_id
    char_classes[ord("\t")] = char_classes[ord(" ")]

    def count_char_classes(text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        return np.bincount(
            char_classes.take(code_points, mode="clip"), minlength=_N_CHAR_CLASSES
        )

    def extract_statistics(texts: pa.Array) -> np.ndarray:
        counts = np.array([count_char_classes(text) for text in to_python_list(texts)])
        words = split_words(texts)
        lines = split_words(texts, lambda data: data == 0x0A)
        fractions = [
            *(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).T,
            *(
                _duplicate_ngram_fraction(words, ngram_size)
                for ngram_size in _REPEAT_NGRAM_SIZES
            ),
            _duplicate_ngram_fraction(lines, 1),
            _adjacent_duplicate_fraction(words),
            _top_word_fraction(words),
            _ngram_fraction(lines, np.isin(lines.data[lines.ends - 1], [*b".!?\"'"])),
        ]
        length_features = [
            words.counts(),
            counts.sum(axis=1) / np.maximum(words.counts(), 1),
            words.counts() / np.maximum(lines.counts(), 1),
        ]
        return np.c_[
            np.sqrt(fractions).T, np.log1p(length_features).T / math.log(1000)
        ].astype(np.float32)

    return extract_statistics


def _ngram_fraction(
    words: WordBatch, mask: np.ndarray, ngram_size: int = 1
) -> np.ndarray:
    """Return the fraction of each text's n-grams for which `mask` is true."""
    _, text_indices = words.windows(ngram_size)
    ngram_counts = np.maximum(words.counts() - ngram_size + 1, 1)
    return np.bincount(text_indices, mask, len(ngram_counts)) / ngram_counts


def _duplicate_ngram_fraction(words: WordBatch, ngram_size: int) -> np.ndarray:
    starts, text_indices = words.windows(ngram_size)
    hashes = rolling_hashes(words.hashes(), starts, ngram_size) >> np.uint64(24)
    keys = np.sort((text_indices << 40) | hashes.astype(np.int64))
    return _ngram_fraction(words, np.diff(keys, prepend=-1) == 0, ngram_size)


def _adjacent_duplicate_fraction(words: WordBatch) -> np.ndarray:
    starts, _ = words.windows(2)
    return _ngram_fraction(words, words.codes[starts] == words.codes[starts + 1], 2)


def _top_word_fraction(words: WordBatch) -> np.ndarray:
    keys = np.sort((words.windows(1)[1] << 32) | words.codes)
    offsets = run_offsets(keys)
    max_counts = np.zeros(len(words.counts()), np.int64)
    np.maximum.at(max_counts, keys[offsets[:-1]] >> 32, np.diff(offsets))
    return max_counts / np.maximum(words.counts(), 1)
