"""Detect license texts and notices in documents, even when reworded or truncated.

Templates are winnowed to a few fingerprints each (Schleimer et al., 2003) and stored in an inverted
index. A document's hits in that index give candidate templates and their offsets. Each candidate is
then verified by a banded, word-level local alignment around its offset. No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from clicktide.llm.batches import make_sliced_udf, run_offsets
from clicktide.llm.license_templates import TEMPLATES
from clicktide.llm.words import WordBatch, rolling_hashes, split_words, sanitize_text

_NGRAM_SIZE = 3
_WINNOW_WINDOW = 4
_MATCH, _MISMATCH, _GAP = 2, -1, -1
# Notices up to this many words must match in full, since one word can change the license.
_SHORT_NOTICE_LENGTH = 16
_MAX_TEMPLATE_BYTES = 2**24
_FIELDS = [("license", pa.string()), ("coverage", pa.float64())]
_MATCH_ARROW_TYPE = pa.struct([*_FIELDS, ("start", pa.int64()), ("end", pa.int64())])
_MATCHES_SCHEMA = "array<struct<license:string,coverage:double,start:long,end:long>>"
_IS_SEPARATOR = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)


class Alignment(NamedTuple):
    """A local alignment: its score, number of matched words and word range in the document."""

    score: int
    matched: int
    start: int
    end: int


def find_licenses(
    text: Column | str,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.8,
    band: int = 16,
) -> Column:
    """Return a text's license matches, in order, as `license`, `coverage`, `start` and `end`.

    `templates` are (name, text) pairs of at least three words each and at most 16 MB in total.
    Coverage is the fraction of a template's words that matched, ignoring ASCII case and punctuation.
    Spans are half-open character ranges. Notices of up to 16 words require full coverage. Among
    overlapping matches only the best is kept, with ties going to the earlier template. `band` is how
    many words may be inserted or deleted between two fingerprints. Null and empty texts have no
    matches.
    """
    if (
        sum(len(template_text.encode()) for _, template_text in templates)
        > _MAX_TEMPLATE_BYTES
    ):
        raise ValueError("the templates are too large to be sent to every task")
    scanner = _LicenseScanner(templates, min_coverage, band)
    return make_sliced_udf(lambda: scanner.scan, _MATCHES_SCHEMA)(sanitize_text(text))


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window of size `window`."""
    windows = sliding_window_view(hashes, min(window, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align(
    template: Sequence[int], words: Sequence[int], min_offset: int, max_offset: int
) -> Alignment:
    """Return the best local alignment within the diagonal band from `min_offset` to `max_offset`."""
    empty = best = Alignment(0, 0, 0, 0)
    previous_row: dict[int, Alignment] = {}
    for row, template_word in enumerate(template):
        current_row: dict[int, Alignment] = {}
        for column in range(
            max(row + min_offset, 0), min(row + max_offset + 1, len(words))
        ):
            score, matched, start, end = previous_row.get(column - 1, empty)
            if words[column] == template_word:
                cell = Alignment(
                    score + _MATCH, matched + 1, start if score else column, column + 1
                )
                best = max(best, cell)
            else:
                cell = (
                    Alignment(score + _MISMATCH, matched, start, end)
                    if score
                    else empty
                )
            gap_source = max(
                previous_row.get(column, empty), current_row.get(column - 1, empty)
            )
            if gap_source.score + _GAP > cell.score:
                cell = Alignment(gap_source.score + _GAP, *gap_source[1:])
            if cell.score > 0:
                current_row[column] = cell
        previous_row = current_row
    return best


def _tokenize(texts: pa.Array) -> WordBatch:
    return split_words(pc.ascii_lower(texts), _is_separator)


def _is_separator(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of non-alphanumeric ASCII, U+0080 to U+00BF, and U+2000 to U+203F."""
    mask = _IS_SEPARATOR[data]
    latin1_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero(data == 0xE2)
    punct_starts = punct_starts[data[punct_starts + 1] == 0x80]
    mask[
        np.r_[
            latin1_starts,
            latin1_starts + 1,
            punct_starts,
            punct_starts + 1,
            punct_starts + 2,
        ]
    ] = True
    return mask


class _LicenseScanner:
    """Matches texts against hashed templates using an inverted index of fingerprint positions."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], min_coverage: float, band: int
    ) -> None:
        self._min_coverage = min_coverage
        self._band = band
        self._names = [name for name, _ in templates]
        self._templates: list[list[int]] = []
        self._index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, (name, template_text) in enumerate(templates):
            words = _tokenize(pa.array([template_text]))
            if len(words.codes) < _NGRAM_SIZE:
                raise ValueError(
                    f"a template of {name} has fewer than {_NGRAM_SIZE} words"
                )
            self._templates.append(words.hashes().tolist())
            ngrams = rolling_hashes(
                words.hashes(), words.windows(_NGRAM_SIZE)[0], _NGRAM_SIZE
            )
            for position in winnow(ngrams, _WINNOW_WINDOW).tolist():
                self._index[int(ngrams[position])].append((template_id, position))

    def scan(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        hashes, (starts, docs) = words.hashes(), words.windows(_NGRAM_SIZE)
        ngrams = rolling_hashes(hashes, starts, _NGRAM_SIZE)
        in_index = pc.is_in(ngrams, pa.array(self._index.keys(), pa.uint64()))
        hits = np.flatnonzero(in_index.to_numpy(zero_copy_only=False))
        matches_by_doc: list[list[dict]] = [[] for _ in texts]
        for doc_hits in np.split(hits, run_offsets(docs[hits])[:-1])[1:]:
            doc = docs[doc_hits[0]]
            doc_start, doc_end = words.bounds[doc : doc + 2]
            seeds = zip(
                ngrams[doc_hits].tolist(), (starts[doc_hits] - doc_start).tolist()
            )
            matches = self._best_matches(hashes[doc_start:doc_end].tolist(), seeds)
            matches_by_doc[doc] = list(self._in_characters(matches, words, doc))
        return pa.array(matches_by_doc, pa.list_(_MATCH_ARROW_TYPE))

    def _candidates(
        self, seeds: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (template id, min offset, max offset) for each cluster of fingerprint hits."""
        offsets_by_template: dict[int, set[int]] = defaultdict(set)
        for fingerprint, doc_position in seeds:
            for template_id, template_position in self._index[fingerprint]:
                offsets_by_template[template_id].add(doc_position - template_position)
        for template_id, offsets in offsets_by_template.items():
            size = len(self._templates[template_id])
            band = min(self._band, size // 4)
            min_offset, *remaining = sorted(offsets)
            max_offset = min_offset
            for offset in remaining:
                if offset - max_offset > band or offset - min_offset > size // 2:
                    yield template_id, min_offset - band, max_offset + band
                    min_offset = offset
                max_offset = offset
            yield template_id, min_offset - band, max_offset + band

    def _best_matches(
        self, words: list[int], seeds: Iterable[tuple[int, int]]
    ) -> list[tuple]:
        matches = []
        for template_id, min_offset, max_offset in self._candidates(seeds):
            template = self._templates[template_id]
            alignment = align(template, words, min_offset, max_offset)
            coverage = alignment.matched / len(template)
            if coverage >= (
                1 if len(template) <= _SHORT_NOTICE_LENGTH else self._min_coverage
            ):
                matches.append((-alignment.score, -coverage, template_id, alignment))
        covered, selected = np.zeros(len(words), bool), []
        for _, neg_coverage, template_id, (_, _, start, end) in sorted(matches):
            if not covered[start:end].any():
                covered[start:end] = True
                selected.append((start, end, self._names[template_id], -neg_coverage))
        return sorted(selected)

    @staticmethod
    def _in_characters(
        matches: list[tuple], words: WordBatch, doc: int
    ) -> Iterator[dict]:
        byte_start, byte_end = words.byte_bounds[doc : doc + 2]
        char_offsets = np.r_[
            0, np.cumsum(words.data[byte_start:byte_end] & 0xC0 != 0x80)
        ]
        for start, end, name, coverage in matches:
            yield {
                "license": name,
                "coverage": coverage,
                "start": char_offsets[
                    words.starts[words.bounds[doc] + start] - byte_start
                ],
                "end": char_offsets[
                    words.ends[words.bounds[doc] + end - 1] - byte_start
                ],
            }
