"""Tests for BPE and sequence packing against the `tokenizers` library and simple bounds."""

from __future__ import annotations

import hashlib
import json
import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, chain, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicktide.llm import queries
from clicktide.llm.bpe import BytePairCodec, TextDecoder, Transducer
from clicktide.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    improve_by_swaps,
    pack_pieces,
)
from clicktide.llm.pieces import tokenize_and_split
from clicktide.llm.tokenizer_files import tokenizer_path
from tests.compare import assert_rows_equal, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, with_conflicting_columns

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def make_edge_case_texts() -> list[str | None]:
    """Build synthetic strings that exercise pre-tokenization and normalization edge cases."""
    fragments = [
        *" \t\n\r\x0b\x1c\x85      　.,'!<|>",
        *[
            "  ",
            "'s",
            "'LL",
            "the",
            "ing",
            "A",
            "Σ",
            "İ",
            "ß",
            "é",
            "́",
            "à",
            "42",
            "٣",
        ],
        *["日本語", "🦊", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"],
    ]
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
    ]
    long_words = [
        "".join(rng.choices("etaoinshr", k=20_000)),
        "a" * 5001,
        "-" * 3000,
        "ha" * 999,
    ]
    return [*EDGE_CASE_TEXTS, *random_texts, *long_words]


def get_reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    codec = BytePairCodec(spark, tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = make_edge_case_texts()
    encoded = documents(spark, enumerate(texts)).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    expected_ids = [get_reference_token_ids(tokenizer, text) for text in texts]
    expected = [
        (n, ids, tokenizer.decode(ids, False)) for n, ids in enumerate(expected_ids)
    ]
    assert_rows_equal(encoded.withColumn("text", codec.decode("ids")), expected)


def test_readable_decode_reassembles_multibyte_characters_and_skips_unknown_ids(spark):
    codec = BytePairCodec(spark, tokenizer_path(WORD_BPE), readable=True)
    ids = get_reference_token_ids(
        Tokenizer.from_file(tokenizer_path(WORD_BPE)), "Grüße,\n日本語"
    )
    ids_df = table(
        spark, [([-1, *ids, None, 10**6],), (None,), ([],)], ids=pa.list_(pa.int64())
    )
    assert_rows_equal(
        ids_df.select(codec.decode("ids")), [("grüße , 日本語 ",), ("",), ("",)]
    )


def test_encodes_whole_texts_when_tokenizer_does_not_support_word_splitting(
    spark, tmp_path
):
    with open(tokenizer_path(BYTE_BPE), encoding="utf-8") as file:
        config = json.load(file)
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    tokenizer = Tokenizer.from_file(str(path))
    texts = make_edge_case_texts()[:200]
    docs = documents(spark, enumerate(texts))
    expected_ids = [get_reference_token_ids(tokenizer, text) for text in texts]
    encoded = docs.select("doc_id", BytePairCodec(spark, path.as_uri()).encode("text"))
    assert_rows_equal(encoded, enumerate(expected_ids))
    pieces = tokenize_and_split(docs, str(path), 1000, 2).select("doc_id", "ids")
    assert_rows_equal(
        pieces, enumerate(np.array([*ids, 2], "<u4").tobytes() for ids in expected_ids)
    )


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**32))
def test_lookahead_is_sufficient_for_any_merge_list(seed):
    rng, merges = random.Random(seed), {}
    for merged_id in range(3, rng.randrange(4, 16)):
        tokens = [0, 1, 2, *merges.values()]
        merges.setdefault((rng.choice(tokens), rng.choice(tokens)), merged_id)
    symbols = rng.choices(range(3), k=400)
    expected = symbols
    for pair, merged_id in merges.items():
        previous_tokens, expected = expected, []
        for token in previous_tokens:
            expected.append(token)
            if tuple(expected[-2:]) == pair:
                expected[-2:] = [merged_id]
    transducer = Transducer.of(
        [(*pair, merged_id) for pair, merged_id in merges.items()]
    )
    assert list(transducer.tokens(symbols)) == expected


def test_lookahead_spans_merge_chain_and_supports_unbounded_words():
    transducer = Transducer.of([(n, n + 1, 100 + n) for n in reversed(range(9))])
    assert transducer.lookahead == 9
    assert next(transducer.tokens(range(9))) != next(transducer.tokens(range(10)))
    assert list(islice(transducer.tokens(chain([0, 1], repeat(5))), 3)) == [100, 5, 5]
    with pytest.raises(ValueError, match="no lookahead"):
        Transducer.of([(10, 2, 11), (0, 1, 10)])


@given(st.lists(st.one_of(st.binary(max_size=3), st.text(max_size=3).map(str.encode))))
@settings(deadline=None)
def test_incremental_decode_matches_full_decode(parts):
    data = b"".join(parts)
    decoder = TextDecoder()
    text = ""
    for byte in data:
        text += decoder.feed(bytes([byte]))
        assert len(decoder.pending) <= 3
    assert text + decoder.finish() == data.decode(errors="replace")


def test_round_trip_digests_match_reference_tokenizer(spark, data_root):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    expected = []
    for doc in pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist():
        ids = get_reference_token_ids(tokenizer, doc["text"])
        texts = " ".join(map(str, ids)), tokenizer.decode(ids, False)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_rows_equal(
        queries.token_round_trips(spark, str(data_root / "sf0.001")), expected
    )


def test_corpus_packing_is_lossless_and_space_efficient(spark, data_root):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    expected = []
    for doc in pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist():
        ids = np.array([*get_reference_token_ids(tokenizer, doc["text"]), 2], "<u4")
        boundaries = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (doc["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed = collect_tuples(queries.packed_sequences(spark, str(data_root / "sf0.01")))
    assert sorted(row[:5] for row in packed) == expected

    sequences = defaultdict(list)
    for *_, length, _, sequence_id, offset in packed:
        sequences[sequence_id].append((offset, length))
    for parts in map(sorted, sequences.values()):
        ends = list(accumulate(length for _, length in parts))
        assert [offset for offset, _ in parts] == [0, *ends[:-1]] and ends[-1] <= 1024
    lengths = [row[3] for row in packed]
    assert len(sequences) <= min(
        len(best_fit_decreasing(lengths, 1024)), 1.01 * sum(lengths) / 1024
    )


def test_sharded_packing_preserves_tokens_of_edge_case_and_duplicate_rows(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    texts = make_edge_case_texts()
    rows = [*enumerate(texts), (3, texts[3]), (None, "nameless")]
    docs = with_conflicting_columns(documents(spark, rows))
    pieces = with_conflicting_columns(
        tokenize_and_split(docs, tokenizer_path(BYTE_BPE), 64, 2)
    )
    sequences = collect_tuples(
        assemble_sequences(pack_pieces(pieces, 64, shard_pieces=100))
    )

    actual, expected = [], []
    for _, ids, doc_ids, lengths in sequences:
        assert len(ids) == 4 * sum(lengths) <= 4 * 64
        parts = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths)[:-1])
        actual += [(str(doc_id), part.tolist()) for doc_id, part in zip(doc_ids, parts)]
    for doc_id, text in rows:
        ids = [*get_reference_token_ids(tokenizer, text), 2]
        expected += [
            (str(doc_id), ids[max(end - 64, 0) : end])
            for end in range(len(ids), 0, -64)
        ]
    assert sorted(actual) == sorted(expected)
    assert len(sequences) <= 1.03 * sum(len(ids) for _, ids in expected) / 64


def test_pieces_with_invalid_length_get_null_offset(spark):
    rows = [(1, 0, 9), (2, 0, None), (3, 0, 0), (4, 0, 8)]
    pieces = table(spark, rows, doc_id=pa.int64(), piece=pa.int32(), length=pa.int32())
    packed = pack_pieces(pieces, 8).select("doc_id", "offset")
    assert_rows_equal(packed, [(1, None), (2, None), (3, None), (4, 0)])


def test_swaps_reduce_best_fit_bin_count():
    lengths = [4, 4, 3, 3, 3, 3] * 20
    assert len(best_fit_decreasing(lengths, 10)) == 47
    assert len(improve_by_swaps(best_fit_decreasing(lengths, 10), 10)) == 40


@given(st.lists(st.integers(1, 30), max_size=80))
@settings(deadline=None)
def test_swaps_preserve_pieces_and_never_decrease_sum_of_squared_loads(lengths):
    before = best_fit_decreasing(lengths, 30)
    after = improve_by_swaps([contents.copy() for contents in before], 30)
    assert sorted(chain(*after)) == sorted(lengths)
    assert all(0 < sum(contents) <= 30 for contents in after)
    assert math.ceil(sum(lengths) / 30) <= len(after) <= len(before)
    assert sum(sum(b) ** 2 for b in after) >= sum(sum(b) ** 2 for b in before)
