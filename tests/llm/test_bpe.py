import base64
import hashlib
import os
import random
import sys
import unicodedata
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import queries, word_cache
from tablewright.llm.bpe import (
    MergeRanks,
    SegmentTrees,
    bpe_decode,
    bpe_encode,
    make_bpe_encoder,
    bpe_round_trip,
)
from tablewright.llm.word_cache import SPLIT_PATTERN
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_checking_colliding_columns,
    with_colliding_columns,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    read_table_rows,
    table,
    values,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def read_ranks(filename: str) -> dict[bytes, int]:
    lines = (Path(os.environ["TOKENIZER_DIR"]) / filename).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def make_reference_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks() -> MergeRanks:
    return MergeRanks.of(read_ranks(queries.RANK_FILE))


@pytest.fixture(scope="module")
def expected():
    return make_reference_encoder(read_ranks(queries.RANK_FILE))


def test_query_matches_tiktoken(spark, data_dir, expected):
    def build_expected_row(row: dict) -> tuple:
        ids = expected(text := row["text"] or "")
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        return row["doc_id"], len(ids), *digests

    result = queries.encode_and_decode_documents(spark, data_dir)
    assert_rows_equal(
        result, map(build_expected_row, read_table_rows(data_dir, "documents"))
    )


def test_round_trip_accepts_edge_cases_and_detects_corrupt_token(
    spark, ranks, expected
):
    result = bpe_round_trip(
        with_colliding_columns(documents(spark, EDGE_CASE_TEXTS)), ranks
    )
    for text, row in zip(
        EDGE_CASE_TEXTS, collect_checking_colliding_columns(result), strict=True
    ):
        ids = expected(text or "")
        assert (row["ids"], row["n_tokens"], row["is_lossless"]) == (
            ids,
            len(ids),
            True,
        )
    # Deliberately corrupt the vocabulary so that the token ID for "a" decodes to "b".
    corrupt_ranks = replace(
        MergeRanks.of(BYTE_RANKS),
        tokens=pa.array([token.replace(b"a", b"b") for token in BYTE_RANKS]),
    )
    result = bpe_round_trip(documents(spark, ["cat", "dog"]), corrupt_ranks)
    assert values(result, "is_lossless", "doc_id") == [False, True]


def test_edge_case_and_duplicate_rows_round_trip_without_shuffle(
    spark, ranks, expected
):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    input_df = with_colliding_columns(
        documents(spark, texts, [None, *range(len(texts) - 3), 99, 99])
    )
    decoded_df = bpe_decode(bpe_encode(input_df, ranks), ranks)
    for text, row in zip(
        texts, collect_checking_colliding_columns(decoded_df), strict=True
    ):
        assert row["text"] == text
        assert (row["ids"], row["decoded"]) == (
            expected(text or ""),
            (text or "").encode(),
        )
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        bpe_decode(bpe_encode(documents(spark, []), ranks), ranks).toArrow().num_rows
        == 0
    )


def test_decode_skips_unknown_token_ids(spark):
    token_ids_df = table(
        spark,
        "id int, ids array<int>",
        enumerate([None, [], [97, -1, None, 9999, 0xC3]]),
    )
    assert values(bpe_decode(token_ids_df, MergeRanks.of(BYTE_RANKS)), "decoded") == [
        None,
        b"",
        b"a\xc3",
    ]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.text(" \n\t\u00a0\u2003\x1f'stlre aé1.!語", max_size=24),
        min_size=1,
        max_size=30,
    )
)
def test_mixed_whitespace_and_letters_match_tiktoken(ranks, expected, texts):
    assert make_bpe_encoder(ranks)(pa.array(texts)).to_pylist() == list(
        map(expected, texts)
    )


def test_very_long_words_match_tiktoken(ranks, expected):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("aetnsh語", k=length)) for length in (1_500, 1_700, 50_000)
    ]
    assert make_bpe_encoder(ranks)(pa.array(words)).to_pylist() == list(
        map(expected, words)
    )


def test_equal_rank_pairs_merge_leftmost_first():
    encode = make_bpe_encoder(MergeRanks.of(BYTE_RANKS | {b"aa": 256, b"ab": 257}))
    assert encode(pa.array(["aaa", "aaab", "aab"])).to_pylist() == [
        [256, 97],
        [256, 257],
        [256, 98],
    ]


def test_supports_custom_vocabulary_and_split_pattern():
    multilingual_ranks = read_ranks("byte_bpe_multi_50k.tiktoken")
    pattern = r"\S+ ?|\s"
    texts = EDGE_CASE_TEXTS[9:13]
    encoded = make_bpe_encoder(MergeRanks.of(multilingual_ranks), pattern)(
        pa.array(texts)
    )
    assert encoded.to_pylist() == list(
        map(make_reference_encoder(multilingual_ranks, pattern), texts)
    )
    with pytest.raises(ValueError, match="256 bytes"):
        MergeRanks.of({b"a": 0})


def test_cache_overflow_does_not_change_token_ids(
    data_dir, ranks, expected, monkeypatch
):
    monkeypatch.setattr(word_cache, "MAX_CACHED_BYTES", 20_000)
    texts = pa.array(
        [row["text"] or "" for row in read_table_rows(data_dir, "documents")[:60]]
    )
    encode = make_bpe_encoder(ranks)
    for start in range(0, len(texts), 10):
        batch = texts[start : start + 15]
        assert encode(batch).to_pylist() == list(map(expected, batch.to_pylist()))


def test_segment_trees_track_minimum_after_updates():
    rng, rows = np.random.default_rng(0), np.arange(5)
    leaves = rng.integers(100, size=(5, 16))
    trees = SegmentTrees(leaves)
    for _ in range(200):
        positions = rng.integers(16, size=5)
        new_values = rng.integers(100, size=5)
        leaves[rows, positions] = new_values
        trees.update(rows, positions, new_values)
        assert (trees.minimum(rows) == leaves.min(axis=1)).all()


def test_unicode_letter_and_number_classes_match_tiktoken(ranks, expected):
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        f"{char}'s" for char in characters if unicodedata.category(char) == "Cn"
    ] + ["a\u0558's"]
    assert make_bpe_encoder(ranks)(pa.array(texts)).to_pylist() == list(
        map(expected, texts)
    )
