import os
import random
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tablewright.llm import queries
from tablewright.llm.piece_model import PieceModel
from tablewright.llm.sentence_pieces import (
    MAX_ROUNDS,
    decode_ids,
    encode_texts,
    piece_decode,
    piece_encode,
)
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

# Synthetic protobuf fields that override model settings when appended to the model file.
WITHOUT_ADDED_SPACE = b"\x1a\x02\x18\x00"
AS_UNIGRAM = b"\x12\x02\x18\x01"


def serialize_piece(piece: str) -> bytes:
    return (
        bytes([0x0A, len(piece.encode()) + 2, 0x0A, len(piece.encode())])
        + piece.encode()
    )


@cache
def content() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_FILE).read_bytes()


@cache
def both(change: bytes = b"") -> tuple[PieceModel, SentencePieceProcessor]:
    return PieceModel.parse(content() + change), SentencePieceProcessor(
        model_proto=content() + change
    )


def assert_matches_reference(texts: list[str], change: bytes = b"") -> None:
    model, reference = both(change)
    ids, offsets = encode_texts(model, pa.array(texts, pa.string()))
    id_lists = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert id_lists == reference.encode(texts, num_threads=1)
    decoded = decode_ids(model, pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(text_ids) for text_ids in id_lists]


def test_query_matches_reference(spark, data_dir):
    def build_expected_row(row: dict) -> tuple:
        ids = reference.encode(row["text"] or "", add_eos=True)
        texts = " ".join(map(str, ids)), reference.decode(ids)
        return (
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    _, reference = both()
    result = queries.encode_and_decode_pieces(spark, data_dir)
    assert_rows_equal(
        result, map(build_expected_row, read_table_rows(data_dir, "documents"))
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text("the  ▁\r\n=-é語"), min_size=1, max_size=6))
def test_arbitrary_texts_match_reference(texts):
    assert_matches_reference(texts)


def test_all_pieces_and_random_piece_sequences_match_reference():
    rng, (_, reference) = random.Random(0), both()
    pieces = reference.id_to_piece(list(range(len(reference))))
    assert_matches_reference(
        pieces + ["".join(rng.choices(pieces, k=8)) for _ in range(5_000)]
    )


def test_long_runs_merge_left_to_right_in_round_and_heap_paths():
    lengths = [*range(40), *range(MAX_ROUNDS - 2, MAX_ROUNDS + 2), 20_001]
    runs = [
        (unit * n)[:n] + suffix
        for unit in (" ", "a", "=", "the")
        for n in lengths
        for suffix in ("", "x")
    ]
    assert_matches_reference(
        [*runs, "".join(random.Random(0).choices("ACGT", k=50_000))]
    )


@pytest.mark.parametrize(
    "change",
    [WITHOUT_ADDED_SPACE, serialize_piece("e▁"), serialize_piece("a\U0001fae0")],
)
def test_models_without_dummy_prefix_or_with_unusual_pieces_match_reference(change):
    assert_matches_reference(
        ["", " ", "the end", " see  the sea\U0001fae0 \U0001fae0"], change
    )


def test_decoding_arbitrary_ids_matches_reference():
    rng, (model, reference) = random.Random(1), both()
    edge_case_ids = [
        0,
        1,
        2,
        *reference.encode(" the  a"),
        *model.byte_ids[list(" é🙂�".encode())].tolist(),
    ]
    id_lists = [
        rng.choices(pool, k=rng.randint(0, 7))
        for pool in (edge_case_ids, range(300)) * 3_000
    ]
    assert decode_ids(model, pa.array(id_lists)).to_pylist() == [
        reference.decode(ids) for ids in id_lists
    ]


@pytest.mark.parametrize(("add_start", "add_end"), [(False, False), (True, True)])
def test_round_trip_preserves_columns_of_edge_case_and_duplicate_rows(
    spark, add_start, add_end
):
    (model, reference), texts = both(), [
        *EDGE_CASE_TEXTS,
        "<s> ▁ </s><unk><0x41>",
        "twice",
        "twice",
    ]
    input_df = with_colliding_columns(
        documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, 99, 99])
    )
    input_df = input_df.withColumn("ids", lit("old"))
    result = piece_decode(
        piece_encode(input_df, model, add_start=add_start, add_end=add_end), model
    )
    rows = collect_checking_colliding_columns(result)
    assert len(rows) == len(texts) and "Exchange" not in get_physical_plan(result)
    for row in rows:
        ids = reference.encode(row["text"] or "", add_bos=add_start, add_eos=add_end)
        assert (row["ids"], row["decoded"]) == (ids, reference.decode(ids))
    assert_rows_equal(
        piece_decode(piece_encode(documents(spark, []), model), model), []
    )


def test_out_of_vocabulary_ids_decode_to_null(spark):
    model, reference = both()
    id_lists = [
        None,
        [],
        [None, 5],
        [-1],
        [model.n_ids],
        [2**40],
        reference.encode("kept"),
    ]
    decoded = piece_decode(
        table(spark, "id int, ids array<long>", enumerate(id_lists)).coalesce(1), model
    )
    assert values(decoded, "decoded") == [None, "", None, None, None, None, "kept"]


def test_rejects_non_bpe_models_and_truncated_files():
    with pytest.raises(ValueError, match="BPE"):
        PieceModel.parse(content() + AS_UNIGRAM)
    with pytest.raises(ValueError, match="whole"):
        PieceModel.parse(content()[:-3])
