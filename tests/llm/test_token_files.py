import io
import os
import secrets
import zlib
from itertools import accumulate, chain
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import queries
from tablewright.llm.addressable_codes import (
    AddressableCodes,
    find_optimal_widths,
    encode_addressable,
)
from tablewright.llm.file_words import FileWords
from tablewright.llm.token_files import (
    Shard,
    TokenFiles,
    read_tokens,
    write_token_files,
)
from tablewright.llm.tokenizer_files import make_file_encoder_factory
from tablewright.runtime import core_count, with_settings
from tablewright.sources import filesystem
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_colliding_columns
from tests.support import assert_rows_equal, rows_of, read_table_rows, table


def make_reference_encoder(filename: str = queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(spark):
    return make_file_encoder_factory(
        spark, queries.tokenizer_path(queries.TOKENIZER_FILE)
    )


def test_query_round_trip_matches_reference(spark, data_dir):
    rows = sorted(read_table_rows(data_dir, "documents"), key=lambda row: row["doc_id"])
    encode = make_reference_encoder()
    ids = [np.array([*encode(row["text"]), 2], "<u4") for row in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(
        (row["doc_id"] for row in rows), starts, map(len, ids), map(zlib.crc32, ids)
    )
    assert_rows_equal(queries.store_and_reread_tokens(spark, data_dir), expected)


def test_edge_case_rows_are_stored_in_order_with_random_access(spark, folder, encoder):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    encode = make_reference_encoder()
    doc_ids = [None, *range(-3, len(texts) - 6), 1 << 60, 1 << 60]
    shuffled_df = with_colliding_columns(
        documents(spark, texts[::-1], doc_ids[::-1])
    ).repartition(3)
    files = write_token_files(
        shuffled_df, folder, encoder, end_id=7, tokens_per_shard=10
    )
    stored_rows = sorted(rows_of(files.documents()), key=lambda row: row["start"])
    ids = [[*encode(text), 7] for text in texts]
    assert [row["doc_id"] for row in stored_rows] == doc_ids
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in stored_rows] == ids
    assert [row["start"] for row in stored_rows] == list(
        accumulate(map(len, ids[:-1]), initial=0)
    )
    stream = list(chain.from_iterable(ids))
    valid_positions = [*range(200), *range(200, len(stream) - 1, 997), len(stream) - 1]
    positions_df = table(
        spark,
        "position long",
        ([position] for position in [*valid_positions, 5, None, -1, len(stream)]),
    )
    assert_rows_equal(
        files.tokens_at(positions_df),
        [(position, stream[position]) for position in valid_positions],
    )


def test_ignores_files_from_failed_attempts_and_previous_runs(spark, folder, encoder):
    write_token_files(documents(spark, ["first run", "of two texts"]), folder, encoder)
    # Simulate a corrupt shard left behind by a task whose executor was lost.
    (corrupt_shard := Path(folder, "shards", "000000-0000-lost.dac")).write_bytes(
        bytes(32)
    )
    write_token_files(documents(spark, [None]), folder, encoder)
    assert_rows_equal(TokenFiles(spark, folder).documents(), [(0, 0, 0, b"")])
    with pytest.raises(ValueError, match="not a token shard"):
        Shard.open(corrupt_shard.as_uri())


def test_worker_reuses_encoder_across_tasks(spark, folder):
    def make_encoder():
        encoder_id = secrets.randbits(31)
        return lambda texts: pa.array([[encoder_id]] * len(texts), pa.list_(pa.int32()))

    n_tasks = 12 * core_count(spark)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(n_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with with_settings(spark, shuffle_conf):
        files = write_token_files(
            documents(spark, ["text"] * n_tasks), folder, make_encoder
        )
    assert (
        len({row["ids"] for row in rows_of(files.documents())})
        < files.manifest().count()
    )


def test_point_lookup_reads_few_bytes_of_large_shard(spark, folder, monkeypatch):
    ids = np.random.default_rng(0).zipf(1.2, 400_000).clip(max=50_000).astype(np.int32)
    files = write_token_files(
        documents(spark, ["text"]), folder, lambda: lambda _: pa.array([ids])
    )
    [manifest_entry], read_sizes = rows_of(files.manifest()), []

    class CountingFile(io.FileIO):
        def read(self, n_bytes):
            read_sizes.append(n_bytes)
            return super().read(n_bytes)

    fake_fs = SimpleNamespace(
        open_input_file=lambda name: pa.PythonFile(CountingFile(name), "r")
    )
    monkeypatch.setattr(
        filesystem, "open_in_task", lambda path: (fake_fs, path.removeprefix("file:"))
    )
    positions = np.array([399_999, ids.argmax(), 200_000])
    assert (
        read_tokens(manifest_entry["path"], positions).tolist()
        == ids[positions].tolist()
    )
    for position in positions:
        read_sizes.clear()
        assert read_tokens(manifest_entry["path"], [position]).tolist() == [
            ids[position]
        ]
        assert sum(read_sizes) < 1_000 and manifest_entry["n_bytes"] > 300_000


def test_min_ranges_overrides_session_partition_count(spark, folder, encoder):
    files = write_token_files(
        documents(spark, ["some text"] * 120), folder, encoder, min_ranges=12
    )
    assert files.manifest().count() == 12
    assert_rows_equal(
        files.documents().select("doc_id", "start"), [(i, 2 * i) for i in range(120)]
    )


def test_empty_table_produces_no_shards(spark, folder, encoder):
    assert_rows_equal(
        write_token_files(documents(spark, []), folder, encoder).documents(), []
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_for_each_tokenizer_file(spark, name):
    rng = np.random.default_rng(0)
    parts = [
        " ",
        " ",
        "\n",
        "\u00a0",
        "'s",
        "the",
        "é",
        "1",
        "!",
        "<|endoftext|>",
        "語",
    ]
    texts = ["".join(rng.choice(parts, rng.integers(12))) for _ in range(2_000)]
    encode = make_file_encoder_factory(spark, queries.tokenizer_path(name))()
    assert encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(name), texts)
    )


def test_word_splitting_and_separators_do_not_change_token_ids(encoder):
    rng = np.random.default_rng(1)
    reference_encode = make_reference_encoder()
    encode = encoder()
    parts = [
        *" \n\n\t\r\x01\x85\u2003.,'@[`{azAZ09éāÿ×яλب語",
        "\u0301",
        "'ll",
        "'re",
        " of",
        "<|endoftext|>",
    ]
    for n_texts in (1, 2, 5_000, 5_000):
        texts = ["".join(rng.choice(parts, rng.integers(14))) for _ in range(n_texts)]
        assert encode(pa.array(texts)).to_pylist() == list(map(reference_encode, texts))
    for texts in (
        [f" a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x600)],
        ["a\n\n<|endoftext|>"],
        [""],
    ):
        assert encode(pa.array(texts)).to_pylist() == list(map(reference_encode, texts))


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 2_000), st.integers(0, 32), st.integers(0, 99))
def test_addressable_codes_support_random_access_and_bulk_decoding(
    n_values, n_bits, seed
):
    rng = np.random.default_rng(seed)
    values = rng.integers(1 << n_bits, size=n_values) >> rng.integers(
        n_bits + 1, size=n_values
    )
    codes = AddressableCodes(encode_addressable(values))
    positions = rng.permutation(n_values)
    assert codes.to_numpy().tolist() == values.tolist()
    assert codes.take(positions).tolist() == values[positions].tolist()
    file_backed_codes = AddressableCodes(
        FileWords.of(pa.BufferReader(encode_addressable(values).tobytes()))
    )
    assert file_backed_codes.take(positions).tolist() == values[positions].tolist()
    with pytest.raises(IndexError):
        codes.take([n_values])


def test_small_values_are_encoded_compactly():
    values = np.array([3] * 9_900 + [2**32 - 1] * 100, np.uint32)
    assert find_optimal_widths(values) == [2, 30]
    assert encode_addressable(values).nbytes < len(values) / 2
