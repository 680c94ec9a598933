import bz2
import gzip
import io
import lzma
import tracemalloc
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tablewright.functions.delimited import Dialect
from tablewright.sources import filesystem
from tablewright.sources.compression import (
    CHUNK_BYTES,
    CorruptFileError,
    StorageError,
    iter_decompressed_chunks,
)
from tablewright.sources.delimited import read_delimited, read_records
from tests.support import assert_rows_equal, rows_of


def zipped(*members: bytes) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for i, content in enumerate(members):
            archive.writestr(f"{i}.csv", content)
    return buffer.getvalue()


def in_two_members(content: bytes) -> bytes:
    return gzip.compress(content[:7]) + gzip.compress(content[7:])


CODECS = {
    ("gz", "gzip"): in_two_members,
    ("BZ2", "bzip2"): bz2.compress,
    ("xz", "xz"): lzma.compress,
    ("Zip", "zip"): zipped,
    ("zst", "zstd"): lambda content: pa.compress(content, "zstd", asbytes=True),
}


def write_files(folder: str, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        Path(folder, name).parent.mkdir(exist_ok=True)
        Path(folder, name).write_bytes(content)


def test_compressed_records_match_uncompressed_when_read_whole_or_in_blocks(
    spark, folder
):
    fields = {
        "small": [["0", "Orléans"]],
        "large": [[str(i), f"ü\n{i};"] for i in range(300)],
    }
    texts = {
        name: "n;town\r\n" + "".join(f'{n};"{town}"\r\n' for n, town in fields[name])
        for name in fields
    }
    contents = {
        "small": texts["small"].encode("latin-1"),
        "large": texts["large"].encode("utf-16"),
    }
    compressors = {ext: compress for (ext, _), compress in CODECS.items()} | {
        "txt": bytes
    }
    files = {
        f"{name}/_a b.csv.{ext}": compressors[ext](contents[name])
        for name in fields
        for ext in compressors
    }
    write_files(folder, files)
    records_df = read_records(spark, folder, block_bytes=1_000).select(
        "file_path", "record_no", "fields"
    )
    assert_rows_equal(
        records_df,
        [
            (path, *record)
            for path in files
            for record in enumerate(fields[path.split("/")[0]])
        ],
    )


def test_corrupt_files_report_reject_reason_and_yield_no_records(spark, folder):
    content = b"n\n" + b"1\n" * CHUNK_BYTES
    # These files are intentionally corrupt.
    corrupt_files = {
        "cut.gz": gzip.compress(content)[:-10],
        "plain.xz": content,
        "two.zip": zipped(b"n", b"n"),
    }
    write_files(
        folder,
        corrupt_files
        | {"good.gz": gzip.compress(b"n\n7"), "empty.gz": gzip.compress(b"")},
    )
    rows = rows_of(read_delimited(spark, folder))
    assert sorted((row["file_path"], row["n"]) for row in rows) == sorted(
        (dict.fromkeys(corrupt_files) | {"good.gz": 7}).items()
    )
    reasons = {row["file_path"]: row["reject_reason"] for row in rows}
    assert (
        reasons["cut.gz"].startswith("damaged gzip file")
        and "2 members" in reasons["two.zip"]
    )


def test_ignores_file_extension_when_decompression_is_disabled(spark, folder):
    write_files(folder, {"plain.gz": b"n\n7"})
    assert_rows_equal(
        read_records(spark, folder, dialect=Dialect(decompress=False)).select("fields"),
        [[["7"]]],
    )


@pytest.mark.parametrize("codec", CODECS, ids=lambda codec: codec[1])
def test_file_truncated_near_end_raises_corrupt_file_error(tmp_path, codec):
    compressed = CODECS[codec](b"n\n" + b"12\n" * 100)
    path = tmp_path / "file"
    for n_truncated in range(1, 15):
        path.write_bytes(compressed[:-n_truncated])
        with pytest.raises(CorruptFileError):
            list(iter_decompressed_chunks(path.as_uri(), codec[1]))


def test_storage_failure_is_not_reported_as_corruption(monkeypatch):
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            raise OSError("timed out")

    fake_fs = SimpleNamespace(open_input_file=lambda _: FailingStream())
    monkeypatch.setattr(filesystem, "open_in_task", lambda path: (fake_fs, path))
    for compression in ("gzip", "bzip2", "xz", "zstd"):
        with pytest.raises(StorageError):
            list(iter_decompressed_chunks("file", compression))


def test_peak_memory_is_bounded_for_large_files(tmp_path):
    (path := tmp_path / "large.gz").write_bytes(
        gzip.compress(bytes(16 * CHUNK_BYTES), 1) * 16
    )
    tracemalloc.start()
    n_bytes = sum(map(len, iter_decompressed_chunks(path.as_uri(), "gzip")))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == 256 * CHUNK_BYTES and peak < 8 * CHUNK_BYTES
