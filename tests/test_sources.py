import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id
from pyspark.sql.types import StructType

from tablewright.functions.delimited import Dialect
from tablewright.plans.ingestion import ingest_files
from tablewright.sources import delimited
from tablewright.sources.csv_files import read_csv, write_csv
from tablewright.sources.files import read_files, write_payload_files
from tablewright.sources.keyed_table import KeyedTable
from tablewright.sources.splits import get_split, read_splits, write_splits
from tests import odd_rows, plain
from tests.support import INF, assert_rows_equal, get_physical_plan, rows_of, table


def make_random_payloads(count: int) -> list[bytes]:
    """Generate synthetic CSV payloads with random quotes, delimiters and line breaks."""
    rng = random.Random(0)
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
        "\u0a0a",
        ";",
        "\\",
    ]
    return [
        ("a,b,c\n" + "".join(rng.choices(fragments, k=rng.randrange(120)))).encode(
            rng.choice(["utf-8", "utf-16"])
        )
        for _ in range(count)
    ]


def reassemble_records(records: list[dict]) -> dict[tuple, str]:
    texts = defaultdict(str)
    for row in sorted(records, key=lambda row: row["piece_no"]):
        texts[row["file_path"], row["record_no"], row["defect"]] += (
            row["raw_record"] or ""
        )
    return texts


@pytest.mark.parametrize("block_bytes", [2, 14, 64, 1 << 20])
def test_records_are_independent_of_block_size(spark, tmp_path, block_bytes):
    expected = []
    for i, payload in enumerate(
        [file["payload"] for file in odd_rows.delimited_files()]
        + make_random_payloads(150)
    ):
        (tmp_path / f"{i}.csv").write_bytes(payload)
        file = plain.DelimitedFile(payload)
        records = [
            (record_no, fields if is_valid else None)
            for record_no, (fields, is_valid) in enumerate(file.records)
        ]
        expected += [
            (f"{i}.csv", file.names, *record)
            for record in records or [(None, None)]
            if payload
        ]
    records = rows_of(delimited.read_records(spark, str(tmp_path), block_bytes))
    actual = (
        (
            row["file_path"],
            row["column_names"],
            row["record_no"],
            None if row["defect"] else row["fields"],
        )
        for row in records
        if row["piece_no"] == 0
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert reassemble_records(records) == reassemble_records(
        rows_of(delimited.read_records(spark, str(tmp_path)))
    )


def test_large_payload_is_split_across_partitions(spark):
    files = table(
        spark,
        "file_path string, payload binary",
        [("large", b"n\n" + b"7\n" * 800), ("small", b"n\n1")],
    )
    records = delimited.parse_records(files, block_bytes=100)
    assert_rows_equal(records, rows_of(delimited.parse_records(files)))
    assert (
        max(
            row["count"]
            for row in records.groupBy(spark_partition_id()).count().collect()
        )
        < 200
    )


def test_small_files_of_uneven_size_are_balanced_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(delimited, "task_count", lambda *_: 4)
    for i in range(200):
        (tmp_path / f"{i}.csv").write_text("n\n" + "7\n" * (100 if i < 20 else 1))
    partition_counts = (
        delimited.read_records(spark, str(tmp_path))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) == 4
        and max(row["count"] for row in partition_counts) < 1000
    )


def test_job_writes_only_to_new_dir_or_its_previous_output(spark, tmp_path):
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "a.csv").write_text("n\n1")
    with pytest.raises(FileExistsError):
        ingest_files(spark, str(tmp_path / "records"), str(tmp_path), "n long")
    for _ in range(2):
        loaded = ingest_files(
            spark, str(tmp_path / "records"), str(tmp_path / "out"), "n long"
        )
        assert_rows_equal(loaded.accepted, [("a.csv", 0, 1)])


def test_infers_unified_schema_across_encodings_and_delimiters(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("N,Is On,Town\n1,true,Orléans\n".encode("latin-1"))
    (tmp_path / "b.csv").write_bytes("town;n;Clerk No.\nNA;2.5;7\n".encode("utf-16"))
    loaded = delimited.read_delimited(spark, str(tmp_path)).drop(
        *delimited.REJECTION_COLUMNS
    )
    assert loaded.dtypes[2:] == [
        ("n", "double"),
        ("is_on", "boolean"),
        ("town", "string"),
        ("clerk_no.", "bigint"),
    ]
    assert_rows_equal(
        loaded,
        [("a.csv", 0, 1.0, True, "Orléans", None), ("b.csv", 0, 2.5, None, None, 7)],
    )
    single_file_df = delimited.read_delimited(spark, str(tmp_path / "a.csv"), "n int")
    assert_rows_equal(single_file_df, [("a.csv", 0, 1, None, None, None)])


@pytest.mark.parametrize("block_bytes", [4, 1 << 20])
@pytest.mark.parametrize(
    ("dialect", "expected"),
    [
        (Dialect(), [("bar", ["é", "x|y"], None), ("caret", ["é^2"], None)]),
        (
            Dialect("^|", ["latin-1", "utf-8"]),
            [("bar", ["Ã©", "x|y"], None), ("caret", ["é", "2"], None)],
        ),
        (
            Dialect.of("|", "utf-8"),
            [("bar", ["é", "x|y"], None), ("caret", ["é^2"], "unknown encoding")],
        ),
    ],
)
def test_delimiters_and_encodings_are_configurable(
    spark, tmp_path, block_bytes, dialect, expected
):
    (tmp_path / "bar").write_bytes('a|b\né|"x|y"\n'.encode())
    (tmp_path / "caret").write_bytes("a^b\né^2\n".encode("latin-1"))
    records = delimited.read_records(spark, str(tmp_path), block_bytes, dialect)
    assert_rows_equal(records.select("file_path", "fields", "defect"), expected)


def test_loads_hidden_files_but_skips_metadata_files(spark, tmp_path):
    data_files = ["plain.csv", "_x.csv", ".x.csv", "_old/y.csv", "_k=v/z.csv"]
    for name in [
        *data_files,
        "_SUCCESS",
        ".git/config",
        "_temporary/0/part.csv",
        ".DS_Store",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(f"name;n\n{name};1\n")
    loaded = delimited.read_delimited(
        spark, str(tmp_path), sep=";", encodings=["utf-8"]
    )
    assert_rows_equal(
        loaded.select("file_path", "name"), zip(data_files, data_files, strict=True)
    )
    assert_rows_equal(
        read_files(spark, str(tmp_path / "_x.csv")).select("file_path"), [["_x.csv"]]
    )


def test_renames_columns_that_collide_with_reserved_names(spark, tmp_path):
    (source := tmp_path / "a.csv").write_text(
        "File Path,file_path_,,Outcome\n1,2.5,x,true\n"
    )
    loaded = ingest_files(spark, str(source), str(tmp_path / "out")).accepted
    assert loaded.columns == [
        "file_path",
        "record_no",
        "file_path__",
        "file_path_",
        "_",
        "outcome_",
    ]
    assert_rows_equal(loaded, [("a.csv", 0, 1, 2.5, "x", True)])


def test_rejected_records_include_raw_text_and_reason(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n\n1,2\nx\n"3')
    rejected = delimited.read_delimited(spark, str(tmp_path), "n long").select(
        "reject_reason", "raw_record"
    )
    assert_rows_equal(
        rejected,
        [
            ("surplus fields", "1,2"),
            ("unfit value for n", "x"),
            ("unclosed quote", '"3'),
        ],
    )


def test_missing_path_raises(spark, folder):
    with pytest.raises(FileNotFoundError):
        delimited.read_delimited(spark, f"{folder}/absent")


def test_write_payload_files_prevents_path_traversal_and_preserves_names(
    spark, tmp_path
):
    names = [
        "../escape",
        "/rooted",
        "a//b/",
        "_x/.y",
        "k=v/z._COPYING_",
        "100% é+:*.gz",
        "./.",
    ]
    names += ["", "%/%", "я" * 120 + ".csv", "._" * 300]
    files = table(
        spark,
        "file_path string, payload binary",
        [(name, f"<{name}>".encode()) for name in names],
    )
    write_payload_files(files, str(tmp_path / "inside"))
    assert [path.name for path in tmp_path.iterdir()] == ["inside"]
    assert_rows_equal(
        read_files(spark, str(tmp_path / "inside")).select(files.columns),
        rows_of(files),
    )


@pytest.mark.parametrize("keep_empty_text", [True, False])
def test_csv_round_trip(spark, folder, keep_empty_text):
    rng = random.Random(1)
    symbols = ['"', ",", "\n", "\r", "\\", " ", "#", "a", "\t", "\x00", "\ufeff", " "]
    random_texts = [
        "".join(rng.choices(symbols, k=rng.randrange(5))) for _ in range(3000)
    ]
    rows = [
        (text, rng.choice([None, -INF, INF, 1e-7, 0.1 + 0.2]), text)
        for text in odd_rows.TEXTS + random_texts
    ]
    df = table(spark, "first string, x double, last string", rows)
    write_csv(df, f"{folder}/out", keep_empty_text=keep_empty_text)
    expected = (
        rows
        if keep_empty_text
        else [(text or None, x, text or None) for text, x, _ in rows]
    )
    assert_rows_equal(
        read_csv(spark, f"{folder}/out", df.schema, keep_empty_text), expected, 0
    )


def test_csv_preserves_single_column_null_rows_and_supports_overwrite(spark, folder):
    df = table(spark, "id long, word string", [(0, None), (1, "a"), (2, " ")])
    for _ in range(2):
        write_csv(df, f"{folder}/out", key="id", mode="overwrite")
    assert_rows_equal(
        read_csv(spark, f"{folder}/out", df.drop("id").schema), [[None], ["a"], [" "]]
    )


def test_reads_split_by_partition_pruning_or_explicit_path(spark, folder):
    write_splits(
        table(spark, "n int, split_name string", [(1, "train"), (2, "007")]),
        f"{folder}/set",
        "json",
    )
    split_df = get_split(read_splits(spark, f"{folder}/set", "n int", "json"), "007")
    assert_rows_equal(split_df, [(2, "007")])
    assert "PartitionFilters: []" not in get_physical_plan(split_df)
    assert_rows_equal(
        read_splits(spark, {"dev": f"{folder}/set/split_name=train"}, "n int", "json"),
        [(1, "dev")],
    )


@pytest.mark.parametrize("max_runs", [1, 2, 16])
def test_keyed_table_upserts_deletes_and_skips_replays(spark, folder, max_runs):
    schema = "id long, word string"
    keyed_table = KeyedTable(
        spark, folder, StructType.fromDDL(schema), ["id"], max_runs=max_runs
    )
    assert keyed_table.read().isEmpty()
    keyed_table.create_if_absent(table(spark, schema, [(1, "a"), (2, "b"), (3, "c")]))
    keyed_table.merge(
        table(spark, schema, [(1, "new"), (2, "gone"), (4, None)]),
        delete_if=col("word") == "gone",
    )
    keyed_table.merge(table(spark, schema, [(1, "replayed")]), version=0)
    # Simulate a failed merge: a version directory with dummy content and no commit marker.
    Path(folder, "changes", "version=1").mkdir()
    Path(folder, "changes", "version=1", "part-0.parquet").write_text("half-written")
    assert_rows_equal(keyed_table.read(), [(1, "new"), (3, "c"), (4, None)])
    keyed_table.merge(table(spark, schema, [(2, "back")]))
    assert_rows_equal(
        keyed_table.read(), [(1, "new"), (2, "back"), (3, "c"), (4, None)]
    )


def test_stale_row_does_not_overwrite_newer_compacted_row(spark, folder):
    keyed_table = KeyedTable(
        spark, folder, StructType.fromDDL("id long, at int"), ["id"], ["at"], max_runs=1
    )
    for batch in ([(1, 5)], [(2, 5)], [(1, 4), (2, 6)]):
        keyed_table.merge(table(spark, "id long, at int", batch))
    assert_rows_equal(keyed_table.read(), [(1, 5), (2, 6)])


def test_small_merges_do_not_read_or_rewrite_untouched_rows(spark, tmp_path):
    df = spark.range(100_000).selectExpr("id", "md5(string(id)) AS word")
    keyed_table = KeyedTable(
        spark, str(tmp_path), df.schema, ["id"], part_by=expr("id DIV 50000")
    )
    keyed_table.create_if_absent(df)
    initial_files = set(tmp_path.rglob("*.parquet"))
    # Corrupt the files in the untouched partition so that any attempt to read them fails.
    for file in tmp_path.glob("changes/*/_part=0/*.parquet"):
        file.write_text("unreadable")
    for i in range(40):
        keyed_table.merge(
            table(spark, df.schema, [(50_000 + i, "new")]), delete_if=expr("id % 2 = 1")
        )
    n_initial, n_written = (
        sum(
            pq.read_metadata(file).num_rows for file in files if "_part=1" in file.parts
        )
        for files in (initial_files, set(tmp_path.rglob("*.parquet")) - initial_files)
    )
    assert n_initial == 50_000 and 40 < n_written < 120
    current = keyed_table.read(lambda partition: partition >= 1)
    assert len(current.inputFiles()) <= keyed_table.max_runs + 8
    assert_rows_equal(
        current.selectExpr("count(*)", "count_if(word = 'new')"), [(49_980, 20)]
    )
