"""Check the raw file ingestion jobs against a character-by-character reference parser."""

import csv
import re
from pathlib import Path
from statistics import fmean

from tablewright.queries import files, streams
from tests import plain
from tests.support import assert_rows_equal, rows_of, read_table_rows, make_data_dir

QUERIES = [
    files.detect_file_formats,
    files.infer_column_types,
    files.ingest_delimited_files,
    files.load_files_without_schema,
    streams.stream_ingest_files,
    files.inspect_and_repair_files,
    files.clean_files_to_csv,
]


def parse_delimited_files(
    data_dir: str, delimiters: str = ",;\t"
) -> dict[str, plain.DelimitedFile]:
    rows = sorted(
        read_table_rows(data_dir, "delimited_files"), key=lambda row: row["file_path"]
    )
    return {
        row["file_path"]: plain.DelimitedFile(row["payload"], delimiters)
        for row in rows
    }


def deduplicate_rows(rows: dict) -> dict:
    first_keys = {}
    for key, row in rows.items():
        first_keys.setdefault(tuple(row.values()), key)
    return {key: rows[key] for key in first_keys.values()}


def test_detects_file_formats(results, any_dir):
    delimiter_names = {",": "comma", ";": "semicolon", "\t": "tab", None: None}
    expected = [
        (
            path,
            file.encoding,
            delimiter_names[file.delimiter],
            file.names,
            file.collides,
        )
        for path, file in parse_delimited_files(any_dir).items()
    ]
    assert_rows_equal(results[files.detect_file_formats], expected)


def test_infers_column_types_from_all_values(results, any_dir):
    expected = []
    for path, file in parse_delimited_files(any_dir).items():
        valid_records = [fields for fields, is_valid in file.records if is_valid]
        for col_no, name in enumerate(file.names):
            raw_values = [
                fields[col_no]
                for fields in valid_records
                if col_no < len(fields) and fields[col_no] not in plain.NULL_MARKERS
            ]
            dtypes = (
                ["integer", "float", "boolean", "text"] if raw_values else ["float"]
            )
            dtype = next(
                dtype
                for dtype in dtypes
                if all(plain.cast_value(raw, dtype) is not None for raw in raw_values)
            )
            expected.append(
                (
                    path,
                    col_no,
                    name,
                    dtype,
                    len(raw_values),
                    len(valid_records) - len(raw_values),
                )
            )
    assert_rows_equal(results[files.infer_column_types], expected)


def test_ingestion_is_idempotent_and_quarantines_invalid_records(
    spark, results, any_dir
):
    valid_rows, rejected_keys = [], []
    for path, file in parse_delimited_files(any_dir).items():
        rows = file.typed_rows()
        valid_rows += [
            (path, record_no, *row.values()) for record_no, row in rows.items()
        ]
        rejected_keys += [
            (path, record_no)
            for record_no in range(len(file.records))
            if record_no not in rows
        ]
        rejected_keys += [(path, None)] if file.collides and not file.records else []
    assert_rows_equal(results[files.ingest_delimited_files], valid_rows)
    output_dir = results.output_of(files.ingest_delimited_files)
    assert_rows_equal(
        files.ingest_delimited_files(spark, any_dir, output_dir), valid_rows
    )
    if rejected_keys:
        quarantine_df = spark.read.parquet(f"{output_dir}/records/outcome=quarantined")
        assert_rows_equal(
            quarantine_df.filter("reject_reason IS NOT NULL").select(
                "file_path", "record_no"
            ),
            rejected_keys,
        )


def test_rerun_with_fewer_files_drops_stale_records(spark, data_dir, tmp_path):
    source_files = [
        {"file_path": name, "payload": f"account\n{name}\n".encode()} for name in "ab"
    ]
    for n_files in (2, 1):
        input_dir = make_data_dir(
            data_dir, tmp_path / str(n_files), delimited_files=source_files[:n_files]
        )
        loaded_df = files.ingest_delimited_files(
            spark, input_dir, str(tmp_path / "out")
        )
        assert_rows_equal(loaded_df.select("account"), ["a", "b"][:n_files])


def test_infers_schema_across_all_files(spark, results, any_dir):
    valid_files = {
        path: file
        for path, file in parse_delimited_files(any_dir, ",;\t|").items()
        if not file.collides
    }
    records = {
        (path, record_no): {
            name: raw
            for name, raw in zip(file.names, fields)
            if raw not in plain.NULL_MARKERS
        }
        for path, file in valid_files.items()
        for record_no, (fields, is_valid) in enumerate(file.records)
        if is_valid
    }
    dtypes = ["integer", "float", "boolean", "text"]
    inferred_types = {}
    expected = []
    for name in {name for file in valid_files.values() for name in file.names}:
        raw_values = {
            key: record[name] for key, record in records.items() if name in record
        }
        castable_types = (
            dtype
            for dtype in dtypes
            if None not in (plain.cast_value(raw, dtype) for raw in raw_values.values())
        )
        inferred_types[name] = dtype = next(castable_types) if raw_values else "float"
        for key in records:
            value = (
                plain.cast_value(raw_values[key], dtype) if key in raw_values else None
            )
            expected.append(
                (
                    *key,
                    name,
                    dtype,
                    *(value if candidate == dtype else None for candidate in dtypes),
                )
            )
    assert_rows_equal(results[files.load_files_without_schema], expected)
    report_df = spark.read.parquet(
        f"{results.output_of(files.load_files_without_schema)}/reports/columns"
    )
    shape = len(records), len(inferred_types)
    assert_rows_equal(
        report_df.drop("col_no", "stored_as"),
        [(*column, *shape) for column in inferred_types.items()],
    )


def test_only_schemaless_loader_supports_pipe_delimiter(spark, data_dir, tmp_path):
    source_files = [{"file_path": "a", "payload": b"Account|Visits\nx|3\n"}]
    input_dir = make_data_dir(data_dir, tmp_path, delimited_files=source_files)
    cells_df = files.load_files_without_schema(spark, input_dir).select(
        "col_name", "integer_value", "text_value"
    )
    assert_rows_equal(cells_df, [("account", None, "x"), ("visits", 3, None)])
    assert_rows_equal(
        files.detect_file_formats(spark, input_dir).select("column_names"),
        [[["account|visits"]]],
    )


def test_streaming_ingestion_logs_record_counts_per_file(results, any_dir):
    expected = []
    for row in read_table_rows(any_dir, "delimited_files"):
        file = plain.DelimitedFile(row["payload"])
        n_loaded = len(file.typed_rows())
        expected.append(
            (row["file_path"], row["landed_at"], n_loaded, len(file.records) - n_loaded)
        )
    assert_rows_equal(results[streams.stream_ingest_files], expected)


def test_repair_uses_per_file_statistics(results, any_dir):
    expected = []
    for path, file in parse_delimited_files(any_dir).items():
        rows = file.typed_rows()
        suggestions = {
            name: dict(
                zip(
                    rows,
                    plain.suggestions(
                        [row[name] for row in rows.values()],
                        dtype in ("integer", "float"),
                    ),
                    strict=True,
                )
            )
            for name, dtype in plain.FILE_COLUMN_TYPES.items()
        }
        for record_no, row in deduplicate_rows(rows).items():
            repaired = {
                name: plain.finite([value, *suggestions[name][record_no]][-1])
                for name, value in row.items()
            }
            if repaired["is_active"] == "UNK":
                repaired["is_active"] = None
            expected.append(
                (
                    path,
                    record_no,
                    *repaired.values(),
                    sum(
                        len(by_record[record_no]) for by_record in suggestions.values()
                    ),
                )
            )
    assert_rows_equal(results[files.inspect_and_repair_files], expected)


def test_cleaning_writes_csv_and_reports(spark, results, any_dir):
    rows = deduplicate_rows(
        {
            (path, record_no): row
            for path, file in parse_delimited_files(any_dir).items()
            for record_no, row in file.typed_rows().items()
        }
    )
    for row in rows.values():
        row["price"] = plain.cast_value(
            re.sub("[^0-9.-]", "", row["price"] or ""), "float"
        )
        row["parcel_num"] = next(
            map(float, re.findall("[0-9]+", row["parcel"] or "")), None
        )
        row["url"] = row["url"] and row["url"].lstrip("htps:/")
    for name in ("checking", "savings", "visits", "price", "parcel_num"):
        finite_values = [
            row[name] for row in rows.values() if plain.finite(row[name]) is not None
        ]
        mean = fmean(finite_values) if finite_values else None
        for row in rows.values():
            row[name] = mean if plain.finite(row[name]) is None else row[name]
    output_columns = (
        "account",
        "home_branch",
        "visits",
        "is_active",
        "price",
        "parcel",
        "parcel_num",
        "url",
        "birthday",
    )
    date_parts = {
        key: [] if row["birthday"] is None else row["birthday"].split("-")
        for key, row in rows.items()
    }
    expected = [
        (
            *key,
            *(row[name] for name in output_columns),
            balance_col,
            row[balance_col],
            *(date_parts[key] + [None] * 3)[:3],
        )
        for key, row in rows.items()
        for balance_col in ("checking", "savings")
    ]
    assert_rows_equal(results[files.clean_files_to_csv], expected)

    output_dir = results.output_of(files.clean_files_to_csv)
    max_parts = max([3, *map(len, date_parts.values())])
    n_written = 0
    for path in Path(output_dir, "cleaned").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header[0] == "account" and header[-1] == f"birthday_part{max_parts - 1}"
        n_written += len(records)
    assert n_written == len(expected)
    assert {
        row["n_rows"]
        for row in rows_of(spark.read.parquet(f"{output_dir}/reports/overview_after"))
    } == {len(expected)}
    assert {"duplicates", "missing", "negatives", "outliers"} < {
        path.name for path in Path(output_dir, "reports").iterdir()
    }
