"""Tests for persisted job outputs: tables, partitions, quarantined rows, reports and models."""

import csv
from collections import Counter
from contextlib import closing
from pathlib import Path

import pyarrow.dataset as ds
import pytest

from tablewright.queries import (
    cleaning,
    features,
    files,
    quality,
    scoring,
    streams,
    text,
    training,
)
from tests.support import Results, assert_rows_equal, rows_of, read_table_rows

QUERIES = [
    files.load_split_dataset,
    features.split_dataset,
    features.prepare_labelled_table,
    text.encode_sentence_pairs,
    text.collate_training_batches,
    files.load_labelled_images,
    files.export_accounts_csv,
    cleaning.parse_currency_strict,
    features.encode_new_specimens,
    quality.scan_issues,
    quality.repair_all_issues,
    streams.stream_scan_issues,
    scoring.run_task_requests,
    training.train_specimen_classifier,
    training.train_image_classifier,
    training.train_pair_classifier,
]


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory):
    with closing(
        Results(spark, data_dir, tmp_path_factory.mktemp("stored"), QUERIES)
    ) as query_results:
        yield query_results


def stored(results: Results, query, table_name: str):
    """Read a query's output table with PyArrow, inferring Hive partition columns from directory names."""
    assert results[query].num_rows > 0
    return ds.dataset(
        Path(results.output_of(query), table_name), partitioning="hive"
    ).to_table()


def tally(table, *col_names: str) -> Counter:
    return Counter(tuple(row.values()) for row in rows_of(table.select(col_names)))


@pytest.mark.parametrize(
    ("query", "name", "partition", "has_report"),
    [
        (files.load_split_dataset, "pairs", "split_name", True),
        (features.split_dataset, "rows", "split_name", True),
        (features.prepare_labelled_table, "prepared", "split_name", True),
        (text.encode_sentence_pairs, "encoded", "split_name", False),
        (text.collate_training_batches, "batches", "epoch_no", False),
    ],
)
def test_output_is_partitioned_by_split_or_epoch(
    results, query, name, partition, has_report
):
    row_counts = tally(results[query], partition)
    table = stored(results, query, name)
    partition_dirs = {
        path.name
        for path in Path(results.output_of(query), name).iterdir()
        if path.is_dir()
    }
    assert len(row_counts) == 3 and partition_dirs == {
        f"{partition}={value}" for [value] in row_counts
    }
    assert_rows_equal(
        table.select(results[query].column_names), rows_of(results[query])
    )
    if has_report:
        report = stored(results, query, "reports/splits").select([partition, "n_rows"])
        assert_rows_equal(
            report, [(*value, n_rows) for value, n_rows in row_counts.items()]
        )


def test_split_output_keeps_all_columns_and_encoded_output_drops_sentences(results):
    assert stored(results, features.split_dataset, "rows").num_columns == 16
    assert (
        "sentence1"
        not in stored(results, text.encode_sentence_pairs, "encoded").column_names
    )


def test_valid_images_are_stored_by_split_and_invalid_images_are_quarantined(
    results, data_dir
):
    query = files.load_labelled_images
    valid, invalid = (
        stored(results, query, f"images/outcome={outcome}")
        for outcome in ("accepted", "quarantined")
    )
    assert set(tally(valid, "split_name", "status")) == {
        ("train", "ok"),
        ("test", "ok"),
    }
    pixels_by_id = {
        row["image_id"]: row["pixels"]
        for row in read_table_rows(data_dir, "labelled_images")
    }
    assert all(row["pixels"] == pixels_by_id[row["image_id"]] for row in rows_of(valid))
    rejected = [
        (row["image_id"], row["status"])
        for row in rows_of(results[query])
        if row["status"] != "ok"
    ]
    assert_rows_equal(invalid.select(["image_id", "status"]), rejected)
    assert len(valid) + len(invalid) == len(pixels_by_id)


def test_every_exported_csv_has_header(results):
    exported = results[files.export_accounts_csv]
    n_records = 0
    for path in Path(results.output_of(files.export_accounts_csv), "accounts").glob(
        "*.csv"
    ):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file, strict=True)
        assert header == exported.column_names
        n_records += len(records)
    assert n_records == len(exported)


def test_prepare_labelled_table_stores_encoders_and_unlabelled_rows(results, data_dir):
    query = features.prepare_labelled_table
    specimens = read_table_rows(data_dir, "specimens")
    n_features = len(results[query]["features"][0])
    assert len(stored(results, query, "unlabelled")) == sum(
        row["class_name"] is None for row in specimens
    )
    assert sorted(
        stored(results, query, "categories")["feature_no"].to_pylist()
    ) == list(range(n_features))
    classes = stored(results, query, "classes").select(["feature_no", "category_str"])
    assert_rows_equal(classes, [(0, "harmless"), (1, "noxious")])
    assert (
        stored(results, query, "reports/splits")["width"].to_pylist()
        == [n_features] * 3
    )


@pytest.mark.parametrize(
    ("query", "is_bad"),
    [
        (cleaning.parse_currency_strict, lambda row: row["status"] == "invalid"),
        (features.encode_new_specimens, lambda row: row["unknown_columns"]),
        (scoring.run_task_requests, lambda row: row["status"] != "ready"),
    ],
)
def test_quarantine_contains_exactly_the_invalid_rows(results, query, is_bad):
    invalid_rows = list(filter(is_bad, rows_of(results[query])))
    [quarantine_dir] = Path(results.output_of(query)).glob("*/outcome=quarantined")
    assert_rows_equal(
        stored(results, query, quarantine_dir).select(results[query].column_names),
        invalid_rows,
    )


def test_ready_requests_are_partitioned_by_task(results):
    ready = stored(results, scoring.run_task_requests, "requests/outcome=accepted")
    assert (
        ready["route"].to_pylist() == ready["task"].to_pylist()
        and len(tally(ready, "route")) == 17
    )


def test_batch_and_streaming_scans_store_issues_with_one_hint_per_rule(results):
    batch_issues = stored(results, quality.scan_issues, "issues")
    stream_issues = stored(results, streams.stream_scan_issues, "issues")
    assert (
        len(batch_issues) == len(results[quality.scan_issues])
        and len(tally(batch_issues, "rule_no", "hint")) == 8
    )
    cell_issues = [row for row in rows_of(batch_issues) if row["rule_no"] > 1]
    assert_rows_equal(stream_issues.select(batch_issues.column_names), cell_issues)
    assert len(stored(results, streams.stream_scan_issues, "statistics")) == 14


def test_repaired_table_is_stored(results):
    query = quality.repair_all_issues
    assert_rows_equal(stored(results, query, "repaired"), rows_of(results[query]))


def test_accuracy_is_reported_per_split(results):
    query = training.train_specimen_classifier
    for report_row in rows_of(stored(results, query, "reports/accuracy")):
        split_rows = [
            row
            for row in rows_of(results[query])
            if row["split_name"] == report_row["split_name"]
        ]
        n_correct = sum(
            row["predicted_name"] == row["class_name"] for row in split_rows
        )
        assert report_row["accuracy"] == pytest.approx(n_correct / len(split_rows))


def test_image_training_reports_epoch_losses_and_integer_percent_accuracy(results):
    query = training.train_image_classifier
    n_correct = sum(
        row["predicted_no"] == row["label_no"] for row in rows_of(results[query])
    )
    [percent] = stored(results, query, "reports/test_accuracy")[
        "whole_percent"
    ].to_pylist()
    assert percent == 100 * n_correct // len(results[query])
    assert sorted(
        stored(results, query, "reports/training_loss")["epoch_no"].to_pylist()
    ) == [1, 2, 3, 4, 5]


def test_pair_training_stores_predictions_metrics_and_incomplete_pairs(
    results, data_dir
):
    query = training.train_pair_classifier
    pairs = read_table_rows(data_dir, "sentence_pairs")
    assert_rows_equal(stored(results, query, "predictions"), rows_of(results[query]))
    assert stored(results, query, "reports/validation")["epoch_no"].to_pylist() == [
        1,
        2,
        3,
    ]
    incomplete_pairs = [
        row for row in pairs if None in (row["sentence1"], row["sentence2"])
    ]
    assert_rows_equal(stored(results, query, "unusable"), incomplete_pairs)
