"""Invariant tests for jobs that produce approximate statistics, random samples or trained models."""

import math
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tablewright.operators.images import SMALL_RGB_IMAGE_FORMAT
from tablewright.plans.image_training import classify_images
from tablewright.plans.pair_training import score_pairs
from tablewright.plans.table_training import classify_table
from tablewright.queries import features, imputation, profiling, text, training
from tablewright.queries.datasets import MEASUREMENT_COLUMNS, load
from tablewright.sources.splits import get_split
from tests import plain
from tests.support import assert_rows_equal, rows_of, read_table_rows, make_data_dir

QUERIES = [
    profiling.approx_distinct_counts,
    profiling.approx_outlier_summary,
    imputation.fill_iterative,
    features.split_dataset,
    features.prepare_labelled_table,
    features.shuffle_image_batches,
    training.train_specimen_classifier,
    training.predict_unlabelled_specimens,
    features.encode_new_specimens,
    training.train_image_classifier,
    training.train_pair_classifier,
    training.train_pairs_by_epoch,
    training.resume_training_after_stop,
]


def non_missing_values(rows: list[dict], col_name: str) -> list:
    return [
        row[col_name]
        for row in rows
        if row[col_name] is not None and row[col_name] == row[col_name]
    ]


def assert_exact_split(rows: list[dict]) -> None:
    n_held_out = -(-3 * len(rows) // 10)
    sizes = Counter(
        train=len(rows) - n_held_out,
        validation=n_held_out // 2,
        test=-(-n_held_out // 2),
    )
    assert Counter(row["split_name"] for row in rows) == sizes


def assert_uncorrelated(orderings: pd.DataFrame) -> None:
    ranks = orderings.rank()
    for left, right in combinations(ranks.columns, 2):
        assert abs(ranks[left].corr(ranks[right])) < 0.15


def compute_accuracy(
    rows: list[dict], prediction_col: str = "predicted_no", label_col: str = "label_no"
) -> float:
    return np.mean([row[prediction_col] == row[label_col] for row in rows])


def test_approx_distinct_counts_are_within_five_percent(results, any_dir):
    accounts = read_table_rows(any_dir, "account_rows")
    report = rows_of(results[profiling.approx_distinct_counts])
    assert len(report) == 14
    for row in report:
        values = non_missing_values(accounts, row["col_name"])
        assert row["n_values"] == len(values)
        assert row["approx_distinct"] == pytest.approx(len(set(values)), rel=0.05)


def test_approx_quartiles_are_within_rank_error(results, any_dir):
    accounts = read_table_rows(any_dir, "account_rows")
    report = rows_of(results[profiling.approx_outlier_summary])
    assert len(report) == (4 if accounts else 0)
    for row in report:
        values = sorted(
            filter(math.isfinite, non_missing_values(accounts, row["col_name"]))
        )
        n = len(values)
        for name, p in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert (
                values[max(math.floor((p - 0.001) * n) - 1, 0)]
                <= row[name]
                <= values[min(math.ceil((p + 0.001) * n), n - 1)]
            )
        assert row["n_values"] == n
        assert row["upper_fence"] == row["q3"] + 1.5 * (row["q3"] - row["q1"])
        assert row["n_outliers"] == sum(
            not row["lower_fence"] <= value <= row["upper_fence"] for value in values
        )


def test_iterative_imputation_matches_reference_implementation(spark, data_dir):
    readings = read_table_rows(data_dir, "series_readings")
    matrix = np.array(
        [[plain.finite(row[name]) for name in MEASUREMENT_COLUMNS] for row in readings],
        float,
    )
    imputed = plain.impute_iteratively(matrix).round(2).tolist()
    expected = [
        (row["reading_id"], int(missing_mask.sum()), *values)
        for row, missing_mask, values in zip(
            readings, np.isnan(matrix), imputed, strict=True
        )
    ]
    assert_rows_equal(imputation.fill_iterative(spark, data_dir), expected)


def test_iterative_imputation_fills_every_column_with_observed_values(results, any_dir):
    readings = read_table_rows(any_dir, "series_readings")
    imputed = rows_of(results[imputation.fill_iterative])
    assert len(imputed) == len(readings)
    for name in MEASUREMENT_COLUMNS:
        has_value = any(map(math.isfinite, non_missing_values(readings, name)))
        assert all(
            (plain.finite(row[name]) is not None) == has_value for row in imputed
        )


def test_split_has_exact_sizes(results, any_dir):
    rows = rows_of(results[features.split_dataset])
    assert sorted(row["row_id"] for row in rows) == sorted(
        non_missing_values(read_table_rows(any_dir, "account_rows"), "row_id")
    )
    assert_exact_split(rows)


def test_split_is_independent_of_row_order(spark, data_dir):
    rows = sorted(
        rows_of(features.split_dataset(spark, data_dir)), key=lambda row: row["row_id"]
    )
    for decile in np.array_split([row["split_name"] == "train" for row in rows], 10):
        assert 0.63 <= decile.mean() <= 0.77


def test_labelled_specimens_are_one_hot_encoded(results, any_dir):
    specimens = [
        row
        for row in read_table_rows(any_dir, "specimens")
        if row["class_name"] is not None
    ]
    classes = sorted(set(non_missing_values(specimens, "class_name")))
    vectors = {row["specimen_id"]: [] for row in specimens}
    for name in list(specimens[0])[2:] if specimens else []:
        values = non_missing_values(specimens, name)
        categories = [[value] for value in sorted(set(values))] + [[]] * (
            len(values) < len(specimens)
        )
        for row in specimens:
            vectors[row["specimen_id"]] += [
                float(non_missing_values([row], name) == category)
                for category in categories
            ]
    result = results[features.prepare_labelled_table]
    expected = [
        (
            row["specimen_id"],
            vectors[row["specimen_id"]],
            classes.index(row["class_name"]),
        )
        for row in specimens
    ]
    assert_rows_equal(result.drop_columns("split_name"), expected)
    assert_exact_split(rows_of(result))


def test_image_batches_cover_each_epoch_without_gaps(results, any_dir):
    batch_rows = rows_of(results[features.shuffle_image_batches])
    valid_images = [
        image
        for image in plain.load_valid_images(any_dir)
        if image["label_no"] in range(10)
    ]
    n_seen = 0
    for split, epoch_no in [("test", 1), *(("train", i) for i in range(1, 6))]:
        rows = [
            row
            for row in batch_rows
            if (row["split_name"], row["epoch_no"]) == (split, epoch_no)
        ]
        rows.sort(key=lambda row: row["position_no"])
        ids = [row["image_id"] for row in rows]
        n_seen = n_seen + len(rows)
        assert [(row["position_no"], row["batch_no"]) for row in rows] == [
            (i, i // 4) for i in range(len(rows))
        ]
        assert (ids if split == "test" else sorted(ids)) == sorted(
            image["image_id"] for image in valid_images if image["split_name"] == split
        )
    assert n_seen == len(batch_rows)


def test_epochs_are_shuffled_independently(spark, data_root):
    images = (
        features.shuffle_image_batches(spark, str(data_root / "sf0.1"))
        .where("split_name = 'train'")
        .toPandas()
    )
    assert_uncorrelated(
        images.pivot(
            index="image_id", columns="epoch_no", values="position_no"
        ).reset_index()
    )
    pairs = (
        text.collate_training_batches(spark, str(data_root / "sf0.1"))
        .drop(*text.MODEL_INPUTS)
        .toPandas()
    )
    assert_uncorrelated(
        pairs.pivot(
            index=["pair_id", "n_tokens"], columns="epoch_no", values="position_no"
        ).reset_index()
    )


def test_specimen_classifier_predicts_held_out_rows(spark, data_dir, folder):
    rows = rows_of(training.train_specimen_classifier(spark, data_dir, folder))
    assert (
        compute_accuracy(
            [row for row in rows if row["split_name"] != "train"],
            "predicted_name",
            "class_name",
        )
        >= 0.85
    )
    assert spark.read.parquet(f"{folder}/reports/accuracy").count() == 3
    assert {"model", "categories", "classes"} < {
        path.name for path in Path(folder).iterdir()
    }
    specimens = load(spark, data_dir, "specimens")
    reloaded = {
        row["specimen_id"]: row
        for row in rows_of(classify_table(specimens, "specimen_id", folder))
    }
    assert len(reloaded) == specimens.count()
    assert all(
        (row["predicted_name"] is None) == bool(row["unknown_columns"])
        for row in reloaded.values()
    )
    assert all(
        reloaded[row["specimen_id"]]["probability"] == row["probability"]
        for row in rows
    )


def test_specimen_classifier_predicts_only_classes_seen_in_training(results, any_dir):
    rows = rows_of(results[training.train_specimen_classifier])
    assert len(rows) == len(
        non_missing_values(read_table_rows(any_dir, "specimens"), "class_name")
    )
    assert_exact_split(rows)
    assert {row["predicted_name"] for row in rows} <= {
        row["class_name"] for row in rows if row["split_name"] == "train"
    }
    assert all(0 < row["probability"] <= 1 for row in rows)


@pytest.mark.parametrize(
    ("n_rows", "prediction"), [(1, (None, None)), (9, ("harmless", 1.0))]
)
def test_specimen_classifier_handles_single_row_or_single_class(
    spark, data_dir, tmp_path, n_rows, prediction
):
    specimens = [
        {"specimen_id": i, "class_name": "harmless", "scent": "ab"[i % 2]}
        for i in range(n_rows)
    ]
    predictions_df = training.train_specimen_classifier(
        spark, make_data_dir(data_dir, tmp_path, specimens=specimens)
    )
    assert_rows_equal(
        predictions_df.select("predicted_name", "probability"), [prediction] * n_rows
    )


def test_image_classifier_predicts_held_out_images(spark, data_root, folder):
    rows = rows_of(
        training.train_image_classifier(spark, str(data_root / "sf0.1"), folder)
    )
    assert compute_accuracy(rows) >= 0.85
    images = load(spark, str(data_root / "sf0.1"), "labelled_images")
    reloaded = dict(
        classify_images(images, SMALL_RGB_IMAGE_FORMAT, f"{folder}/model")
        .drop("probabilities")
        .collect()
    )
    assert all(reloaded[row["image_id"]] == row["predicted_no"] for row in rows)
    losses = [
        loss
        for _, loss in sorted(
            spark.read.parquet(f"{folder}/reports/training_loss").collect()
        )
    ]
    assert len(losses) == 5 and losses == sorted(losses, reverse=True)
    assert spark.read.parquet(
        f"{folder}/reports/test_accuracy"
    ).first().whole_percent == int(100 * compute_accuracy(rows))


def test_image_classifier_scores_every_valid_test_image(results, any_dir):
    rows = rows_of(results[training.train_image_classifier])
    test_images = [
        image
        for image in plain.load_valid_images(any_dir)
        if image["label_no"] in range(10) and image["split_name"] == "test"
    ]
    assert sorted(non_missing_values(rows, "image_id")) == sorted(
        non_missing_values(test_images, "image_id")
    )
    for row in rows:
        assert len(row["probabilities"]) == 10 and sum(
            row["probabilities"]
        ) == pytest.approx(1)
        assert row["predicted_no"] == np.argmax(row["probabilities"])


def test_pair_classifier_predicts_held_out_pairs(spark, data_dir, folder):
    rows = rows_of(training.train_pair_classifier(spark, data_dir, folder))
    assert compute_accuracy([row for row in rows if row["label_no"] in (0, 1)]) >= 0.75
    first_epoch, _, last_epoch = sorted(
        rows_of(spark.read.parquet(f"{folder}/reports/validation")),
        key=lambda row: row["epoch_no"],
    )
    assert (
        last_epoch["accuracy"] >= 0.75
        and last_epoch["train_loss"] < first_epoch["train_loss"]
    )
    reloaded = score_pairs(
        get_split(load(spark, data_dir, "sentence_pairs"), "test"), f"{folder}/model"
    )
    assert_rows_equal(
        reloaded.select("pair_id", "probability"),
        [(row["pair_id"], row["probability"]) for row in rows],
    )


def test_pair_classifier_scores_every_complete_test_pair(results, any_dir):
    rows = rows_of(results[training.train_pair_classifier])
    assert sorted(non_missing_values(rows, "pair_id")) == non_missing_values(
        plain.load_complete_pairs(any_dir, "test"), "pair_id"
    )
    assert all(
        0 <= row["probability"] <= 1
        and row["predicted_no"] == (row["probability"] > 0.5)
        for row in rows
    )


def test_every_epoch_is_evaluated_on_full_validation_split(results, any_dir):
    train, validation = (
        Counter(
            non_missing_values(plain.load_complete_pairs(any_dir, split), "label_no")
        )
        for split in ("train", "validation")
    )
    history = rows_of(results[training.train_pairs_by_epoch])
    assert non_missing_values(history, "epoch_no") == ([1, 2, 3] if train else [])
    for row in history:
        assert (row["n_train"], row["n_validation"]) == (
            train[0] + train[1],
            validation[0] + validation[1],
        )
        assert (row["tp"] + row["fn"], row["n_positive"], row["fp"] + row["tn"]) == (
            validation[1],
            validation[1],
            validation[0],
        )
        assert math.isfinite(row["train_loss"] + row["validation_loss"])


def test_resumed_training_matches_uninterrupted_training(results, any_dir):
    rows = rows_of(results[training.resume_training_after_stop])
    assert len(rows) == sum(
        pair["label_no"] in (0, 1)
        for pair in plain.load_complete_pairs(any_dir, "validation")
    )
    assert all(
        abs(row["probability_resumed"] - row["probability_straight"]) < 1e-6
        for row in rows
    )
    assert (
        sum(
            abs(row["probability_resumed"] - row["probability_at_stop"]) > 1e-3
            for row in rows
        )
        >= len(rows) / 2
    )


def test_unlabelled_specimens_are_predicted_unless_category_is_unknown(
    results, any_dir
):
    predictions = results[training.predict_unlabelled_specimens]
    encoded = results[features.encode_new_specimens]
    assert_rows_equal(
        predictions.select(["specimen_id", "unknown_columns"]),
        rows_of(encoded.drop(["features"])),
    )
    for row in rows_of(predictions):
        assert (
            (row["predicted_name"] is None)
            == (row["probability"] is None)
            == bool(row["unknown_columns"])
        )
        assert row["unknown_columns"] or 0 < row["probability"] <= 1


def test_reloaded_classifier_recovers_masked_labels(spark, data_dir, tmp_path):
    rows = read_table_rows(data_dir, "specimens")
    masked_labels = {row["specimen_id"]: row.pop("class_name") for row in rows[::14]}
    input_dir = make_data_dir(data_dir, tmp_path / "tables", specimens=rows)
    output_dir = tmp_path / "out"
    predictions = rows_of(
        training.predict_unlabelled_specimens(spark, input_dir, str(output_dir))
    )
    label_pairs = (
        (row["predicted_name"], masked_labels.get(row["specimen_id"]))
        for row in predictions
    )
    assert (
        np.mean(
            [
                predicted == actual
                for predicted, actual in label_pairs
                if predicted and actual
            ]
        )
        >= 0.85
    )
    specimens_pdf = pd.DataFrame(rows).set_index("specimen_id")
    labels = specimens_pdf.pop("class_name")
    codes = specimens_pdf.apply(lambda feature: pd.factorize(feature)[0])
    labelled_codes = codes[labels.notna()].to_numpy()
    neighbor_matches = []
    for row in (row for row in predictions if row["predicted_name"]):
        distances = (labelled_codes != codes.loc[row["specimen_id"]].to_numpy()).sum(
            axis=1
        )
        if (
            len(neighbor_modes := labels.dropna()[distances == distances.min()].mode())
            == 1
        ):
            neighbor_matches.append(neighbor_modes[0] == row["predicted_name"])
    assert np.mean(neighbor_matches) >= 0.7
    quarantined_df = spark.read.parquet(f"{output_dir}/predictions/outcome=quarantined")
    assert_rows_equal(
        quarantined_df.select(*predictions[0]),
        [row for row in predictions if row["unknown_columns"]],
    )
    with pytest.raises(FileNotFoundError):
        classify_table(
            load(spark, input_dir, "specimens"), "specimen_id", f"{output_dir}/absent"
        )


def test_image_label_suggestions_recover_masked_labels(
    spark, data_root, empty_dir, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    rows = read_table_rows(data_dir, "labelled_images")
    masked_labels = {
        row["image_id"]: row.pop("label_no")
        for row in rows
        if row["split_name"] == "test"
    }
    suggestions_df = training.suggest_image_labels(
        spark, make_data_dir(data_dir, tmp_path, labelled_images=rows)
    )
    scored_rows = [
        row for row in rows_of(suggestions_df) if row["image_id"] in masked_labels
    ]
    predicted_labels = [
        SMALL_RGB_IMAGE_FORMAT.classes.index(row["predicted_name"])
        for row in scored_rows
    ]
    assert len(scored_rows) > 0.8 * len(masked_labels)
    assert (
        np.mean(
            np.equal(
                predicted_labels,
                [masked_labels[row["image_id"]] for row in scored_rows],
            )
        )
        >= 0.7
    )
    empty_df = training.suggest_image_labels(spark, empty_dir)
    assert empty_df.isEmpty() and empty_df.dtypes == suggestions_df.dtypes
