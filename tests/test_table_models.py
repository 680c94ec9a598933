import math
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import array_max, col, expr

from tablewright.operators.encoding import one_hot
from tablewright.operators.training import predict_classes, to_examples
from tablewright.plans.table_models import (
    fit_table_model,
    score_new_rows,
    train_on_categories,
)
from tablewright.queries import training
from tablewright.sources import filesystem
from tablewright.stages.classifying import OneHotClassifier, NaiveBayesTable
from tablewright.stages.filling import MissingValueImputer
from tablewright.stages.indicators import OneHotFeatureEncoder, SparseVectorAssembler
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    run_in_new_session,
    get_physical_plan,
    rows_of,
    read_table_rows,
    table,
)

QUERIES = [training.prepare_and_score_new_accounts, training.train_on_wide_categories]
SCORE_NEW_ROWS_SCRIPT = """
from tablewright.stages.base import load_pipeline

rows = spark.sql("VALUES (NULL, double('NaN')), ('Oslo', 900.0), ('Rome', 1.0) AS new(town, `sum.of`)")
result = load_pipeline(spark, folder).transform(rows).drop("positions").collect()
"""


@pytest.fixture(scope="module")
def pods(spark):
    rows = [
        (i, "abc"[i % 3], [None, 2, 10, 2][i % 4], "xy"[i % 3 == 0 or i == 1])
        for i in range(40)
    ]
    return table(spark, "id int, husk string, lobes double, kind string", rows)


def test_new_accounts_are_imputed_with_training_statistics(results, any_dir, data_dir):
    def is_missing(value) -> bool:
        return value is None or (isinstance(value, float) and not math.isfinite(value))

    accounts = read_table_rows(any_dir, "account_rows")
    feature_cols = training.ACCOUNT_FEATURES
    train_rows = [row for row in accounts if row["tier"] is not None]
    branches, *numeric_values = (
        [row[name] for row in train_rows if not is_missing(row[name])]
        for name in feature_cols
    )
    branch_mode = Counter(sorted(branches) or ["UNK"]).most_common(1)[0][0]
    fill_values = dict(
        zip(
            feature_cols,
            [
                branch_mode,
                *(fmean(values) if values else None for values in numeric_values),
            ],
            strict=True,
        )
    )

    def build_expected_row(row: dict) -> tuple:
        imputed = [
            fill_values[name] if is_missing(row[name]) else row[name]
            for name in feature_cols
        ]
        is_unknown = not train_rows or imputed[0] not in (*branches, branch_mode)
        return (
            row["row_id"],
            *imputed,
            [name for name in feature_cols if is_missing(row[name])],
            is_unknown,
        )

    result = results[training.prepare_and_score_new_accounts]
    new_accounts = {row["row_id"]: row for row in accounts if row["tier"] is None}
    assert_rows_equal(
        result.drop(["predicted_tier", "probability"]),
        map(build_expected_row, new_accounts.values()),
    )
    for row in (rows := rows_of(result)):
        assert (
            (row["predicted_tier"] is None)
            == (row["probability"] is None)
            == row["is_unknown"]
        )
    if any_dir == data_dir:
        tier_counts = Counter((row["account"], row["tier"]) for row in train_rows)
        most_common_tier = dict(sorted(tier_counts, key=tier_counts.get))
        pairs = [
            (
                row["predicted_tier"],
                most_common_tier.get(new_accounts[row["row_id"]]["account"]),
            )
            for row in rows
        ]
        assert (
            np.mean(
                [
                    predicted == tier
                    for predicted, tier in pairs
                    if None not in (predicted, tier)
                ]
            )
            > 0.52
        )


def test_categories_are_indexed_in_sorted_order(results, any_dir, data_dir):
    rows = [
        row
        for row in read_table_rows(any_dir, "account_rows")
        if row["tier"] is not None
    ]
    category_index = {}
    for name in training.WIDE_ACCOUNT_FEATURES:
        for value in sorted(
            {row[name] for row in rows}, key=lambda value: (value is None, value)
        ):
            category_index[name, value] = len(category_index)
    positions = (
        [category_index[name, row[name]] for name in training.WIDE_ACCOUNT_FEATURES]
        for row in rows
    )
    expected = (
        (row["row_id"], row["tier"], len(category_index), indices)
        for row, indices in zip(rows, positions)
    )
    result = results[training.train_on_wide_categories]
    assert_rows_equal(
        result.select(["row_id", "tier", "n_features", "positions"]), expected
    )
    held_out = [row for row in rows_of(result) if row["split_name"] != "train"]
    assert len(held_out) == math.ceil(3 * len(rows) / 10)
    assert (
        any_dir != data_dir
        or np.mean([row["predicted_tier"] == row["tier"] for row in held_out]) > 0.85
    )


def test_saved_pipeline_imputes_encodes_and_scores_in_new_session(spark, tmp_path):
    rows = [
        ("Oslo", 1.0, "low"),
        ("Bern", 2.0, "low"),
        ("Oslo", 897.0, "high"),
        ("Bern", INF, "gap"),
    ] * 10
    input_df = table(
        spark, "town string, `sum.of` double, kind string", [*rows, ("Rome", 1e9, None)]
    )
    model = fit_table_model(
        input_df, "kind", ["sum.of", "town"], model_dir := str(tmp_path / "model")
    )
    scored_rows = run_in_new_session(
        SCORE_NEW_ROWS_SCRIPT, "local[2]", folder=model_dir
    )
    assert [row[:-1] for row in scored_rows] == [
        ["Bern", 300.0, ["town", "sum.of"], [], "gap"],
        ["Oslo", 900.0, [], [], "high"],
        ["Rome", 1.0, [], ["town"], None],
    ]
    original_scores_df = model.transform(
        table(spark, "town string, `sum.of` double", [("Oslo", 900.0)])
    )
    assert original_scores_df.first().probability == scored_rows[1][-1]
    with pytest.raises(FileNotFoundError):
        score_new_rows(input_df, str(tmp_path / "absent"), str(tmp_path / "out"))


def test_imputer_applies_fitted_values_without_shuffle(spark):
    schema = "a int, b float, c boolean, d long, e string, f double, other double"
    rows = [
        (1, -INF, True, 2**62 + 1, None, NAN, 0.0),
        (2, 0.5, False, 0, None, None, 0.0),
    ]
    methods = {
        "a": "median",
        "b": "min",
        "c": "mode",
        "d": "max",
        "e": "mode",
        "f": "mean",
    }
    imputer = MissingValueImputer(methods=methods).fit(table(spark, schema, rows))
    imputed_df = imputer.transform(
        table(spark, schema, [(None, INF, None, None, None, NAN, NAN)])
    )
    assert_rows_equal(
        imputed_df, [(1.5, 0.5, False, 2**62 + 1, "UNK", None, NAN, list(methods))]
    )
    assert "Exchange" not in get_physical_plan(imputed_df)


def test_sparse_and_dense_one_hot_encodings_give_same_features_and_scores(pods):
    encoder = OneHotFeatureEncoder(nominal=["husk", "lobes"]).fit(pods)
    encoded_df = encoder.transform(pods)
    dense_df = one_hot(pods, encoder.table, ["husk", "lobes"])
    sparse_df = (
        SparseVectorAssembler()
        .transform(encoded_df)
        .select("id", vector_to_array(col("features")))
    )
    assert_rows_equal(sparse_df, rows_of(dense_df.select("id", "features")))
    assert "Python" not in get_physical_plan(sparse_df)
    regression = LogisticRegression(maxIter=20, regParam=1 / 40, standardization=False)
    dense_model = regression.fit(
        to_examples(dense_df.withColumn("label_no", expr("int(kind = 'y')")))
    )
    expected = rows_of(
        predict_classes(dense_df, dense_model).select("id", array_max("probabilities"))
    )
    scored_df = OneHotClassifier(label="kind").fit(encoded_df).transform(encoded_df)
    assert_rows_equal(scored_df.select("id", "probability"), expected, tolerance=1e-6)


def test_falls_back_to_join_based_naive_bayes_when_too_large_to_broadcast(pods):
    encoded_df = (
        OneHotFeatureEncoder(nominal=["husk", "lobes"]).fit(pods).transform(pods)
    )
    model = OneHotClassifier(label="kind", max_coefficients=5).fit(
        encoded_df.filter("husk != 'c'")
    )
    assert isinstance(model.stages[0], NaiveBayesTable)
    train_rows = rows_of(pods.filter("husk != 'c'"))

    def score_class(row: dict, label: str) -> float:
        prior = fmean(example["kind"] == label for example in train_rows)
        matching_labels = (
            [example["kind"] for example in train_rows if example[name] == row[name]]
            for name in ("husk", "lobes")
        )
        return prior * math.prod(
            (labels.count(label) / prior + 1) / (len(labels) + 1)
            for labels in matching_labels
        )

    def build_expected_row(row: dict) -> tuple:
        best_label = max("xy", key=lambda label: score_class(row, label))
        return (
            row["id"],
            best_label,
            score_class(row, best_label)
            / (score_class(row, "x") + score_class(row, "y")),
        )

    scored_df = model.transform(encoded_df).select(
        "id", "predicted_name", "probability"
    )
    assert_rows_equal(scored_df, map(build_expected_row, rows_of(pods)))


def test_high_cardinality_feature_trains_with_compact_encoding(spark, folder):
    code_expr = "IF(id < 100000, id, id % 50)"
    df = spark.range(150_000).selectExpr(
        "id", f"string({code_expr}) AS code", f"string({code_expr} % 3) AS kind"
    )
    result = train_on_categories(df, "id", "kind", ["code"], folder)
    assert_rows_equal(
        result.selectExpr("n_features", "size(positions)").distinct(), [(100_000, 1)]
    )
    assert result.filter(
        "(split_name = 'train' OR id >= 100000) AND predicted_name != kind"
    ).isEmpty()
    assert filesystem.get_size_bytes(spark, f"{folder}/encoded") < 20 * 150_000
