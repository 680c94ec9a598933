import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tablewright.functions import logits, pixels
from tablewright.functions.columns import constant_lookup
from tablewright.operators import encoding, lookups, metrics, splitting
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    get_physical_plan,
    rows_of,
    table,
    values,
)

PODS_SCHEMA = "id long, `tint.` string, lobes double"


@pytest.fixture(params=["inlined", "broadcast", "shuffled"])
def lookup_strategy(request, monkeypatch):
    if request.param != "inlined":
        monkeypatch.setattr(encoding, "MAX_INLINED_CATEGORIES", 1)
    if request.param == "shuffled":
        monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)


@pytest.mark.usefixtures("lookup_strategy")
def test_one_hot_sorts_categories_by_native_type_and_reports_unknowns(spark):
    columns = ["tint.", "lobes"]
    categories = encoding.fit_categories(
        table(spark, PODS_SCHEMA, [(0, "b", 10.0), (1, "a", 2.0), (2, "a", NAN)]),
        columns,
    )
    new_df = table(spark, PODS_SCHEMA, [(0, "b", 2.0), (1, "a", None), (2, None, 3.0)])
    assert_rows_equal(
        encoding.one_hot(new_df, categories, columns).select(
            "features", "unknown_columns"
        ),
        [([0, 1, 1, 0, 0], []), ([1, 0, 0, 0, 1], []), (None, columns)],
    )
    with pytest.raises(SparkRuntimeException, match="tint., lobes"):
        encoding.one_hot(new_df, categories, columns, fail_on_unknown=True).collect()


@pytest.mark.usefixtures("lookup_strategy")
def test_label_encoding_uses_sorted_order_and_round_trips(spark):
    df = table(spark, "id long, class string", enumerate(["z", "B", "a", "z"]))
    classes = encoding.fit_categories(df, ["class"])
    encoded = encoding.encode_labels(df, classes, "class")
    assert values(encoded, "label") == [2, 0, 1, 2]
    assert values(
        encoding.decode_labels(encoded, classes, "label", "name"), "name"
    ) == ["z", "B", "a", "z"]


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(1, (0, 0, 1)), (2, (1, 0, 1)), (10, (7, 1, 2)), (101, (70, 15, 16))],
)
def test_splits_have_exact_sizes(spark, n_rows, sizes):
    split_names = values(
        splitting.split_dataset(spark.range(n_rows), "id"), "split_name"
    )
    assert (
        tuple(map(split_names.count, ("train", "validation", "test")))
        == sizes
        == splitting.split_sizes(n_rows)
    )


def test_randomization_depends_on_seed_not_partitioning(spark):
    df = spark.range(500).select(col("id").cast("string"))
    transforms = {
        "split_name": lambda input_df, seed: splitting.split_dataset(
            input_df, "id", seed=seed
        ),
        "position_no": lambda input_df, seed: splitting.shuffled_batches(
            input_df, "id", 4, seed=seed
        ),
    }
    for column, transform in transforms.items():
        assert (
            values(transform(df.coalesce(1), 0), column)
            == values(transform(df.repartition(17), 0), column)
            != values(transform(df, 1), column)
        )


def test_splitting_does_not_shuffle_the_table(spark):
    assert "Exchange" not in get_physical_plan(
        splitting.split_dataset(spark.range(100), "id")
    )


def test_image_normalization_round_trips_for_custom_shape(spark):
    shape = pixels.ImageShape(height=2, width=3, channels=2)
    mean = (0.2, 0.4)
    std = (0.5, 0.25)
    tensor = pixels.map_images(
        col("pixels"), shape, pixels.to_tensor, pixels.normalize(mean, std)
    )
    df = table(spark, "pixels array<int>", [[list(range(12))]]).withColumn(
        "tensor", tensor
    )
    [row] = rows_of(
        df.withColumn(
            "back",
            pixels.map_images(
                col("tensor"),
                shape.channels_first,
                pixels.denormalize_to_hwc(mean, std),
            ),
        )
    )
    assert row["tensor"][6:8] == pytest.approx(
        [(1 / 255 - 0.4) / 0.25, (3 / 255 - 0.4) / 0.25]
    )
    assert row["back"] == pytest.approx(np.arange(12) / 255, abs=1e-6)


def test_labels_map_to_probabilities_and_argmax_returns_first_maximum(spark):
    scores = col("z")
    df = table(spark, "z array<double>", [[[-1000.0, 900.0, 900.0]]])
    assert tuple(
        df.select(
            logits.argmax(scores), logits.label_probabilities(scores, "abc")
        ).first()
    ) == (1, {"a": 0, "b": 0.5, "c": 0.5})


def test_f1_is_zero_when_undefined(spark):
    df = table(
        spark,
        "run int, predicted_no int, label_no int",
        [(0, 1, 1), (0, 1, 0), (0, 0, 0), (0, 0, 0), (1, 0, 0)],
    )
    assert_rows_equal(
        metrics.binary_metrics(df, "run").select("run", "accuracy", "f1"),
        [(0, 0.75, 2 / 3), (1, 1.0, 0.0)],
    )


@pytest.mark.parametrize(
    ("key_type", "keys"),
    [
        ("long", [-(2**63), 2**63 - 1, *range(-100, 3_000, 7)]),
        (
            "double",
            [1e300, -INF, INF, 0.0, *(number / 7 for number in range(-99, 99, 2))],
        ),
        ("string", ["", "é", "水😀", '"\\', *map(str, range(300))]),
    ],
)
def test_hashed_constant_lookup_handles_large_mappings(spark, key_type, keys):
    mapping = {key: index for index, key in enumerate(keys[:-1])}
    df = table(spark, f"id long, key {key_type}", enumerate([*keys, None]))
    result_df = df.withColumn(
        "found", constant_lookup(col("key"), mapping, key_type, "int")
    )
    assert values(result_df, "found") == [*mapping.values(), None, None]
