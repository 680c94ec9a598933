"""Training is deterministic regardless of core count, partitioning or checkpoint restarts."""

import json
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tablewright.operators import layout
from tablewright.operators.layout import Layout
from tablewright.operators.training import Trainer
from tests.support import run_in_new_session, rows_of, table

TRAINER = Trainer([2, 2], steps_per_epoch=2, block_size=32)
STOP_AND_RESUME_SCRIPT = """
from tablewright.models.tokenizing import SubwordTokenizer
from tablewright.models.weights import load_vocabulary
from tablewright.plans.pair_training import pair_features, train_pairs

def weights(spark, epochs, checkpoints):
    pairs = spark.read.parquet(f"{tables}/sentence_pairs.parquet").repartition(core_count(spark))
    examples = pair_features(pairs, SubwordTokenizer(load_vocabulary(spark, tables)))
    return train_pairs(examples, epochs, checkpoints=checkpoints, validate=False).network.weights.tolist()

at_stop, straight = weights(spark, 1, folder), weights(spark, 3, None)
spark.stop()
result = at_stop, straight, weights(get_session(master="local[4]"), 3, folder)
"""


@pytest.fixture(scope="module")
def train(spark):
    rng = random.Random(0)
    rows = [(i, [rng.gauss(i % 2, 1), rng.random()], i % 2) for i in range(9_000)]
    return table(spark, "id long, features array<double>, label_no int", rows)


def test_layout_is_independent_of_input_partitioning(train):
    train_layout = Layout.of(train, values_per_row=2)
    shuffled = train.repartition(5).sortWithinPartitions("features")
    first, second = (
        train_layout.arrange(df).select("id", spark_partition_id())
        for df in (train, shuffled)
    )
    assert (
        train_layout == Layout.of(shuffled, values_per_row=2)
        and train_layout.n_buckets == 3
    )
    assert rows_of(first) == rows_of(second)


def test_checkpoint_restores_layout_and_rejects_changed_data_or_settings(
    train, folder, monkeypatch
):
    [_, (_, uninterrupted)] = TRAINER.epochs(train, 2)
    list(TRAINER.epochs(train.coalesce(1), 1, folder))
    monkeypatch.setattr(layout, "MIN_VALUES_PER_BUCKET", 1)
    [_, (_, resumed)] = TRAINER.epochs(train.repartition(7), 2, folder)
    assert resumed.weights.toArray() == pytest.approx(
        uninterrupted.weights.toArray(), abs=1e-9
    )
    records = [
        json.loads(path.read_text()) for path in Path(folder).glob("epoch=*/*/run.json")
    ]
    assert [record["layout"]["n_buckets"] for record in records] == [3, 3]
    with pytest.raises(ValueError, match="other rows"):
        next(
            TRAINER.epochs(
                train.withColumn("label_no", expr("IF(id = 0, 1, label_no)")), 3, folder
            )
        )
    with pytest.raises(ValueError, match="other settings"):
        next(replace(TRAINER, seed=1).epochs(train, 3, folder))


def test_resuming_with_different_core_count_matches_uninterrupted_run(data_dir, folder):
    at_stop, uninterrupted, resumed = run_in_new_session(
        STOP_AND_RESUME_SCRIPT, "local[2]", tables=data_dir, folder=folder
    )
    assert resumed == pytest.approx(
        uninterrupted, abs=1e-9
    ) and resumed != pytest.approx(at_stop, abs=1e-2)
