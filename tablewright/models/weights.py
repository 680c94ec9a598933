"""Load and save model weights (linear layers and vocabulary embeddings) as tables and folders.

Every task that applies a model needs all of its weights, so loading enforces a size limit.
Larger models should be loaded on the executors instead, in the ``load`` function of a ``Model``.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.batches import from_matrix, to_matrix
from tablewright.runtime import (
    collect_bounded,
    run_concurrently,
    create_small_dataframe,
)
from tablewright.sources import filesystem
from tablewright.sources.tables import OutputFolder, read_table

MAX_TOKENS = 500_000
MAX_UNITS = 100_000
LAYERS_SCHEMA = (
    "layer string, unit_no int, unit_name string, bias double, weights array<double>"
)
VOCABULARY_SCHEMA = "token_id long, token string, embedding array<double>"


@dataclass(frozen=True, eq=False)
class Layer:
    """A linear layer: each unit outputs the dot product of its weights and the input, plus its bias."""

    unit_names: tuple[str, ...]
    bias: np.ndarray
    weights: np.ndarray

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        # Avoid matmul: its rounding can depend on a row's position in the batch, making tied results differ.
        return np.einsum("...i,ui->...u", vectors, self.weights) + self.bias


def parse_layers(weights_df: DataFrame) -> dict[str, Layer]:
    """Parse a DataFrame matching ``LAYERS_SCHEMA`` into layers keyed by name."""
    units_by_layer: dict[str, dict[int, dict]] = {}
    for unit in (
        collect_bounded(weights_df, MAX_UNITS, "The weights table")
        .sort_by("unit_no")
        .to_pylist()
    ):
        units_by_layer.setdefault(unit["layer"], {})[unit["unit_no"]] = unit
    return {
        name: Layer(
            tuple(unit["unit_name"] for unit in units.values()),
            np.array([unit["bias"] for unit in units.values()]),
            np.array([unit["weights"] for unit in units.values()]),
        )
        for name, units in units_by_layer.items()
    }


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Tokens and their embeddings, one row per token, sorted by ID. IDs need not be contiguous."""

    ids: np.ndarray
    tokens: tuple[str, ...]
    embeddings: np.ndarray

    @classmethod
    def from_table(cls, vocabulary_df: DataFrame) -> "Vocabulary":
        """Load a vocabulary from a DataFrame matching ``VOCABULARY_SCHEMA``."""
        table = collect_bounded(vocabulary_df, MAX_TOKENS, "The vocabulary").sort_by(
            "token_id"
        )
        embeddings = to_matrix(table["embedding"].combine_chunks())
        return cls(
            table["token_id"].to_numpy(), tuple(table["token"].to_pylist()), embeddings
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            pa.table(
                {
                    "token_id": self.ids,
                    "token": self.tokens,
                    "embedding": from_matrix(self.embeddings),
                }
            )
        )

    def id_of(self, token: str) -> int:
        return int(self.ids[self.tokens.index(token)])

    def rows_of(self, ids: np.ndarray) -> np.ndarray:
        has_gaps = int(self.ids[-1]) - int(self.ids[0]) >= len(self.ids)
        return np.searchsorted(self.ids, ids) if has_gaps else ids - self.ids[0]

    def embed(self, ids: np.ndarray) -> np.ndarray:
        return self.embeddings[self.rows_of(ids)]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's dot product with every embedding. Equal embeddings get identical scores."""
        scores = vectors @ self.embeddings.T
        duplicate_rows, original_rows = self._repeated_rows
        scores[:, duplicate_rows] = scores[:, original_rows]
        return scores

    @cached_property
    def _repeated_rows(self) -> tuple[np.ndarray, np.ndarray]:
        _, first_rows, inverse = np.unique(
            self.embeddings, axis=0, return_index=True, return_inverse=True
        )
        duplicate_rows = np.flatnonzero(first_rows[inverse] != np.arange(len(inverse)))
        return duplicate_rows, first_rows[inverse[duplicate_rows]]


def save_vocabulary(spark: SparkSession, folder: str, vocabulary: Vocabulary) -> None:
    _save_single_partition(
        vocabulary.to_table(spark), OutputFolder.claim(spark, folder), "vocabulary"
    )


def load_vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    """Load the ``vocabulary`` table from a folder."""
    return Vocabulary.from_table(
        read_table(spark, folder, "vocabulary", VOCABULARY_SCHEMA)
    )


def load_weights(spark: SparkSession, folder: str) -> dict[str, Layer]:
    """Load the layers from the ``model_weights`` table in a folder."""
    return parse_layers(read_table(spark, folder, "model_weights", LAYERS_SCHEMA))


def save_model(
    spark: SparkSession, folder: str, layers: dict[str, Layer], vocabulary: Vocabulary
) -> None:
    """Save the layers, including label names, and the vocabulary to a folder, creating it if needed."""
    out = OutputFolder.claim(spark, folder)
    units = [
        (name, unit_no, unit_name, layer.bias[unit_no], layer.weights[unit_no])
        for name, layer in layers.items()
        for unit_no, unit_name in enumerate(layer.unit_names)
    ]
    run_concurrently(
        spark,
        lambda: _save_single_partition(
            create_small_dataframe(spark, units, LAYERS_SCHEMA), out, "model_weights"
        ),
        lambda: save_vocabulary(spark, folder, vocabulary),
    )


def load_model(spark: SparkSession, folder: str) -> tuple[dict[str, Layer], Vocabulary]:
    """Load the layers and vocabulary written by ``save_model``. Raises if the folder does not exist."""
    filesystem.require_exists(spark, folder)
    layers, vocabulary = run_concurrently(
        spark,
        lambda: load_weights(spark, folder),
        lambda: load_vocabulary(spark, folder),
    )
    return layers, vocabulary


def _save_single_partition(df: DataFrame, out: OutputFolder, name: str) -> None:
    out.store(f"{name}.parquet", df.coalesce(1))
