"""Built-in classifier over the raw bytes of image and audio files."""

import numpy as np
import pyarrow as pa

from tablewright.functions.batches import from_matrix
from tablewright.models.model import Model
from tablewright.models.weights import Layer

FILES_PER_BATCH = 64


def byte_histogram_classifier(head: Layer) -> Model:
    """Build a model that maps bytes to one logit per label, using a normalized equal-width byte histogram."""
    n_bins = head.weights.shape[1]

    def compute_histogram(payload: pa.Scalar) -> np.ndarray:
        counts = np.bincount(
            np.frombuffer(payload.as_buffer(), np.uint8), minlength=256
        )
        return counts.reshape(n_bins, -1).sum(axis=1) / counts.sum()

    def predict(payloads: pa.Array) -> pa.Array:
        return from_matrix(
            head(np.array([compute_histogram(payload) for payload in payloads]))
        )

    return Model(lambda: predict, "array<double>", head.unit_names, FILES_PER_BATCH)
