"""Adapters for using pretrained ONNX models in scoring jobs."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tablewright.functions.batches import (
    BatchFunction,
    from_matrix,
    to_matrix,
    to_ragged,
)
from tablewright.models.model import Model
from tablewright.sources import filesystem


def onnx_text_classifier(
    spark: SparkSession,
    path: str,
    labels: Sequence[str],
    pad_id: int = 0,
    batch_size: int = 32,
) -> Model:
    """Build a model that maps token ids to one logit per label.

    Each batch is padded to its longest sequence. In addition to ``input_ids``, the ONNX model receives an
    ``attention_mask`` and all-zero ``token_type_ids`` if it declares those inputs.
    """
    model_uri = _qualify_path(spark, path)

    def load() -> BatchFunction:
        session = _load_onnx_session(model_uri)
        input_names = [input_spec.name for input_spec in session.get_inputs()]

        def predict(id_lists: pa.Array) -> pa.Array:
            ids, offsets = to_ragged(id_lists)
            lengths = np.diff(offsets)
            is_token = np.arange(lengths.max()) < lengths[:, None]
            padded = np.full(is_token.shape, pad_id, np.int64)
            padded[is_token] = ids
            available_inputs = {
                "input_ids": padded,
                "attention_mask": is_token.astype(np.int64),
                "token_type_ids": np.zeros_like(padded),
            }
            logits, *_ = session.run(
                None, {name: available_inputs[name] for name in input_names}
            )
            return from_matrix(logits.astype(float))

        return predict

    return Model(load, "array<double>", tuple(labels), batch_size)


def onnx_tensor_classifier(
    spark: SparkSession, path: str, labels: Sequence[str], batch_size: int = 64
) -> Model:
    """Build a model that maps a flattened tensor to one logit per label.

    Each row is reshaped to the fixed input shape that the ONNX model declares.
    """
    model_uri = _qualify_path(spark, path)

    def load() -> BatchFunction:
        session = _load_onnx_session(model_uri)
        [input_spec] = session.get_inputs()

        def predict(tensors: pa.Array) -> pa.Array:
            batch = (
                to_matrix(tensors)
                .astype(np.float32)
                .reshape(len(tensors), *input_spec.shape[1:])
            )
            logits, *_ = session.run(None, {input_spec.name: batch})
            return from_matrix(logits.astype(float))

        return predict

    return Model(load, "array<double>", tuple(labels), batch_size)


def _qualify_path(spark: SparkSession, path: str) -> str:
    filesystem.require_exists(spark, path)
    return filesystem.qualify_path(spark, path)


def _load_onnx_session(model_uri: str):
    """Load the model file inside the task so that its weights are never serialized with the plan."""
    try:
        import onnxruntime
    except ImportError as error:
        raise RuntimeError(
            "ONNX models need the onnxruntime package on every executor."
        ) from error
    options = onnxruntime.SessionOptions()
    # Use a single thread, since Spark already runs one task per core.
    options.intra_op_num_threads = 1
    fs, path = filesystem.open_in_task(model_uri)
    with fs.open_input_file(path) as file:
        return onnxruntime.InferenceSession(
            file.read(), options, providers=["CPUExecutionProvider"]
        )
