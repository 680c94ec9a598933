"""Composite models that run all of their steps in a single Python worker.

Spark gives a task a separate worker for each batch function in its plan. Each worker holds its own libraries
and batches in memory, and data passed between workers goes through the JVM.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc

from tablewright.functions.batches import BatchFunction, call_in_slices
from tablewright.models.model import Model

ROWS_PER_CALL = 10_000
# Each step expands its input: a text becomes token ids, and each id becomes a vector.
RAW_BYTES_PER_CALL = 1 << 20
PREPARED_BYTES_PER_CALL = 512 << 10


class _ChainedModel(Model):
    """A composite model that bypasses the worker cache because its components are already cached."""

    @property
    def _load_once(self) -> Callable[[], BatchFunction]:
        return self.load


def prepared_by(load_prepare: Callable[[], BatchFunction], model: Model) -> Model:
    """Chain the preprocessor returned by ``load_prepare()``, such as a tokenizer, in front of ``model``."""
    load_model = model._load_once
    limits = (model.batch_size, model.max_bytes or PREPARED_BYTES_PER_CALL)

    def load() -> BatchFunction:
        preprocess, predict = load_prepare(), load_model()
        return lambda values: call_in_slices(predict, preprocess(values), *limits)

    return _ChainedModel(
        load, model.returns, model.labels, ROWS_PER_CALL, RAW_BYTES_PER_CALL
    )


def with_input_metadata(
    model: Model, extract_metadata: BatchFunction, metadata_type: str
) -> Model:
    """Wrap ``model`` to return a struct of ``input`` metadata, of type ``metadata_type``, and its ``output``."""
    load_model = model._load_once

    def load() -> BatchFunction:
        steps = extract_metadata, load_model()
        return lambda values: pa.StructArray.from_arrays(
            [step(values) for step in steps], ["input", "output"]
        )

    schema = f"input {metadata_type}, output {model.returns}"
    return _ChainedModel(load, schema, model.labels, model.batch_size, model.max_bytes)


def make_routing_model(models: Sequence[Model]) -> Model:
    """Build a model that routes each (value, model index) row to the classifier at that index.

    The output has fields ``logits0``, ``logits1`` and so on, all null except for the selected classifier's.
    """
    loaders = [model._load_once for model in models]
    limits = [(model.batch_size, model.max_bytes) for model in models]
    field_names = [f"logits{index}" for index in range(len(models))]

    def load() -> BatchFunction:
        predictors = {}

        def predict_route(index: int, values: pa.Array, routes: pa.Array) -> pa.Array:
            is_selected = pc.equal(routes, index)
            if not is_selected.true_count:
                return pa.nulls(len(values))
            if index not in predictors:
                predictors[index] = loaders[index]()
            if is_selected.true_count < len(values):
                values = pc.if_else(is_selected, values, pa.scalar(None, values.type))
            return call_in_slices(predictors[index], values, *limits[index])

        return lambda values, routes: pa.StructArray.from_arrays(
            [predict_route(index, values, routes) for index in range(len(field_names))],
            field_names,
        )

    fields = (
        f"{name} {model.returns}"
        for name, model in zip(field_names, models, strict=True)
    )
    return _ChainedModel(load, ", ".join(fields), batch_size=ROWS_PER_CALL)
