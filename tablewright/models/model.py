"""The model interface used by scoring jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column

from tablewright.functions.batches import (
    BatchFunction,
    apply_in_batches,
    apply_to_list_elements,
)
from tablewright.functions.columns import quoted_col
from tablewright.models.caching import cache_per_worker


@dataclass(frozen=True, eq=False)
class Model:
    """A batch function over Arrow arrays, called on columns: ``df.withColumn("logits", model("input_ids"))``.

    ``load`` returns the batch function. It runs on the executors, once per Python worker across all tasks
    and jobs that use this instance, so it can load large weights. The function receives one array per input,
    with at most ``batch_size`` rows, and returns an array of Spark type ``returns`` with one value per row.
    Its result for a row must be the same in any batch, since tasks may be retried. Rows whose first input is
    null skip the model and return null. ``labels`` names a classifier's outputs. ``max_bytes`` overrides
    ``MAX_BYTES_PER_CALL`` as the input size limit for multi-row calls.
    """

    load: Callable[[], BatchFunction]
    returns: str
    labels: tuple[str, ...] = ()
    batch_size: int = 1024
    max_bytes: int | None = None

    def __call__(self, *inputs: Column | str) -> Column:
        columns = (
            quoted_col(column) if isinstance(column, str) else column
            for column in inputs
        )
        return apply_in_batches(
            self._load_once,
            self.returns,
            self.batch_size,
            *columns,
            max_bytes=self.max_bytes
        )

    def over_lists(self, array_col: Column) -> Column:
        """Apply a single-input model to each element of an array column."""
        return apply_to_list_elements(
            self._load_once, self.returns, self.batch_size, array_col, self.max_bytes
        )

    @cached_property
    def _load_once(self) -> Callable[[], BatchFunction]:
        return cache_per_worker(self.load)
