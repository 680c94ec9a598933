"""The single entry point for Python UDFs: functions over Arrow batches, initialized once per task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

# A function's peak memory is many times its input size, so long texts and large files need smaller batches.
MAX_BYTES_PER_CALL = 8 << 20

BatchFunction = Callable[..., pa.Array]


def apply_in_batches(
    load_fn: Callable[[], BatchFunction],
    return_type: str,
    batch_size: int,
    *inputs: Column,
    max_bytes: int | None = None,
) -> Column:
    """Compute a column with ``load_fn()(*arrays)``, in batches capped by ``batch_size`` and ``max_bytes``.

    Only ``inputs`` are serialized to Python. Rows whose first input is null are skipped and return null.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in iter_bounded_slices(
            batches, batch_size, max_bytes or MAX_BYTES_PER_CALL
        ):
            is_valid = batch.field(0).is_valid().to_numpy(zero_copy_only=False)
            if not is_valid.any():
                yield pa.nulls(len(batch))
                continue
            batch_fn = batch_fn or load_fn()
            if is_valid.all():
                yield batch_fn(*batch.flatten())
            else:
                results = batch_fn(*batch.filter(is_valid).flatten())
                yield results.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    input_struct = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    # Catalyst copies a deterministic UDF into every filter on its result, which would run a model twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()(input_struct)


def apply_to_list_elements(
    load_fn: Callable[[], BatchFunction],
    element_type: str,
    batch_size: int,
    array_col: Column,
    max_bytes: int | None = None,
) -> Column:
    """Like ``apply_in_batches``, but element-wise on an array column. Returns arrays of ``element_type``."""

    def load_array_fn() -> BatchFunction:
        batch_fn = load_fn()

        def process_batch(batch: pa.Array) -> pa.Array:
            results = call_in_slices(batch_fn, batch.flatten(), batch_size, max_bytes)
            return from_ragged(
                results, lengths_to_offsets(batch.value_lengths().to_numpy())
            )

        return process_batch

    return apply_in_batches(
        load_array_fn,
        f"array<{element_type}>",
        batch_size,
        array_col,
        max_bytes=max_bytes,
    )


def call_in_slices(
    batch_fn: BatchFunction,
    values: pa.Array,
    batch_size: int,
    max_bytes: int | None = None,
) -> pa.Array:
    """Apply ``batch_fn`` to ``values`` in chunks from ``iter_bounded_slices``, preserving nulls."""
    is_valid = values.is_valid().to_numpy(zero_copy_only=False)
    chunks = iter_bounded_slices(
        [values.drop_null()], batch_size, max_bytes or MAX_BYTES_PER_CALL
    )
    results = [pa.table({"result": batch_fn(chunk)}) for chunk in chunks] or [
        pa.table({"result": pa.nulls(0)})
    ]
    # Arrow may infer a different type for each chunk, so allow type promotion.
    combined = pa.concat_tables(results, promote_options="permissive")[
        "result"
    ].combine_chunks()
    return (
        combined
        if is_valid.all()
        else combined.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))
    )


def iter_bounded_slices(
    batches: Iterable[pa.Array], max_rows: int, max_bytes: int
) -> Iterator[pa.Array]:
    """Yield slices of at most ``max_rows`` rows, halving any multi-row slice that exceeds ``max_bytes``."""
    for batch in batches:
        start = 0
        while start < len(batch):
            chunk = batch.slice(start, max_rows)
            while len(chunk) > 1 and chunk.nbytes > max_bytes:
                chunk = chunk.slice(0, len(chunk) // 2)
            yield chunk
            start += len(chunk)


def to_ragged(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array's flattened values and zero-based offsets. The last offset is the total length."""
    offsets = list_array.offsets.to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def from_ragged(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    return from_ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
