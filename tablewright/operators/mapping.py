"""Apply user-defined Python functions to batches of rows."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.batches import BatchFunction, apply_in_batches
from tablewright.functions.columns import ColumnNames, as_list, as_schema, columns

ColumnLists = Mapping[str, Sequence]


def map_batches(
    df: DataFrame,
    make_function: Callable[[], Callable[[ColumnLists], ColumnLists]],
    new_columns: str | StructType,
    inputs: ColumnNames | None = None,
    batch_size: int = 1000,
) -> DataFrame:
    """Append the columns computed by a batch function, which takes a dict of equal-length lists by column name.

    ``make_function`` runs once per task, so it can do expensive initialization. The function it creates must
    return a dict of lists matching ``new_columns``, with one value per input row. Columns outside ``inputs``
    never leave the JVM.
    """
    schema = as_schema(new_columns)
    arrow_schema = to_arrow_schema(schema)

    def load_batch_function() -> BatchFunction:
        user_function = make_function()

        def process_batch(batch: pa.StructArray) -> pa.Array:
            input_columns = pa.RecordBatch.from_struct_array(batch).to_pydict()
            result = pa.RecordBatch.from_pydict(
                user_function(input_columns), arrow_schema
            )
            if len(result) != len(batch):
                raise ValueError(
                    f"The function returned {len(result)} rows for a batch of {len(batch)}."
                )
            return result.to_struct_array()

        return process_batch

    input_struct = struct(*columns(df.columns if inputs is None else as_list(inputs)))
    mapped_df = df.withColumn(
        "_mapped",
        apply_in_batches(load_batch_function, schema.toDDL(), batch_size, input_struct),
    )
    return mapped_df.withColumns(
        {name: col("_mapped")[name] for name in schema.names}
    ).drop("_mapped")
