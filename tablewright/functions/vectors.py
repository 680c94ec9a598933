"""MLlib's sparse vectors to and from plain lists, without leaving the JVM."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, struct, to_json, unwrap_udt
from pyspark.sql.types import StructType

SPARSE_VECTOR_TYPE = 0


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """A vector of that size with these values at these strictly ascending indices, and zeros elsewhere."""
    fields = {
        "type": lit(SPARSE_VECTOR_TYPE),
        "size": lit(size),
        "indices": indices,
        "values": values,
    }
    parts = struct(*(value.alias(name) for name, value in fields.items()))
    # No cast leads from a struct to a vector, but the JSON reader builds one from the same fields.
    return from_json(
        to_json(struct(parts.alias("v"))), StructType().add("v", VectorUDT())
    )["v"]


def sparse_entries(vector: Column) -> tuple[Column, Column]:
    """The indices and values that a sparse vector stores."""
    parts = unwrap_udt(vector)
    return parts["indices"], parts["values"]
