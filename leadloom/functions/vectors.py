"""Convert features to Spark ML vectors."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    col,
    from_json,
    lit,
    size,
    struct,
    to_json,
)
from pyspark.sql.types import StructType


def sparse_vector(indices_col: str, n_features: int) -> Column:
    """Convert a column of ascending feature indices to binary sparse vectors."""
    vector_struct = struct(
        lit(0).alias("type"),
        lit(n_features).alias("size"),
        col(indices_col).alias("indices"),
        array_repeat(lit(1.0), size(indices_col)).alias("values"),
    )
    # A JSON round trip produces a VectorUDT without leaving the JVM.
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector_struct.alias("vector"))), schema).vector
