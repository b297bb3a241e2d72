"""Build Spark ML vectors without leaving the JVM."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructField, StructType

from riskloom.scratch import materialise

_SPARSE_VECTOR_TYPE = 0


def with_sparse_vector(
    df: DataFrame,
    keep_cols: list[str],
    output_col: str,
    size: int,
    indices: Column,
    values: Column,
) -> DataFrame:
    """Materialise ``keep_cols`` plus a sparse vector column. ``indices`` must be ascending.

    Spark only has a built-in function for dense vectors and cannot cast to ``VectorUDT``, so the
    vector is written as its underlying Parquet struct and read back with the vector type.
    """
    vector_struct = struct(
        lit(_SPARSE_VECTOR_TYPE).cast("byte").alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType(
        [*(df.schema[c] for c in keep_cols), StructField(output_col, VectorUDT())]
    )
    return materialise(
        df.select(*keep_cols, vector_struct.alias(output_col)), read_as=schema
    )
