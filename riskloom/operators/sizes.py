"""Estimate the in-memory size of rows, which cannot be inferred from their size on disk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

FIELD_BYTES = 8
HASH_ENTRY_BYTES = 16


def estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size: a fixed-width field, even if null, plus any variable-length data."""
    zero = lit(0).cast("long")
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = octet_length(value)
        case AtomicType():
            payload_bytes = zero
        case ArrayType(elementType=element_type):
            payload_bytes = aggregate(
                value, zero, lambda acc, x: acc + estimate_value_bytes(x, element_type)
            )
        case StructType():
            field_sizes = (
                estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
            payload_bytes = when(value.isNotNull(), sum(field_sizes, zero))
        case _:
            payload_bytes = octet_length(value.cast("string"))
    return FIELD_BYTES + coalesce(payload_bytes, zero)


def measured_bytes(rows: DataFrame) -> int:
    """Return the total uncompressed size of the rows as hash table entries. Requires one scan."""
    packed = rows.select(struct("*").alias("row"))
    row_bytes = estimate_value_bytes(col("row"), rows.schema) + HASH_ENTRY_BYTES
    return packed.agg(zeroifnull(F.sum(row_bytes))).first()[0]
