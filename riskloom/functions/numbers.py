"""Null-safe ratios and sums that default to zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 for null inputs or division by zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum an integer column over the rows matching ``condition``. Return 0 if none match."""
    return coalesce(F.sum(when(condition, col(value_col))), lit(0))
