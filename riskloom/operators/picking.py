"""First, last and top-N row selection per key. Rows are reduced map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key."""
    return _select_row_per_key(min_by, df, keys, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest."""
    return _select_row_per_key(max_by, df, keys, order_by)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a one-based row number in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    selected = df.groupBy(*keys).agg(
        agg_func(non_key_struct, struct(*order_by)).alias("_row")
    )
    return selected.select(*keys, "_row.*")
