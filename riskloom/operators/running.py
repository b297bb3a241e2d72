"""Running sums, minima and maxima per group, with skewed groups split across tasks."""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, struct

from riskloom.operators.skew import BUCKET_COLUMN, find_skewed_groups


class Aggregate(NamedTuple):
    """An aggregate whose partial results can be merged. ``value`` is a SQL expression."""

    how: Literal["sum", "min", "max"]
    value: str

    @property
    def aggregate(self) -> Column:
        """The aggregate as a column expression."""
        return expr(f"{self.how}({self.value})")


Aggregates = Mapping[str, Aggregate]

ROW_COUNT = Aggregate("sum", "1L")

_MERGE_TEMPLATES = {
    "sum": "{0} + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    earlier: Aggregates,
    overall: Aggregates | None = None,
) -> DataFrame:
    """Like ``with_running_aggregates``, but using one plain window. Intended for small groups."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {
        name: agg.aggregate.over(full_frame) for name, agg in (overall or {}).items()
    }
    for name, agg in earlier.items():
        running_value = agg.aggregate.over(preceding_frame)
        columns[name] = (
            coalesce(running_value, lit(0)) if agg.how == "sum" else running_value
        )
    return df.withColumns(columns)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    earlier: Aggregates,
    overall: Aggregates | None = None,
) -> DataFrame:
    """Add per-group aggregates over the preceding rows (``earlier``) and all rows (``overall``).

    ``order_by`` is ascending and must be unique within a group. With no preceding row, a sum is 0
    and a minimum or maximum is null.

    Skewed groups are range-partitioned into buckets on ``order_by``. Each bucket runs its own
    window and then merges in the aggregates of the preceding buckets. The input is shuffled once
    but scanned several times, so materialise it first if it is expensive to compute.
    """
    overall = overall or {}
    skewed_groups = find_skewed_groups(df, keys)
    if not skewed_groups:
        return with_window_aggregates(df, keys, order_by, earlier, overall)

    ranges = skewed_groups.ranges(df, order_by)
    aggregates = {**earlier, **overall}
    per_bucket = (
        ranges.assign(df, hot_only=True)
        .groupBy(*keys, BUCKET_COLUMN)
        .agg(*(agg.aggregate.alias(name) for name, agg in aggregates.items()))
    )
    bucket_key = struct(*keys, BUCKET_COLUMN)
    cross_bucket_aggs = with_window_aggregates(
        per_bucket,
        keys,
        [BUCKET_COLUMN],
        _merge_aggregates(earlier),
        _merge_aggregates(overall),
    ).select(bucket_key.alias("_slice_id"), struct(*aggregates).alias("_carried"))

    merged_columns = {
        name: expr(_MERGE_TEMPLATES[agg.how].format(name, f"_carried.{name}"))
        for name, agg in earlier.items()
    } | {name: coalesce(f"_carried.{name}", name) for name in overall}
    return (
        with_window_aggregates(
            ranges.assign(df), [*keys, BUCKET_COLUMN], order_by, earlier, overall
        )
        .join(broadcast(cross_bucket_aggs), bucket_key == col("_slice_id"), "left")
        .withColumns(merged_columns)
        .drop(BUCKET_COLUMN, "_slice_id", "_carried")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a zero-based row number within each group. Supports groups of any size."""
    return with_running_aggregates(df, keys, order_by, {name: ROW_COUNT})


def _merge_aggregates(aggregates: Aggregates) -> Aggregates:
    return {name: Aggregate(agg.how, name) for name, agg in aggregates.items()}
