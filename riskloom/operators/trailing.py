"""Counts and sums over trailing time windows that end just before each row.

Spark re-aggregates a sliding frame for every row, which is quadratic for a hot key. Here each
window is the difference of two running totals: the total at its end minus the total at its start.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lit

from riskloom.functions.times import epoch_microseconds
from riskloom.operators.running import Aggregate, with_running_aggregates
from riskloom.operators.skew import find_skewed_groups


def compute_trailing_totals(
    df: DataFrame,
    row_id: str,
    key: str,
    time_column: str,
    amount_column: str,
    windows: Mapping[str, timedelta],
) -> DataFrame:
    """Return ``row_id`` and ``key``, with ``count_<name>`` and ``amount_<name>`` for each window.

    For a row at time ``t``, a window covers the rows with the same key in ``[t - duration, t)``.
    """
    durations = {
        name: duration // timedelta(microseconds=1)
        for name, duration in windows.items()
    }
    if min(durations.values(), default=0) <= 0:
        raise ValueError("give at least one span, and only positive ones")
    events = df.select(
        row_id,
        key,
        epoch_microseconds(col(time_column)).alias("_at"),
        col(amount_column).alias("_amount"),
    )
    skewed_groups = find_skewed_groups(events, [key])
    if not skewed_groups:
        return _trailing_totals_by_window(events, row_id, key, durations)
    non_skewed_df, skewed_df = skewed_groups.split(events)
    return _trailing_totals_by_window(
        non_skewed_df, row_id, key, durations
    ).unionByName(_trailing_totals_by_markers(skewed_df, row_id, key, durations))


def _trailing_totals_by_window(
    events: DataFrame, row_id: str, key: str, durations: Mapping[str, int]
) -> DataFrame:
    def sum_before(value: str, offset: int) -> Column:
        frame = Window.partitionBy(key).orderBy("_at")
        frame = frame.rangeBetween(Window.unboundedPreceding, -offset - 1)
        return coalesce(expr(f"sum({value})").over(frame), lit(0))

    return events.select(
        row_id,
        key,
        *(
            (sum_before(value, 0) - sum_before(value, duration)).alias(
                f"{metric}_{name}"
            )
            for metric, value in (("count", "1L"), ("amount", "_amount"))
            for name, duration in durations.items()
        ),
    )


def _trailing_totals_by_markers(
    events: DataFrame, row_id: str, key: str, durations: Mapping[str, int]
) -> DataFrame:
    """Insert zero-weight marker rows at each window's bounds and subtract their running totals.

    A marker sorts before events with the same timestamp. It may fall in a different bucket from
    its source row, so a hot key does not have to fit in a single window partition.
    """
    offsets = ", ".join(f"{offset}L" for offset in {0, *durations.values()})
    events_with_markers = events.selectExpr(
        "*", f"explode(array(NULL, {offsets})) AS _back"
    ).selectExpr(
        row_id,
        key,
        "_back",
        "_at - coalesce(_back, 0) AS _at",
        "IF(_back IS NULL, 1L, 0L) AS _weight",
        "IF(_back IS NULL, _amount, 0L) AS _amount",
    )
    markers = with_running_aggregates(
        events_with_markers,
        [key],
        ["_at", "_weight", row_id],
        {"count": Aggregate("sum", "_weight"), "amount": Aggregate("sum", "_amount")},
    ).filter("_back IS NOT NULL")
    differences = (
        f"sum(CASE _back WHEN 0 THEN {metric} WHEN {duration} THEN -{metric} END) AS {metric}_{name}"
        for metric in ("count", "amount")
        for name, duration in durations.items()
    )
    return markers.groupBy(row_id, key).agg(*map(expr, differences))
