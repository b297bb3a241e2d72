"""Exact count, sum, mean, standard deviation and median per group, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from riskloom.operators.running import (
    Aggregate,
    with_running_aggregates,
    with_window_aggregates,
)
from riskloom.operators.skew import find_skewed_groups
from riskloom.scratch import materialise

_PRECEDING_AGGREGATES = {"_before": Aggregate("sum", "_copies")}
_GROUP_AGGREGATES = {
    "_count": Aggregate("sum", "_copies"),
    "_sum": Aggregate("sum", "_copies * _value"),
}


def compute_exact_summary(
    df: DataFrame, keys: Sequence[str], value_column: str, prefix: str
) -> DataFrame:
    """Compute exact summary statistics per group for a non-null integer column.

    Returns the keys with ``<prefix>_count``, ``_sum``, ``_mean``, ``_standard_deviation`` (sample,
    so null for one row) and ``_median`` (the mean of the two middle values for an even count).

    Spark's ``median`` holds all distinct values of a group in one task's memory, so the median is
    found by rank instead. Non-skewed groups need one shuffle and a sort that can spill. Skewed
    groups are pre-aggregated to a count per value, and then ranked in range buckets.
    """
    values = df.select(*keys, col(value_column).alias("_value"))
    skewed_groups = find_skewed_groups(values, keys)
    non_skewed_df, skewed_df = (
        skewed_groups.split(values) if skewed_groups else (values, None)
    )

    weighted = non_skewed_df.withColumn("_copies", lit(1))
    ranked = with_window_aggregates(
        weighted, keys, ["_value"], _PRECEDING_AGGREGATES, _GROUP_AGGREGATES
    )
    summary = _summarise_ranked_values(ranked, keys, prefix)
    if skewed_df is None:
        return summary
    return summary.unionByName(
        summarise_large_groups(skewed_df, keys, "_value", prefix)
    )


def summarise_large_groups(
    df: DataFrame, keys: Sequence[str], value_column: str, prefix: str
) -> DataFrame:
    """Like ``compute_exact_summary``, for a few large groups: count each value before ranking."""
    per_value = df.groupBy(*keys, col(value_column).alias("_value"))
    counts = materialise(per_value.agg(count("*").alias("_copies")))
    return _summarise_ranked_values(
        with_running_aggregates(
            counts, keys, ["_value"], _PRECEDING_AGGREGATES, _GROUP_AGGREGATES
        ),
        keys,
        prefix,
    )


def _summarise_ranked_values(
    ranked: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    stats = ranked.groupBy(*keys).agg(
        expr("max(_count) AS count"),
        expr("max(_sum) AS sum"),
        expr("min(_value) = max(_value) AS constant"),
        expr("sum(_copies * pow(_value - _sum / _count, 2)) AS squares"),
        expr("max(IF(_before <= (_count - 1) div 2, _value, NULL)) AS lower_middle"),
        expr("max(IF(_before <= _count div 2, _value, NULL)) AS upper_middle"),
    )
    return stats.selectExpr(
        *keys,
        f"count AS {prefix}_count",
        f"sum AS {prefix}_sum",
        f"sum / count AS {prefix}_mean",
        f"sqrt(try_divide(IF(constant, 0D, squares), count - 1)) AS {prefix}_standard_deviation",
        f"lower_middle / 2 + upper_middle / 2 AS {prefix}_median",
    )
