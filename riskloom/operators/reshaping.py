"""Unpivot columns so that they can all be profiled with one scan and one aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def unpivot_as_strings(
    df: DataFrame, id_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return a row of ``id_columns``, ``attribute`` and string ``value`` for each non-null cell."""
    string_df = df.selectExpr(
        *id_columns, *(f"string({name}) AS {name}" for name in value_columns)
    )
    unpivoted = string_df.unpivot(
        list(id_columns), list(value_columns), "attribute", "value"
    )
    return unpivoted.filter("value IS NOT NULL")
