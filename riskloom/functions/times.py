"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

``date_trunc``, ``unix_micros`` and ``timestamp_diff`` convert to the session time zone first, so
they are incorrect around daylight-saving transitions. Subtracting NTZ timestamps avoids this.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    expr,
    extract,
    hour,
    lit,
    make_dt_interval,
    month,
    quarter,
    trunc,
)

CALENDAR_FEATURES = ("month", "day", "day_of_week", "is_weekend", "quarter")
SATURDAY = 5


def calendar_features(timestamp_col: str) -> dict[str, Column]:
    """Return month, day of month, day of week (Monday is 0), weekend flag and quarter columns."""
    weekday = F.weekday(timestamp_col)
    return {
        "month": month(timestamp_col),
        "day": dayofmonth(timestamp_col),
        "day_of_week": weekday,
        "is_weekend": (weekday >= SATURDAY).cast("int"),
        "quarter": quarter(timestamp_col),
    }


def whole_days_between(start: Column, end: Column) -> Column:
    """Return elapsed 24-hour days, rounded down: an hour before ``start`` gives -1."""
    elapsed = end - start
    truncated_days = extract(lit("DAY"), elapsed)
    return (
        truncated_days - (elapsed < make_dt_interval(truncated_days)).cast("int")
    ).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed seconds as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_microseconds(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (seconds_between(epoch, timestamp) * 1_000_000).cast("long")


def start_of_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def first_day_of(period: str, timestamp_col: str) -> Column:
    """Return the first date of the timestamp's ``month`` or ``quarter``."""
    return trunc(col(timestamp_col).cast("date"), period)
