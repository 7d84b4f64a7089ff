"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

``date_trunc`` and ``timestamp_diff`` convert to local time first, which shifts values that fall
into a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hour,
    lit,
    make_timestamp_ntz,
    minute,
    month,
    trunc,
    year,
)


def truncate_to_minute(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its minute."""
    day = timestamp.cast("date")
    return make_timestamp_ntz(
        year(day), month(day), F.day(day), hour(timestamp), minute(timestamp), lit(0)
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week as a date."""
    return trunc(timestamp.cast("date"), "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to a later ``end``, truncating fractional seconds."""
    return (end - start).cast("bigint")
