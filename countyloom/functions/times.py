"""Arithmetic on UTC timestamps stored as `TIMESTAMP_NTZ`.

`date_trunc`, `unix_micros` and `timestampdiff` convert these values using the session time zone,
shifting any that fall in a daylight-saving gap. These expressions do not depend on that time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, hour, timestamp_add

from countyloom.functions.columns import ColumnOrName, as_column

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_micros(moment: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (as_column(moment) - expr(_EPOCH)).cast("decimal(20,6)")
    return (seconds * SECOND).cast("bigint")


def time_bucket(moment: ColumnOrName, width_micros: int) -> Column:
    """Return a timestamp's bucket index, in intervals of `width_micros` since the Unix epoch."""
    return floor(epoch_micros(moment).cast("decimal(20,0)") / width_micros).cast(
        "bigint"
    )


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = as_column(moment).cast("date").cast("timestamp_ntz")
    return timestamp_add("HOUR", hour(moment), midnight)
