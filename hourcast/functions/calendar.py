"""Wall-clock hour arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` returns a zoned timestamp, so in a New York session it moves
2013-03-10 02:30 to 03:00.  These expressions stay on the wall clock: an hour
is the date at midnight plus the hour of day, both taken from the wall-clock
value, and the result is again ``timestamp_ntz`` whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start_of(date, hour) -> Column:
    """Midnight of ``date`` plus ``hour`` hours, as ``timestamp_ntz``."""
    return F.timestamp_add("HOUR", _col(hour), _col(date).cast("timestamp_ntz"))


def hour_start(ts) -> Column:
    """``ts`` truncated to the start of its wall-clock hour."""
    ts = _col(ts)
    return hour_start_of(F.to_date(ts), F.hour(ts))


def shift_hours(ts, hours: int) -> Column:
    """``ts`` plus a whole number of wall-clock hours."""
    return F.timestamp_add("HOUR", F.lit(hours), _col(ts))


def hour_number(date, hour) -> Column:
    """Hours since 1970-01-01 00:00 on the wall clock, as a long.

    A plain integer that orders hours like their timestamps and turns a shift
    by ``k`` hours into ``+ k``, which lets a range window find "the row k hours
    later" without a join.
    """
    days = F.datediff(_col(date), F.lit("1970-01-01").cast("date")).cast("long")
    return days * F.lit(24) + _col(hour).cast("long")
