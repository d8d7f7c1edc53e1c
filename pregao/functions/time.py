"""Time helpers.

Stored times are naive São Paulo wall-clock timestamps (``timestamp_ntz``).
A reporting period ``[start, end]`` runs from ``start 00:00:00`` to
``end 23:59:59`` inclusive, so a time such as ``23:59:59.5`` on the last day
falls outside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/Sao_Paulo"
_LAST_SECOND = "INTERVAL '23:59:59' HOUR TO SECOND"


def ntz(value: str | dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; Catalyst folds it so scans can push it down."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat()
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def day_start(day: Column | str | dt.date) -> Column:
    """Midnight of a date (column or literal) as ``timestamp_ntz``."""
    if isinstance(day, Column):
        return day.cast("timestamp_ntz")
    return ntz(day)


def day_end(day: Column | str | dt.date) -> Column:
    """``23:59:59`` of a date, the inclusive upper bound of a period."""
    return day_start(day) + F.expr(_LAST_SECOND)


def epoch_to_local(seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    """Epoch seconds (UTC) to naive wall-clock time in ``zone``."""
    # Pure timestamp_ntz arithmetic gives the UTC wall clock, whatever the session zone.
    utc_wall = F.timestamp_add("SECOND", seconds.cast("long"), ntz("1970-01-01 00:00:00"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def seconds_of_day(ts: Column) -> Column:
    """Whole seconds since midnight (fractions dropped), for half-open clock ranges."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def to_second_text(ts: Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
