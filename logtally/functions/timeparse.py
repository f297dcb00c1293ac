"""Validation and parts of log timestamps that are stored as text.

The click and buy logs write event time as ``YYYY-MM-DDTHH:MM:SS`` with an
optional fraction of a second and a trailing ``Z``.  Reports cut month, hour
and day straight out of that text, so no time zone is ever applied: the
results are the same under any session time zone.  Parsed times use
``TIMESTAMP_NTZ`` for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shape every valid event time starts with.
TS_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_ts(ts: Column | str) -> Column:
    """True when the text starts with a real calendar date and time.

    The shape is checked with a regex, and the first nineteen characters must
    also cast to a timestamp, which rejects days such as 2022-02-30 and hours
    past 23.  Null, empty and space-separated values are invalid.
    """
    ts = _col(ts)
    return F.coalesce(
        ts.rlike(TS_PREFIX)
        & F.substring(ts, 1, 19).try_cast("timestamp_ntz").isNotNull(),
        F.lit(False),
    )


def event_time(ts: Column | str) -> Column:
    """The text read as written: fraction kept, trailing ``Z`` ignored, no zone.

    Valid rows always parse; anything after the seconds that is not a
    fraction falls back to the whole seconds. Nearly all texts parse as they
    are, so the slower forms are only tried on the others.
    """
    ts = _col(ts)
    full = ts.try_cast("timestamp_ntz")
    without_z = F.regexp_replace(ts, "Z$", "").try_cast("timestamp_ntz")
    prefix = F.substring(ts, 1, 19).try_cast("timestamp_ntz")
    return F.when(ts.rlike(TS_PREFIX), F.coalesce(full, without_z, prefix))


def clock_hour(ts: Column | str) -> Column:
    """The start of the clock hour that a valid text falls in, as written."""
    return F.concat(F.substring(_col(ts), 1, 13), F.lit(":00:00")).try_cast("timestamp_ntz")


def month_text(ts: Column | str) -> Column:
    """Characters 6-7 of the text: the two-digit month as written."""
    return F.substring(_col(ts), 6, 2)


def hour_text(ts: Column | str) -> Column:
    """Characters 12-13 of the text: the two-digit hour as written."""
    return F.substring(_col(ts), 12, 2)


def day_of(ts: Column | str) -> Column:
    """The calendar date in the first ten characters of the text."""
    return F.substring(_col(ts), 1, 10).try_cast("date")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1e6)


_EPOCH = "1970-01-01 00:00:00"


def as_instant(wall_clock: Column | str) -> Column:
    """A ``TIMESTAMP_NTZ`` wall-clock time as a ``TIMESTAMP`` instant read in UTC.

    Streaming watermarks need ``TIMESTAMP``; going through microseconds
    since the epoch keeps the conversion free of the session time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(wall_clock))
    return F.timestamp_micros(micros)


def as_wall_clock(instant: Column | str) -> Column:
    """The reverse of ``as_instant``: a ``TIMESTAMP`` back to a UTC wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.lit(_EPOCH).cast("timestamp_ntz"))
