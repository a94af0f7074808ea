"""Event dates and times read from the ``requestdate`` text.

``requestdate`` is ``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd HH:mm:ss`` in UTC;
some rows carry other text. Nothing here depends on the session time zone:
dates and hours come from the text's own fields, and instants are built in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_PATTERN = r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})\z"
_TIME_PATTERN = (
    r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(t: Column, start: int, length: int) -> Column:
    return F.substring(t, start, length).try_cast("int")


def event_day(requestdate: Column | str = "requestdate") -> Column:
    """Date in the first ten characters when they form a valid yyyy-MM-dd or yyyy/MM/dd date."""
    head = F.substring(_col(requestdate), 1, 10)
    valid = F.try_make_timestamp_ntz(
        _part(head, 1, 4), _part(head, 6, 2), _part(head, 9, 2), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(head.rlike(_DAY_PATTERN), valid.cast("date"))


def _time_parts(requestdate: Column | str) -> tuple[Column, ...]:
    t = _col(requestdate)
    return _part(t, 1, 4), _part(t, 6, 2), _part(t, 9, 2), _part(t, 12, 2), _part(t, 15, 2), _part(t, 18, 2)


def _valid_time(requestdate: Column | str) -> Column:
    y, mo, d, h, mi, s = _time_parts(requestdate)
    well_formed = _col(requestdate).rlike(_TIME_PATTERN) & (s < 60)
    return F.when(well_formed, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def event_time_local(requestdate: Column | str = "requestdate") -> Column:
    """Event time as a timestamp without time zone (UTC wall clock), or NULL."""
    return _valid_time(requestdate)


def event_date(requestdate: Column | str = "requestdate") -> Column:
    """UTC date of the event time, or NULL when there is no valid event time."""
    return _valid_time(requestdate).cast("date")


def event_hour(requestdate: Column | str = "requestdate") -> Column:
    """UTC hour (0-23) of the event time, or NULL."""
    return F.when(_valid_time(requestdate).isNotNull(), _time_parts(requestdate)[3])


def event_epoch_seconds(requestdate: Column | str = "requestdate") -> Column:
    """Seconds since the epoch of the event time, taken as UTC, or NULL."""
    local = _valid_time(requestdate)
    _, _, _, h, mi, s = _time_parts(requestdate)
    days = F.unix_date(local.cast("date")).cast("long")
    return days * 86400 + h * 3600 + mi * 60 + s


def event_timestamp(requestdate: Column | str = "requestdate") -> Column:
    """Event time as an instant (TIMESTAMP) taken as UTC, or NULL."""
    return F.timestamp_seconds(event_epoch_seconds(requestdate))


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp without time zone read as UTC."""
    t = _col(ts)
    days = F.unix_date(t.cast("date")).cast("long")
    seconds = days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    fraction = (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return seconds * 1_000_000 + fraction


def wall_clock_date(ts: Column | str) -> Column:
    """The date of a timestamp without time zone (UTC wall clock)."""
    return _col(ts).cast("date")
