"""Wall-clock arithmetic on ``timestamp_ntz`` columns that never consults a time zone.

Spark's ``date_trunc`` and ``date_format`` route zone-less values through the
session time zone, which moves values that fall into a daylight-saving gap
(2026-03-08 02:30 does not exist in US zones).  Everything here is integer
arithmetic against a fixed origin: ``unix_timestamp`` and ``extract`` read a
``timestamp_ntz`` value without a zone, and ``timestamp_add`` on one adds plain
seconds, so results are the same whatever ``spark.sql.session.timeZone`` says.
(``timestamp_diff`` is avoided: it converts ``timestamp_ntz`` arguments to zoned
timestamps first and is an hour off around a daylight-saving change.)  All helpers are built-in
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch() -> Column:
    """The fixed origin 1970-01-01 00:00:00 as ``timestamp_ntz``."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz(value: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text (no zone involved)."""
    return F.lit(value).cast("timestamp_ntz")


def _ifloor_div(x: Column, d: int) -> Column:
    """Integer floor division that is also right for negative values."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def seconds(ts: Column | str) -> Column:
    """Whole seconds since the origin, rounded down (zone-free for ``timestamp_ntz``)."""
    return F.unix_timestamp(_col(ts))


def microseconds(ts: Column | str) -> Column:
    """Whole microseconds since the origin."""
    c = _col(ts)
    fraction = F.extract(F.lit("SECOND"), c) - F.second(c)
    return seconds(c) * F.lit(1_000_000) + (fraction * 1_000_000).cast("long")


def from_seconds(secs: Column) -> Column:
    """``timestamp_ntz`` that lies ``secs`` whole seconds after the origin."""
    return F.timestamp_add("SECOND", secs, epoch())


def round_to_second(ts: Column | str) -> Column:
    """Round half up to whole seconds: a fraction of 0.5 s or more rounds up.

    This is how a ``DATETIME`` column without fractional precision stores a
    value with fractions.  Null stays null.
    """
    c = _col(ts)
    fraction = F.extract(F.lit("SECOND"), c) - F.second(c)
    up = F.when(fraction >= F.lit(0.5), F.lit(1)).otherwise(F.lit(0))
    return from_seconds(seconds(c) + up)


def bucket_start(ts: Column | str, width_seconds: int) -> Column:
    """Start of the tumbling wall-clock bucket of ``width_seconds`` holding ``ts``."""
    secs = seconds(ts)
    return from_seconds(secs - F.pmod(secs, F.lit(width_seconds)))


def hour_start(ts: Column | str) -> Column:
    return bucket_start(ts, SECONDS_PER_HOUR)


def minute_start(ts: Column | str) -> Column:
    return bucket_start(ts, 60)


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0..23 of the wall-clock value, as int."""
    return (F.pmod(seconds(ts), F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


def calendar_date(ts: Column | str) -> Column:
    """Calendar date of the wall-clock value (a zone-free cast for ``timestamp_ntz``)."""
    return _col(ts).cast("date")


def time_bin(ts: Column | str, width_seconds: int) -> Column:
    """Index of the ``width_seconds``-wide bin holding ``ts``, for binned range joins."""
    return _ifloor_div(seconds(ts), width_seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return seconds(end) - seconds(start)


def plus_seconds(ts: Column | str, secs: int | Column) -> Column:
    amount = secs if isinstance(secs, Column) else F.lit(secs)
    return F.timestamp_add("SECOND", amount, _col(ts))


def format_second(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a value, with any fraction dropped.

    Casting a ``timestamp_ntz`` to string is zone-free; the value is first cut
    to whole seconds so the text never carries a fraction.
    """
    whole = from_seconds(seconds(ts))
    return F.substring(whole.cast("string"), 1, 19)
