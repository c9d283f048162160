"""ISO-8601 event times and the text forms the output messages use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: a date YYYY-MM-DD, optionally 'T' or a space and
# hh:mm[:ss[.fraction]], optionally ending in 'Z' or an offset +hh:mm / -hh:mm.
ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?\z"


def _with_zone(text: Column) -> Column:
    """The text with 'Z' appended when it names no offset, so it never depends on the session zone."""
    n = F.length(text)
    has_offset = (F.substring(text, -1, 1) == "Z") | ((n > 10) & F.substring(text, -6, 1).isin("+", "-"))
    return F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))


def iso_instant(text: Column) -> Column:
    """Parse ISO-8601 text to a UTC TIMESTAMP; anything else gives NULL.

    The shape is checked first, because Spark's own parser is lenient about
    forms such as ``2026`` or ``10:00:00``.  Within that shape Spark's
    string-to-timestamp cast is exact: impossible dates and times
    (``2026-02-30``, hour 24, second 60, offset +25:00) give NULL and
    fractions beyond microseconds are truncated.  The cast needs seconds, so
    the two rare valid forms without them (``hh:mm`` and a bare date) are
    completed only when the direct cast fails.  Text without an offset is
    UTC whatever the session zone.
    """
    direct = _with_zone(text).try_cast("timestamp")
    dated = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2})(Z|[+-]\d{2}:\d{2})?$", "$1T00:00:00$2")
    seconds = F.regexp_replace(dated, r"([T ]\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$", "$1:00$2")
    completed = _with_zone(seconds).try_cast("timestamp")
    return F.when(text.rlike(ISO_SHAPE), F.coalesce(direct, completed))


def is_iso_text(text: Column) -> Column:
    """True when the text is a valid ISO-8601 event time."""
    return iso_instant(text).isNotNull()


def iso_seconds_text(ts: Column) -> Column:
    """UTC text to the second, e.g. 2026-05-04T11:30:00Z."""
    return F.date_format(_utc_wall(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def iso_millis_text(ts: Column) -> Column:
    """UTC text with milliseconds, e.g. 2026-05-04T10:32:00.000Z."""
    return F.date_format(_utc_wall(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def iso_micros_text(ts: Column) -> Column:
    """UTC text with microseconds, e.g. 2026-05-04T10:32:00.123456Z."""
    return F.date_format(_utc_wall(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def _utc_wall(ts: Column) -> Column:
    """Shift an instant so that formatting in the session zone prints its UTC wall time."""
    return F.to_utc_timestamp(ts, F.current_timezone())


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def _col(ts) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def instant_literal(value) -> Column:
    """A literal instant from ISO text (no offset means UTC) or a datetime."""
    if isinstance(value, str):
        return iso_instant(F.lit(value))
    return F.lit(value).cast("timestamp")
