"""Column expressions for times, windows, lists and JSON checks.

All time helpers work on instants and do not depend on the session time zone:
bar times carry an explicit offset, and UTC days and window starts are computed
from epoch seconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BAR_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssZ"
DAY_SECONDS = 86400


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bar_time(c) -> Column:
    """Parse a bar time such as ``2024-03-05T14:00:00+0000``; null when it does not parse."""
    return F.try_to_timestamp(col_(c), F.lit(BAR_TIME_FORMAT))


def utc_day(ts) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / DAY_SECONDS).cast("int"))


def window_start(ts, minutes: int = 15) -> Column:
    """Start of the half-open tumbling window of ``minutes`` that holds ``ts`` (UTC grid)."""
    step = minutes * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_(ts)) / step) * step)


def utc_text(ts) -> Column:
    """Render an instant as ``yyyy-MM-dd'T'HH:mm:ss+0000``."""
    local = F.to_utc_timestamp(col_(ts), F.current_timezone())
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+0000"))


def whole_minutes(later, earlier) -> Column:
    """Whole minutes from ``earlier`` to ``later``, rounded down."""
    return F.floor(
        (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / F.lit(60_000_000)
    ).cast("long")


def clean_list(c, upper: bool = True) -> Column:
    """Split a comma list, trim entries, optionally upper-case them, drop empties and repeats."""
    items = F.transform(F.split(col_(c), ","), lambda x: F.trim(x))
    if upper:
        items = F.transform(items, lambda x: F.upper(x))
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))


def blank_to_null(c) -> Column:
    """Trim text; empty text becomes null."""
    t = F.btrim(col_(c), F.lit(" \t\n\r\f\v"))
    return F.when(t != F.lit(""), t)


def utf8(c) -> Column:
    """Read bytes as UTF-8 text, byte for byte (no re-encoding)."""
    return col_(c).cast("string")


def is_utf8(c) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.coalesce(F.is_valid_utf8(col_(c).cast("string")), F.lit(False))
