"""Time parsing and formatting.

Producers write timestamps as text in several shapes.  The event *day* is the
calendar date written at the start of that text, not the day of the parsed
instant: ``2024-01-01T23:30:00-05:00`` belongs to 1 January even though it is
2 January in UTC.  The event *time* is the parsed instant, and only two shapes
are accepted for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written at the very start of the text, followed by the end of the
# text, a space or a ``T``.
_DAY_PREFIX = r"^(\d{4}-\d{2}-\d{2})(?:\z|[ T])"

# ``yyyy-MM-dd HH:mm:ss[.fraction]`` or ISO-8601 ``yyyy-MM-ddTHH:mm:ss[.fraction]``
# with an optional ``Z`` or ``+HH:mm`` / ``-HH:mm`` offset.
_STRICT_TIMESTAMP = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?: \d{2}:\d{2}:\d{2}(?:\.\d+)?"
    r"|T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?)\z"
)
_HAS_ZONE = r"(?:Z|[+-]\d{2}:\d{2})\z"

_SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
_MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(text: Column | str) -> Column:
    """The day written at the start of a timestamp string, else NULL.

    Impossible dates such as ``2024-13-45`` give NULL rather than an error.
    """
    day = F.regexp_extract(_col(text), _DAY_PREFIX, 1)
    return day.try_cast("date")


def event_time(text: Column | str) -> Column:
    """Parse a producer timestamp into a UTC instant; anything else is NULL.

    Text without an offset is read as UTC whatever the session time zone is.
    Out-of-range fields (hour 24, month 13) give NULL.
    """
    text = _col(text)
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_STRICT_TIMESTAMP), zoned.try_cast("timestamp"))


def format_timestamp(ts: Column | str) -> Column:
    """Whole-second text with no zone, ``yyyy-MM-dd HH:mm:ss``.

    Rendered in the session time zone; jobs run with a UTC session.
    """
    return F.date_format(_col(ts), _SECONDS_FORMAT)


def format_timestamp_micros(ts: Column | str) -> Column:
    """Microsecond text with no zone, ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return F.date_format(_col(ts), _MICROS_FORMAT)
