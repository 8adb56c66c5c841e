"""Plant-local timestamp helpers. Values use ``timestamp_ntz``, so they are independent of the session time zone."""

import re
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time series frequencies, finest to coarsest. ProductUnit has one value per item produced, so it has no time buckets.
FREQUENCIES = (
    "Second",
    "ProductUnit",
    "Minute",
    "Hour",
    "ShiftWork",
    "Day",
    "Week",
    "Month",
)
BUCKET_SECONDS = {
    "Second": 1,
    "Minute": 60,
    "Hour": 3600,
    "ShiftWork": 8 * 3600,
    "Day": 86400,
    "Week": 7 * 86400,
}

_FIRST_MONDAY = datetime(1, 1, 1)
_FIELD_DEFAULTS = {"Y": "1900", "m": "01", "d": "01", "H": "00", "M": "00", "S": "00"}


def timestamp_literal(value: datetime) -> Column:
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("long")


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    return timestamp + seconds.cast("interval second")


def bucket_start(
    timestamp: Column, frequency: str, offset: timedelta = timedelta(0)
) -> Column:
    """Truncate ``timestamp`` to its bucket start. Days start ``offset`` after midnight and weeks start on Monday."""
    if frequency == "Month":
        return F.trunc((timestamp - F.lit(offset)).cast("date"), "month").cast(
            "timestamp_ntz"
        ) + F.lit(offset)
    origin = _bucket_origin(offset)
    elapsed = seconds_between(origin, timestamp)
    return add_seconds(
        origin, elapsed - F.pmod(elapsed, F.lit(BUCKET_SECONDS[frequency]))
    )


def to_event_time(timestamp: Column, offset: timedelta = timedelta(0)) -> Column:
    """Convert a local timestamp to an event time for watermarking, with second precision.

    The epoch represents the first Monday plus ``offset``. This aligns Spark's windows with the plant's buckets and
    avoids time zones and dates before 1970.
    """
    return F.timestamp_seconds(seconds_between(_bucket_origin(offset), timestamp))


def from_event_time(event_time: Column, offset: timedelta = timedelta(0)) -> Column:
    """Convert an event time back to a local timestamp. Inverse of ``to_event_time``."""
    return add_seconds(_bucket_origin(offset), F.unix_seconds(event_time))


def _bucket_origin(offset: timedelta) -> Column:
    return timestamp_literal(_FIRST_MONDAY + offset % timedelta(weeks=1))


def parse_time(text: Column, date_format: str) -> Column:
    """Parse a timestamp using ``%d %m %Y %H %M %S`` directives; null unless it matches exactly and is valid."""
    pattern, fields = r"\A", dict(_FIELD_DEFAULTS)
    for token in re.split(r"(%[YmdHMS])", date_format):
        if re.fullmatch(r"%[YmdHMS]", token):
            pattern += (
                f"(?<{token[1]}>{'(?!0000)[0-9]{4}' if token == '%Y' else '[0-9]{2}'})"
            )
            fields[token[1]] = f"${{{token[1]}}}"
        else:
            pattern += re.escape(token)
    pattern += r"\z"
    iso_text = F.regexp_replace(
        text, pattern, "{Y}-{m}-{d} {H}:{M}:{S}".format(**fields)
    )
    return F.when(text.rlike(pattern), iso_text.try_cast("timestamp_ntz"))


def format_compact_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``."""
    return F.translate(_format_to_seconds(timestamp), " -:", "_")


def format_slashed_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy/MM/dd HH:mm:ss``."""
    return F.translate(_format_to_seconds(timestamp), "-", "/")


def _format_to_seconds(timestamp: Column) -> Column:
    # Avoid date_format: it converts via the session time zone and shifts timestamps in a daylight saving gap.
    return F.substring_index(timestamp.cast("string"), ".", 1)
