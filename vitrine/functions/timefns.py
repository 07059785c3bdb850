"""Event time: the instant, the report day and hour, and the logged wall clock.

The report zone is a fixed UTC offset, so day and hour come from integer
arithmetic on epoch seconds and never depend on the session time zone.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.payload import MAX_EPOCH_SECONDS

# Report days and hours are read at UTC+7, the zone of the logged local_time.
DEFAULT_UTC_OFFSET = "+07:00"

_OFFSET = re.compile(r"^(?:UTC|GMT)?([+-])(\d{1,2})(?::?(\d{2}))?$")

_LOCAL_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def offset_seconds(utc_offset: str) -> int:
    """Seconds east of UTC for an offset such as '+07:00', 'UTC+7' or '-05:30'."""
    if utc_offset in ("UTC", "GMT", "Z"):
        return 0
    match = _OFFSET.match(utc_offset.strip())
    if not match:
        raise ValueError(f"not a fixed UTC offset: {utc_offset!r}")
    sign, hours, minutes = match.groups()
    seconds = int(hours) * 3600 + int(minutes or 0) * 60
    return -seconds if sign == "-" else seconds


def believable(epoch_seconds: Column) -> Column:
    """True for epoch seconds in [0, 2100-01-01), the range a valid event may carry."""
    return (epoch_seconds >= 0) & (epoch_seconds < MAX_EPOCH_SECONDS)


def event_ts(epoch_seconds: Column) -> Column:
    """Epoch seconds as a UTC instant; NULL outside the believable range.

    The guard keeps the conversion from overflowing under ANSI mode whatever
    order Spark evaluates filters in.
    """
    return F.when(believable(epoch_seconds), F.timestamp_seconds(epoch_seconds))


def local_seconds(epoch_seconds: Column, utc_offset: str = DEFAULT_UTC_OFFSET) -> Column:
    """Epoch seconds shifted to wall-clock seconds at the given offset."""
    return epoch_seconds + F.lit(offset_seconds(utc_offset))


def report_date(epoch_seconds: Column, utc_offset: str = DEFAULT_UTC_OFFSET) -> Column:
    """Calendar day of the instant at the report offset."""
    days = F.floor(local_seconds(epoch_seconds, utc_offset) / 86400).cast("int")
    return F.when(believable(epoch_seconds), F.date_from_unix_date(days))


def report_hour(epoch_seconds: Column, utc_offset: str = DEFAULT_UTC_OFFSET) -> Column:
    """Hour of day, 0 to 23, of the instant at the report offset."""
    hour = F.floor(F.pmod(local_seconds(epoch_seconds, utc_offset), F.lit(86400)) / 3600)
    return F.when(believable(epoch_seconds), hour.cast("int"))


def parse_local_time(text: Column) -> Column:
    """The logged 'yyyy-MM-dd HH:mm:ss' wall clock as TIMESTAMP_NTZ.

    NULL when the text is NULL, has another shape or names no real time.
    """
    return F.when(text.rlike(_LOCAL_TIME), text.try_cast("timestamp_ntz"))
