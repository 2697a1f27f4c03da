"""Time helpers: UTC text of instants and minute truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The epoch as a zone-less timestamp; adding epoch microseconds to it gives the UTC
# wall-clock time of an instant without consulting any time zone.
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_wall_clock(c: Column | str) -> Column:
    """An instant as the zone-less timestamp of its UTC wall-clock time.

    Pure epoch arithmetic, so it is exact under any session zone, daylight-saving
    transitions included.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.expr(_NTZ_EPOCH))


def utc_text(c: Column | str) -> Column:
    """An instant as UTC text 'yyyy-MM-dd HH:mm:ss', to the second.

    Cut from the text of the zone-less value: ``date_format`` would convert it back
    through the session zone and shift times inside a daylight-saving gap.
    """
    return F.substring(utc_wall_clock(c).cast("string"), 1, 19)


def utc_text_trimmed(c: Column | str) -> Column:
    """An instant as UTC 'yyyy-MM-dd HH:mm:ss', plus the fraction of a second without
    trailing zeros when it is not zero (Spark's own timestamp-to-text rule)."""
    return utc_wall_clock(c).cast("string")


MICROS_PER_MINUTE = 60_000_000


def truncate_minute(c: Column | str, shift_minutes: int = 0) -> Column:
    """Floor an instant to the whole UTC minute, then move it by ``shift_minutes``.

    Works on microseconds since the epoch, so the result does not depend on the
    session zone.
    """
    micros = F.unix_micros(_col(c))
    floored = micros - F.pmod(micros, F.lit(MICROS_PER_MINUTE))
    return F.timestamp_micros(floored + F.lit(shift_minutes * MICROS_PER_MINUTE))
