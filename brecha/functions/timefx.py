"""Time conversions that do not depend on the session time zone.

Local wall times are kept as TIMESTAMP_NTZ. Zoned instants (TIMESTAMP) are
turned into UTC wall time by way of their epoch microseconds, so the result is
the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_local(c, tz: str) -> Column:
    """Float epoch seconds -> local wall time (NTZ), rounded to the nearest second.

    Halves round away from zero. Null stays null.
    """
    secs = F.round(_col(c), 0).cast("bigint")
    utc_wall = F.timestamp_add("SECOND", secs, _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def epoch_nanos_to_local(c, tz: str) -> Column:
    """Epoch nanoseconds (bigint) -> local wall time, integer-dividing to seconds."""
    secs = F.floor(_col(c) / F.lit(1_000_000_000)).cast("bigint")
    utc_wall = F.timestamp_add("SECOND", secs, _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def instant_to_utc_wall(c) -> Column:
    """Zoned TIMESTAMP -> its UTC wall time as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), _epoch_ntz())


def instant_to_epoch_nanos(c) -> Column:
    """Zoned TIMESTAMP -> epoch nanoseconds (bigint)."""
    return F.unix_micros(_col(c)) * F.lit(1000)


def micros_since_epoch(c) -> Column:
    """Wall time (NTZ) -> microseconds since 1970-01-01 00:00, a number that orders like the time."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(c))


def seconds_between(earlier, later) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down (both NTZ or both zoned)."""
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
