"""Conversions between zone-free wall times and instants, independent of the session zone.

Tables store UTC wall time as TIMESTAMP_NTZ.  Watermarks need TIMESTAMP instants, so
streams convert on the way in and back on the way out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_MICROS_PER_DAY = 86_400_000_000


def _epoch_wall() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_micros(col: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to the TIMESTAMP_NTZ wall time ``col``.

    Built from the zone-free parts of the wall time (date, hour, minute and seconds with
    their fraction), so no session time zone, daylight-saving gap or overlap enters.
    """
    days = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), col)
    return (
        days * F.lit(_MICROS_PER_DAY)
        + F.hour(col).cast("long") * F.lit(3_600_000_000)
        + F.minute(col).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def wall_time_to_instant(col: Column) -> Column:
    """TIMESTAMP_NTZ holding UTC wall time -> TIMESTAMP at that instant."""
    return F.timestamp_micros(wall_micros(col))


def instant_to_wall_time(col: Column) -> Column:
    """TIMESTAMP -> TIMESTAMP_NTZ holding its UTC wall time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), _epoch_wall())
