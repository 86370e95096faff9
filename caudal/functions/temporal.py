"""Date and time expressions.

Text timestamps are parsed against an explicit list of formats. The first format that
reads the whole, untrimmed value wins; impossible dates (2024-02-30, month 13) and any
other text give null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caudal.functions.text import _col

# Formats accepted for landing timestamps: a bare date (midnight), and date-times with a
# 'T' or a space separator and optional fractional seconds.
LANDING_TIMESTAMP_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
)

# A real calendar date written yyyy-MM-dd.
ISO_DATE_FORMAT = "yyyy-MM-dd"


def parse_timestamp(c, formats=LANDING_TIMESTAMP_FORMATS) -> Column:
    """Timestamp from text, or null when no format fits. Read in the session zone (UTC)."""
    col = _col(c)
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(fmt)) for fmt in formats])


def parse_date(c, fmt: str = ISO_DATE_FORMAT) -> Column:
    """Date from text in one exact format, or null."""
    return F.to_date(F.try_to_timestamp(_col(c), F.lit(fmt)))


def wall_clock_to_utc(c, utc_offset_hours: int) -> Column:
    """Instant denoted by a zone-less wall-clock time of a fixed-offset zone.

    A wall time of zone UTC-6 is six hours behind UTC, so the instant is wall time plus six
    hours. The zone-less value is first read as if it were UTC (the session zone)."""
    as_utc = _col(c).cast("timestamp")
    return as_utc - F.make_dt_interval(F.lit(0), F.lit(utc_offset_hours))


def utc_date(c) -> Column:
    """Calendar date of an instant in UTC (the session zone)."""
    return F.to_date(_col(c))


def date_key(c) -> Column:
    """UTC date of an instant as the integer yyyymmdd."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def local_text_to_utc(c, zone: str, formats=LANDING_TIMESTAMP_FORMATS) -> Column:
    """Instant of a text wall-clock time written in time zone ``zone`` (a region id such
    as 'America/Mexico_City' or an offset such as '-06:00'), or null when no format fits.
    The text is parsed as a zone-less time and then read in ``zone``."""
    wall = parse_timestamp(c, formats)
    return F.to_utc_timestamp(wall, zone)
