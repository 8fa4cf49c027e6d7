"""Time column functions.

All of them are built-in expressions, so they run inside whole-stage codegen
and give the same answer whatever the session time zone is.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' (or a space), hours and minutes, optional
# seconds and fraction, optional 'Z' or numeric offset (+hh, +hhmm, +hh:mm).
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:[0-5]\d([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
_ZONE_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)$"
_FRACTION_PATTERN = r"^[^.,]*:\d{2}[.,](\d+)"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_instant(text: Column | str, default_zone: str = "Europe/Rome") -> Column:
    """Parse ISO-8601 text to a UTC instant truncated to milliseconds.

    An explicit offset or ``Z`` wins; text without one is wall time in
    ``default_zone``.  Inside a daylight-saving gap the wall time moves
    forward; in a repeated hour the earlier instant is taken.  Anything that
    is not an ISO date-time (junk, a bare year, day-first dates, empty text)
    gives NULL.
    """
    s = F.trim(_col(text))
    valid = s.rlike(ISO_INSTANT_PATTERN)
    zone_text = F.regexp_extract(s, _ZONE_PATTERN, 1)
    zone = (F.when(zone_text == "", F.lit(default_zone))
             .when(zone_text == "Z", F.lit("UTC"))
             .when(F.length(zone_text) == 3, F.concat(zone_text, F.lit(":00")))
             .when(F.length(zone_text) == 5,
                   F.concat(F.substring(zone_text, 1, 3), F.lit(":"),
                            F.substring(zone_text, 4, 2)))
             .otherwise(zone_text))
    has_seconds = F.substring(s, 17, 1) == ":"
    seconds = F.when(has_seconds, F.substring(s, 18, 2)).otherwise(F.lit("00"))
    millis = F.rpad(F.substring(F.regexp_extract(s, _FRACTION_PATTERN, 1), 1, 3), 3, "0")
    sec = F.concat(seconds, F.lit("."), millis).cast("decimal(8,3)")
    ts = F.try_make_timestamp_ltz(
        F.substring(s, 1, 4).cast("int"), F.substring(s, 6, 2).cast("int"),
        F.substring(s, 9, 2).cast("int"), F.substring(s, 12, 2).cast("int"),
        F.substring(s, 15, 2).cast("int"), sec, zone)
    return F.when(valid, ts)


def parse_alert_time(text: Column | str) -> Column:
    """Alert times: ``yyyy-MM-dd HH:mm:ss.SSS`` or ISO-8601; no offset means UTC."""
    return parse_iso_instant(text, default_zone="UTC")


def truncate_to_millis(ts: Column | str) -> Column:
    """Drop sub-millisecond digits of a timestamp."""
    return F.date_trunc("millisecond", _col(ts))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_name(day: Column | str) -> Column:
    """Daily archive partition name ``calls-yyyy.MM.dd`` for a date column."""
    return F.concat(F.lit("calls-"), F.date_format(_col(day), "yyyy.MM.dd"))


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    step = F.lit(int(seconds) * 1_000_000)
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, step))


def utc_instant(text: str) -> Column:
    """A timestamp literal for UTC wall-clock text such as ``2026-03-25 00:00:00``."""
    return F.lit(parse_utc(text))


def parse_utc(text: str) -> datetime:
    """Python UTC datetime for ``yyyy-MM-dd[ HH:mm:ss[.fff]]`` text."""
    value = datetime.fromisoformat(text.strip().replace(" ", "T"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


INTERVAL_SECONDS = {
    "1m": 60, "5m": 300, "10m": 600, "30m": 1800,
    "1h": 3600, "3h": 10800, "12h": 43200, "1d": 86400,
}


def auto_interval_seconds(start: datetime, end: datetime, max_buckets: int = 1000) -> int:
    """Smallest of 1m, 5m, 10m, 30m, 1h, 3h, 12h, 1d giving at most ``max_buckets``.

    Buckets are counted from the one holding ``start`` to the one holding
    ``end``, aligned to the epoch.
    """
    lo = int(start.timestamp() * 1_000_000)
    hi = int(end.timestamp() * 1_000_000)
    for seconds in sorted(INTERVAL_SECONDS.values()):
        step = seconds * 1_000_000
        if (hi // step) - (lo // step) + 1 <= max_buckets:
            return seconds
    return INTERVAL_SECONDS["1d"]


def bucket_count(start: datetime, end: datetime, seconds: int) -> int:
    """Number of epoch-aligned buckets from the one holding start to end's."""
    step = seconds * 1_000_000
    lo = int(start.timestamp() * 1_000_000)
    hi = int(end.timestamp() * 1_000_000)
    return (hi // step) - (lo // step) + 1


def first_bucket_micros(start: datetime, seconds: int) -> int:
    step = seconds * 1_000_000
    return (int(start.timestamp() * 1_000_000) // step) * step
