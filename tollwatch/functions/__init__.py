"""Column expressions shared by sources, operators and reports."""
from tollwatch.functions.times import (
    bucket_start,
    day_name,
    parse_alert_time,
    parse_iso_instant,
    truncate_to_millis,
    utc_day,
    utc_instant,
)

__all__ = [
    "bucket_start", "day_name",
    "parse_alert_time", "parse_iso_instant", "truncate_to_millis", "utc_day",
    "utc_instant",
]
