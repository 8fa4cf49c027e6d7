"""Dashboard panel jobs with the dashboards' configured ranges and filters.

Alert panels read the keyed alert table and filter on ``event_time``.  Call
panels read the daily call archive and bucket on ``ingest_timestamp``; the
archive is restricted to the days of the panel range before it is built,
which is exact (a day's archive depends only on that day) and lets the time
filter reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollwatch.functions.times import auto_interval_seconds, parse_utc
from tollwatch.operators import reports as P
from tollwatch.operators.archive import archive_calls
from tollwatch.sources.tables import read_calls, read_table

# Alert dashboard range (inclusive) and its detail-table filters.
ALERT_RANGE = (parse_utc("2026-03-25 00:00:00"), parse_utc("2026-03-29 23:59:59.999"))
DETAIL_FILTERS = {"carrier_in": "", "carrier_out": "CR00_ALTAIR", "selling_dest": "SD_IT_STD"}
# Call dashboard range (inclusive).
CALL_RANGE = (parse_utc("2026-03-24 00:00:00"), parse_utc("2026-03-31 23:59:59.999"))
HOURLY = 3600
MEASURES = ["val_euro", "duration"]


def _alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_store")


def _archive_in_range(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Archive rows of the call range's days, carrying only ``columns``."""
    start, end = CALL_RANGE
    return archive_calls(read_calls(spark, tables_dir), days=(start.date(), end.date()),
                         columns=columns)


def top5_carrier_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five inbound carriers with most alerts in the dashboard range."""
    return P.top_values(_alerts(spark, tables_dir), "carrier_in", *ALERT_RANGE, k=5)


def top5_carrier_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five outbound carriers with most alerts in the dashboard range."""
    return P.top_values(_alerts(spark, tables_dir), "carrier_out", *ALERT_RANGE, k=5)


def top5_selling_dest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five selling destinations with most alerts in the dashboard range."""
    return P.top_values(_alerts(spark, tables_dir), "selling_dest", *ALERT_RANGE, k=5)


def alert_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest 100 alerts in the dashboard range, no filter set."""
    return P.alert_details(_alerts(spark, tables_dir), *ALERT_RANGE, limit=100)


def alert_details_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest 100 alerts on one outbound carrier and selling destination."""
    return P.alert_details(_alerts(spark, tables_dir), *ALERT_RANGE, limit=100, **DETAIL_FILTERS)


def value_duration_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly summed call value and duration, empty hours included."""
    return P.value_duration_over_time(_archive_in_range(spark, tables_dir, MEASURES),
                                      *CALL_RANGE, HOURLY)


def summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly calls, total and mean value, total and mean duration."""
    return P.summary_statistics(_archive_in_range(spark, tables_dir, MEASURES), *CALL_RANGE,
                                HOURLY)


def dense_date_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per automatically sized bucket, empty buckets included."""
    return P.date_histogram(_archive_in_range(spark, tables_dir, []), *CALL_RANGE, "auto")


def _auto() -> int:
    return auto_interval_seconds(*CALL_RANGE)


def value_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket, the ten destination countries with most calls and their value."""
    calls = _archive_in_range(spark, tables_dir, ["val_euro", "paese_destinazione"])
    return P.value_by(calls, "paese_destinazione", *CALL_RANGE, _auto(), k=10)


def value_by_carrier_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket, the ten outbound carriers with most calls and their value."""
    calls = _archive_in_range(spark, tables_dir, ["val_euro", "carrier_out"])
    return P.value_by(calls, "carrier_out", *CALL_RANGE, _auto(), k=10)


def value_by_routing_dest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket, the ten routing destinations with most calls and their value."""
    calls = _archive_in_range(spark, tables_dir, ["val_euro", "routing_dest"])
    return P.value_by(calls, "routing_dest", *CALL_RANGE, _auto(), k=10)


def value_by_country_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country breakdown padded with zero-count countries: ten series per bucket."""
    calls = _archive_in_range(spark, tables_dir, ["val_euro", "paese_destinazione"])
    return P.value_by_dense(calls, "paese_destinazione", *CALL_RANGE, _auto(), k=10)


def alert_rate_per_tenant_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per 1,000 calls for each tenant and day: which operator's traffic
    makes the rules fire disproportionately."""
    return P.alert_rate_per_day(_alerts(spark, tables_dir), read_calls(spark, tables_dir), "tenant")
