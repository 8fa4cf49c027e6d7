"""Fraud-rule jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; nothing
is computed until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollwatch.operators import rules as R
from tollwatch.operators import screening as S
from tollwatch.operators import windows as W
from tollwatch.operators.bursts import bursts_in_any_span as bursts_of
from tollwatch.operators.incidents import fraud_incidents as incidents_of
from tollwatch.operators.late import late_calls
from tollwatch.operators.reports import flagged_window_profile as flagged_profile
from tollwatch.session import use_utc
from tollwatch.sources.tables import read_calls, read_table


def high_frequency_caller_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """More than 10 distinct called numbers by one caller in a 10-minute window."""
    return R.high_frequency_caller(read_calls(spark, tables_dir))


def top_caller_window_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """More than 3 distinct numbers in 2 minutes, with count and window bounds."""
    return R.top_callers(read_calls(spark, tables_dir))


def high_frequency_hopping_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-minute windows starting every 5 minutes, more than 10 distinct numbers."""
    return R.high_frequency_hopping(read_calls(spark, tables_dir))


def premium_destination_burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium destinations (selling_dest ending in ``_PREM``) dialled in bursts:
    more than 5 distinct numbers in a 5-minute window."""
    rule = R.Rule(R.PREMIUM_BURST, "tumbling", where=F.col("selling_dest").endswith("_PREM"),
                  window_seconds=300, min_distinct_exclusive=5)
    return R.apply_rule(read_calls(spark, tables_dir), rule)


def simple_copy_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``simple_copy_rule`` alert per call with a call time."""
    return R.simple_copy(read_calls(spark, tables_dir))


def simple_copy_broker_time_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per call, both alert times taken from broker time."""
    return R.simple_copy(read_calls(spark, tables_dir), time="broker")


def rule_set_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current enabled rule of ``rule_specs`` over the calls, one alert stream.

    Rule filters are evaluated with the session clock in UTC.
    """
    use_utc(spark)
    rules = R.rules_from_specs(read_table(spark, tables_dir, "rule_specs"))
    return R.apply_rules_shared(read_calls(spark, tables_dir), rules)


def distinct_called_per_caller_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and exact distinct called numbers per caller and 10-minute window."""
    return W.distinct_called_per_caller_window(read_calls(spark, tables_dir), 600)


def approx_distinct_called_per_caller_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based estimate of distinct called numbers per caller and window."""
    return W.approx_distinct_called_per_caller_window(read_calls(spark, tables_dir), 600)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and callers per candidate threshold 1..30 for 2- and 10-minute windows."""
    return W.threshold_sweep(read_calls(spark, tables_dir), [2, 10], range(1, 31))


def top_callers_by_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 callers with the most calls over all the traffic."""
    return S.top_callers_by_calls(read_calls(spark, tables_dir), 20)


def duration_quantiles_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile call duration per outbound carrier."""
    return S.duration_quantiles(read_calls(spark, tables_dir), "carrier_out")


def late_calls_under_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls a 10-minute streaming rule would drop: they arrive (by broker time,
    in 5-second micro-batches) after their window closed under the 5-second
    watermark."""
    return late_calls(read_calls(spark, tables_dir), 600, 5, 5, "kafka_timestamp")


def flagged_window_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute inside each window the 10-minute high-frequency rule flags:
    calls and distinct called numbers, for analysts triaging alerts."""
    return flagged_profile(read_calls(spark, tables_dir), 600, 10, 60)


def fraud_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One case per burst: a caller's overlapping flagged windows, with all calls in them."""
    return incidents_of(read_calls(spark, tables_dir))


def bursts_in_any_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """More than 10 distinct numbers within any 10 minutes, also across the edges of windows."""
    return bursts_of(read_calls(spark, tables_dir))


def rule_version_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per caller under the newest version of each changed rule and the one before.

    Rule filters are evaluated with the session clock in UTC.
    """
    use_utc(spark)
    changed = R.changed_rules(read_table(spark, tables_dir, "rule_specs"))
    return R.compare_rule_versions(read_calls(spark, tables_dir), changed)
