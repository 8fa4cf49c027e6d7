"""Dashboard queries over the alert table and the call archive.

Time ranges are inclusive at both ends.  Buckets are epoch-aligned in UTC.
Dense series get their empty buckets from a generated bucket grid that is
unioned into the aggregation (no join): grid rows count as zero calls.
Top-k answers have a total order (count, then the value, NULLs last) so
results are reproducible.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollwatch.functions.times import (
    auto_interval_seconds,
    bucket_count,
    bucket_start,
    first_bucket_micros,
    utc_day,
)
from tollwatch.operators.windows import caller_window_summary


def in_time_range(df: DataFrame, column: str, start: datetime, end: datetime) -> DataFrame:
    """Rows whose ``column`` lies in [start, end]; NULL times are outside."""
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def where_optional(df: DataFrame, **values: str | None) -> DataFrame:
    """Equality filters where an empty or missing value means "no filter".

    A set value keeps rows equal to it (case-sensitive; NULL fails).  An
    unset filter keeps every row, NULLs included.  Values are literals, never
    spliced into SQL text.
    """
    out = df
    for column, value in values.items():
        if value:
            out = out.where(F.col(column) == F.lit(value))
    return out


def top_values(alerts: DataFrame, dim: str, start: datetime, end: datetime, k: int = 5,
               time_col: str = "event_time") -> DataFrame:
    """The ``k`` values of ``dim`` with most alerts in the range (NULL is a value)."""
    counts = in_time_range(alerts, time_col, start, end).groupBy(dim).agg(
        F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col(dim).asc_nulls_last()).limit(k)


def alert_details(alerts: DataFrame, start: datetime, end: datetime, limit: int = 100,
                  carrier_in: str = "", carrier_out: str = "", selling_dest: str = "",
                  time_col: str = "event_time") -> DataFrame:
    """Newest ``limit`` alerts in the range after the optional filters."""
    rows = where_optional(in_time_range(alerts, time_col, start, end), carrier_in=carrier_in,
                          carrier_out=carrier_out, selling_dest=selling_dest)
    return rows.orderBy(F.col(time_col).desc(), F.col("xdrid").asc_nulls_last()).limit(limit)


def bucket_grid(spark: SparkSession, start: datetime, end: datetime, seconds: int) -> DataFrame:
    """Every bucket start from the bucket holding ``start`` to the one holding ``end``.

    Generated by ``spark.range``, so the grid is split across tasks.
    """
    n = bucket_count(start, end, seconds)
    first = first_bucket_micros(start, seconds)
    step = int(seconds) * 1_000_000
    return spark.range(0, n).select(
        F.timestamp_micros(F.lit(first) + F.col("id") * F.lit(step)).alias("bucket_start"))


def _bucketed(calls: DataFrame, start: datetime, end: datetime, seconds: int,
              time_col: str) -> DataFrame:
    return in_time_range(calls, time_col, start, end).withColumn(
        "bucket_start", bucket_start(time_col, seconds))


def dense_series(calls: DataFrame, start: datetime, end: datetime, seconds: int,
                 aggs: dict[str, Column], time_col: str = "ingest_timestamp") -> DataFrame:
    """Aggregates per bucket over the whole range, empty buckets included.

    ``aggs`` are aggregate expressions over call columns; grid rows carry
    NULL in every call column (and ``_call`` = NULL), so counts over
    ``_call`` and NULL-ignoring sums see nothing from them.
    """
    spark = calls.sparkSession
    rows = _bucketed(calls, start, end, seconds, time_col).withColumn("_call", F.lit(1))
    grid = bucket_grid(spark, start, end, seconds)
    padded = rows.unionByName(grid, allowMissingColumns=True)
    return padded.groupBy("bucket_start").agg(*[expr.alias(name) for name, expr in aggs.items()])


def value_duration_over_time(calls: DataFrame, start: datetime, end: datetime,
                             seconds: int = 3600, time_col: str = "ingest_timestamp") -> DataFrame:
    """Summed value and duration per bucket; 0 when a bucket has no value."""
    return dense_series(calls, start, end, seconds, {
        "sum_val_euro": F.coalesce(F.sum("val_euro"), F.lit(0.0)),
        "sum_duration": F.coalesce(F.sum(F.col("duration").cast("long")), F.lit(0)).cast("long"),
    }, time_col)


def summary_statistics(calls: DataFrame, start: datetime, end: datetime, seconds: int = 3600,
                       time_col: str = "ingest_timestamp") -> DataFrame:
    """Per bucket: calls, sum and mean value, sum and mean duration."""
    return dense_series(calls, start, end, seconds, {
        "calls": F.count("_call"),
        "sum_val_euro": F.coalesce(F.sum("val_euro"), F.lit(0.0)),
        "avg_val_euro": F.avg("val_euro"),
        "sum_duration": F.coalesce(F.sum(F.col("duration").cast("long")), F.lit(0)).cast("long"),
        "avg_duration": F.avg(F.col("duration").cast("double")),
    }, time_col)


def date_histogram(calls: DataFrame, start: datetime, end: datetime,
                   interval: int | str = "auto", time_col: str = "ingest_timestamp") -> DataFrame:
    """Calls per bucket, empty buckets included; ``auto`` picks the interval."""
    seconds = auto_interval_seconds(start, end) if interval == "auto" else int(interval)
    counts = dense_series(calls, start, end, seconds, {"calls": F.count("_call")}, time_col)
    return counts.select("bucket_start", F.lit(seconds).cast("long").alias("interval_seconds"),
                         "calls")


def _top_per_bucket(counts: DataFrame, dim: str, k: int) -> DataFrame:
    rank = Window.partitionBy("bucket_start").orderBy(F.col("calls").desc(), F.col(dim).asc())
    return (counts.withColumn("_rank", F.row_number().over(rank))
            .where(F.col("_rank") <= k).drop("_rank"))


def value_by(calls: DataFrame, dim: str, start: datetime, end: datetime, seconds: int,
             k: int = 10, time_col: str = "ingest_timestamp") -> DataFrame:
    """In each bucket, the ``k`` values of ``dim`` with most calls and their value.

    NULL values of ``dim`` are left out; buckets without calls give no rows.
    """
    counts = (_bucketed(calls, start, end, seconds, time_col).where(F.col(dim).isNotNull())
              .groupBy("bucket_start", dim)
              .agg(F.count(F.lit(1)).alias("calls"),
                   F.coalesce(F.sum("val_euro"), F.lit(0.0)).alias("sum_val_euro")))
    return _top_per_bucket(counts, dim, k).select("bucket_start", dim, "calls", "sum_val_euro")


def value_by_dense(calls: DataFrame, dim: str, start: datetime, end: datetime, seconds: int,
                   k: int = 10, time_col: str = "ingest_timestamp") -> DataFrame:
    """Like ``value_by`` but every bucket of the range shows min(k, terms) rows.

    Terms are the values seen anywhere in the range; a bucket lacking a term
    gets it with 0 calls.  Only the k smallest terms can ever enter a bucket's
    top k with zero calls, so only those are padded into each bucket.  The
    counts are checkpointed, so the calls are scanned once.
    """
    rows = _bucketed(calls, start, end, seconds, time_col).where(F.col(dim).isNotNull())
    counts = (rows.groupBy("bucket_start", dim)
              .agg(F.count(F.lit(1)).alias("calls"), F.sum("val_euro").alias("sum_val_euro"))
              .checkpoint())
    step = int(seconds) * 1_000_000
    bucket = F.explode(F.sequence(F.lit(0), F.lit(bucket_count(start, end, seconds) - 1)))
    padding = (counts.select(dim).distinct().orderBy(dim).limit(k).select(dim, bucket.alias("_nth"))
               .select(F.timestamp_micros(F.lit(first_bucket_micros(start, seconds))
                                          + F.col("_nth") * F.lit(step).cast("long")).alias("bucket_start"),
                       dim, F.lit(0).cast("long").alias("calls"),
                       F.lit(None).cast("double").alias("sum_val_euro")))
    counts = (counts.unionByName(padding).groupBy("bucket_start", dim)
              .agg(F.sum("calls").alias("calls"), F.sum("sum_val_euro").alias("sum_val_euro")))
    counts = counts.withColumn("sum_val_euro", F.coalesce("sum_val_euro", F.lit(0.0)))
    return _top_per_bucket(counts, dim, k).select("bucket_start", dim, "calls", "sum_val_euro")


def alert_rate_per_day(alerts: DataFrame, calls: DataFrame, by: str = "tenant") -> DataFrame:
    """Alerts per 1,000 calls for each ``by`` value and UTC day of the call time.

    Both sides are aggregated first and then combined by a union and one
    more grouping (no join), so NULL ``by`` values line up as a group of
    their own and days with calls but no alerts (or the reverse) stay.
    """
    per_alerts = (alerts.where(F.col("event_time").isNotNull())
                  .groupBy(by, utc_day("event_time").alias("day"))
                  .agg(F.count(F.lit(1)).alias("alerts"))
                  .withColumn("calls", F.lit(0).cast("long")))
    per_calls = (calls.where(F.col("event_timestamp").isNotNull())
                 .groupBy(by, utc_day("event_timestamp").alias("day"))
                 .agg(F.count(F.lit(1)).alias("calls"))
                 .withColumn("alerts", F.lit(0).cast("long")))
    both = per_alerts.unionByName(per_calls).groupBy(by, "day").agg(
        F.sum("calls").alias("calls"), F.sum("alerts").alias("alerts"))
    return both.select(by, "day", "calls", "alerts",
                       F.when(F.col("calls") > 0, F.col("alerts") * 1000.0 / F.col("calls"))
                       .alias("alerts_per_1000_calls"))


def flagged_window_profile(calls: DataFrame, window_seconds: int = 600, threshold: int = 10,
                           step_seconds: int = 60) -> DataFrame:
    """Minute-by-minute activity inside every window the high-frequency rule flags.

    For each flagged (caller, window): per ``step_seconds`` bucket, the calls
    and the exact distinct called numbers.  Calls are first reduced to
    (caller, window, step, called) counts with map-side combining; only
    those pre-aggregated rows meet the flagged windows, in a null-safe semi
    join (a NULL caller is a caller of its own), so a caller with a third
    of all calls never sends its raw calls through the join.
    """
    flagged = (caller_window_summary(calls, window_seconds)
               .where(F.col("distinct_called") > F.lit(int(threshold)))
               .select(F.col("raw_caller_number").alias("_caller"),
                       F.col("window.start").alias("_window")))
    pairs = (calls.where(F.col("event_timestamp").isNotNull())
             .select("raw_caller_number",
                     bucket_start("event_timestamp", window_seconds).alias("window_start"),
                     bucket_start("event_timestamp", step_seconds).alias("step_start"),
                     "raw_called_number")
             .groupBy("raw_caller_number", "window_start", "step_start", "raw_called_number")
             .agg(F.count(F.lit(1)).alias("_n")))
    kept = pairs.join(flagged, F.col("raw_caller_number").eqNullSafe(F.col("_caller"))
                      & (F.col("window_start") == F.col("_window")), "left_semi")
    return (kept.groupBy("raw_caller_number", "window_start", "step_start")
            .agg(F.sum("_n").alias("calls"), F.count("raw_called_number").alias("distinct_called")))
