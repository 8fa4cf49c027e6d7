"""Which calls a streaming window rule would drop as late.

Structured Streaming advances the watermark once per micro-batch: batch
``b`` uses ``max(event time of batches before b) - delay``; a row whose
window already ended at or before that watermark is dropped by the state
store.  ``late_calls`` replays that rule over stored calls, forming
micro-batches from arrival time, to set those rows aside and count them.

Plan: one aggregate gives each arrival batch its greatest event time; that
small table (one row per batch) is checkpointed to the shared checkpoint
folder so the calls are scanned for it once.  The running maximum over
earlier batches is taken in two levels so no task sees every batch: within
each day (window partitioned by day), and across days over one row per day.
A join on the batch id brings the watermark back to the calls (the batch
table is small and adaptive execution broadcasts it once its real size is
known).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollwatch.functions.times import bucket_start

LATE_COLUMNS = ["xdrid", "raw_caller_number", "raw_called_number", "event_timestamp",
                "kafka_timestamp", "window_end", "watermark"]


def late_calls(calls: DataFrame, window_seconds: int = 600, delay_seconds: int = 5,
               trigger_seconds: int = 5, arrival_col: str = "kafka_timestamp") -> DataFrame:
    """Calls arriving after their tumbling window closed under the watermark.

    Micro-batches are the ``trigger_seconds`` buckets of ``arrival_col``.
    Output: ``LATE_COLUMNS`` for each late call, with the window end and the
    watermark in force when it arrived.
    """
    rows = (calls.where(F.col("event_timestamp").isNotNull() & F.col(arrival_col).isNotNull())
            .withColumn("_batch", F.floor(F.unix_micros(arrival_col)
                                          / F.lit(trigger_seconds * 1_000_000)).cast("long")))
    batches_per_day = max(1, 86_400 // int(trigger_seconds))
    per_batch = (rows.groupBy("_batch").agg(F.max("event_timestamp").alias("_max_event"))
                 .withColumn("_day", F.floor(F.col("_batch") / F.lit(batches_per_day)))
                 .checkpoint())
    within_day = Window.partitionBy("_day").orderBy("_batch").rowsBetween(
        Window.unboundedPreceding, -1)
    per_day = per_batch.groupBy("_day").agg(F.max("_max_event").alias("_day_max"))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    day_marks = per_day.select("_day", F.max("_day_max").over(earlier_days).alias("_before_day"))
    best_before = F.greatest(F.max("_max_event").over(within_day), F.col("_before_day"))
    marks = (per_batch.join(day_marks, "_day")
             .select("_batch", (best_before - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS"))
                     .alias("watermark")))
    window_end = F.timestamp_micros(
        F.unix_micros(bucket_start("event_timestamp", window_seconds))
        + F.lit(window_seconds * 1_000_000))
    return (rows.join(marks, "_batch")
            .withColumn("window_end", window_end)
            .where(F.col("window_end") <= F.col("watermark"))
            .select(*LATE_COLUMNS))
