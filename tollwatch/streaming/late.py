"""Setting aside, on a stream, the calls a window rule drops as late.

Spark's state store drops rows for windows that already closed but only
reports how many.  This query runs beside the rule on the same source and
applies the same test itself: micro-batch ``N`` uses the watermark
``max(event time of batches before N) - delay``, and its rows whose window
ended at or before it are written to ``out_root/late``.

Each batch records the running maximum event time under ``out_root/marks``,
so the next batch reads one small file (its predecessor's mark) however
long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollwatch.functions.times import bucket_start
from tollwatch.streaming.changelog import path_exists, write_batch
from tollwatch.streaming.runner import start_foreach_batch


def start_late_call_splitter(calls: DataFrame, out_root: str, checkpoint: str,
                             window_seconds: int = 600, delay_seconds: int = 5,
                             trigger: str | None = "availableNow"):
    """Write each micro-batch's late calls (and its greatest call time)."""
    marks_path = f"{out_root}/marks"

    def previous_max(spark, batch_id: int):
        previous = f"{marks_path}/batch_id={int(batch_id) - 1}"
        if path_exists(spark, previous):
            return spark.read.parquet(previous).agg(F.max("max_event")).first()[0]
        if path_exists(spark, marks_path):
            return (spark.read.parquet(marks_path)
                    .where(F.col("batch_id") < F.lit(int(batch_id)))
                    .agg(F.max("max_event")).first()[0])
        return None

    def split(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("event_timestamp").isNotNull())
        watermark = previous_max(spark, batch_id)
        if watermark is not None:
            window_end = F.timestamp_micros(
                F.unix_micros(bucket_start("event_timestamp", window_seconds))
                + F.lit(window_seconds * 1_000_000))
            limit = F.lit(watermark) - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
            late = (rows.withColumn("window_end", window_end)
                    .withColumn("watermark", limit)
                    .where(F.col("window_end") <= F.col("watermark")))
            write_batch(late, f"{out_root}/late", batch_id)
        running = rows.agg(F.max("event_timestamp").alias("m")).select(
            F.greatest(F.col("m"), F.lit(watermark).cast("timestamp")).alias("max_event"))
        write_batch(running, marks_path, batch_id)

    return start_foreach_batch(calls, split, checkpoint, trigger)
