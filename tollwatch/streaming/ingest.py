"""Streaming ingest of dropped call files.

The file source remembers consumed files in the query checkpoint, so after a
stop the query resumes with the next unread file: nothing is lost or read
twice.  ``current_timestamp()`` in a streaming plan is the micro-batch's own
clock, recorded in the offset log, so a replayed batch gets the same ingest
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollwatch.operators.ingest import clean_call_cells, ingest_call_lines
from tollwatch.sinks.topic import ISO_MILLIS_Z, encode_calls
from tollwatch.sources.call_files import stream_call_files
from tollwatch.sources.legacy_files import stream_legacy_files
from tollwatch.streaming.changelog import write_batch
from tollwatch.streaming.runner import fan_out, start_foreach_batch


def count_calls(rows: DataFrame) -> DataFrame:
    """Per file name its lines and calls; ``rows`` still hold their marked headers."""
    return rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"),
                                         F.count(F.when(~F.col("is_header"), 1)).alias("calls"))


def without_headers(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col("is_header")).drop("is_header")


def _sink(out_root: str, publish: bool):
    def calls(batch: DataFrame, batch_id: int) -> None:
        write_batch(without_headers(batch), f"{out_root}/calls", batch_id)

    def ledger(batch: DataFrame, batch_id: int) -> None:
        write_batch(count_calls(batch), f"{out_root}/ledger", batch_id)

    def topic(batch: DataFrame, batch_id: int) -> None:
        messages = encode_calls(without_headers(batch).withColumn("kafka_timestamp", F.col("ingest_timestamp")),
                                keep=["ingest_timestamp"])
        write_batch(messages.withColumnRenamed("ingest_timestamp", "timestamp"),
                    f"{out_root}/topic", batch_id)

    return fan_out([calls, ledger, topic] if publish else [calls, ledger])


def start_line_ingest(lines: DataFrame, out_root: str, checkpoint: str, publish: bool = True,
                      trigger: str | None = "availableNow"):
    """Ingest a stream of call-file lines (``line_id, file_name, line``).

    Writes typed calls to ``out_root/calls``, a per-batch ledger of consumed
    files to ``out_root/ledger`` and, with ``publish``, keyed JSON call
    messages to ``out_root/topic``.
    """
    return start_foreach_batch(ingest_call_lines(lines, mark_headers=True), _sink(out_root, publish),
                               checkpoint, trigger)


def start_file_ingest(spark, folder: str, out_root: str, checkpoint: str,
                      max_files_per_trigger: int = 1, publish: bool = True,
                      trigger: str | None = "5 seconds"):
    """Watch ``folder`` for new ``*.csv`` call files and ingest each as it lands."""
    cells = stream_call_files(spark, folder, max_files_per_trigger)
    calls = clean_call_cells(cells, keep=["file_name"], mark_headers=True)
    return start_foreach_batch(calls, _sink(out_root, publish), checkpoint, trigger)


def read_ingested(spark, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/calls").drop("batch_id")


def encode_legacy_calls(calls: DataFrame) -> DataFrame:
    """Legacy calls as unkeyed JSON topic messages (caller, called, timestamp)."""
    value = F.to_json(F.struct("caller", "called", F.col("call_time").alias("timestamp")),
                      {"timestampFormat": ISO_MILLIS_Z, "timeZone": "UTC"})
    return calls.select(F.lit(None).cast("binary").alias("key"),
                        value.cast("binary").alias("value"))


def start_legacy_ingest(spark, folder: str, out_root: str, checkpoint: str,
                        delete_after_read: bool = False, trigger: str | None = "5 seconds"):
    """Old three-column call files: publish each call and append it to its daily index.

    Daily indexes are append-only partitions by ``day_name`` (one batch's rows
    per ``batch_id``); input files stay in place unless ``delete_after_read``.
    """
    calls = stream_legacy_files(spark, folder, delete_after_read)

    def daily_index(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_root}/index", batch_id, ("day_name",))

    def topic(batch: DataFrame, batch_id: int) -> None:
        write_batch(encode_legacy_calls(batch), f"{out_root}/topic", batch_id)

    return start_foreach_batch(calls, fan_out([daily_index, topic]), checkpoint, trigger)
