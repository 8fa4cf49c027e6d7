"""Encoding calls and alerts as topic messages, and writing them.

Messages use the columns Spark's Kafka sink expects (``key``, ``value``).
Times are written in UTC whatever the session zone is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollwatch.schemas import ALERT_COLUMNS, CALL_COLUMNS

ISO_MILLIS_Z = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
SQL_MILLIS = "yyyy-MM-dd HH:mm:ss.SSS"


def encode_calls(calls: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Keyed JSON messages for the call topic.

    ``key`` is the xdrid as UTF-8 (NULL when missing).  ``value`` holds the
    call columns under their names, the ingest time under ``@timestamp``,
    and leaves NULL columns out.  Columns named in ``keep`` pass through
    (for example a broker time to write as the record timestamp).
    """
    fields = [F.col(c) for c in CALL_COLUMNS] + [
        F.col("event_type"), F.col("kafka_timestamp"),
        F.col("ingest_timestamp").alias("@timestamp")]
    value = F.to_json(F.struct(*fields), {"timestampFormat": ISO_MILLIS_Z, "timeZone": "UTC",
                                          "ignoreNullFields": "true"})
    return calls.select(F.col("xdrid").cast("binary").alias("key"),
                        value.cast("binary").alias("value"), *keep)


def encode_alerts(alerts: DataFrame, time_format: str = "iso") -> DataFrame:
    """Unkeyed JSON messages for the alert topic, NULL fields written as null.

    ``time_format`` is ``"iso"`` (ISO-8601 UTC with milliseconds and 'Z') or
    ``"sql"`` (``yyyy-MM-dd HH:mm:ss.SSS``, UTC).
    """
    fmt = {"iso": ISO_MILLIS_Z, "sql": SQL_MILLIS}[time_format]
    value = F.to_json(F.struct(*[F.col(c) for c in ALERT_COLUMNS]),
                      {"timestampFormat": fmt, "timeZone": "UTC", "ignoreNullFields": "false"})
    return alerts.select(F.lit(None).cast("binary").alias("key"),
                         value.cast("binary").alias("value"))


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str,
                checkpoint: str | None = None):
    """Write messages to Kafka (batch, or a started stream if ``messages`` streams)."""
    if messages.isStreaming:
        return (messages.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
    return None


def write_topic_table(messages: DataFrame, path: str, topic: str, batch_id: int = 0) -> None:
    """Append messages to a Parquet topic copy as one idempotent batch.

    Each batch owns its ``batch_id`` partition and overwrites only that one,
    so writing the same batch again leaves the copy unchanged.
    """
    (messages.withColumn("topic", F.lit(topic)).withColumn("batch_id", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
