"""Call topic records: reading them and decoding their JSON payloads.

Records have the columns Spark's Kafka source produces (key, value, topic,
partition, offset, timestamp).  The same decoder serves a live Kafka stream
and an offline Parquet copy of a topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollwatch.functions.numbers import lenient_double, lenient_int
from tollwatch.functions.times import parse_iso_instant
from tollwatch.schemas import ALERT_COLUMNS, CALL_COLUMNS

# Payload fields the decoder knows; everything else in a message is ignored.
PAYLOAD_TEXT_FIELDS = CALL_COLUMNS + ["event_type", "@timestamp"]
END_MARK = "_end_of_message"


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "earliest", stream: bool = True,
                     options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    return (reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .options(**(options or {}))
            .load())


def read_topic_table(spark: SparkSession, path: str, stream: bool = False,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic copy stored as Parquet with Kafka's record columns."""
    if not stream:
        return spark.read.parquet(path)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _with_payload(records: DataFrame, fields: list[str], **named: str | Column) -> DataFrame:
    """``named`` columns of the records and ``p``, the text fields of their JSON object.

    The JSON parser stops after the first value it finds, so text after an
    object would go unnoticed.  The value is therefore parsed as the first of
    two array elements, and counts only if the second one, an end mark, follows
    at once.  Anything but one JSON object has no row.  Exploding a list of
    one keeps the optimizer from parsing once for each field.
    """
    ddl = ", ".join(f"`{c}` STRING" for c in [*fields, END_MARK])
    listed = F.concat(F.lit("["), F.col("value").cast("string"), F.lit(f',{{"{END_MARK}":""}}]'))
    parsed = F.from_json(listed, f"array<struct<{ddl}>>".replace("` STRING", "`: STRING"),
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    only = F.transform(F.array(parsed), lambda two: F.when(
        (F.size(two) == 2) & F.get(two, F.lit(1))[END_MARK].isNotNull(), F.get(two, F.lit(0))))
    return (records.where(F.col("value").cast("string").rlike(r"^\s*\{"))
            .select(*[(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in named.items()],
                    F.explode(only).alias("p"))
            .where(F.col("p").isNotNull()))


def decode_calls(records: DataFrame, default_zone: str = "UTC") -> DataFrame:
    """Typed call rows from call topic records.

    Fields match by exact, case-sensitive name; unknown fields are ignored;
    missing or null fields give NULL.  Numbers may come as JSON numbers or
    numeric text; bad values become NULL without losing the rest of the row.
    Times are ISO-8601 (no offset means ``default_zone``).  ``kafka_timestamp``
    is the record's broker time, never the payload field of that name.
    Records with no value, non-objects and objects where no known field
    parses are skipped.  Redelivered records stay (one row per record).
    """
    p = _with_payload(records, PAYLOAD_TEXT_FIELDS, partition="partition", offset="offset",
                      kafka_timestamp="timestamp")
    typed = {c: F.col(f"p.`{c}`") for c in CALL_COLUMNS}
    typed["val_euro"] = lenient_double(typed["val_euro"], thousands=False)
    typed["economicUnitValue"] = lenient_double(typed["economicUnitValue"], thousands=False)
    typed["duration"] = lenient_int(typed["duration"])
    typed["event_timestamp"] = parse_iso_instant(typed["event_timestamp"], default_zone)
    typed["event_type"] = F.col("p.event_type")
    typed["ingest_timestamp"] = parse_iso_instant(F.col("p.`@timestamp`"), default_zone)
    out = p.select("partition", "offset", *[typed[c].alias(c) for c in CALL_COLUMNS],
                   typed["event_type"].alias("event_type"), "kafka_timestamp",
                   typed["ingest_timestamp"].alias("ingest_timestamp"))
    known = CALL_COLUMNS + ["event_type", "ingest_timestamp"]
    return out.where(F.coalesce(*[F.col(c).cast("string") for c in known]).isNotNull())


def decode_alerts(records: DataFrame) -> DataFrame:
    """Alert rows from alert-topic records, shaped like arriving alert messages.

    The 12 alert fields are read leniently (missing or bad fields give
    NULL); both times stay text so the loader parses either time format;
    ``alert_offset`` is the record offset and ``received_at`` its broker time.
    Records whose value is not a JSON object are skipped.
    """
    rows = _with_payload(records, ALERT_COLUMNS, alert_offset="offset", received_at="timestamp")
    typed = {c: F.col(f"p.{c}") for c in ALERT_COLUMNS}
    typed["val_euro"] = lenient_double(typed["val_euro"], thousands=False)
    typed["duration"] = lenient_int(typed["duration"])
    out = rows.select("alert_offset", *[typed[c].alias(c) for c in ALERT_COLUMNS], "received_at")
    return out.where(F.coalesce(*[F.col(c).cast("string") for c in ALERT_COLUMNS]).isNotNull())
