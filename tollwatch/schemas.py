"""Record shapes used across the pipeline.

Call files are positional: a line's cells map to ``CALL_FILE_COLUMNS`` in
order, whatever a header line says.  Every stage after parsing uses names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen positional cells of a call file line, in file order.
CALL_FILE_COLUMNS = [
    "tenant", "val_euro", "duration", "economicUnitValue", "other_party_country",
    "routing_dest", "service_type__desc", "op35", "carrier_in", "carrier_out",
    "selling_dest", "raw_caller_number", "raw_called_number", "paese_destinazione",
    "event_timestamp", "xdrid",
]

# Reading files with every cell as text keeps leading zeros and lets the
# typing step decide what a bad cell becomes.
CALL_FILE_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in CALL_FILE_COLUMNS])

_TYPES = {
    "val_euro": T.DoubleType(),
    "duration": T.IntegerType(),
    "economicUnitValue": T.DoubleType(),
    "event_timestamp": T.TimestampType(),
}

# Column order of a typed call as it travels on the call topic / archive.
CALL_COLUMNS = [
    "xdrid", "tenant", "val_euro", "duration", "economicUnitValue",
    "other_party_country", "routing_dest", "service_type__desc", "op35",
    "carrier_in", "carrier_out", "selling_dest", "raw_caller_number",
    "raw_called_number", "paese_destinazione", "event_timestamp",
]
CALL_META_COLUMNS = ["event_type", "kafka_timestamp", "ingest_timestamp"]

CALL_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in CALL_COLUMNS]
    + [T.StructField("event_type", T.StringType(), True),
       T.StructField("kafka_timestamp", T.TimestampType(), True),
       T.StructField("ingest_timestamp", T.TimestampType(), True)])

# Descriptive call columns (text) that window rules summarise with MAX.
CALL_TEXT_COLUMNS = [
    "xdrid", "tenant", "other_party_country", "routing_dest", "service_type__desc",
    "op35", "carrier_in", "carrier_out", "selling_dest", "raw_caller_number",
    "raw_called_number", "paese_destinazione",
]

# An alert as rules emit it.
ALERT_COLUMNS = [
    "xdrid", "tenant", "val_euro", "duration", "raw_caller_number",
    "raw_called_number", "timestamp", "event_time", "carrier_in", "carrier_out",
    "selling_dest", "rule_name",
]
ALERT_SCHEMA = T.StructType([
    T.StructField("xdrid", T.StringType()),
    T.StructField("tenant", T.StringType()),
    T.StructField("val_euro", T.DoubleType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("raw_caller_number", T.StringType()),
    T.StructField("raw_called_number", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("carrier_in", T.StringType()),
    T.StructField("carrier_out", T.StringType()),
    T.StructField("selling_dest", T.StringType()),
    T.StructField("rule_name", T.StringType()),
])

# The keyed alert table: money as decimal(10,2) plus the first store time.
STORED_ALERT_COLUMNS = [
    "xdrid", "tenant", "val_euro", "duration", "raw_caller_number",
    "raw_called_number", "timestamp", "event_time", "processing_time",
    "carrier_in", "carrier_out", "selling_dest", "rule_name",
]
STORED_ALERT_SCHEMA = T.StructType([
    T.StructField("xdrid", T.StringType(), False),
    T.StructField("tenant", T.StringType()),
    T.StructField("val_euro", T.DecimalType(10, 2)),
    T.StructField("duration", T.IntegerType()),
    T.StructField("raw_caller_number", T.StringType()),
    T.StructField("raw_called_number", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("processing_time", T.TimestampType()),
    T.StructField("carrier_in", T.StringType()),
    T.StructField("carrier_out", T.StringType()),
    T.StructField("selling_dest", T.StringType()),
    T.StructField("rule_name", T.StringType(), False),
])

# Column limits of the keyed alert table (characters).
ALERT_LENGTH_LIMITS = {
    "xdrid": 36,
    "raw_caller_number": 20,
    "raw_called_number": 20,
    "rule_name": 100,
    "tenant": 50,
    "carrier_in": 50,
    "carrier_out": 50,
    "selling_dest": 50,
}

# A per-window caller alert (the top-callers rule and its keyed table).
WINDOW_ALERT_COLUMNS = [
    "rule", "caller", "distinct_called_count", "tenant", "val_euro", "duration",
    "economicUnitValue", "other_party_country", "routing_dest",
    "service_type__desc", "carrier_in", "carrier_out", "selling_dest",
    "paese_destinazione", "xdrid", "window_start", "window_end",
]

# Records of a topic, with the columns Spark's Kafka source produces.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# The old three-column call file.
LEGACY_FILE_TEXT_SCHEMA = T.StructType([
    T.StructField("caller", T.StringType()),
    T.StructField("called", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])
