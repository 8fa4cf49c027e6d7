"""Streams over tables of several files, and results without rows."""

import pytest
from pyspark.sql import functions as F
from tollwatch.functions.times import parse_iso_instant
from tollwatch.sources.tables import read_table, stream_table
from tollwatch.sources.topic import decode_calls


@pytest.fixture()
def split_tables(spark, sf0001, tmp_dir):
    for name in ("call_records", "alert_messages", "alert_store", "rule_specs"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{tmp_dir}/{name}.parquet")
    return tmp_dir


def _rows(df):
    return sorted(map(str, df.drop("processing_time").collect()))


def test_stream_reads_every_file(spark, sf0001, split_tables, tmp_dir):
    for folder in (sf0001, split_tables):
        query = stream_table(spark, folder, "call_records").writeStream.format("memory").queryName(
            "seen").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table("seen").count() == read_table(spark, sf0001, "call_records").count()


def test_only_json_objects_and_real_seconds(spark):
    # Payloads made up for this test.
    values = ['{"tenant": "a"}', "{'tenant': 'a'}", '{"tenant": "a"} junk', "[]", None]
    records = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string")
    records = records.select("partition", "offset", F.col("value").cast("binary").alias("value"),
                             F.current_timestamp().alias("timestamp"), F.lit(None).cast("binary").alias("key"),
                             F.lit("calls").alias("topic"))
    assert decode_calls(records).count() == 1
    times = spark.createDataFrame([("2026-03-29T10:00:60Z",), ("2026-03-29T10:00:59Z",)], "t string")
    assert [r[0] is None for r in times.select(parse_iso_instant("t")).collect()] == [True, False]
