"""Streaming jobs: stream equals batch over closed windows, restarts, replays."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from tollwatch.functions.times import bucket_start
from tollwatch.operators import rules as R

MONEY = ("val_euro", "economicUnitValue")


def _closed(df, calls, size=600, end_col=None, time_col="event_time"):
    """Batch rows whose window ends at or before the greatest call time minus 5 s."""
    horizon = calls.agg(F.max("event_timestamp")).first()[0]
    end = F.col(end_col) if end_col else F.timestamp_micros(
        F.unix_micros(bucket_start(time_col, size)) + F.lit(size * 1_000_000))
    return df.where(F.unix_micros(end) <= F.unix_micros(F.lit(horizon)) - F.lit(5_000_000))


def _same(got, want, floats=MONEY):
    gc, g = spark_rows(got)
    wc, w = spark_rows(want)
    assert_same_rows(gc, g, wc, w, floats)
    return len(g)


def _ordered_files(spark, calls, folder, n):
    """Write calls in ascending event-time order as n files; return their paths, oldest first."""
    (calls.where(F.col("event_timestamp").isNotNull())
     .repartitionByRange(n, "event_timestamp").sortWithinPartitions("event_timestamp")
     .write.mode("overwrite").parquet(folder))
    return [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet")]


def _deliver(files, folder, first_index):
    os.makedirs(folder, exist_ok=True)
    for i, path in enumerate(files, start=first_index):
        target = os.path.join(folder, f"calls-{i:03d}.parquet")
        shutil.copyfile(path, target)
        os.utime(target, (1_000_000 + i * 10, 1_000_000 + i * 10))


def test_rule_versions_get_their_own_checkpoints():
    a = R.Rule("high_frequency_caller", "tumbling", window_seconds=600, min_distinct_exclusive=10)
    b = R.Rule("high_frequency_caller", "tumbling", window_seconds=600, min_distinct_exclusive=12,
               version=2)
    assert a.checkpoint_name != b.checkpoint_name
    names = {R.Rule(n).checkpoint_name for n in ("night calls", "night_calls", "night/calls", "night+20calls")}
    assert len(names) == 4 and not any("/" in n for n in names)
