"""Bursts in any span of time, however they fall on the clock.

Fixed windows halve a burst that crosses their edge, and hopping ones miss
those between two hops.  Here the span ends at each call in turn.  A called
number counts from its call until the span has passed or it is called again,
so a running sum of numbers that come and go is an exact distinct count.

The sum restarts in every slot of the clock that is one span long, with the
calls of the slot before it: no task holds more than two spans of one caller's
calls, and each call is read twice at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollwatch.operators.windows import CALLED, CALLER, EVENT_TIME


def bursts_in_any_span(calls: DataFrame, size_seconds: int = 600, threshold: int = 10) -> DataFrame:
    """Callers that reach more than ``threshold`` distinct numbers within ``size_seconds``.

    A span holds the calls up to and including its last one; a call exactly
    ``size_seconds`` earlier is outside.  One row per caller and slot in which
    such spans end: the first call over the limit, and the highest count with
    the first call that reached it.  A NULL caller counts as one caller, NULL
    called numbers and times don't count.
    """
    span = F.lit(size_seconds * 1_000_000)
    at = F.unix_micros(EVENT_TIME)
    slot = at - F.pmod(at, span)
    placed = calls.where(F.col(EVENT_TIME).isNotNull() & F.col(CALLED).isNotNull()).select(
        CALLER, CALLED, at.alias("_at"), F.explode(F.array(slot, slot + span)).alias("_slot"))
    again = F.lead("_at").over(Window.partitionBy(CALLER, "_slot", CALLED).orderBy("_at"))
    counted = placed.select(CALLER, "_slot", "_at", F.least(again, F.col("_at") + span).alias("_until")).where(
        (F.col("_until") > F.col("_at")) & (F.col("_until") > F.col("_slot")))
    changes = counted.select(CALLER, "_slot", F.inline(F.array(
        F.struct(F.greatest("_at", "_slot").alias("_time"), F.lit(1).alias("_change"),
                 (F.col("_at") >= F.col("_slot")).alias("_is_call")),
        F.struct(F.col("_until").alias("_time"), F.lit(-1).alias("_change"), F.lit(False).alias("_is_call"))))).where(F.col("_time") < F.col("_slot") + span)
    # Changes at the same time count together.
    running = changes.withColumn("_numbers", F.sum("_change").over(Window.partitionBy(CALLER, "_slot").orderBy("_time")))
    over = running.where(F.col("_is_call") & (F.col("_numbers") > threshold))
    peak = F.max(F.struct("_numbers", (-F.col("_time")).alias("_before"))).alias("_peak")
    return over.groupBy(CALLER, "_slot").agg(F.min("_time").alias("_first"), peak).select(
        CALLER, F.timestamp_micros("_slot").alias("slot_start"), F.timestamp_micros("_first").alias("first_over_limit"),
        F.timestamp_micros(-F.col("_peak._before")).alias("peak_at"), F.col("_peak._numbers").alias("peak_distinct"))
