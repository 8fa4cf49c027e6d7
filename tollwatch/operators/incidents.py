"""Incidents: a caller's overlapping flagged windows as one case for the fraud desk.

A burst longer than a window, or one that hopping windows see several times,
raises many alerts.  An incident joins all of a caller's flagged windows that
overlap or touch, and describes every call that the caller made in that span.

Calls are first summed per caller, called number and hop, then matched to the
hops that incidents cover, so a caller with a large share of all traffic is
spread over its numbers and hops.  Windows are merged per caller: there are at
most as many as hops in the time covered, however many calls a caller makes.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollwatch.operators.rules import high_frequency_hopping
from tollwatch.operators.windows import CALLED, CALLER, EVENT_TIME


def merge_windows(windows: DataFrame) -> DataFrame:
    """Per caller, the spans that its overlapping or touching windows cover.

    ``windows`` have a caller, ``window_start`` and ``window_end`` (exclusive).
    A NULL caller counts as one caller.
    """
    in_order = Window.partitionBy(CALLER).orderBy("window_start", "window_end")
    reached = F.max("window_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("window_start") > reached, F.lit(True))
    numbered = windows.select(CALLER, "window_start", "window_end", opens.cast("int").alias("_opens")).withColumn(
        "_incident", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(CALLER, "_incident").agg(
        F.min("window_start").alias("incident_start"), F.max("window_end").alias("incident_end"),
        F.count(F.lit(1)).alias("windows")).drop("_incident")


def fraud_incidents(calls: DataFrame, size_seconds: int = 600, slide_seconds: int = 300,
                    threshold: int = 10) -> DataFrame:
    """One row per incident of the hopping high-frequency rule, over all its calls.

    Distinct numbers are exact, and a call that lies in two flagged windows
    counts once.  Sums ignore NULLs and are 0 if nothing is left.
    """
    flagged = high_frequency_hopping(calls, size_seconds, slide_seconds, threshold)
    incidents = merge_windows(flagged.select(CALLER, "window_start", "window_end"))
    # Window edges lie on multiples of this, so each hop lies in one incident or in none.
    hop = F.lit(gcd(size_seconds, slide_seconds) * 1_000_000)
    hops = incidents.select(
        F.col(CALLER).alias("_caller"), "incident_start", "incident_end", "windows",
        F.explode(F.sequence(F.unix_micros("incident_start"), F.unix_micros("incident_end") - hop, hop)).alias("_hop"))
    at = F.unix_micros(EVENT_TIME)
    numbers = (calls.where(F.col(EVENT_TIME).isNotNull())
               .groupBy(CALLER, CALLED, (at - F.pmod(at, hop)).alias("_at"))
               .agg(F.count(F.lit(1)).alias("_calls"), F.sum("val_euro").alias("_val_euro"),
                    F.sum(F.col("duration").cast("long")).alias("_duration"),
                    F.min(EVENT_TIME).alias("_first"), F.max(EVENT_TIME).alias("_last")))
    inside = numbers.join(hops, F.col(CALLER).eqNullSafe(F.col("_caller")) & (F.col("_at") == F.col("_hop")))

    def combined(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(CALLER, "incident_start", "incident_end", "windows", *keys).agg(
            F.sum("_calls").alias("_calls"), F.sum("_val_euro").alias("_val_euro"), F.sum("_duration").alias("_duration"),
            F.min("_first").alias("_first"), F.max("_last").alias("_last"),
            *([] if keys else [F.count(CALLED).alias("distinct_called")]))

    return combined(combined(inside, CALLED)).select(
        CALLER, "incident_start", "incident_end", "windows", F.col("_calls").alias("calls"), "distinct_called",
        F.coalesce("_val_euro", F.lit(0.0)).alias("total_val_euro"),
        F.coalesce("_duration", F.lit(0)).cast("long").alias("total_duration"),
        F.col("_first").alias("first_call"), F.col("_last").alias("last_call"))
