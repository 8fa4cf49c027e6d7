"""The daily call archive: one row per (ingest day, xdrid), later versions win.

A record id repeated on the same day is a correction or a re-read file, so
the later version replaces the earlier one; the same id on another day is a
separate archive row.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollwatch.functions.times import day_name, utc_day
from tollwatch.operators.keyed import latest_per_key
from tollwatch.schemas import CALL_COLUMNS, CALL_META_COLUMNS

ARCHIVE_COLUMNS = CALL_COLUMNS + CALL_META_COLUMNS + ["day", "day_name"]


def day_bounds(start_day: date, end_day: date) -> tuple[datetime, datetime]:
    """Half-open UTC instants [start_day 00:00, end_day + 1 day 00:00)."""
    lo = datetime(start_day.year, start_day.month, start_day.day, tzinfo=timezone.utc)
    hi = datetime(end_day.year, end_day.month, end_day.day, tzinfo=timezone.utc) + timedelta(days=1)
    return lo, hi


def archive_calls(calls: DataFrame, time_col: str = "ingest_timestamp",
                  extra_order: list[str] = (), days: tuple[date, date] | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """Latest call per (UTC day of ``time_col``, xdrid); NULL xdrids are not archived.

    Versions are ordered by ingest time, then broker time, then
    ``extra_order`` (e.g. topic partition and offset).  ``days`` restricts
    the archive to a range of days; the restriction is applied to the input
    as a plain time-range filter, so it reaches the Parquet scan and prunes
    row groups, and is exact because a day's archive depends only on that
    day's rows.

    ``columns`` names the call columns a consumer needs (default: all).  Only
    those are carried through the merge, so the scan reads only them; among
    versions with equal times the one with the greatest of those columns is
    kept.
    """
    rows = calls.where(F.col("xdrid").isNotNull() & F.col(time_col).isNotNull())
    if days is not None:
        lo, hi = day_bounds(*days)
        rows = rows.where((F.col(time_col) >= F.lit(lo)) & (F.col(time_col) < F.lit(hi)))
    rows = rows.withColumn("day", utc_day(time_col))
    wanted = set(columns) if columns is not None else set(CALL_COLUMNS + CALL_META_COLUMNS)
    wanted |= {"xdrid", "ingest_timestamp", "kafka_timestamp"}
    call_columns = [c for c in CALL_COLUMNS + CALL_META_COLUMNS if c in wanted]
    keep = list(extra_order) + call_columns
    # xdrid leads the keys: the sort-based merge sorts on them in order and a
    # high-cardinality string gives a useful sort prefix.
    latest = latest_per_key(rows.select("day", *keep), ["xdrid", "day"],
                            ["ingest_timestamp", "kafka_timestamp", *extra_order],
                            columns=["day", *keep])
    return latest.withColumn("day_name", day_name("day")).select(
        *extra_order, *call_columns, "day", "day_name")


def archive_day_counts(archive: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per archive day: rows, distinct callers, total value and late arrivals.

    A call is late when its call time is more than ``late_after_seconds``
    before its ingest time.  Distinct callers are counted in two grouped
    stages (day and caller, then day) so no day holds a set of callers.
    """
    late = (F.unix_micros("ingest_timestamp") - F.unix_micros("event_timestamp")) \
        > F.lit(late_after_seconds * 1_000_000)
    per_caller = (archive.groupBy("day_name", "raw_caller_number")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("val_euro").alias("v"),
                       F.count(F.when(late, True)).alias("late")))
    return (per_caller.groupBy("day_name")
            .agg(F.sum("n").alias("calls"), F.count("raw_caller_number").alias("callers"),
                 F.coalesce(F.sum("v"), F.lit(0.0)).alias("sum_val_euro"),
                 F.sum("late").alias("late_calls")))


def double_counts(archive: DataFrame) -> DataFrame:
    """Record ids archived on more than one day, which reports over several days add up repeatedly.

    ``counted_val_euro`` is what such a report counts, ``current_val_euro``
    the value of the last day's row.
    """
    return (archive.groupBy("xdrid")
            .agg(F.count(F.lit(1)).alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.coalesce(F.sum("val_euro"), F.lit(0.0)).alias("counted_val_euro"),
                 F.max(F.struct("day", "val_euro"))["val_euro"].alias("current_val_euro"))
            .where("days > 1"))
