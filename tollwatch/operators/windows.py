"""Event-time windows and the exact per-caller window summary behind every rule.

Windows are ``[start, start + size)`` aligned to the Unix epoch, tumbling
when ``slide`` is None and hopping otherwise (a call then lies in
``size / slide`` windows).

The distinct count of called numbers is exact and computed in two grouped
stages instead of holding a set per group:

1. group by (window, caller, called): partial sums and maxima per pair;
2. group by (window, caller): ``count(called)`` is then the exact number of
   distinct non-NULL called numbers, and sums / maxima combine.

Both stages aggregate map-side before their shuffle, so a caller that makes a
third of all calls still sends one row per map task and key to the reducer,
and no single group ever materialises its set of numbers.  The same plan runs
on a stream (chained aggregations with a watermark), where the first stage's
state is spread over (caller, called) keys rather than one growing set.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALLER = "raw_caller_number"
CALLED = "raw_called_number"
EVENT_TIME = "event_timestamp"


def window_column(time_col: str, size_seconds: int, slide_seconds: int | None = None) -> Column:
    """``window`` struct (start, end) of an epoch-aligned tumbling/hopping window."""
    size = f"{int(size_seconds)} seconds"
    if slide_seconds and int(slide_seconds) != int(size_seconds):
        return F.window(time_col, size, f"{int(slide_seconds)} seconds")
    return F.window(time_col, size)


@dataclass(frozen=True)
class WindowSummarySpec:
    """What to compute per (caller, window).

    ``sums`` maps an output name to the per-call value to add up (NULLs are
    ignored, an all-NULL group sums to NULL).  ``maxes`` maps an output name
    to the per-call value whose greatest non-NULL value is kept; each maximum
    is independent of the others.
    """

    sums: dict[str, Column] = field(default_factory=dict)
    maxes: dict[str, Column] = field(default_factory=dict)


def caller_window_summary(calls: DataFrame, size_seconds: int,
                          slide_seconds: int | None = None,
                          spec: WindowSummarySpec | None = None,
                          time_col: str = EVENT_TIME, caller: str = CALLER,
                          called: str = CALLED) -> DataFrame:
    """Per (window, caller): ``calls``, exact ``distinct_called``, sums, maxima.

    Calls without an event time are skipped; NULL callers form one group.
    Output columns: ``window`` (struct start/end), the caller column,
    ``calls``, ``distinct_called``, then the spec's sums and maxima.
    """
    spec = spec or WindowSummarySpec()
    sums = list(spec.sums)
    maxes = list(spec.maxes)
    rows = (calls.where(F.col(time_col).isNotNull())
            .select(window_column(time_col, size_seconds, slide_seconds).alias("window"),
                    F.col(caller).alias(caller), F.col(called).alias("_called"),
                    *[expr.alias(f"_s_{n}") for n, expr in spec.sums.items()],
                    *[expr.alias(f"_m_{n}") for n, expr in spec.maxes.items()]))
    # The caller leads the grouping keys: sort-based aggregation (string
    # maxima) sorts on them in order, and a high-cardinality string gives a
    # useful sort prefix where the window struct gives none.
    pairs = (rows.groupBy(caller, "_called", "window")
             .agg(F.count(F.lit(1)).alias("_n"),
                  *[F.sum(f"_s_{n}").alias(f"_s_{n}") for n in sums],
                  *[F.max(f"_m_{n}").alias(f"_m_{n}") for n in maxes]))
    return (pairs.groupBy(caller, "window")
            .agg(F.sum("_n").alias("calls"),
                 F.count("_called").alias("distinct_called"),
                 *[F.sum(f"_s_{n}").alias(n) for n in sums],
                 *[F.max(f"_m_{n}").alias(n) for n in maxes]))


def calls_of_busy_callers(calls: DataFrame, window_seconds: int, more_than: int,
                          time_col: str = EVENT_TIME, caller: str = CALLER,
                          called: str = CALLED) -> DataFrame:
    """The calls that can lie in a window with more than ``more_than`` distinct called numbers.

    Any window of up to ``window_seconds`` lies within two neighbouring blocks
    of that length.  Where a caller made too few calls in both, no window can
    hold enough numbers, so these calls go before anything wider than a count
    is shuffled.  Every window with enough numbers keeps all of its calls.
    """
    length = F.lit(int(window_seconds) * 1_000_000)
    time = F.unix_micros(time_col)
    block = time - F.pmod(time, length)
    counts = (calls.where(F.col(time_col).isNotNull())
              .groupBy(F.col(caller).alias("_caller"), block.alias("_block"))
              .agg(F.count(called).alias("_n")))
    twos = (counts.select("_caller", F.explode(F.array(F.col("_block") - length, "_block")).alias("_first"), "_n")
            .groupBy("_caller", "_first").agg(F.sum("_n").alias("_n")).where(F.col("_n") > more_than))
    busy = twos.select("_caller", F.explode(F.array("_first", F.col("_first") + length)).alias("_block"))
    return calls.join(busy, F.col(caller).eqNullSafe(F.col("_caller")) & (block == F.col("_block")), "left_semi")


@dataclass(frozen=True)
class WindowSlot:
    """One window family of a multi-window summary.

    ``where`` limits which calls count for this family (None keeps all).
    """

    size_seconds: int
    slide_seconds: int | None = None
    where: Column | None = None


def multi_window_summary(calls: DataFrame, slots: list[WindowSlot],
                         spec: WindowSummarySpec | None = None,
                         time_col: str = EVENT_TIME, caller: str = CALLER,
                         called: str = CALLED) -> DataFrame:
    """``caller_window_summary`` for several window families from one scan.

    Each call is expanded into its (slot, window) memberships with plain
    arithmetic (epoch-aligned starts, as ``window()`` computes them), then
    one two-stage aggregation keyed by slot computes every family's exact
    distinct counts, sums and maxima.  Output: ``_slot`` (index into
    ``slots``), ``window_start``, ``window_end``, the caller, ``calls``,
    ``distinct_called`` and the spec's sums and maxima.
    """
    spec = spec or WindowSummarySpec()
    t_us = F.unix_micros(time_col)
    members = []
    for i, slot in enumerate(slots):
        size_us = int(slot.size_seconds) * 1_000_000
        slide_us = int(slot.slide_seconds or slot.size_seconds) * 1_000_000
        last_start = t_us - F.pmod(t_us, F.lit(slide_us))
        keep = F.lit(True) if slot.where is None else F.coalesce(slot.where, F.lit(False))
        for j in range(-(-size_us // slide_us)):
            start = last_start - F.lit(j * slide_us)
            members.append(F.when(keep & (start + F.lit(size_us) > t_us), F.struct(
                F.lit(i).alias("slot"), start.alias("start"), F.lit(size_us).alias("size"))))
    rows = (calls.where(F.col(time_col).isNotNull())
            .select(F.explode(F.array(*members)).alias("_w"), F.col(caller).alias(caller),
                    F.col(called).alias("_called"),
                    *[e.alias(f"_s_{n}") for n, e in spec.sums.items()],
                    *[e.alias(f"_m_{n}") for n, e in spec.maxes.items()])
            .where(F.col("_w").isNotNull()))
    # The caller leads the grouping keys (a useful sort prefix for the
    # sort-based aggregation that string maxima need).
    pairs = (rows.groupBy(caller, "_called", F.col("_w.start").alias("_start"),
                          F.col("_w.slot").alias("_slot"), F.col("_w.size").alias("_size"))
             .agg(F.count(F.lit(1)).alias("_n"),
                  *[F.sum(f"_s_{n}").alias(f"_s_{n}") for n in spec.sums],
                  *[F.max(f"_m_{n}").alias(f"_m_{n}") for n in spec.maxes]))
    summary = (pairs.groupBy(caller, "_start", "_slot", "_size")
               .agg(F.sum("_n").alias("calls"), F.count("_called").alias("distinct_called"),
                    *[F.sum(f"_s_{n}").alias(n) for n in spec.sums],
                    *[F.max(f"_m_{n}").alias(n) for n in spec.maxes]))
    return summary.select(
        "_slot", F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.col("_size")).alias("window_end"),
        caller, "calls", "distinct_called", *spec.sums, *spec.maxes)


def distinct_called_per_caller_window(calls: DataFrame, size_seconds: int = 600,
                                      slide_seconds: int | None = None) -> DataFrame:
    """Calls and exact distinct called numbers per caller and window."""
    return (caller_window_summary(calls, size_seconds, slide_seconds)
            .select(F.col(CALLER), F.col("window.start").alias("window_start"),
                    F.col("calls"), F.col("distinct_called")))


def approx_distinct_called_per_caller_window(calls: DataFrame, size_seconds: int = 600,
                                             slide_seconds: int | None = None,
                                             rsd: float = 0.02) -> DataFrame:
    """Cheap screening variant: one HyperLogLog++ sketch per (caller, window).

    A single grouped stage with fixed-size sketch buffers (hash aggregate,
    map-side partial merge), so its cost does not depend on how many distinct
    numbers a caller dials.  ``calls`` stays exact.  With ``rsd=0.02`` (4096
    registers) small counts are near exact (linear counting) and large ones
    have a standard error of about 1.6%.
    """
    return (calls.where(F.col(EVENT_TIME).isNotNull())
            .groupBy(window_column(EVENT_TIME, size_seconds, slide_seconds).alias("window"),
                     F.col(CALLER))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.approx_count_distinct(CALLED, rsd).alias("approx_distinct"))
            .select(CALLER, F.col("window.start").alias("window_start"), "calls",
                    "approx_distinct"))


def threshold_sweep(calls: DataFrame, window_minutes: list[int] = (2, 10),
                    thresholds: range = range(1, 31)) -> DataFrame:
    """How many (caller, window) alerts and callers each threshold would raise.

    One scan and one multi-window summary give every window size's exact
    distinct counts.  Each caller then gets fixed-size conditional counts
    (its windows above each threshold, and its greatest distinct count),
    which sum per window size; the thresholds never multiply rows, and no
    intermediate result is used twice.
    """
    sizes = [int(m) for m in window_minutes]
    ts = list(thresholds)
    groups = (multi_window_summary(calls, [WindowSlot(m * 60) for m in sizes])
              .select(F.element_at(F.array(*[F.lit(m) for m in sizes]), F.col("_slot") + 1)
                      .alias("window_minutes"), CALLER, "distinct_called"))
    per_caller = groups.groupBy("window_minutes", CALLER).agg(
        F.max("distinct_called").alias("_max"),
        *[F.count(F.when(F.col("distinct_called") > t, 1)).alias(f"_a{t}") for t in ts])
    totals = per_caller.groupBy("window_minutes").agg(
        *[F.sum(f"_a{t}").alias(f"_a{t}") for t in ts],
        *[F.count(F.when(F.col("_max") > t, 1)).alias(f"_c{t}") for t in ts])
    found = totals.select("window_minutes", F.explode(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"_a{t}").alias("alerts"),
                 F.col(f"_c{t}").alias("callers")) for t in ts])).alias("_r"))
    grid = calls.sparkSession.createDataFrame(
        [(m, t, 0, 0) for m in sizes for t in ts],
        "window_minutes int, threshold int, alerts bigint, callers bigint")
    return (grid.unionByName(found.select(
                F.col("window_minutes").cast("int").alias("window_minutes"),
                F.col("_r.threshold").cast("int").alias("threshold"),
                F.col("_r.alerts").cast("long").alias("alerts"),
                F.col("_r.callers").cast("long").alias("callers")))
            .groupBy("window_minutes", "threshold")
            .agg(F.sum("alerts").alias("alerts"), F.sum("callers").alias("callers")))
