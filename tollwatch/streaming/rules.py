"""Fraud rules on a call stream.

The rule plans are the batch ones; on a stream the event-time watermark
(``event_timestamp`` minus 5 seconds by default) closes windows, each window
alert is appended once when its window closes, and rows for windows that
already closed are dropped by the state store.  Each rule version runs as its
own query with its own checkpoint, so changing a rule starts fresh state.

A rule set keeps the calls of open windows instead of a state entry for every
caller, called number and window (``start_window_rule``).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollwatch.operators import rules as R
from tollwatch.sinks.topic import encode_alerts
from tollwatch.streaming.changelog import BATCH_COLUMN, ChangeLogTable, remove_own, stage_batch, write_batch
from tollwatch.streaming.runner import start_foreach_batch, start_to_parquet
from tollwatch.schemas import ALERT_COLUMNS, WINDOW_ALERT_COLUMNS

WATERMARK_DELAY = "5 seconds"
# What a window alert is made of.
CALL_COLUMNS = ("xdrid", "tenant", "val_euro", "duration", "raw_caller_number", "raw_called_number", "kafka_timestamp",
                "event_timestamp", "carrier_in", "carrier_out", "selling_dest")


def with_event_time(calls: DataFrame, column: str = "event_timestamp",
                    delay: str = WATERMARK_DELAY) -> DataFrame:
    """Declare the event-time column and how late rows may arrive."""
    return calls.where(F.col(column).isNotNull()).withWatermark(column, delay)


def start_rule(calls: DataFrame, rule: R.Rule, out_root: str, checkpoint_root: str,
               trigger: str | None = "availableNow", delay: str = WATERMARK_DELAY,
               topic_path: str | None = None):
    """Start one rule version, appending its alerts under ``out_root/<rule>-v<n>``.

    With ``topic_path`` each micro-batch's alerts are also published as JSON
    alert messages (a Parquet topic copy, one replaceable partition per
    batch); a restart resumes from the checkpoint without repeating alerts.
    """
    alerts = R.apply_rule(with_event_time(calls, delay=delay), rule)
    name = rule.checkpoint_name
    if topic_path is None:
        return start_to_parquet(alerts, f"{out_root}/{name}", f"{checkpoint_root}/{name}",
                                trigger)

    def rows_then_publish(batch: DataFrame, batch_id: int) -> None:
        written = stage_batch(batch, f"{out_root}/{name}", batch_id)
        write_batch(encode_alerts(written), f"{topic_path}/{name}", batch_id)

    return start_foreach_batch(alerts, rows_then_publish, f"{checkpoint_root}/{name}", trigger)


def start_window_rule(calls: DataFrame, rule: R.Rule, out_path: str, checkpoint: str,
                      trigger: str | None = "availableNow", delay: str = WATERMARK_DELAY):
    """Start a window rule whose only state is the calls of windows still open.

    Each micro-batch moves the watermark to its greatest call time minus
    ``delay``, emits the windows that this closes, and stores the calls of later
    windows beside the checkpoint.  Calls count only for windows that were
    open before their micro-batch.  A repeated batch starts from what the batch
    before it stored and replaces its own rows.
    """
    size = int(rule.window_seconds) * 1_000_000
    slide = int(rule.slide_seconds) * 1_000_000 if rule.kind == "hopping" else size
    time = F.unix_micros("event_timestamp")
    seen = calls.where("event_timestamp IS NOT NULL")
    matches = F.lit(True) if rule.where is None else F.expr(rule.where) if isinstance(rule.where, str) else rule.where
    seen = seen.select(*CALL_COLUMNS, F.coalesce(matches, F.lit(False)).alias("matches"))
    rule = replace(rule, where=None)
    schema = seen.select(*CALL_COLUMNS).schema
    state, written = f"{checkpoint}-open", []

    def close_windows(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pending, closed = batch.where("matches").select(*CALL_COLUMNS), None
        if batch_id > 0:
            before = f"{BATCH_COLUMN}={batch_id - 1}"
            closed = spark.read.schema("closed long").parquet(f"{state}/watermark/{before}").first()[0]
            pending = pending.union(spark.read.schema(schema).parquet(f"{state}/calls/{before}"))
        newest = batch.agg(F.unix_micros(F.max("event_timestamp") - F.expr(f"INTERVAL '{delay}'"))).first()[0]
        now = max((t for t in (closed, newest) if t is not None), default=None)
        last_end = time - F.pmod(time, F.lit(slide)) + F.lit(size)
        open_ = pending.where(last_end > F.lit(now)) if now is not None else pending
        open_.write.mode("overwrite").parquet(f"{state}/calls/{BATCH_COLUMN}={batch_id}")
        spark.range(1).select(F.lit(now).cast("long").alias("closed")).write.mode("overwrite").parquet(
            f"{state}/watermark/{BATCH_COLUMN}={batch_id}")
        if now is not None:
            end = F.unix_micros("window_end")
            closing = end <= F.lit(now) if closed is None else (end <= F.lit(now)) & (end > F.lit(closed))
            alerts = R.apply_rule(R.calls_that_can_alert(pending, [rule]), rule, with_bounds=True)
            write_batch(alerts.where(closing).select(*ALERT_COLUMNS), out_path, batch_id)
        written.append(batch_id)
        if batch_id - 2 in written:  # no batch starts from it again
            for part in ("calls", "watermark"):
                remove_own(spark, f"{state}/{part}/{BATCH_COLUMN}={batch_id - 2}")

    return start_foreach_batch(seen, close_windows, checkpoint, trigger)


def start_rule_set(calls: DataFrame, rules: list[R.Rule], out_root: str, checkpoint_root: str,
                   trigger: str | None = "availableNow", delay: str = WATERMARK_DELAY):
    """Start every rule; all plans are analysed before the first query starts."""
    plans = [(r, R.apply_rule(with_event_time(calls, delay=delay), r)) for r in rules]
    return [start_to_parquet(p, f"{out_root}/{r.checkpoint_name}",
                             f"{checkpoint_root}/{r.checkpoint_name}", trigger) if r.kind == "row" else
            start_window_rule(calls, r, f"{out_root}/{r.checkpoint_name}",
                              f"{checkpoint_root}/{r.checkpoint_name}", trigger, delay)
            for r, p in plans]


def start_hopping_rule(calls: DataFrame, out_path: str, checkpoint: str,
                       trigger: str | None = "availableNow", delay: str = WATERMARK_DELAY):
    """The hopping high-frequency rule (10-minute windows every 5 minutes)."""
    alerts = R.high_frequency_hopping(with_event_time(calls, delay=delay))
    return start_to_parquet(alerts, out_path, checkpoint, trigger)


def window_alert_table(root: str) -> ChangeLogTable:
    """The keyed window-alert table: one row per (caller, window start)."""
    return ChangeLogTable(root=root, keys=("caller", "window_start"), order=("seq",),
                          columns=("seq", *WINDOW_ALERT_COLUMNS))


def start_top_callers_upsert(calls: DataFrame, table_root: str, checkpoint: str,
                             trigger: str | None = "availableNow", delay: str = WATERMARK_DELAY):
    """The 2-minute top-callers rule, upserted by (caller, window start).

    Window rows are emitted once when their window closes; each micro-batch
    is recorded as its own replaceable change batch, ordered by window end.
    """
    table = window_alert_table(table_root)
    alerts = R.top_callers(with_event_time(calls, delay=delay))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("seq", F.lit(int(batch_id)).cast("long"))
        table.write(stamped, batch_id)

    return start_foreach_batch(alerts, upsert, checkpoint, trigger)
