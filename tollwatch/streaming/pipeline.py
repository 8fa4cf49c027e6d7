"""The whole flow as restartable streams: call topic -> rules -> alert table.

Every current rule version runs as its own query (own checkpoint and state)
over the decoded call stream and writes its micro-batches into the shared
keyed alert table under its own source name.  New alert ids are stamped with
the micro-batch clock as their first store time; a later alert for the same
id (from any rule) overwrites the row and keeps that first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollwatch.operators import rules as R
from tollwatch.sources.topic import decode_calls
from tollwatch.streaming.loaders import AlertTable
from tollwatch.streaming.rules import WATERMARK_DELAY, with_event_time
from tollwatch.streaming.runner import start_foreach_batch


def start_alert_pipeline(records: DataFrame, rules: list[R.Rule], table: AlertTable,
                         checkpoint_root: str, trigger: str | None = "availableNow",
                         delay: str = WATERMARK_DELAY, echo_rows: int = 0):
    """Start one query per rule from raw call topic records to the alert table."""
    calls = decode_calls(records)
    plans = []
    for rule in rules:
        alerts = R.apply_rule(with_event_time(calls, delay=delay), rule)
        plans.append((rule, alerts.withColumn("received_at", F.current_timestamp())))
    queries = []
    for rule, alerts in plans:
        source = rule.checkpoint_name

        def load(batch: DataFrame, batch_id: int, _source: str = source) -> None:
            table.write(batch, batch_id, ["received_at"], echo_rows, source=_source,
                        id_cols=("xdrid", "rule_name"))

        queries.append(start_foreach_batch(alerts, load, f"{checkpoint_root}/{source}", trigger))
    return queries


def start_simple_copy_flow(records: DataFrame, table: AlertTable, checkpoint: str,
                           trigger: str | None = "availableNow", echo_rows: int = 0):
    """The deployed flow: every decoded call becomes a simple-copy alert.

    Alerts apply in (partition, offset) order, so the final table does not
    depend on how the topic is split into micro-batches.  That is not the order of
    arrival, so the table has to take first store times by the clock.
    """
    if not table.first_by_clock:
        raise ValueError("the simple-copy flow needs an AlertTable with first_by_clock=True")
    alerts = R.simple_copy(decode_calls(records), keep=["partition", "offset"])
    alerts = alerts.withColumn("received_at", F.current_timestamp())

    def load(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id, ["partition", "offset"], echo_rows, source="simple_copy")

    return start_foreach_batch(alerts, load, checkpoint, trigger)
