"""The whole system as one durable job: call files in, archive and alert table out.

Streams that depend on each other share one folder:

* ``calls``: cleaned calls, written once each by Spark's file sink;
* ``topic`` and ``archive``: the same calls as JSON messages, and one row per
  ingest day and record id;
* ``ledger``: consumed files with their lines and calls;
* ``alerts``: the keyed alert table with rejected alerts and their reasons;
* ``alert_topic``: alerts as JSON messages;
* ``checkpoints``: how far each stream has come.

Every rule version has a stream and checkpoint of its own, so a changed rule
starts anew and the others go on.  After a stop each stream continues where it
was: calls are never written twice, and every other output replaces what its
own batch had written.

Alerts of one record id apply in a fixed order, whatever stream is first: those
of row rules by line, then those of window rules by window end.  Of one line or
window, rule names go from last to first, then callers from first to last.
Values are added up as decimals, so their sums are exact.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollwatch.operators.ingest import ingest_call_lines
from tollwatch.operators.rules import Rule, apply_rule
from tollwatch.operators.windows import CALLER
from tollwatch.sinks.topic import encode_alerts, encode_calls
from tollwatch.streaming.changelog import make_folder, write_batch
from tollwatch.streaming.ingest import count_calls
from tollwatch.streaming.loaders import AlertTable, archive_rows, call_archive_table
from tollwatch.streaming.rules import WATERMARK_DELAY, with_event_time
from tollwatch.streaming.runner import fan_out, run_until_done, start_foreach_batch, start_to_parquet

EXACT_MONEY = "decimal(28,8)"
ALERT_ORDER = ("stage", "place", "rule_turn", CALLER)


def _last_name_first(name: str) -> str:
    """Text that sorts in the opposite order of names: hexadecimal digits turned round."""
    digits = "0123456789ABCDEF"
    return name.encode().hex().upper().translate(str.maketrans(digits, digits[::-1])) + "G"


def ordered_alerts(calls: DataFrame, rule: Rule) -> DataFrame:
    """A rule's alerts with the columns of ``ALERT_ORDER``; ``calls`` carry their ``line_id``."""
    exact = calls.withColumn("val_euro", F.col("val_euro").try_cast(EXACT_MONEY))
    alerts = apply_rule(exact, rule, keep=("line_id",), with_bounds=True)
    of_calls = rule.kind == "row"
    return alerts.select(
        F.lit(0 if of_calls else 1).alias("stage"),
        (F.col("line_id") if of_calls else F.unix_micros("window_end")).alias("place"),
        F.lit(_last_name_first(rule.name)).alias("rule_turn"),
        *[c for c in alerts.columns if c not in ("line_id", "window_start", "window_end")],
        F.current_timestamp().alias("received_at"))


@dataclass(frozen=True)
class CallFileSystem:
    """The job's streams over one folder that all executors reach."""

    root: str
    rules: list[Rule]
    delay: str = WATERMARK_DELAY
    echo_rows: int = 0
    alerts: AlertTable = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "alerts", AlertTable(f"{self.root}/alerts", first_by_clock=True))

    def _checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def start_cleaning(self, lines: DataFrame, trigger: str | None) -> StreamingQuery:
        """Clean the lines of arriving files and write each call once."""
        calls = ingest_call_lines(lines).withColumn("kafka_timestamp", F.col("ingest_timestamp"))
        return start_to_parquet(calls, f"{self.root}/calls", self._checkpoint("calls"), trigger)

    def _archive(self, batch: DataFrame, batch_id: int) -> None:
        placed = batch.withColumn("partition", F.lit(0)).withColumn("offset", F.col("line_id"))
        call_archive_table(f"{self.root}/archive").write(archive_rows(placed), batch_id)

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(encode_calls(batch), f"{self.root}/topic", batch_id)

    def _log_files(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(count_calls(ingest_call_lines(batch, mark_headers=True)), f"{self.root}/ledger", batch_id)

    def start_outputs(self, calls: DataFrame, trigger: str | None) -> list[StreamingQuery]:
        """Archive and publish the cleaned calls, and run every rule on them.

        All plans are analysed before the first stream starts, so a rule that does
        not resolve stops the job before any data is read.
        """
        plans = [(r.checkpoint_name, ordered_alerts(with_event_time(calls, delay=self.delay), r)) for r in self.rules]

        def alert_sink(source: str):
            def load_and_publish(batch: DataFrame, batch_id: int) -> None:
                arrived = self.alerts.write(batch, batch_id, list(ALERT_ORDER), self.echo_rows, source, ("xdrid", "rule_name"))
                messages = encode_alerts(arrived.withColumn("val_euro", F.col("val_euro").cast("double")))
                write_batch(messages.withColumn("source", F.lit(source)), f"{self.root}/alert_topic", batch_id, ("source",))
            return load_and_publish

        sink = fan_out([self._archive, self._publish])
        return [start_foreach_batch(calls, sink, self._checkpoint("archive"), trigger),
                *(start_foreach_batch(p, alert_sink(name), self._checkpoint(name), trigger) for name, p in plans)]

    def start(self, lines: DataFrame, trigger: str | None = "5 seconds") -> list[StreamingQuery]:
        """Start all streams; ``lines`` stream ``line_id``, ``file_name`` and ``line``.

        With the trigger ``availableNow`` the calls of all files present are
        cleaned first, then everything else works on them and stops.
        """
        spark = lines.sparkSession
        schema = ingest_call_lines(lines).withColumn("kafka_timestamp", F.col("ingest_timestamp")).schema
        make_folder(spark, f"{self.root}/calls")
        outputs = spark.readStream.schema(schema).parquet(f"{self.root}/calls")
        cleaning = self.start_cleaning(lines, trigger)
        ledger = start_foreach_batch(lines, self._log_files, self._checkpoint("ledger"), trigger)
        if trigger in (None, "availableNow"):
            run_until_done([cleaning, ledger])
        return [cleaning, ledger, *self.start_outputs(outputs, trigger)]

    def run(self, lines: DataFrame) -> None:
        """Work through all files present, then stop."""
        run_until_done(self.start(lines, "availableNow"))
