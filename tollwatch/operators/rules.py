"""Fraud rules as DataFrame transformations.

A rule is an immutable ``Rule`` value.  ``apply_rule`` turns it into a lazy
plan over a batch or streaming DataFrame of calls, so a filter or column that
does not resolve fails at analysis time, before any data is read.

Rule kinds:

* ``row``: one alert per call that passes the filter;
* ``tumbling`` / ``hopping``: per caller and event-time window, an alert when
  the exact number of distinct called numbers is strictly greater than
  ``min_distinct_exclusive``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import Window

from tollwatch.functions.numbers import number_or_zero
from tollwatch.functions.times import truncate_to_millis
from tollwatch.operators.windows import (
    CALLER,
    CALLED,
    EVENT_TIME,
    WindowSlot,
    WindowSummarySpec,
    caller_window_summary,
    calls_of_busy_callers,
    multi_window_summary,
)
from tollwatch.schemas import ALERT_COLUMNS

SIMPLE_COPY = "simple_copy_rule"
HIGH_FREQUENCY = "high_frequency_caller"
HIGH_FREQUENCY_HOP = "high_frequency_hop"
PREMIUM_BURST = "premium_dest_burst"
# Label the top-callers rule writes in its ``rule`` column (Italian for
# "caller dialled > 3 numbers in 2 minutes").
TOP_CALLERS_LABEL = "Caller chiamati > 3 in 2 minuti"
MULTIPLE = "multiple"

RULE_KINDS = ("row", "tumbling", "hopping")


@dataclass(frozen=True)
class Rule:
    """A fraud rule.

    ``where`` is a Spark SQL boolean expression (or a Column) over call
    columns; None keeps every call.  Window rules need ``window_seconds``;
    hopping rules also ``slide_seconds``.  A window alerts when its exact
    distinct called numbers exceed ``min_distinct_exclusive`` and, if set,
    ``having`` holds: a boolean expression over the window's ``calls``,
    ``distinct_called``, summed ``val_euro`` and summed ``duration`` (for
    example ``"calls > 50 AND val_euro > 100"``).  At least one of the two
    must be given.
    """

    name: str
    kind: str = "row"
    where: str | Column | None = None
    window_seconds: int | None = None
    slide_seconds: int | None = None
    min_distinct_exclusive: int | None = None
    called_label: str = MULTIPLE
    version: int = 1
    having: str | Column | None = None

    def validate(self) -> "Rule":
        if self.kind not in RULE_KINDS:
            raise ValueError(f"rule {self.name!r}: unknown kind {self.kind!r}")
        if self.kind != "row":
            if not self.window_seconds or self.window_seconds <= 0:
                raise ValueError(f"rule {self.name!r}: window rules need window_seconds > 0")
            if self.min_distinct_exclusive is None and self.having is None:
                raise ValueError(f"rule {self.name!r}: window rules need min_distinct_exclusive "
                                 "or having")
        if self.kind == "hopping":
            if not self.slide_seconds or self.slide_seconds <= 0:
                raise ValueError(f"rule {self.name!r}: hopping rules need slide_seconds > 0")
        return self

    @property
    def checkpoint_name(self) -> str:
        """Stable name for this rule version's streaming state; different names stay different."""
        return f"{quote(self.name, safe='').replace('%', '+')}-v{self.version}"


def _filter(calls: DataFrame, where: str | Column | None) -> DataFrame:
    if where is None:
        return calls
    return calls.where(F.expr(where) if isinstance(where, str) else where)


def simple_copy(calls: DataFrame, rule_name: str = SIMPLE_COPY, time: str = "event",
                keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One alert per call.

    ``time="event"``: ``timestamp`` is broker time and ``event_time`` the call
    time; calls without a call time are skipped.  ``time="broker"``: both
    alert times are broker time at millisecond precision and no call is
    skipped.  Columns in ``keep`` (e.g. topic partition and offset) are
    carried in front of the alert columns.
    """
    if time == "broker":
        broker = truncate_to_millis("kafka_timestamp")
        ts, event_time, src = broker, broker, calls
    elif time == "event":
        ts, event_time = F.col("kafka_timestamp"), F.col(EVENT_TIME)
        src = calls.where(F.col(EVENT_TIME).isNotNull())
    else:
        raise ValueError("time must be 'event' or 'broker'")
    return src.select(
        *keep, "xdrid", "tenant", "val_euro", "duration", CALLER, CALLED,
        ts.alias("timestamp"), event_time.alias("event_time"),
        "carrier_in", "carrier_out", "selling_dest",
        F.lit(rule_name).alias("rule_name"))


def alert_summary_spec() -> WindowSummarySpec:
    """Sums and maxima that make up a window alert's 12 columns."""
    return WindowSummarySpec(
        sums={"val_euro": F.col("val_euro"), "duration": F.col("duration").cast("long")},
        maxes={"xdrid": F.col("xdrid"), "tenant": F.col("tenant"),
               "carrier_in": F.col("carrier_in"), "carrier_out": F.col("carrier_out"),
               "selling_dest": F.col("selling_dest"),
               "timestamp": F.col("kafka_timestamp"), "event_time": F.col(EVENT_TIME)})


def _having(having: str | Column | None) -> Column:
    if having is None:
        return F.lit(True)
    return F.coalesce(F.expr(having) if isinstance(having, str) else having, F.lit(False))


def window_alerts(calls: DataFrame, size_seconds: int, threshold: int | None,
                  slide_seconds: int | None = None, rule_name: str = HIGH_FREQUENCY,
                  called_label: str = MULTIPLE, with_bounds: bool = False,
                  having: str | Column | None = None) -> DataFrame:
    """Alerts for callers with more than ``threshold`` distinct numbers in a window.

    Each descriptive column is its own greatest non-NULL value, so one alert
    may mix fields of different calls; value and duration are sums (NULL
    when all are NULL); the alert times are the greatest broker and call
    times of the window.
    """
    summary = caller_window_summary(calls, size_seconds, slide_seconds, alert_summary_spec())
    fires = _having(having)
    if threshold is not None:
        fires = fires & (F.col("distinct_called") > F.lit(int(threshold)))
    cols = [
        F.col("xdrid"), F.col("tenant"), F.col("val_euro"),
        F.col("duration").try_cast("int").alias("duration"),
        F.col(CALLER), F.lit(called_label).alias(CALLED),
        F.col("timestamp"), F.col("event_time"), F.col("carrier_in"),
        F.col("carrier_out"), F.col("selling_dest"), F.lit(rule_name).alias("rule_name"),
    ]
    if with_bounds:
        cols += [F.col("window.start").alias("window_start"),
                 F.col("window.end").alias("window_end")]
    return summary.where(fires).select(*cols)


def high_frequency_caller(calls: DataFrame, size_seconds: int = 600, threshold: int = 10,
                          called_label: str = MULTIPLE,
                          rule_name: str = HIGH_FREQUENCY) -> DataFrame:
    """Callers dialling more than ``threshold`` distinct numbers in a tumbling window."""
    return window_alerts(calls, size_seconds, threshold, None, rule_name, called_label)


def high_frequency_hopping(calls: DataFrame, size_seconds: int = 600, slide_seconds: int = 300,
                           threshold: int = 10, rule_name: str = HIGH_FREQUENCY_HOP,
                           called_label: str = MULTIPLE) -> DataFrame:
    """Hopping variant: catches bursts that a tumbling edge would split."""
    return window_alerts(calls, size_seconds, threshold, slide_seconds, rule_name,
                         called_label, with_bounds=True)


def top_callers_summary_spec() -> WindowSummarySpec:
    """Sums (NULL money as 0) and maxima of a per-window caller alert."""
    return WindowSummarySpec(
        sums={"val_euro": number_or_zero("val_euro"),
              "duration": F.col("duration").cast("long"),
              "economicUnitValue": number_or_zero("economicUnitValue")},
        maxes={c: F.col(c) for c in (
            "tenant", "other_party_country", "routing_dest", "service_type__desc",
            "carrier_in", "carrier_out", "selling_dest", "paese_destinazione", "xdrid")})


def top_callers(calls: DataFrame, size_seconds: int = 120, threshold: int = 3,
                label: str = TOP_CALLERS_LABEL) -> DataFrame:
    """Per-window caller alerts with the distinct count and window bounds.

    Money sums treat NULL as 0 (never NULL); duration is a bigint sum.
    """
    summary = caller_window_summary(calls, size_seconds, None, top_callers_summary_spec())
    return (summary.where(F.col("distinct_called") > F.lit(int(threshold)))
            .select(F.lit(label).alias("rule"), F.col(CALLER).alias("caller"),
                    F.col("distinct_called").alias("distinct_called_count"),
                    "tenant", "val_euro", "duration", "economicUnitValue",
                    "other_party_country", "routing_dest", "service_type__desc",
                    "carrier_in", "carrier_out", "selling_dest", "paese_destinazione",
                    "xdrid", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end")))


def apply_rule(calls: DataFrame, rule: Rule, keep: tuple[str, ...] = (),
               with_bounds: bool = False) -> DataFrame:
    """The 12-column alerts of one rule over batch or streaming calls.

    Alerts of row rules also carry the call columns in ``keep``, those of
    window rules with ``with_bounds`` the window's start and end.
    """
    rule.validate()
    src = _filter(calls, rule.where)
    if rule.kind == "row":
        return simple_copy(src, rule.name, keep=keep)
    slide = rule.slide_seconds if rule.kind == "hopping" else None
    threshold = None if rule.min_distinct_exclusive is None else int(rule.min_distinct_exclusive)
    return window_alerts(src, int(rule.window_seconds), threshold, slide, rule.name,
                         rule.called_label, with_bounds=with_bounds, having=rule.having)


def apply_rules(calls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Union of every rule's alerts (duplicates kept), one plan per rule.

    Suits streams, where each rule keeps its own state; for batch runs
    ``apply_rules_shared`` computes the same rows from one scan.
    """
    plans = [apply_rule(calls, r).select(*ALERT_COLUMNS) for r in rules]
    if not plans:
        raise ValueError("no rules to apply")
    out = plans[0]
    for p in plans[1:]:
        out = out.unionByName(p)
    return out


def _condition(rule: Rule) -> Column:
    if rule.where is None:
        return F.lit(True)
    return F.expr(rule.where) if isinstance(rule.where, str) else rule.where


def _shared_row_alerts(calls: DataFrame, rules: list[Rule]) -> DataFrame:
    # One slot per row rule: its name when the call matches, else NULL.
    names = F.array(*[F.when(_condition(r), F.lit(r.name)) for r in rules])
    return (calls.where(F.col(EVENT_TIME).isNotNull())
            .select("*", F.explode(names).alias("_rule"))
            .where(F.col("_rule").isNotNull())
            .select("xdrid", "tenant", "val_euro", "duration", CALLER, CALLED,
                    F.col("kafka_timestamp").alias("timestamp"),
                    F.col(EVENT_TIME).alias("event_time"), "carrier_in", "carrier_out",
                    "selling_dest", F.col("_rule").alias("rule_name")))


def calls_that_can_alert(calls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Without the calls of callers too quiet for any of these window rules (batch)."""
    least = min(-1 if r.min_distinct_exclusive is None else int(r.min_distinct_exclusive) for r in rules)
    if least < 1:  # a single call can be enough
        return calls
    return calls_of_busy_callers(calls, max(int(r.window_seconds) for r in rules), least)


def _shared_window_alerts(calls: DataFrame, rules: list[Rule]) -> DataFrame:
    calls = calls_that_can_alert(calls, rules)
    slots = [WindowSlot(int(r.window_seconds),
                        int(r.slide_seconds) if r.kind == "hopping" else None,
                        _condition(r) if r.where is not None else None) for r in rules]
    summary = multi_window_summary(calls, slots, alert_summary_spec())

    def per_rule(values):
        return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("_slot") + 1)

    fires = F.lit(False)
    for i, r in enumerate(rules):
        rule_fires = _having(r.having)
        if r.min_distinct_exclusive is not None:
            distinct = F.col("distinct_called") > F.lit(int(r.min_distinct_exclusive))
            rule_fires = rule_fires & distinct
        fires = fires | ((F.col("_slot") == F.lit(i)) & rule_fires)
    return (summary.where(fires)
            .select("xdrid", "tenant", "val_euro",
                    F.col("duration").try_cast("int").alias("duration"), CALLER,
                    per_rule([r.called_label for r in rules]).alias(CALLED),
                    "timestamp", "event_time", "carrier_in", "carrier_out", "selling_dest",
                    per_rule([r.name for r in rules]).alias("rule_name")))


def apply_rules_shared(calls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every rule's alerts from shared scans of the calls (batch).

    Row rules: each call is emitted once per row rule it matches, in one
    pass.  Window rules: calls of callers too quiet for any rule are left out
    first.  Each other call is expanded into its (rule, window)
    memberships, and one two-stage aggregation keyed by rule computes every
    rule's exact distinct counts, sums and maxima together.  Same rows as
    ``apply_rules``.
    """
    for r in rules:
        r.validate()
    if not rules:
        return simple_copy(calls).select(*ALERT_COLUMNS).where(F.lit(False))
    row_rules = [r for r in rules if r.kind == "row"]
    window_rules = [r for r in rules if r.kind != "row"]
    parts = []
    if row_rules:
        parts.append(_shared_row_alerts(calls, row_rules))
    if window_rules:
        parts.append(_shared_window_alerts(calls, window_rules))
    out = parts[0].select(*ALERT_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*ALERT_COLUMNS))
    return out


def current_rule_specs(specs: DataFrame) -> DataFrame:
    """The highest version of each rule name, if it is enabled."""
    latest = Window.partitionBy("rule_name").orderBy(F.col("version").desc())
    return (specs.withColumn("_rank", F.row_number().over(latest))
            .where((F.col("_rank") == 1) & F.col("enabled")).drop("_rank"))


def _to_rule(spec: Row) -> Rule:
    """One row of a rule table as a ``Rule``; a missing ``having_sql`` column sets no condition."""
    return Rule(
        name=spec["rule_name"], kind=spec["rule_kind"], where=spec["filter_sql"],
        window_seconds=spec["window_seconds"], slide_seconds=spec["slide_seconds"],
        min_distinct_exclusive=spec["min_distinct_exclusive"],
        called_label=spec["called_label"] if spec["called_label"] is not None else MULTIPLE,
        version=spec["version"],
        having=spec["having_sql"] if "having_sql" in spec else None).validate()


def rules_from_specs(specs: DataFrame) -> list[Rule]:
    """Current enabled rules of a rule table, as ``Rule`` values.

    The table is configuration, so it is brought to the driver to build one
    plan per rule.  An optional ``having_sql``
    column carries window-level conditions.
    """
    return [_to_rule(r) for r in current_rule_specs(specs).orderBy("rule_name").collect()]


def changed_rules(specs: DataFrame) -> list[tuple[Rule, Rule]]:
    """(version before, newest version) of each rule with several versions, enabled or not."""
    newest = Window.partitionBy("rule_name").orderBy(F.col("version").desc())
    rows = (specs.withColumn("_rank", F.row_number().over(newest)).where("_rank <= 2")
            .orderBy("rule_name", "version").collect())
    return [(_to_rule(old), _to_rule(new)) for old, new in zip(rows, rows[1:])
            if old["rule_name"] == new["rule_name"]]


def compare_rule_versions(calls: DataFrame, changed: list[tuple[Rule, Rule]]) -> DataFrame:
    """Alerts per caller under both versions of each changed rule.

    Both versions of all rules run in one scan of the calls.  Callers that
    neither version flags have no row; a NULL caller is one caller.  A filter
    or column that does not resolve fails here, before any call is read.
    """
    runs = [replace(rule, name=str(i)) for i, rule in enumerate(r for pair in changed for r in pair)]
    run = F.col("rule_name").try_cast("int")

    def of_rule(values: list) -> Column:
        return F.element_at(F.array(*map(F.lit, values or [None])), F.col("_rule") + 1)

    counts = (apply_rules_shared(calls, runs)
              .groupBy(F.floor(run / 2).cast("int").alias("_rule"), CALLER)
              .agg(F.count(F.when(run % 2 == 0, 1)).alias("old_alerts"),
                   F.count(F.when(run % 2 == 1, 1)).alias("new_alerts")))
    return counts.select(
        of_rule([new.name for _, new in changed]).cast("string").alias("rule_name"), CALLER,
        of_rule([old.version for old, _ in changed]).cast("int").alias("old_version"),
        of_rule([new.version for _, new in changed]).cast("int").alias("new_version"),
        "old_alerts", "new_alerts")
