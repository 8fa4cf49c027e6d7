"""Fraud rules against reference SQL on the stored call tables."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, spark_rows
from tollwatch.operators import rules as R
from tollwatch.operators import windows as W
from tollwatch.plans import rule_jobs as J
from tollwatch.sources.tables import read_table

MONEY = ("val_euro", "economicUnitValue")

CASES = [
    ("high_frequency_caller_alerts", J.high_frequency_caller_alerts),
    ("top_caller_window_alerts", J.top_caller_window_alerts),
    ("high_frequency_hopping_alerts", J.high_frequency_hopping_alerts),
    ("premium_destination_burst_alerts", J.premium_destination_burst_alerts),
    ("simple_copy_alerts", J.simple_copy_alerts),
    ("simple_copy_broker_time_alerts", J.simple_copy_broker_time_alerts),
    ("distinct_called_per_caller_window", J.distinct_called_per_caller_window),
    ("threshold_sweep", J.threshold_sweep),
    ("rule_set_alerts", J.rule_set_alerts),
    ("late_calls_under_watermark", J.late_calls_under_watermark),
    ("top_callers_by_calls", J.top_callers_by_calls),
    ("flagged_window_profile", J.flagged_window_profile),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shared_scan_rule_set_equals_rule_by_rule(spark, data_root, scale):
    from pyspark.sql import functions as F

    from tollwatch.operators import rules as R
    from tollwatch.sources.tables import read_calls

    calls = read_calls(spark, f"{data_root}/{scale}")
    rules = [
        R.Rule("copy", "row"),
        R.Rule("costly", "row", where="val_euro >= 9.5"),
        R.Rule("t120", "tumbling", window_seconds=120, min_distinct_exclusive=3),
        R.Rule("hop", "hopping", window_seconds=600, slide_seconds=240, min_distinct_exclusive=4,
               called_label="Multiple"),
        R.Rule("prem", "tumbling", where=F.col("selling_dest").endswith("_PREM"),
               window_seconds=300, min_distinct_exclusive=2),
    ]
    # Sums may differ in the last bits (addition order), so compare with a tolerance.
    gc, g = spark_rows(R.apply_rules_shared(calls, rules))
    wc, w = spark_rows(R.apply_rules(calls, rules))
    assert len(g) > 0
    assert_same_rows(gc, g, wc, w, MONEY)


def test_rules_with_having_conditions(spark, data_root):
    from pyspark.sql import functions as F

    from tollwatch.operators import rules as R
    from tollwatch.operators.windows import caller_window_summary
    from tollwatch.sources.tables import read_calls

    calls = read_calls(spark, f"{data_root}/odd")
    rules = [
        R.Rule("busy_and_costly", "tumbling", window_seconds=600, min_distinct_exclusive=3,
               having="calls > 5 AND val_euro > 20"),
        R.Rule("many_calls", "hopping", window_seconds=600, slide_seconds=300,
               having=F.col("calls") >= 12),
    ]
    gc, g = spark_rows(R.apply_rules_shared(calls, rules))
    wc, w = spark_rows(R.apply_rules(calls, rules))
    assert_same_rows(gc, g, wc, w, MONEY)
    s = caller_window_summary(calls, 600, None, R.alert_summary_spec())
    want = s.where((F.col("distinct_called") > 3) & (F.col("calls") > 5)
                   & (F.col("val_euro") > 20)).count()
    assert want > 0 and sum(1 for r in g if r[-1] == "busy_and_costly") == want
    s = caller_window_summary(calls, 600, 300, R.alert_summary_spec())
    assert sum(1 for r in g if r[-1] == "many_calls") == s.where(F.col("calls") >= 12).count()
    try:
        R.Rule("nothing", "tumbling", window_seconds=60).validate()
        raise AssertionError("a window rule without a condition must be refused")
    except ValueError:
        pass


def test_rule_table_with_having_column(spark):
    from tollwatch.operators import rules as R

    # Made-up rule table: two versions of one rule, the newest with a having condition.
    specs = spark.createDataFrame(
        [("busy", 1, "tumbling", None, 600, None, 3, "multiple", True, None),
         ("busy", 2, "tumbling", None, 600, None, None, "multiple", True, "calls > 20"),
         ("off", 1, "row", None, None, None, None, None, False, None)],
        "rule_name string, version int, rule_kind string, filter_sql string, "
        "window_seconds int, slide_seconds int, min_distinct_exclusive int, "
        "called_label string, enabled boolean, having_sql string")
    rules = R.rules_from_specs(specs)
    assert [(r.name, r.version, r.having, r.min_distinct_exclusive) for r in rules] == [
        ("busy", 2, "calls > 20", None)]


def test_only_calls_of_busy_callers_are_aggregated(spark, sf001):
    """Most callers dial too few numbers for any rule; their calls are not shuffled with all columns."""
    calls = read_table(spark, sf001, "call_records")
    rules = [r for r in R.rules_from_specs(read_table(spark, sf001, "rule_specs")) if r.kind != "row"]
    kept = R.calls_that_can_alert(calls, rules)
    assert 0 < kept.count() < calls.count() / 4
    any_call = R.Rule("any", "tumbling", window_seconds=60, min_distinct_exclusive=0)
    assert R.calls_that_can_alert(calls, [*rules, any_call]).count() == calls.count()


def test_busy_callers_keep_every_call_of_a_window(spark):
    """Windows across block edges, a NULL caller, NULL numbers and times before 1970."""
    rows = [(caller, number, start + 7 * i) for start in (595, -605, 86_395) for caller in ("a", None)
            for i, number in enumerate(["1", "2", None, "3", "3"])] + [("b", "1", 600), ("b", None, 601), ("b", None, 602)]
    calls = spark.createDataFrame(rows, "raw_caller_number string, raw_called_number string, s long").selectExpr(
        "*", "timestamp_seconds(s) AS event_timestamp")
    kept = W.calls_of_busy_callers(calls, 600, 2).select("raw_caller_number", "raw_called_number", "s").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(str(r) for r in rows if r[0] != "b")
