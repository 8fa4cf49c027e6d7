"""Incidents and rule comparisons, worked out by hand on made-up calls."""

import datetime as dt
import random

import pytest
from pyspark.errors import AnalysisException

from tollwatch.operators.incidents import fraud_incidents
from tollwatch.operators.rules import Rule, changed_rules, compare_rule_versions
from tollwatch.plans import reference_sql, rule_jobs
from tests.helpers import compare_with_sql

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
CALLS = ("raw_caller_number string, raw_called_number string, event_timestamp timestamp, val_euro double, duration int, "
         "xdrid string, tenant string, carrier_in string, carrier_out string, selling_dest string, kafka_timestamp timestamp")


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "t", "a", "b", "c", NOON) for r in rows], CALLS)


def burst(caller, minute, numbers=11, value=1.0):
    return [(caller, f"{minute}-{i}", NOON + dt.timedelta(minutes=minute, seconds=i), value, 2) for i in range(numbers)]


def found(calls):
    return {(r.raw_caller_number, (r.incident_start - NOON.replace(tzinfo=None)).total_seconds() / 60): (
        (r.incident_end - r.incident_start).total_seconds() / 60, r.windows, r.calls, r.distinct_called, r.total_val_euro,
        r.total_duration) for r in fraud_incidents(calls).collect()}


def test_touching_windows_join_and_gaps_part(spark):
    calls = table(spark, burst("touch", 0) + burst("touch", 15) + burst("apart", 0) + burst("apart", 20) +
                  burst(None, 0, value=None) + burst("few", 0, numbers=10) + [("touch", None, None, 5.0, 5)] +
                  [("touch", "0-1", NOON, 4.0, None)] * 2)
    assert found(calls) == {  # flagged windows start 5 minutes before each burst and with it
        ("touch", -5): (30, 4, 24, 22, 30.0, 44), ("apart", -5): (15, 2, 11, 11, 11.0, 22),
        ("apart", 15): (15, 2, 11, 11, 11.0, 22), (None, -5): (15, 2, 11, 11, 0.0, 22)}


def test_equals_comparison_of_all_windows(spark):
    """A very busy caller beside quiet ones."""
    random.seed(2)
    rows = [(random.choice(["busy"] * 5 + ["a", "b", None]), str(random.randint(0, 40)),
             NOON + dt.timedelta(seconds=random.choice([0, 2700, 6000]) + random.randint(0, 900)), 1.0, 1) for _ in range(700)]
    spans = {}
    for caller in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == caller]
        for start in range(-600, 9300, 300):
            lo = NOON + dt.timedelta(seconds=start)
            if len({r[1] for r in mine if lo <= r[2] < lo + dt.timedelta(seconds=600)}) > 10:
                open_ = spans.setdefault(caller, [])
                if open_ and open_[-1][1] >= start:
                    open_[-1] = (open_[-1][0], start + 600, open_[-1][2] + 1)
                else:
                    open_.append((start, start + 600, 1))
    want = {}
    for caller, lo, hi, windows in ((c, *s) for c, found_ in spans.items() for s in found_):
        inside = [r for r in rows if r[0] == caller and lo <= (r[2] - NOON).total_seconds() < hi]
        want[caller, lo / 60] = ((hi - lo) / 60, windows, len(inside), len({r[1] for r in inside}), len(inside), len(inside))
    assert len(want) > 2 and found(table(spark, rows)) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", [rule_jobs.fraud_incidents, rule_jobs.rule_version_comparison])
def test_equals_reference_sql(spark, data_root, folder, job):
    tables = f"{data_root}/{folder}"
    assert compare_with_sql(job(spark, tables), tables, reference_sql(job.__name__), (
        "total_val_euro", "counted_val_euro", "current_val_euro"))


def test_new_alerts_add_up_to_those_of_the_rule_set(spark, sf001):
    compared = rule_jobs.rule_version_comparison(spark, sf001).where("rule_name = 'night_long_calls'")
    assert compared.agg({"new_alerts": "sum"}).first()[0] == rule_jobs.rule_set_alerts(spark, sf001).where(
        "rule_name = 'night_long_calls'").count()


def test_versions_to_compare(spark):
    specs = spark.createDataFrame(
        [("r", v, "row", f"duration > {v}", None, None, None, None, v != 3) for v in (1, 2, 3)] +
        [("once", 1, "row", None, None, None, None, None, True)],
        "rule_name string, version int, rule_kind string, filter_sql string, window_seconds int, slide_seconds int, "
        "min_distinct_exclusive int, called_label string, enabled boolean")
    assert [(old.version, new.version) for old, new in changed_rules(specs)] == [(2, 3)]
    calls = table(spark, burst("a", 0))
    assert compare_rule_versions(calls, []).collect() == []
    with pytest.raises(AnalysisException):
        compare_rule_versions(calls, [(Rule("r"), Rule("r", where="no_such_column > 1", version=2))])
