"""Bursts in any span of time, on made-up calls and against a comparison of all calls."""

import datetime as dt
import random

import pytest

from tests.helpers import compare_with_sql
from tests.test_incidents import NOON, table
from tollwatch.operators.bursts import bursts_in_any_span
from tollwatch.operators.rules import high_frequency_hopping
from tollwatch.plans import reference_sql, rule_jobs


def calls_at(spark, rows):
    return table(spark, [(caller, called, None if at is None else NOON + dt.timedelta(seconds=at), 1.0, 1)
                         for caller, called, at in rows])


def found(calls, **limits):
    start = NOON.replace(tzinfo=None)
    return {(r.raw_caller_number, int((r.slot_start - start).total_seconds())): (
        (r.first_over_limit - start).total_seconds(), (r.peak_at - start).total_seconds(), r.peak_distinct)
        for r in bursts_in_any_span(calls, **limits).collect()}


def test_burst_that_windows_split(spark):
    """Twelve numbers within ten minutes, of which each window has nine."""
    split = [("split", str(i), 150 + i * 54) for i in range(12)]
    rows = split + [("again", str(i % 10), i * 10) for i in range(50)] + [("odd", None, i) for i in range(20)] + [("odd", "1", None)]
    calls = calls_at(spark, rows)
    assert high_frequency_hopping(calls).count() == 0
    assert found(calls) == {("split", 600): (690, 744, 12)}
    assert found(calls.limit(0)) == {}


def test_span_leaves_out_its_start(spark):
    assert found(calls_at(spark, [("a", "1", 0), ("a", "2", 60), ("b", "1", 0), ("b", "2", 59)]), size_seconds=60,
                 threshold=1) == {("b", 0): (59, 59, 2)}


def test_equals_comparison_of_all_calls(spark):
    random.seed(5)
    rows = [(random.choice(["busy"] * 5 + ["a", None]), str(random.randint(0, 30)), random.randint(0, 1500)) for _ in range(600)]
    want = {}
    for caller, at in sorted({(r[0], r[2]) for r in rows}, key=lambda r: r[1]):
        numbers = len({r[1] for r in rows if r[0] == caller and at - 60 < r[2] <= at})
        if numbers > 4:
            first, peak_at, peak = want.get((caller, at // 60 * 60), (at, at, 0))
            want[caller, at // 60 * 60] = (first, *((at, numbers) if numbers > peak else (peak_at, peak)))
    assert len(want) > 5 and found(calls_at(spark, rows), size_seconds=60, threshold=4) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_reference_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert compare_with_sql(rule_jobs.bursts_in_any_span(spark, tables), tables, reference_sql("bursts_in_any_span"))
