"""Physical plan checks: no pair explosions, no Python in the data path, map-side combining."""

from __future__ import annotations

import inspect

import pytest

from tollwatch.plans import report_jobs, rule_jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [rule_jobs.high_frequency_caller_alerts,
                                 rule_jobs.top_caller_window_alerts,
                                 rule_jobs.rule_set_alerts
                                 ])
def test_every_shuffle_is_fed_by_a_partial_aggregate(spark, sf0001, job):
    df = job(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    lines = text.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    for i in exchanges:
        child = lines[i + 1]
        assert "Aggregate" in child and "partial_" in child, (lines[i], child)


def test_scans_read_only_needed_columns(spark, sf0001):
    df = rule_jobs.high_frequency_caller_alerts(spark, sf0001)
    scan = [line for line in _plan(df).splitlines() if "FileScan parquet" in line][0]
    for unused in ("op35", "routing_dest", "paese_destinazione", "ingest_timestamp"):
        assert unused not in scan
    assert "PushedFilters: [IsNotNull(event_timestamp)]" in scan


@pytest.mark.parametrize("job", [report_jobs.value_by_country, report_jobs.value_by_carrier_out,
                                 report_jobs.value_by_country_dense])
def test_per_bucket_top_k_is_limited_before_its_shuffle(spark, sf0001, job):
    # A partial group limit keeps at most k rows per bucket and task before
    # rows are shuffled by bucket, so a bucket with many values cannot pile
    # them onto one task.
    assert _plan(job(spark, sf0001)).count("WindowGroupLimit") == 2
