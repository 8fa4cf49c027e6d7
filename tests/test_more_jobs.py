"""Legacy and wide records, ledgers, screening profiles, rule sets, late calls."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pytest
from tests.helpers import assert_same_rows, compare_with_sql, duckdb_rows, spark_rows
from tollwatch.operators import rules as R
from tollwatch.operators.late import late_calls
from tollwatch.plans import rule_jobs
from tollwatch.sources.tables import read_table

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_top_callers_exact(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    sql = ("SELECT raw_caller_number, count(*) AS calls FROM call_records "
           "WHERE raw_caller_number IS NOT NULL GROUP BY 1 ORDER BY calls DESC, 1 LIMIT 20")
    compare_with_sql(rule_jobs.top_callers_by_calls(spark, tables), tables, sql)


@pytest.mark.parametrize("scale", SCALES)
def test_duration_quantiles_within_rank_bound(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = rule_jobs.duration_quantiles_per_carrier(spark, tables).collect()
    groups = collections.defaultdict(list)
    for r in read_table(spark, tables, "call_records").select("carrier_out", "duration").collect():
        if r["duration"] is not None:
            groups[r["carrier_out"]].append(r["duration"])
    assert {r["carrier_out"] for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r["carrier_out"]])
        assert r["calls"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            lo = sum(1 for x in values if x < v) / len(values)
            hi = sum(1 for x in values if x <= v) / len(values)
            assert v in values and lo - 0.01 <= q <= hi + 0.01, (r["carrier_out"], name)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_bound(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    approx = rule_jobs.approx_distinct_called_per_caller_window(spark, tables)
    exact = rule_jobs.distinct_called_per_caller_window(spark, tables)
    a = {(r[0], r[1]): (r[2], r[3]) for r in approx.collect()}
    e = {(r[0], r[1]): (r[2], r[3]) for r in exact.collect()}
    assert set(a) == set(e)
    for k, (calls, d) in e.items():
        assert a[k][0] == calls
        assert abs(a[k][1] - d) <= max(1.0, 0.05 * d), (k, a[k][1], d)


def _duckdb_filter(sql: str | None) -> str:
    if sql is None:
        return "TRUE"
    return sql.replace("LIKE '%\\_PREM'", "LIKE '%\\_PREM' ESCAPE '\\'")


def test_run_rule_set_matches_sql_built_from_rule_table(spark, sf001):
    rules = R.rules_from_specs(read_table(spark, sf001, "rule_specs"))
    names = {r.name for r in rules}
    assert names >= {"simple_copy_rule", "costly_call", "top_callers_2m"}
    # The newest version of high_frequency_caller is disabled, so it does not run.
    assert "high_frequency_caller" not in names and "retired_rule" not in names
    assert [r.version for r in rules if r.name == "night_long_calls"] == [2]
    parts = []
    for r in rules:
        where = f"event_timestamp IS NOT NULL AND ({_duckdb_filter(r.where)})"
        if r.kind == "row":
            parts.append(
                "SELECT xdrid, tenant, val_euro, duration, raw_caller_number, raw_called_number, "
                "kafka_timestamp AS \"timestamp\", event_timestamp AS event_time, carrier_in, "
                f"carrier_out, selling_dest, '{r.name}' AS rule_name FROM call_records WHERE {where}")
            continue
        size, slide = r.window_seconds * 1_000_000, (r.slide_seconds or r.window_seconds) * 1_000_000
        hops = size // slide
        parts.append(
            "SELECT max(xdrid), max(tenant), sum(val_euro), CAST(sum(duration) AS INTEGER), "
            f"raw_caller_number, '{r.called_label}', max(kafka_timestamp), max(event_timestamp), "
            f"max(carrier_in), max(carrier_out), max(selling_dest), '{r.name}' FROM ("
            f"SELECT c.*, (epoch_us(event_timestamp) // {slide} - k) AS w FROM call_records c, "
            f"range(0, {hops}) AS h(k) WHERE {where}) GROUP BY raw_caller_number, w "
            f"HAVING count(DISTINCT raw_called_number) > {r.min_distinct_exclusive}")
    sql = "\nUNION ALL\n".join(parts)
    gc, g = spark_rows(rule_jobs.rule_set_alerts(spark, sf001))
    wc, w = duckdb_rows(sf001, sql)
    assert_same_rows(gc, g, gc, w, ("val_euro",))


def test_rule_set_rejects_bad_rule_before_reading(spark, sf001):
    calls = read_table(spark, sf001, "call_records")
    bad = R.Rule("bad", "row", where="no_such_column > 3")
    with pytest.raises(Exception):
        R.apply_rules(calls, [R.Rule("ok", "row"), bad])
    with pytest.raises(ValueError):
        R.Rule("w", "tumbling", window_seconds=60).validate()


def _materialised(spark, df, folder, name):
    path = os.path.join(folder, f"{name}.parquet")
    df.write.mode("overwrite").parquet(path)
    return path


def test_late_calls_brute_force(spark, odd):
    calls = read_table(spark, odd, "call_records")
    got = {(r["xdrid"], r["event_timestamp"], r["kafka_timestamp"])
           for r in late_calls(calls).collect()}
    rows = [r for r in calls.select("xdrid", "event_timestamp", "kafka_timestamp").collect()
            if r[1] is not None and r[2] is not None]
    epoch = dt.datetime(1970, 1, 1)
    us = lambda t: (t - epoch) // dt.timedelta(microseconds=1)
    batches = collections.defaultdict(list)
    for r in rows:
        batches[us(r[2]) // 5_000_000].append(r)
    want, best = set(), None
    for b in sorted(batches):
        mark = None if best is None else us(best) - 5_000_000
        for r in batches[b]:
            end = (us(r[1]) // 600_000_000 + 1) * 600_000_000
            if mark is not None and end <= mark:
                want.add((r[0], r[1], r[2]))
        top = max(r[1] for r in batches[b])
        best = top if best is None or top > best else best
    assert got == want and len(want) > 0
