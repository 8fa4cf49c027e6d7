"""Hand-built boundary cases for rules, the watermark and upserts (made-up rows)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from tollwatch.operators import rules as R

CALL = ("xdrid string, tenant string, val_euro double, duration int, economicUnitValue double, "
        "other_party_country string, routing_dest string, service_type__desc string, "
        "carrier_in string, carrier_out string, selling_dest string, paese_destinazione string, "
        "raw_caller_number string, raw_called_number string, event_timestamp timestamp, "
        "kafka_timestamp timestamp")
T0 = dt.datetime(2025, 4, 1, 5, 0, 0)


def _calls(spark, caller, numbers, start=T0, value=1.5, ids=None):
    rows = []
    for i, number in enumerate(numbers):
        t = start + dt.timedelta(seconds=i)
        xdrid = ids[i] if ids else f"{caller}-{i:02d}"
        rows.append((xdrid, "t", value, 10, value, "IT", "R", "Voice", "CI", "CO", "SD", "P",
                     caller, number, t, t))
    return spark.createDataFrame(rows, CALL)


def test_rule_boundaries(spark):
    cases = {
        "A": _calls(spark, "A", [f"{i:04d}" for i in range(11)]),
        "B": _calls(spark, "B", [f"{i:04d}" for i in range(10)]),
        "C": _calls(spark, "C", [f"{i % 3:04d}" for i in range(30)]),
        "D": _calls(spark, "D", [f"{i:04d}" for i in range(10)] + [None]),
        "E": _calls(spark, "E", [f"{i:04d}" for i in range(12)], start=T0 + dt.timedelta(minutes=9, seconds=54)),
        "F": _calls(spark, "F", [f"{i:04d}" for i in range(11)], value=None),
        "G": _calls(spark, "G", [f"{i:04d}" for i in range(11)], ids=[str(i) for i in range(1, 12)]),
    }
    calls = cases["A"]
    for df in list(cases.values())[1:]:
        calls = calls.unionByName(df)
    hf = {r["raw_caller_number"]: r for r in R.high_frequency_caller(calls).collect()}
    assert sorted(hf) == ["A", "F", "G"]
    assert hf["A"]["val_euro"] == 16.5 and hf["A"]["duration"] == 110
    assert hf["F"]["val_euro"] is None and hf["G"]["xdrid"] == "9"
    top = R.top_callers(calls).collect()
    by_caller = {}
    for r in top:
        by_caller.setdefault(r["caller"], []).append(r)
    assert sorted(by_caller) == ["A", "B", "D", "E", "F", "G"]
    assert by_caller["B"][0]["distinct_called_count"] == 10
    assert by_caller["D"][0]["distinct_called_count"] == 10 and by_caller["D"][0]["val_euro"] == 16.5
    assert sorted(r["distinct_called_count"] for r in by_caller["E"]) == [6, 6]
    assert by_caller["F"][0]["val_euro"] == 0.0 and by_caller["G"][0]["xdrid"] == "9"
    hop = R.high_frequency_hopping(calls).where("raw_caller_number = 'E'").collect()
    assert len(hop) == 1 and hop[0]["window_start"] == T0 + dt.timedelta(minutes=5)
