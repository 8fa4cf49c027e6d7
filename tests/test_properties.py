"""Property tests: random small call sets against brute force; order and partitioning."""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, spark_rows
from tollwatch.operators import rules as R
from tollwatch.operators.keyed import latest_per_key

BASE = dt.datetime(2026, 3, 29, 0, 55)  # spans the Europe/Rome clock change, UTC anyway
SCHEMA = ("xdrid string, tenant string, val_euro double, duration int, carrier_in string, "
          "carrier_out string, selling_dest string, raw_caller_number string, "
          "raw_called_number string, event_timestamp timestamp, kafka_timestamp timestamp")

# Made-up calls: a few callers (one hot), numbers with leading zeros, NULLs.
callers = st.sampled_from(["0001", "0002", "hot", None])
numbers = st.one_of(st.none(), st.sampled_from([f"{i:04d}" for i in range(25)]))
texts = st.one_of(st.none(), st.sampled_from(["A", "B", "b", "Z"]))
call = st.tuples(
    st.one_of(st.none(), st.sampled_from(["x1", "x2", "x3"])), texts,
    st.one_of(st.none(), st.floats(0, 10, allow_nan=False).map(lambda v: round(v, 2))),
    st.one_of(st.none(), st.integers(0, 3600)), texts, texts, texts, callers, numbers,
    st.one_of(st.none(), st.integers(0, 3600).map(lambda s: BASE + dt.timedelta(seconds=s))),
    st.integers(0, 3600).map(lambda s: BASE + dt.timedelta(seconds=s, milliseconds=7)))


def brute_force(rows, size, threshold, slide=None):
    slide = slide or size
    groups = collections.defaultdict(list)
    for r in rows:
        t = r[9]
        if t is None:
            continue
        us = (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        last = us - us % (slide * 1_000_000)
        start = last
        while start + size * 1_000_000 > us:
            groups[(r[7], start)].append(r)
            start -= slide * 1_000_000
    out = []
    for (caller, _start), rs in groups.items():
        if len({r[8] for r in rs if r[8] is not None}) <= threshold:
            continue
        top = lambda i: max((r[i] for r in rs if r[i] is not None), default=None)
        vals = [r[2] for r in rs if r[2] is not None]
        durs = [r[3] for r in rs if r[3] is not None]
        out.append((top(0), top(1), sum(vals) if vals else None, sum(durs) if durs else None,
                    caller, "multiple", top(10), top(9), top(4), top(5), top(6), "r"))
    return out


@settings(max_examples=12, deadline=None)
@given(st.lists(call, min_size=0, max_size=60), st.sampled_from([(120, None, 2), (600, 300, 3)]))
def test_window_rule_equals_brute_force(spark, rows, shape):
    size, slide, threshold = shape
    df = spark.createDataFrame(rows + [r for r in rows[:5]], SCHEMA)  # repeated rows count twice
    got = R.window_alerts(df, size, threshold, slide, "r", "multiple")
    gc, g = spark_rows(got)
    assert_same_rows(gc, g, gc, brute_force(rows + rows[:5], size, threshold, slide), ("val_euro",))


@settings(max_examples=6, deadline=None)
@given(st.lists(call, min_size=1, max_size=60), st.integers(1, 7), st.randoms())
def test_results_do_not_depend_on_row_order_or_partitions(spark, rows, parts, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    b = spark.createDataFrame(shuffled, SCHEMA).repartition(parts)
    for build in (lambda d: R.window_alerts(d, 120, 1),
                  lambda d: latest_per_key(d, ["xdrid"], ["kafka_timestamp"])):
        ac, av = spark_rows(build(a))
        bc, bv = spark_rows(build(b))
        assert_same_rows(ac, av, bc, bv, ("val_euro",))


# Made-up time texts: ISO shapes with and without offsets, dates around both
# Europe/Rome clock changes, impossible dates, and junk.
iso_text = st.builds(
    lambda y, mo, d, h, mi, s, frac, sep, zone: f"{y}-{mo}-{d}{sep}{h}:{mi}{s}{frac}{zone}",
    st.sampled_from(["2025", "2026"]), st.sampled_from(["01", "03", "10", "02", "13"]),
    st.sampled_from(["15", "29", "30", "26", "25", "31"]),
    st.sampled_from(["00", "01", "02", "03", "23", "24"]), st.sampled_from(["00", "30", "59"]),
    st.sampled_from(["", ":00", ":59", ":07"]),
    st.sampled_from(["", ".1", ".123", ".123456", ".9999999"]),
    st.sampled_from(["T", " "]),
    st.sampled_from(["", "Z", "+02:00", "+0200", "-05:30", "+01", "+1"]))
time_text = st.one_of(iso_text, st.sampled_from(["junk", "2026", "", "27/03/2026 11:25", " 2026-03-29T02:30:00 "]))
number_text = st.one_of(
    st.floats(-1e6, 1e6, allow_nan=False).map(lambda v: f"{v:.3f}"),
    st.integers(-10**12, 10**12).map(str),
    st.sampled_from(["1,234.5", "12.7", "-3.9", ".5", "5.", "1e3", "n/a", "abc", "", " 7 ", "+4",
                     "-", "1,2,3", "2147483648", "-2147483648", "99999999999"]))
