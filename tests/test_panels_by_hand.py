"""Panels against values worked out by hand; the calls are made up for the test."""

from datetime import datetime

from tollwatch.operators.reports import value_by_dense


def _calls(spark, rows):
    return spark.createDataFrame(
        [(datetime(2024, 5, 1, *at), country, value) for at, country, value in rows],
        "ingest_timestamp timestamp, country string, val_euro double")


def _panel(spark, rows, k):
    found = value_by_dense(_calls(spark, rows), "country", datetime(2024, 5, 1, 10), datetime(2024, 5, 1, 12),
                           3600, k=k).collect()
    return sorted((r["bucket_start"].hour, -r["calls"], r["country"], r["sum_val_euro"]) for r in found)


def test_dense_breakdown_pads_buckets_and_keeps_range_ends(spark):
    rows = [((10, 0), "IT", 1.0), ((10, 59), "IT", None), ((10, 30), "FR", 2.0), ((12, 0), "US", 4.0),
            ((12, 1), "US", 8.0), ((9, 59), "DE", 16.0), ((10, 5), None, 32.0)]
    assert _panel(spark, rows, k=2) == [
        (10, -2, "IT", 1.0), (10, -1, "FR", 2.0),
        (11, 0, "FR", 0.0), (11, 0, "IT", 0.0),
        (12, -1, "US", 4.0), (12, 0, "FR", 0.0)]


def test_dense_breakdown_has_no_largest_k_and_no_rows_without_terms(spark):
    assert len(_panel(spark, [((10, 0), "IT", 1.0), ((11, 0), "FR", 1.0)], k=5000)) == 6
    assert _panel(spark, [((10, 0), None, 1.0)], k=3) == []
