"""The command-line job runner."""

from __future__ import annotations

from tollwatch.__main__ import available_jobs, main


def test_lists_every_plan_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "high_frequency_caller_alerts:" in out and "stream_alert_table:" in out
    assert len(available_jobs()) >= 50


def test_runs_a_job_to_parquet(spark, sf0001, tmp_dir):
    assert main(["top5_carrier_in", sf0001, f"{tmp_dir}/out"]) == 0
    rows = spark.read.parquet(f"{tmp_dir}/out").collect()
    assert 0 < len(rows) <= 5 and set(rows[0].asDict()) == {"carrier_in", "count"}
