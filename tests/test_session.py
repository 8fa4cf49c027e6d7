"""Session helpers: the shared checkpoint folder and per-run work folders."""

from __future__ import annotations

import pytest

from tollwatch.session import new_work_dir, shared_root, table_path, use_utc


def test_work_dirs_are_fresh_folders_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root + "/tollwatch/job/")


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def getCheckpointDir(self):
        return None


class _SessionWithoutSharedFolder:
    conf = _Conf()
    sparkContext = _Context()


def test_shared_root_is_required():
    with pytest.raises(RuntimeError):
        shared_root(_SessionWithoutSharedFolder())


def test_table_paths_and_utc(spark):
    assert table_path("/data/tables/", "call_records") == "/data/tables/call_records.parquet"
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
