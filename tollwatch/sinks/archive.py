"""Writing calls into the daily call archive.

The archive is a change log partitioned by day: each write owns its batch
id, so writing the same batch again changes nothing, and the reader keeps
the latest version of each record id within its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollwatch.streaming.loaders import archive_rows, call_archive_table


def write_call_archive(calls: DataFrame, root: str, batch_id: int) -> None:
    """Archive typed calls (from files or a table) as change batch ``batch_id``.

    Calls without topic coordinates get NULL partition and offset, which
    order before any topic record with equal times.
    """
    for column, kind in (("partition", "int"), ("offset", "long")):
        if column not in calls.columns:
            calls = calls.withColumn(column, F.lit(None).cast(kind))
    call_archive_table(root).write(archive_rows(calls), batch_id)
