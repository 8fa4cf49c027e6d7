"""The old three-column call files: ``caller,called,timestamp``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollwatch.functions.times import day_name, parse_iso_instant, utc_day
from tollwatch.operators.ingest import strip_cr

LEGACY_HEADER = "caller"


def _cell(parts, i: int):
    value = F.try_element_at(parts, F.lit(i + 1))
    return F.when(value != "", value)


def parse_legacy_lines(lines: DataFrame, line_col: str = "line",
                       default_zone: str = "Europe/Rome") -> DataFrame:
    """Split legacy lines on commas, drop headers, parse the call time.

    Missing and empty cells are NULL; caller and called stay text with their
    leading zeros.  ``day_name`` is the daily index the call belongs to.
    """
    parts = F.split(strip_cr(line_col), ",")
    keep = [c for c in lines.columns if c not in (line_col, "file_name", "line_no")]
    cells = lines.select(*keep, _cell(parts, 0).alias("caller"),
                         _cell(parts, 1).alias("called"), _cell(parts, 2).alias("_time"))
    call_time = parse_iso_instant("_time", default_zone)
    return (cells.where(~F.col("caller").eqNullSafe(LEGACY_HEADER))
            .select(*keep, "caller", "called", call_time.alias("call_time"))
            .withColumn("day_name", day_name(utc_day("call_time"))))


def stream_legacy_files(spark: SparkSession, path: str, delete_after_read: bool = False,
                        default_zone: str = "Europe/Rome") -> DataFrame:
    """Legacy call files as a stream of parsed calls.

    Input files stay in place unless ``delete_after_read`` is set, in which
    case the file source removes each file once its batch has committed.
    """
    reader = spark.readStream.option("pathGlobFilter", "*.csv")
    if delete_after_read:
        reader = reader.option("cleanSource", "delete")
    lines = reader.text(path).withColumnRenamed("value", "line")
    return parse_legacy_lines(lines, default_zone=default_zone)
