"""Call files dropped into a folder, read in batch or as a stream.

Files are CSV with sixteen positional cells and no reliable header: header
lines (tenant cell ``tenant``) can appear anywhere and are dropped after
parsing.  Reading every cell as text keeps leading zeros of phone numbers and
lets typing decide what a bad cell becomes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollwatch.operators.ingest import clean_call_cells
from tollwatch.schemas import CALL_FILE_TEXT_SCHEMA

CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    "pathGlobFilter": "*.csv",
}


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.withColumn("file_name", F.col("_metadata.file_name"))


def read_call_files(spark: SparkSession, path: str) -> DataFrame:
    """Text cells of every ``*.csv`` call file under ``path`` plus ``file_name``."""
    raw = spark.read.schema(CALL_FILE_TEXT_SCHEMA).options(**CSV_OPTIONS).csv(path)
    return _with_file_name(raw)


def stream_call_files(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Streaming version: new ``*.csv`` files are discovered at each trigger.

    The file source records consumed files in the query checkpoint, so a
    restart neither loses nor repeats a file.  Oldest files go first.
    """
    raw = (spark.readStream.schema(CALL_FILE_TEXT_SCHEMA).options(**CSV_OPTIONS)
           .option("maxFilesPerTrigger", max_files_per_trigger)
           .option("latestFirst", "false")
           .csv(path))
    return _with_file_name(raw)


def ingest_call_files(spark: SparkSession, path: str, now: datetime | None = None,
                      default_zone: str = "Europe/Rome") -> DataFrame:
    """Typed, cleaned calls from the call files under ``path``."""
    return clean_call_cells(read_call_files(spark, path), now, default_zone, keep=["file_name"])
