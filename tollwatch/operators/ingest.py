"""Cleaning and typing of call records coming from files or topics.

Every step is a narrow projection or filter, so Spark fuses the whole ingest
into one codegen stage next to the scan: no shuffle, no Python.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollwatch.functions.numbers import lenient_double, lenient_int
from tollwatch.functions.times import parse_iso_instant
from tollwatch.schemas import CALL_FILE_COLUMNS

HEADER_TENANT = "tenant"
CALL_EVENT_TYPE = "call_record"


def call_file_ddl(columns: list[str] = CALL_FILE_COLUMNS) -> str:
    return ", ".join(f"`{c}` STRING" for c in columns)


def strip_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return left by CRLF line ends."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, "\r$", "")


def split_call_lines(lines: DataFrame, line_col: str = "line",
                     columns: list[str] = CALL_FILE_COLUMNS) -> DataFrame:
    """Split raw CSV lines into positional text cells.

    Comma separated, double-quote quoted, a doubled quote inside quotes is one
    quote.  Missing cells are NULL, extra cells are ignored, empty cells are
    NULL.  Other columns of ``lines`` are kept in front.
    """
    cells = F.from_csv(strip_cr(line_col), call_file_ddl(columns),
                       {"escape": '"', "mode": "PERMISSIVE"})
    keep = [c for c in lines.columns if c != line_col]
    return lines.select(*keep, cells.alias("_cells")).select(*keep, "_cells.*")


def drop_header_rows(df: DataFrame, column: str = "tenant",
                     marker: str = HEADER_TENANT) -> DataFrame:
    """Drop header lines wherever they appear; NULL cells are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(marker)))


def with_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Fill NULLs of the given columns with constants (``op35`` -> '')."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def type_call_cells(df: DataFrame, default_zone: str = "Europe/Rome") -> DataFrame:
    """Type the text cells of a call: numbers leniently, time as ISO-8601."""
    return df.withColumns({
        "val_euro": lenient_double("val_euro"),
        "economicUnitValue": lenient_double("economicUnitValue"),
        "duration": lenient_int("duration"),
        "event_timestamp": parse_iso_instant("event_timestamp", default_zone),
    })


def add_ingest_metadata(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Tag calls with their event type and the ingest clock.

    ``now`` makes the clock injectable; by default the query start time is
    used, which is one value for the whole run.
    """
    clock = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.withColumns({"event_type": F.lit(CALL_EVENT_TYPE),
                           "ingest_timestamp": clock})


INGESTED_CALL_COLUMNS = [
    "xdrid", "tenant", "val_euro", "duration", "economicUnitValue",
    "other_party_country", "routing_dest", "service_type__desc", "op35",
    "carrier_in", "carrier_out", "selling_dest", "raw_caller_number",
    "raw_called_number", "paese_destinazione", "event_timestamp", "event_type",
    "ingest_timestamp",
]


def clean_call_cells(cells: DataFrame, now: datetime | None = None,
                     default_zone: str = "Europe/Rome", keep: list[str] | None = None,
                     mark_headers: bool = False) -> DataFrame:
    """Header removal, defaults, typing and metadata for split call cells.

    With ``mark_headers`` header rows stay and are marked in a column
    ``is_header``, so that files without calls can be counted.
    """
    if mark_headers:
        out = cells.withColumn("is_header", F.col("tenant").eqNullSafe(HEADER_TENANT))
        keep = [*(keep or []), "is_header"]
    else:
        out = drop_header_rows(cells)
    out = with_defaults(out, {"op35": ""})
    out = type_call_cells(out, default_zone)
    out = add_ingest_metadata(out, now)
    return out.select(*(keep or []), *INGESTED_CALL_COLUMNS)


def ingest_call_lines(lines: DataFrame, now: datetime | None = None,
                      default_zone: str = "Europe/Rome", mark_headers: bool = False) -> DataFrame:
    """Raw call-file lines (``line_id, file_name, line``) to typed calls."""
    cells = split_call_lines(lines.select("line_id", "file_name", "line"))
    return clean_call_cells(cells, now, default_zone, ["line_id", "file_name"], mark_headers)


def file_ledger(lines: DataFrame) -> DataFrame:
    """Per file name: how often it was read, its lines, and its call lines.

    ``times_read`` counts first lines, so a file picked up twice counts 2.
    Header lines (first cell exactly ``tenant``) are not calls.
    """
    first_cell = F.from_csv(strip_cr("line"), "`first` STRING",
                            {"escape": '"', "mode": "PERMISSIVE"}).getField("first")
    return (lines.groupBy("file_name")
            .agg(F.count(F.when(F.col("line_no") == 1, True)).alias("times_read"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(~first_cell.eqNullSafe(HEADER_TENANT), True)).alias("calls")))
