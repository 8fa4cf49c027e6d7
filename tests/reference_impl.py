"""Plain-Python statements of the parsing rules, used as brute-force references.

They run on the driver over small test tables only and share no code with
the library.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
from zoneinfo import ZoneInfo

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?"
                 r"(Z|[+-]\d{2}(?::?\d{2})?)?$")
NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
PLAIN = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)$")

FILE_COLUMNS = [
    "tenant", "val_euro", "duration", "economicUnitValue", "other_party_country",
    "routing_dest", "service_type__desc", "op35", "carrier_in", "carrier_out",
    "selling_dest", "raw_caller_number", "raw_called_number", "paese_destinazione",
    "event_timestamp", "xdrid",
]
CALL_COLUMNS = [
    "xdrid", "tenant", "val_euro", "duration", "economicUnitValue",
    "other_party_country", "routing_dest", "service_type__desc", "op35",
    "carrier_in", "carrier_out", "selling_dest", "raw_caller_number",
    "raw_called_number", "paese_destinazione", "event_timestamp",
]


def parse_iso(text, zone="Europe/Rome"):
    if text is None:
        return None
    m = ISO.match(text.strip())
    if not m:
        return None
    y, mo, d, h, mi, s, frac, z = m.groups()
    ms = int((frac or "0")[:3].ljust(3, "0"))
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), ms * 1000)
    except ValueError:
        return None
    if z is None:
        # fold=0 reads a gap time with the offset before the change (so it
        # moves forward) and a repeated time as its first, earlier instant.
        aware = local.replace(tzinfo=ZoneInfo(zone), fold=0)
    elif z == "Z":
        aware = local.replace(tzinfo=dt.timezone.utc)
    else:
        sign = -1 if z[0] == "-" else 1
        digits = z[1:].replace(":", "")
        hours, minutes = int(digits[:2]), int(digits[2:4] or 0)
        aware = local.replace(tzinfo=dt.timezone(sign * dt.timedelta(hours=hours, minutes=minutes)))
    return aware.astimezone(dt.timezone.utc).replace(tzinfo=None)


def parse_double(text, thousands=True):
    if text is None:
        return None
    s = text.strip()
    if thousands:
        s = s.replace(",", "")
    return float(s) if NUM.match(s) else None


def parse_int(text):
    if text is None:
        return None
    s = text.strip()
    if PLAIN.match(s):
        whole = re.match(r"^([+-]?\d*)", s).group(1)
        v = int(whole) if whole not in ("", "+", "-") else 0
    elif NUM.match(s):
        v = int(float(s))
    else:
        return None
    return v if -2**31 <= v < 2**31 else None


def split_csv(line):
    line = line[:-1] if line.endswith("\r") else line
    return next(csv.reader(io.StringIO(line), quotechar='"', doublequote=True), [])


def ingest_line(line):
    """Typed call dict of one file line, or None for a header line."""
    cells = split_csv(line)
    cells = [c if c != "" else None for c in cells[:16]] + [None] * max(0, 16 - len(cells))
    row = dict(zip(FILE_COLUMNS, cells))
    if row["tenant"] == "tenant":
        return None
    row["op35"] = row["op35"] if row["op35"] is not None else ""
    row["val_euro"] = parse_double(row["val_euro"])
    row["economicUnitValue"] = parse_double(row["economicUnitValue"])
    row["duration"] = parse_int(row["duration"])
    row["event_timestamp"] = parse_iso(row["event_timestamp"])
    row["event_type"] = "call_record"
    return row


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def decode_message(value: bytes | None):
    """Typed call dict of one topic message, or None when it is skipped."""
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(obj, dict):
        return None
    row = {c: _text(obj.get(c)) for c in CALL_COLUMNS}
    row["val_euro"] = parse_double(row["val_euro"], thousands=False)
    row["economicUnitValue"] = parse_double(row["economicUnitValue"], thousands=False)
    row["duration"] = parse_int(row["duration"])
    row["event_timestamp"] = parse_iso(row["event_timestamp"], "UTC")
    row["event_type"] = _text(obj.get("event_type"))
    row["ingest_timestamp"] = parse_iso(_text(obj.get("@timestamp")), "UTC")
    if all(v is None for v in row.values()):
        return None
    return row
