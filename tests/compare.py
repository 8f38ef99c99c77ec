"""Comparing a Spark query with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
from polarity.plans.reference_sql import INVALID_UTF8

TABLES = [
    "labeled_train",
    "labeled_valid",
    "post_requests",
    "messages",
    "raw_events",
    "result_events",
]

# Columns holding JSON text are compared as parsed JSON.
JSON_COLUMNS = {"value", "payload"}
# Payload text of bytes that are not UTF-8 is not fixed; such values compare equal.
PAYLOAD_COLUMNS = {"value_text", "tweet_text"}


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value, digits: int = 9):
    """A hashable, comparable form of one value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, Decimal):
        return round(float(value), digits)
    if isinstance(value, dict):
        return tuple(normalise(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _json(value):
    if value is None:
        return None
    try:
        parsed = json.loads(value)
    except ValueError:
        return ("unparsed", value)
    return json.dumps(parsed, sort_keys=True)


def rows_of(columns: list[str], rows, digits: int = 9) -> Counter:
    out = Counter()
    for row in rows:
        vals = []
        for c, v in zip(columns, row):
            if c in JSON_COLUMNS:
                v = _json(v)
            if c in PAYLOAD_COLUMNS and isinstance(v, str) and "\ufffd" in v:
                v = INVALID_UTF8
            vals.append(normalise(v, digits))
        out[tuple(vals)] += 1
    return out
