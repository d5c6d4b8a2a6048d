"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("project_lines", "lettings", "cost_overruns", "target_sheet", "category_rules",
          "mpo_lookup", "change_order_files")


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in rows)


def duckdb_rows(folder: str, sql: str, given: dict | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for name, rows in (given or {}).items():
        con.register(name, rows)
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def frame(spark, template, rows: list[dict]):
    """DataFrame with ``template``'s schema; columns missing from a row are NULL."""
    schema = template.schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
