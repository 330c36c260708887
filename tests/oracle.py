"""Running reference SQL in DuckDB over an archive folder and comparing rows."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb

TABLES = ["cameras", "telescopes", "catalog_frames", "catalog_previous", "staged_frames",
          "backup_frames", "drop_files", "solver_sidecars", "library_files"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def same_rows(spark_df, con, sql: str) -> tuple[bool, list, list]:
    got = rows(spark_df.collect())
    exp = rows(con.execute(sql).fetchall())
    return got == exp, got, exp
