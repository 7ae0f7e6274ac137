"""Test support: compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events", "documents",
          "catalog_columns", "materials", "ship_to_nodes", "conditions", "promos", "promo_products", "supports",
          "baseline_in", "order_lines", "deliveries", "incidents", "bus_messages"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(spark_df, con, sql: str, max_diffs: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows as multisets (empty when equal)."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel = con.sql(sql)
    want_cols = rel.columns
    if [c.lower() for c in want_cols] != [c.lower() for c in cols]:
        by = {c.lower(): i for i, c in enumerate(want_cols)}
        missing = [c for c in cols if c.lower() not in by]
        if missing:
            return [f"columns differ: spark {cols} sql {want_cols}"]
        idx = [by[c.lower()] for c in cols]
    else:
        idx = list(range(len(cols)))
    want = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    got.sort(key=_key)
    want.sort(key=_key)
    if got == want:
        return []
    out = [f"rows: spark {len(got)} sql {len(want)}"]
    gs, ws = {}, {}
    for r in got:
        gs[r] = gs.get(r, 0) + 1
    for r in want:
        ws[r] = ws.get(r, 0) + 1
    extra = [r for r in gs if gs[r] > ws.get(r, 0)]
    lack = [r for r in ws if ws[r] > gs.get(r, 0)]
    out += [f"only spark: {r}" for r in extra[:max_diffs]]
    out += [f"only sql:   {r}" for r in lack[:max_diffs]]
    return out
