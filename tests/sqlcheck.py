"""Run a statement on DuckDB over the same Parquet tables and compare row multisets."""

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["landing_txn", "crm_customers", "customer_xref", "core_txn_a", "core_txn_b",
          "txn_changes", "code_map", "fx_rates", "events"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float, int)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(seq):
    return sorted((tuple(norm(x) for x in r) for r in seq), key=lambda r: tuple((x is None, str(x)) for x in r))
