"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return round(f, 9) if f != int(f) or abs(f) > 2**53 else int(f)
    if isinstance(v, (list, tuple)):
        return tuple(sorted((_norm(x) for x in v), key=repr))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def multiset_diff(a: list[tuple], b: list[tuple], limit: int = 5):
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b


def compare(df, data_dir: str, sql: str, drop: tuple[str, ...] = ()) -> tuple[bool, str]:
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(data_dir, sql)
    drows = [tuple(_norm(x) for x in r) for r in drows]
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return False, f"columns differ: {scols} vs {dcols}"
    if drop:
        idx = [i for i, c in enumerate(scols) if c not in drop]
        srows = [tuple(r[i] for i in idx) for r in srows]
        drows = [tuple(r[i] for i in idx) for r in drows]
    only_s, only_d = multiset_diff(srows, drows)
    if only_s or only_d:
        return False, f"{len(srows)} vs {len(drows)} rows; only spark: {only_s}; only duckdb: {only_d}"
    return True, f"{len(srows)} rows"
