"""Compare a Spark result with DuckDB SQL over the same Parquet feeds, as multisets."""

import datetime as dt
import decimal
import math

import duckdb

FEEDS = ["purchases", "menu", "members", "runners", "customer_orders", "runner_orders", "ratings",
         "pizza_names", "pizza_recipes", "pizza_toppings"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else (x if x is not None else 0))
                 for x in row)


def _same(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > 1e-6 * max(1.0, abs(x), abs(y)):
                return False
        elif x != y:
            return False
    return True


def assert_matches(df, con, sql, ordered=False):
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cur = con.execute(sql)
    exp = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert df.columns == [d[0] for d in cur.description]
    assert len(got) == len(exp), (len(got), len(exp))
    g = got if ordered else sorted(got, key=_key)
    e = exp if ordered else sorted(exp, key=_key)
    bad = [(x, y) for x, y in zip(g, e) if not _same(x, y)]
    assert not bad, bad[:5]
