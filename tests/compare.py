"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "web_events", "hit_stream", "devices", "ip_ranges", "teams", "player_seasons", "games", "game_details",
    "actor_films", "matches", "match_details", "medals_matches_players", "maps", "medals",
    "lineitem", "orders", "part",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v, digits: int = 9):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return ("map", tuple(sorted(((canon(k), canon(x)) for k, x in v.items()), key=repr)))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(canon(x if not isinstance(x, dict) else x) for x in r))
    return out


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = [c for c in rel.columns]
    idx = [names.index(c) for c in columns]
    rows = rel.fetchall()
    return [tuple(canon(r[i]) for i in idx) for r in rows]


def _key(row):
    return repr(row)


def _close(a, b) -> bool:
    """Equal, or apart by one in the last digit that ``canon`` keeps, as rounding leaves a sum that lies on a tie."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8)
    return a == b


def assert_same_rows(got, want, label: str = ""):
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    if g != w and not _close(tuple(g), tuple(w)):
        missing = [r for r in w if r not in set(g)][:5]
        extra = [r for r in g if r not in set(w)][:5]
        raise AssertionError(
            f"{label}: {len(g)} rows vs {len(w)} expected\n missing (first 5): {missing}\n extra (first 5): {extra}"
        )
