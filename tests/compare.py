"""Order-insensitive comparison of a Spark result with a DuckDB query over the
same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

TABLES = ("player_seasons", "actor_films", "games", "game_details", "teams", "web_events", "devices")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def norm(v, digits: int = 6, json_text: bool = False):
    """A hashable, type-blind form of a value: structs and lists become
    tuples, numbers are rounded, dates become ISO text."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        if isinstance(v, decimal.Decimal) and v != v.to_integral_value():
            return round(float(v), digits)
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, str) and json_text:
        try:
            return norm_json(json.loads(v), digits)
        except ValueError:
            return v
    return v


def norm_json(v, digits):
    if isinstance(v, dict):
        return tuple(sorted((k, norm_json(x, digits)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(norm_json(x, digits) for x in v)
    return norm(v, digits)


def duck_rows(sql: str, directory: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(directory, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _floats_out(v):
    """The value with every float replaced by a marker, and its floats in order."""
    found = []

    def walk(x):
        if isinstance(x, float):
            found.append(x)
            return "<float>"
        if isinstance(x, tuple):
            return tuple(walk(y) for y in x)
        return x
    return walk(v), found


def _close(xs, ys, rel=1e-9):
    return len(xs) == len(ys) and all(
        (x == y) or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=rel, abs_tol=1e-9))
        for x, y in zip(xs, ys))


def rows_equal(spark_rows, duck, digits: int = 6, json_cols: tuple[int, ...] = ()):
    """Multiset equality of two row lists.  Floats are first compared rounded
    to ``digits`` significant digits; rows left over are then matched on
    their non-float values with floats compared by relative tolerance, so a
    value that rounds on either side of a digit boundary still matches."""
    def key(r, d):
        return tuple(norm(x, d, json_text=(i in json_cols)) for i, x in enumerate(r))
    a = Counter(key(r, digits) for r in spark_rows)
    b = Counter(key(r, digits) for r in duck)
    if a == b:
        return True, Counter(), Counter()
    exact_a = [key(r, 17) for r in spark_rows]
    exact_b = [key(r, 17) for r in duck]
    groups_a, groups_b = {}, {}
    for row in exact_a:
        shape, floats = _floats_out(row)
        groups_a.setdefault(shape, []).append(floats)
    for row in exact_b:
        shape, floats = _floats_out(row)
        groups_b.setdefault(shape, []).append(floats)
    ok = groups_a.keys() == groups_b.keys() and all(
        len(groups_a[k]) == len(groups_b[k])
        and all(_close(x, y, 1e-6) for x, y in zip(sorted(groups_a[k]), sorted(groups_b[k])))
        for k in groups_a)
    return ok, (a - b), (b - a)
