"""Row comparison helpers for tests: normalise values, compare multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()  # PySpark returns naive local times
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "item"):
        return norm_value(v.item())
    return v


def norm_rows(rows, columns=None):
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        cols = columns or list(d)
        out.append(tuple(norm_value(d[c]) for c in cols))
    return out


def assert_same_multiset(got, expected, label=""):
    g, e = Counter(got), Counter(expected)
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(f"{label}: {len(got)} rows vs {len(expected)} expected\n"
                             f"missing {missing}\nextra {extra}")


def duckdb_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]
