"""Comparison helpers: Spark rows against plain Python rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def spark_rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        d = r.asDict(recursive=False)
        row = []
        for c in cols:
            v = d[c]
            if isinstance(v, dict):
                v = {k: tuple(x) if hasattr(x, "asDict") else x for k, x in v.items()}
            row.append(_norm(v))
        out.append(tuple(row))
    return Counter(out)


def model_rows(rows, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


def assert_same(df, rows, cols):
    got, want = spark_rows(df, cols), model_rows(rows, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; {sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
