"""Compare a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), repr(v)) for v in row)


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()),
                  key=_key)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql, columns=None):
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
