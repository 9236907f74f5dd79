"""Compare a Spark DataFrame with the rows of a DuckDB query, as multisets of normalised tuples."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def normalise(value):
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got, want = rows_of(df), duck_rows(con, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
