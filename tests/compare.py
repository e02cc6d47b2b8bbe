"""Order-insensitive comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Row


def norm(v):
    if isinstance(v, Row):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return ("dec", str(v.quantize(Decimal("0.01"))) if v == v else "nan")
    if isinstance(v, float):
        return ("num", round(v, 6))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def spark_rows(df: DataFrame):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def sql_rows(con, sql: str):
    return sorted((norm(tuple(r)) for r in con.sql(sql).fetchall()), key=repr)


def sql_columns(con, sql: str):
    return [c for c in con.sql(sql).columns]


def assert_same(df: DataFrame, con, sql: str):
    assert df.columns == sql_columns(con, sql), (df.columns, sql_columns(con, sql))
    got, want = spark_rows(df), sql_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
