"""Helpers that compare Spark results with DuckDB answers as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("contacts", "campaigns", "interactions", "purchases", "inbound_lines", "campaign_costs")

DUCK_TO_SPARK = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
                 "DATE": "date", "BOOLEAN": "boolean", "TIMESTAMP WITH TIME ZONE": "timestamp"}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def spark_type_of(duck_type: str) -> str:
    if duck_type.startswith("DECIMAL"):
        return duck_type.lower().replace(" ", "")
    return DUCK_TO_SPARK.get(duck_type, duck_type.lower())


def norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.9g}")
    if isinstance(v, Decimal):
        return (1, f"{v:.2f}")
    if isinstance(v, dt.datetime):
        return (1, v.replace(tzinfo=None).isoformat())
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, int):
        return (1, str(v))
    return (1, str(v))


def rows_of(values) -> list:
    return sorted(tuple(norm(v) for v in r) for r in values)


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    rel = con.sql(sql)
    expected_cols = list(rel.columns)
    expected_types = [spark_type_of(str(t)) for t in rel.types]
    expected = rel.fetchall()
    got_schema = [(f.name, f.dataType.simpleString()) for f in spark_df.schema.fields]
    assert [n for n, _ in got_schema] == expected_cols
    assert [t for _, t in got_schema] == expected_types, (got_schema, expected_types)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected)
    if ordered:
        g = [tuple(norm(v) for v in r) for r in got]
        e = [tuple(norm(v) for v in r) for r in expected]
        diff = [(a, b) for a, b in zip(g, e) if a != b][:5]
        assert g == e, diff
    else:
        g, e = rows_of(got), rows_of(expected)
        diff = [(a, b) for a, b in zip(g, e) if a != b][:5]
        assert g == e, diff
