"""Parsing of landed CSV lines, checked against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

import pytest

from funnelcast import jobs
from funnelcast.sources.csv_lines import EmptyFeed, parse_feed, parse_sources
from funnelcast.sources.schemas import SCHEMAS

INT = re.compile(r"^-?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def py_field(text, kind):
    if text is None or text == "":
        return None
    if kind in ("bigint", "int"):
        if not INT.match(text):
            return None
        v = int(text)
        bits = 63 if kind == "bigint" else 31
        return v if -(2 ** bits) <= v < 2 ** bits else None
    if kind == "date":
        if not DAY.match(text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    if kind == "double":
        if text == "NaN":
            return float("nan")
        return float(text) if DEC.match(text) else None
    return text


def py_parse(line, feed):
    fields = next(csv.reader([line], quotechar='"', doublequote=True))
    out = []
    for i, f in enumerate(SCHEMAS[feed].fields):
        raw = fields[i] if i < len(fields) else None
        out.append(py_field(raw, f.dataType.simpleString()))
    return out


def key(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return repr(v)


@pytest.mark.parametrize("feed", ["contacts", "campaigns", "interactions", "purchases"])
def test_parse_matches_plain_python(spark, data_root, feed):
    folder = f"{data_root}/sf0.01"
    lines = spark.read.parquet(f"{folder}/inbound_lines.parquet")
    got = {(r["file_name"], r["line_no"]): [key(v) for v in list(r)[2:]]
           for r in parse_feed(lines, feed).collect()}
    raw = lines.where(f"feed = '{feed}' and line_no > 1 and line != ''").collect()
    assert len(got) == len(raw)
    mismatches = []
    for r in raw:
        expected = [key(v) for v in py_parse(r["line"], feed)]
        if got[(r["file_name"], r["line_no"])] != expected:
            mismatches.append((r["line"], got[(r["file_name"], r["line_no"])], expected))
    assert not mismatches, mismatches[:5]


def test_every_data_line_is_kept(spark, data_root):
    folder = f"{data_root}/sf0.01"
    n = spark.read.parquet(f"{folder}/inbound_lines.parquet").where("line_no > 1 and line != ''").count()
    total = sum(getattr(jobs, f"parse_{f}_lines")(spark, folder).count()
                for f in ("contact", "campaign", "interaction", "purchase"))
    assert total == n


def test_odd_fields(spark):
    # Made-up landed lines covering the malformed forms a feed can carry.
    rows = [("f", 1, "contacts", "id,nome,idade,cidade,segmento"),
            ("f", 2, "contacts", '7,"Silva, Ana",40,Recife ,Retail'),
            ("f", 3, "contacts", ' 12,x,1.0,,""'),
            ("f", 4, "contacts", "99999999999999999999,y,12e3"),
            ("f", 5, "contacts", ""),
            ("f", 6, "contacts", "8,z,-5,a,b,extra,fields")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, feed string, line string")
    got = {r["line_no"]: tuple(r)[2:] for r in parse_feed(lines, "contacts").collect()}
    assert got == {2: (7, "Silva, Ana", 40, "Recife ", "Retail"),
                   3: (None, "x", None, None, None),
                   4: (None, "y", None, None, None),
                   6: (8, "z", -5, "a", "b")}


def test_missing_feed_fails(spark):
    rows = [("f", 1, "contacts", "h"), ("f", 2, "contacts", "1,a,30,b,c")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, feed string, line string")
    with pytest.raises(EmptyFeed):
        parse_sources(lines)


def test_csv_files_bind_by_position(spark, tmp_path):
    from funnelcast.sources.csv_lines import load_csv_sources
    from funnelcast.sources.schemas import SourceError
    # Made-up files whose headers use other names than the schema.
    files = {
        "contacts": 'id,nome,idade,cidade,segmento\n1,"Silva, Ana",30,Recife,Retail\n2,Bia,1.0\n x,y,40,z,w,extra\n',
        "campaigns": "a,b,c,d,e\n10,Promo, sms ,2024-01-01,2024-13-45\n",
        "interactions": "a,b,c,d,e\n1,10,1,yes,2024-02-30\n",
        "purchases": 'a,b,c,d,e\n5,1,10,"1,50",2024-01-01\n6,1,10,1e3,2024-01-02\n7,1,10,NaN,\n',
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    src = load_csv_sources(spark, str(tmp_path))
    contacts = sorted(tuple(r) for r in src.contacts.collect() if r["customer_id"] is not None)
    assert contacts == [(1, "Silva, Ana", 30, "Recife", "Retail"), (2, "Bia", None, None, None)]
    assert src.contacts.count() == 3
    assert tuple(src.campaigns.first()) == (10, "Promo", " sms ", dt.date(2024, 1, 1), None)
    assert tuple(src.interactions.first()) == (1, 10, 1, None, None)
    amounts = {r["sale_id"]: r["amount"] for r in src.purchases.collect()}
    assert amounts[5] is None and amounts[6] == 1000.0 and math.isnan(amounts[7])
    (tmp_path / "purchases.csv").unlink()
    with pytest.raises(SourceError):
        load_csv_sources(spark, str(tmp_path))
