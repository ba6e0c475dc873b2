"""Edge cases of growth rates, landed fields and quarantined sales, on rows made up for the tests."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelcast import jobs
from funnelcast.functions.expressions import signed_percent
from funnelcast.operators.cleaning import clean_purchases
from funnelcast.sources.csv_lines import typed_field


@pytest.mark.parametrize(("num", "den", "percent"), [
    ("9000000000000000.00", "0.01", 9e19), ("-9000000000000000.00", "0.01", -9e19), ("1.00", "3.00", 33.33),
    ("-0.05", "10.00", -0.5), ("0.01", "80.00", 0.01), ("5.00", "0.00", None)])
def test_growth_of_any_size(spark, num, den, percent):
    df = spark.createDataFrame([(Decimal(num), Decimal(den))], "n decimal(38,2), d decimal(38,2)")
    assert df.select(signed_percent(F.col("n"), F.col("d"))).first()[0] == percent


def test_fields_ending_in_a_line_break_are_not_numbers_or_dates(spark):
    df = spark.createDataFrame([("12\r", "2025-01-02\n", "1.5\r"), ("12", "2025-01-02", "1.5")], "i string, d string, x string")
    rows = df.select(typed_field(F.col("i"), T.LongType()), typed_field(F.col("d"), T.DateType()),
                     typed_field(F.col("x"), T.DoubleType())).collect()
    assert tuple(rows[0]) == (None, None, None) and None not in tuple(rows[1])


def test_quarantined_sales_are_written(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    held = jobs.quarantine_invalid_purchases(spark, folder, f"{scratch}/quarantine")
    raw = spark.read.parquet(f"{folder}/purchases.parquet")
    clean = clean_purchases(raw.drop("loaded_at")).count()
    assert held.count() > 0 and spark.read.parquet(f"{scratch}/quarantine").count() == held.count() == raw.count() - clean
