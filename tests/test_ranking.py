"""Dense ranking by ranges gives the ranks of a plain window, and top-k cuts are total orders."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelcast.functions import ranking as RK
from funnelcast.plans import charts as CH


def _expected(df, part, order):
    w = Window.partitionBy(*part).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return sorted(tuple(r) for r in df.withColumn("rank", F.dense_rank().over(w).cast("int")).collect())


@pytest.mark.parametrize("part", [[], ["g"]])
def test_bucketed_rank_equals_window_rank(spark, part):
    df = (spark.range(5000)
          .select(F.col("id"), (F.col("id") % 3).cast("string").alias("g"),
                  (F.col("id") % 97).cast("decimal(38,2)").alias("revenue"),
                  F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise((F.col("id") % 7) * 1.5).alias("rate")))
    got = sorted(tuple(r) for r in RK.dense_rank_desc(df, ["revenue", "rate"], part).collect())
    assert got == _expected(df, part, ["revenue", "rate"])


def test_rank_ties_share_and_leave_no_gap(spark):
    df = spark.createDataFrame([(1, 100.0, 50.0), (2, 100.0, 50.0), (3, 100.0, 20.0), (4, 0.0, 0.0)],
                               "campaign_id bigint, revenue double, conversion_rate double")
    got = {r["campaign_id"]: r["rank"] for r in RK.dense_rank_desc(df, ["revenue", "conversion_rate"]).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 3}


def test_top_k_per_group_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("a", i, 10.0) for i in range(5)] + [("b", 9, 1.0)], "city string, id bigint, spend double")
    top = RK.top_k_per_group(df, ["city"], [F.col("spend").desc(), F.col("id").asc()], 3)
    got = sorted((r["city"], r["position"], r["id"]) for r in top.collect())
    assert got == [("a", 1, 0), ("a", 2, 1), ("a", 3, 2), ("b", 1, 9)]


def test_rank_orders_odd_numbers_and_breaks_ties_by_label(spark):
    values = [None, float("nan"), float("inf"), -float("inf"), -3.5, -0.2, 0.0, 0.1, 1e300, 7.0, 7.0]
    df = spark.createDataFrame([(v, None if i == 9 else f"l{i}") for i, v in enumerate(values)], "v double, label string")
    ranked = RK.dense_rank_desc(df, ["v"], rank_col="position", then=["label"])
    w = Window.orderBy(F.col("v").desc_nulls_last(), F.col("label").asc_nulls_last())
    expected = df.withColumn("position", F.row_number().over(w))
    assert sorted(map(str, ranked.collect())) == sorted(map(str, expected.collect()))


def test_every_segment_is_numbered_outside_a_single_task(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 9.0), (None, 1.0)], "segment string, revenue double")
    got = sorted(map(tuple, CH.revenue_series(df, "segment").collect()))
    assert got == [(1, "c", 9.0), (2, "a", 5.0), (3, "b", 5.0), (4, None, 1.0)]
