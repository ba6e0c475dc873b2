"""Results stay exact when one key holds a large share of the rows (all rows are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from funnelcast import jobs
from funnelcast.operators import cleaning as C
from funnelcast.operators import funnel as FN
from funnelcast.operators import quality as Q
from funnelcast.plans.incremental import JOURNEY_STORE
from funnelcast.sources.schemas import INTERACTIONS, PURCHASES
from funnelcast.streaming.streams import changed_engagement


def test_hot_sale_id_copies(spark, tmp_path):
    day = dt.date(2024, 5, 1)
    copies = [(7, 1, 2, 10.0, day)] * 3000 + [(7, 1, 2, 9.0, day)] + [(8, 1, 2, 5.0, day)]
    raw = spark.createDataFrame(copies, PURCHASES).withColumn("loaded_at", F.lit(dt.datetime(2024, 5, 2)))
    raw.repartition(6).write.parquet(str(tmp_path / "p"))
    landed = Q.with_row_identity(spark.read.parquet(str(tmp_path / "p")))
    clean = {r["sale_id"]: r["amount"] for r in C.clean_purchases(landed).collect()}
    assert clean == {7: Decimal("9.00"), 8: Decimal("5.00")}
    q = Q.quarantine_invalid_purchases(landed)
    assert q.count() == 3000
    assert q.where("amount = 10.0 and reason = 'duplicate_key'").count() == 3000


def test_hot_campaign_reach(spark):
    day = dt.date(2024, 5, 1)
    rows = [(i, 50001, i % 2, i % 4 == 1, day) for i in range(20000)] + [(1, 2, 1, 1, day)]
    df = spark.createDataFrame([(a, b, c, int(d), e) for a, b, c, d, e in rows], INTERACTIONS).repartition(8)
    got = {r["campaign_id"]: tuple(r)[1:] for r in FN.campaign_engagement(
        FN.customer_journeys(C.normalise_flags(df))).collect()}
    assert got[50001] == (20000, 10000, 5000)
    assert got[2] == (1, 1, 1)


def test_buyers_are_not_aggregated_where_a_hot_campaign_is_gathered(spark, data_root):
    """Without broadcasts, sales per buyer and campaign are summed on rows dealt by customer."""
    options = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in options}
    try:
        for k, v in options.items():
            spark.conf.set(k, v)
        plan = jobs.campaign_sales(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    lines = plan.splitlines()
    per_buyer = max(i for i, line in enumerate(lines) if "Aggregate(keys=[campaign_id" in line and "customer_id" in line)
    join = next(line for line in lines[per_buyer:] if "SortMergeJoin" in line)
    assert "SortMergeJoin [customer_id" in join


def test_journeys_are_counted_before_changed_campaigns_are_picked(spark):
    """Without broadcasts, no journey is dealt by campaign alone; only partial counts are."""
    day = dt.date(2024, 5, 1)
    rows = spark.createDataFrame([(i, i % 3, i % 2, 0, day) for i in range(60)], JOURNEY_STORE)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        figures = changed_engagement(rows, rows.where("campaign_id = 1"))
        plan = figures._jdf.queryExecution().optimizedPlan().toString()
        got = [tuple(r) for r in figures.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [(1, 20, 10, 0)]
    assert plan.index("Join LeftSemi") < plan.index("Aggregate [customer_id")
