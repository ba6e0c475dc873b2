"""Sketch estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from funnelcast import jobs


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_reach_estimate_within_ten_percent(spark, folder):
    est = jobs.approx_campaign_reach(spark, folder)
    exact = jobs.campaign_engagement(spark, folder).select("campaign_id", "reached")
    joined = exact.join(est, "campaign_id", "full").collect()
    assert all(r["reached"] is not None and r["reached_estimate"] is not None for r in joined)
    assert all(abs(r["reached_estimate"] - r["reached"]) <= 0.1 * r["reached"] for r in joined)


def test_monthly_buyers_within_ten_percent(spark, folder):
    est = jobs.approx_monthly_unique_buyers(spark, folder)
    enriched = jobs.enriched_purchases(spark, folder)
    exact = enriched.groupBy("sale_month").agg(F.count(F.lit(1)).alias("n"),
                                               F.countDistinct("customer_id").alias("buyers"))
    rows = exact.join(est, "sale_month", "full").collect()
    assert all(r["n"] == r["sales"] for r in rows)
    assert all(abs(r["buyers_estimate"] - r["buyers"]) <= 0.1 * r["buyers"] for r in rows)


def test_quantiles_within_one_percent_of_rank(spark, folder):
    enriched = jobs.enriched_purchases(spark, folder)
    got = {r["channel"]: r for r in jobs.approx_purchase_amount_quantiles(spark, folder).collect()}
    amounts = {}
    for r in enriched.select("channel", F.col("amount").cast("double").alias("a")).collect():
        amounts.setdefault(r["channel"], []).append(r["a"])
    assert set(got) == set(amounts)
    for ch, values in amounts.items():
        n = len(values)
        row = got[ch]
        assert row["sales"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            at_most = sum(1 for x in values if x <= v)
            below = sum(1 for x in values if x < v)
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n
