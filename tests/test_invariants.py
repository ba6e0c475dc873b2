"""Cross-report invariants and plan properties on a sample folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from funnelcast import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def _total(df, col="revenue"):
    return df.agg(F.sum(col)).first()[0]


def test_revenue_totals_agree(spark, folder):
    total = _total(jobs.enriched_purchases(spark, folder), "amount")
    assert jobs.portfolio_totals(spark, folder).first()["total_revenue"] == total
    for job in (jobs.revenue_by_city, jobs.revenue_by_segment, jobs.revenue_by_channel, jobs.monthly_sales,
                jobs.campaign_sales):
        assert _total(job(spark, folder)) == total
    pivot = jobs.channel_month_revenue_pivot(spark, folder)
    assert pivot.agg(F.sum(F.col("email") + F.col("sms") + F.col("push") + F.col("other"))).first()[0] == total


def test_funnel_orderings(spark, folder):
    perf = jobs.campaign_performance(spark, folder)
    assert perf.where("clicks > opens or opens > reached or buyers > sales").count() == 0
    att = jobs.attributed_purchases(spark, folder)
    assert att.where("clicked_sales > touched_sales or touched_sales > sales").count() == 0


def test_orphans_close_the_revenue_gap(spark, folder):
    clean = _total(jobs.clean_purchases(spark, folder), "amount")
    assert _total(jobs.orphan_purchases(spark, folder), "amount") + \
        _total(jobs.enriched_purchases(spark, folder), "amount") == clean


def test_rejections_account_for_every_raw_row(spark, folder):
    rejected = {r["source"]: 0 for r in jobs.load_sources(spark, folder).collect()}
    for r in jobs.rejected_rows_by_rule(spark, folder).collect():
        rejected[r["source"]] += r["rejected_rows"]
    raw = {r["source"]: r["row_count"] for r in jobs.load_sources(spark, folder).collect()}
    clean = {"contacts": jobs.clean_contacts, "campaigns": jobs.clean_campaigns,
             "interactions": jobs.clean_interactions, "purchases": jobs.clean_purchases}
    for source, job in clean.items():
        assert raw[source] - rejected[source] == job(spark, folder).count()
    quarantined = jobs.quarantine_invalid_purchases(spark, folder).count()
    assert quarantined + jobs.clean_purchases(spark, folder).count() == raw["purchases"]


def test_results_do_not_depend_on_partitioning(spark, folder):
    before = sorted(jobs.campaign_performance(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(jobs.campaign_performance(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["campaign_performance", "segment_funnel", "channel_overlap",
                                  "attributed_purchases", "enriched_purchases", "opened_never_bought",
                                  "duplicate_key_report", "rejected_rows_by_rule", "parse_purchase_lines",
                                  "approx_campaign_reach", "top_customers_per_city", "campaign_ranking",
                                  "campaign_channel_share", "first_touch_channel_revenue", "campaign_repeat_buyers",
                                  "customer_purchase_summary", "monthly_engagement", "city_segment_revenue_rollup",
                                  "channel_segment_month_cube", "out_of_window_activity", "days_to_purchase",
                                  "quarantine_invalid_purchases", "late_arrivals_report", "chart_series"])
def test_plans_stay_in_the_jvm_without_cartesian_joins(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_top_k_is_planned_without_a_full_sort(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.top_customers(spark, folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in plan


def test_filters_and_columns_reach_the_scan(spark, folder):
    plan = jobs.clean_purchases(spark, folder)._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "IsNotNull(sale_id)" in pushed and "IsNotNull(sale_date)" in pushed and "GreaterThan(amount" in pushed
    perf = _plan(jobs.campaign_performance(spark, folder))
    assert "ReadSchema: struct<customer_id:bigint,campaign_id:bigint,opened:int,clicked:int>" in perf


def test_quarantine_reasons_match_rule_counts_and_leave_the_clean_rows(spark, folder):
    q = jobs.quarantine_invalid_purchases(spark, folder)
    by_reason = {r["reason"]: r["n"] for r in q.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    rules = {r["rule"]: r["rejected_rows"] for r in jobs.rejected_rows_by_rule(spark, folder).collect()
             if r["source"] == "purchases"}
    assert {k: v for k, v in rules.items() if v} == by_reason
    raw = spark.read.parquet(f"{folder}/purchases.parquet").drop("loaded_at")
    kept = raw.exceptAll(q.drop("loaded_at", "reason"))
    clean = jobs.clean_purchases(spark, folder)
    assert sorted(kept.select("sale_id").collect()) == sorted(clean.select("sale_id").collect())
    rounded = kept.select("sale_id", "customer_id", "campaign_id", F.col("amount").try_cast("decimal(18,2)"),
                          "sale_date")
    assert sorted(rounded.collect()) == sorted(clean.collect())
