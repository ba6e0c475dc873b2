"""Every job with a SQL statement of its result returns exactly the rows of that SQL, on two sample folders."""

from __future__ import annotations

import pytest

from funnelcast import jobs
from funnelcast.jobs_sql import ALL

from .compare import assert_same, duck

ORDERED = {"monthly_sales", "opened_never_bought", "conversion_anomalies", "revenue_by_city",
           "revenue_by_segment", "revenue_by_channel", "top_customers", "top_campaigns_by_revenue",
           "top_campaigns_by_conversion", "top_cities_by_revenue", "top_segments_by_revenue",
           "monthly_revenue_growth"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    c = duck(folder)
    yield c
    c.close()


WRITES = {"write_csv_report", "write_parquet_report", "export_reports", "report_suite", "clean_sources",
          "purchases_by_month_export", "journeys_incremental_merge", "purchases_incremental_merge",
          "monthly_sales_incremental_refresh", "journeys_stream", "campaign_engagement_stream",
          "purchases_stream_dedup", "daily_revenue_stream", "source_catalog", "audience_set_reach", "daily_load_checks",
          "metric_layer_refresh", "inactive_customer_stream"}


@pytest.mark.parametrize("name", sorted(ALL))
def test_job_matches_sql(spark, folder, con, name, tmp_path):
    job = getattr(jobs, name)
    df = job(spark, folder, str(tmp_path / "out")) if name in WRITES else job(spark, folder)
    assert_same(df, con, ALL[name], ordered=name in ORDERED)
