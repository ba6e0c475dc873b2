"""Data behind the report charts and the dashboard, as distributed tables.

Each series is a (position, label, value) table built on Spark; a plotting
front end reads these rows instead of collecting whole reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.ranking import dense_rank_desc, top_k
from funnelcast.operators import revenue as R


def metric_series(df: DataFrame, label: Column, value: Column, order: list[Column],
                  limit: int | None = None) -> DataFrame:
    """Project a report to (position, label, value) in ``order``, NULL values as 0.0.

    ``limit`` of None or 0 keeps every row. All rows are numbered in one task, so
    without a limit the table must be small by nature, such as one row per month;
    see ``revenue_series`` for any other.
    """
    src = top_k(df, order, limit) if limit else df
    w = Window.orderBy(*order)
    return src.select(F.row_number().over(w).cast("int").alias("position"),
                      label.alias("label"),
                      F.coalesce(value.cast("double"), F.lit(0.0)).alias("value"))


def revenue_series(by_label: DataFrame, label: str) -> DataFrame:
    """Revenue of every value of ``label``, highest first and then by label, numbered range by range in parallel."""
    numbered = dense_rank_desc(by_label.select(label, "revenue"), ["revenue"], rank_col="position", then=[label])
    return numbered.select("position", F.col(label).alias("label"),
                           F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("value"))


def monthly_revenue_series(monthly: DataFrame) -> DataFrame:
    """The monthly revenue line: yyyy-mm-dd labels and double values, oldest first."""
    return metric_series(monthly, F.date_format("sale_month", "yyyy-MM-dd"), F.col("revenue"),
                         [F.col("sale_month").asc()])


def top_campaigns_by_revenue(performance: DataFrame, k: int = 10) -> DataFrame:
    return top_k(performance, [F.col("revenue").desc(), F.col("campaign_id").asc()], k) \
        .select("campaign_id", "campaign_name", "revenue")


def top_campaigns_by_conversion(performance: DataFrame, k: int = 10) -> DataFrame:
    return top_k(performance, [F.col("conversion_rate").desc(), F.col("campaign_id").asc()], k) \
        .select("campaign_id", "campaign_name", "conversion_rate")


def _tag(df: DataFrame, name: str, key: str) -> DataFrame:
    return df.select(F.lit(name).alias(key), "position", "label", "value")


def chart_series(performance: DataFrame, by_segment: DataFrame, by_city: DataFrame,
                 monthly: DataFrame, k: int = 10) -> DataFrame:
    """Points of the five report charts, each numbered from 1 in its source's order."""
    revenue_order = [F.col("revenue").desc(), F.col("campaign_id").asc()]
    conversion_order = [F.col("conversion_rate").desc(), F.col("campaign_id").asc()]
    parts = [
        _tag(metric_series(performance, F.col("campaign_name"), F.col("revenue"), revenue_order, k),
             "campaign_revenue", "chart"),
        _tag(metric_series(by_segment, F.col("segment"), F.col("revenue"),
                           [F.col("revenue").desc(), F.col("segment").asc_nulls_last()], k),
             "segment_revenue", "chart"),
        _tag(metric_series(by_city, F.col("city"), F.col("revenue"),
                           [F.col("revenue").desc(), F.col("city").asc_nulls_last()], k),
             "city_revenue", "chart"),
        _tag(metric_series(performance, F.col("campaign_name"), F.col("conversion_rate"), conversion_order, k),
             "campaign_conversion", "chart"),
        _tag(monthly_revenue_series(monthly), "monthly_revenue", "chart"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_figures(performance: DataFrame, by_segment: DataFrame, monthly: DataFrame,
                      k: int = 10) -> DataFrame:
    """Every figure of the campaign dashboard as (panel, position, label, value)."""
    totals = R.portfolio_totals(performance)
    one = [F.lit(1).alias("position"), F.lit("").alias("label")]
    parts = [
        totals.select(F.lit("total_revenue").alias("panel"), *one,
                      F.coalesce(F.col("total_revenue").cast("double"), F.lit(0.0)).alias("value")),
        totals.select(F.lit("total_sales").alias("panel"), *one,
                      F.coalesce(F.col("total_sales").cast("double"), F.lit(0.0)).alias("value")),
        _tag(revenue_series(by_segment, "segment"), "segment_revenue", "panel"),
        _tag(monthly_revenue_series(monthly), "monthly_revenue", "panel"),
        _tag(metric_series(performance, F.col("campaign_name"), F.col("revenue"),
                           [F.col("revenue").desc(), F.col("campaign_id").asc()], k),
             "top_campaigns", "panel"),
    ]
    out = parts[0].select("panel", F.col("position").cast("int"), "label", "value")
    for p in parts[1:]:
        out = out.unionByName(p.select("panel", F.col("position").cast("int"), "label", "value"))
    return out
