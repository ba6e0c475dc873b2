"""Sketch-based estimates: distinct counts with HyperLogLog and rank-bounded quantiles.

Both sketches are mergeable aggregation buffers, so they aggregate
partially on the map side and a hot group costs one sketch per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_LOG_SIZE = 12
"""Log2 of the sketch's slots: a relative standard error of about 1.6%, and near-exact counts of small groups."""

QUANTILE_ACCURACY = 10000
"""percentile_approx accuracy: rank error at most 1/accuracy of the group's rows."""


def distinct_estimate(df: DataFrame, group: str, item: str, extra=()) -> DataFrame:
    """(group, *extra, estimate): the estimated number of distinct ``item`` per group, in one pass."""
    sketch = F.hll_sketch_agg(item, SKETCH_LOG_SIZE)
    return df.groupBy(group).agg(*extra, F.hll_sketch_estimate(sketch).cast("double").alias("estimate"))


def approx_campaign_reach(interactions: DataFrame) -> DataFrame:
    """Estimated distinct customers per campaign over clean (or keyed, flagged) interactions."""
    return (distinct_estimate(interactions.where(F.col("customer_id").isNotNull()), "campaign_id", "customer_id")
            .select("campaign_id", F.col("estimate").alias("reached_estimate")))


def approx_monthly_unique_buyers(enriched: DataFrame) -> DataFrame:
    """Exact sales and estimated distinct buyers per sale month."""
    return (distinct_estimate(enriched, "sale_month", "customer_id",
                              extra=[F.count(F.lit(1)).alias("sales")])
            .select("sale_month", "sales", F.col("estimate").alias("buyers_estimate")))


def approx_purchase_amount_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact sales and approximate p50, p90 and p99 of sale amount per channel."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (enriched.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
            .select("channel", "sales", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))
