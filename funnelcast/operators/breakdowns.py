"""Funnel breakdowns by channel, customer segment, city and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.expressions import MONEY_TOTAL, month_start, percent, total_money
from funnelcast.functions.ranking import dense_rank_desc, top_k_per_group


def channel_funnel(performance: DataFrame) -> DataFrame:
    """Per normalised channel: summed campaign metrics and reach-based rates."""
    return (performance.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("campaigns"),
                 *[F.sum(c).cast("long").alias(c) for c in ("reached", "opens", "clicks", "buyers", "sales")],
                 total_money("revenue").alias("revenue"))
            .select("channel", "campaigns", "reached", "opens", "clicks", "buyers", "sales", "revenue",
                    percent("opens", "reached").alias("open_rate"),
                    percent("clicks", "reached").alias("click_rate"),
                    percent("buyers", "reached").alias("conversion_rate")))


def dimension_funnel(journeys: DataFrame, contacts: DataFrame, campaigns: DataFrame,
                     enriched: DataFrame, dimension: str) -> DataFrame:
    """Per value of a contact column: qualifying journeys, opens, clicks, conversions, revenue.

    A journey qualifies when its customer is a clean contact and its
    campaign a clean campaign; it converts when that customer has an
    enriched sale in that campaign. Revenue covers all enriched sales of the
    value's customers. Journeys are summed per customer first and per value
    after the contact join, both with map-side partial aggregation.
    """
    bought = enriched.select("customer_id", "campaign_id").distinct().withColumn("_bought", F.lit(1))
    # Reduce journeys to one row per customer before meeting the contact
    # dimension, so the dimension join sees customers, not journeys.
    per_customer = (journeys
                    .join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
                    .join(bought, ["customer_id", "campaign_id"], "left")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("journeys"),
                         F.sum("opened").alias("opens"),
                         F.sum("clicked").alias("clicks"),
                         F.count("_bought").alias("converted")))
    flow = (per_customer.join(contacts.select("customer_id", dimension), "customer_id")
            .groupBy(dimension)
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("journeys", "opens", "clicks", "converted")]))
    revenue = enriched.groupBy(dimension).agg(total_money("amount").alias("revenue"))
    zero = F.lit(0).cast(MONEY_TOTAL)
    return (flow.join(revenue, dimension, "full")
            .select(dimension,
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("journeys", "opens", "clicks", "converted")],
                    F.coalesce(F.col("revenue"), zero).alias("revenue"))
            .select("*",
                    percent("opens", "journeys").alias("open_rate"),
                    percent("clicks", "journeys").alias("click_rate"),
                    percent("converted", "journeys").alias("conversion_rate")))


def campaign_channel_share(performance: DataFrame) -> DataFrame:
    """Each campaign's share of its channel's revenue and its dense rank in the channel.

    Channel totals are a grouped aggregate joined back (one row per
    channel), not a window, so a dominant channel is not sent to one task.
    """
    ranked = dense_rank_desc(performance.select("campaign_id", "channel", "revenue"), ["revenue"],
                             partition=["channel"], rank_col="rank_in_channel")
    totals = ranked.groupBy("channel").agg(total_money("revenue").alias("channel_revenue"))
    share = F.when(F.col("channel_revenue") != 0,
                   F.col("revenue").cast("double") / F.col("channel_revenue").cast("double")).otherwise(0.0)
    return (ranked.join(totals, "channel")
            .select("campaign_id", "channel", "revenue", "channel_revenue", share.alias("share"),
                    "rank_in_channel"))


def top_campaigns_per_channel(performance: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue campaigns of each channel; ties by lower id."""
    top = top_k_per_group(performance, ["channel"], [F.col("revenue").desc(), F.col("campaign_id").asc()], k)
    return top.select("channel", F.col("position").cast("int"), "campaign_id", "campaign_name", "revenue")


def channel_overlap(journeys: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct customers reached by campaigns of both channels, per channel pair.

    Each customer's reached channels become one sorted set; customers are
    then counted per distinct set, and channel pairs are generated only from
    those distinct sets, never per customer.
    """
    reached = (journeys.select("customer_id", "campaign_id")
               .join(campaigns.select("campaign_id", "channel"), "campaign_id")
               .select("customer_id", "channel").distinct())
    sets = (reached.groupBy("customer_id").agg(F.sort_array(F.collect_set("channel")).alias("channels"))
            .where(F.size("channels") > 1)
            .groupBy("channels").agg(F.count(F.lit(1)).alias("customers")))
    a = sets.select("channels", "customers", F.posexplode("channels").alias("pos_a", "channel_a"))
    pairs = a.select("customers", "channel_a", "pos_a",
                     F.posexplode("channels").alias("pos_b", "channel_b")).where(F.col("pos_a") < F.col("pos_b"))
    return (pairs.groupBy("channel_a", "channel_b")
            .agg(F.sum("customers").cast("long").alias("customers")))


def monthly_engagement(journeys: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Journeys started, opened and clicked per month of first interaction, in clean campaigns."""
    dated = (journeys.where(F.col("first_interaction").isNotNull())
             .join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
             .withColumn("engagement_month", month_start("first_interaction")))
    per_customer = (dated.groupBy("engagement_month", "customer_id")
                    .agg(F.count(F.lit(1)).alias("journeys"), F.sum("opened").alias("opens"),
                         F.sum("clicked").alias("clicks")))
    return (per_customer.groupBy("engagement_month")
            .agg(F.sum("journeys").cast("long").alias("journeys"), F.count(F.lit(1)).alias("customers"),
                 F.sum("opens").cast("long").alias("opens"), F.sum("clicks").cast("long").alias("clicks"))
            .withColumn("open_rate", percent("opens", "journeys"))
            .withColumn("click_rate", percent("clicks", "journeys")))


def campaign_daily_reach(journeys: DataFrame) -> DataFrame:
    """Customers first reached per campaign and day, with cumulative reach.

    The running sum is a window per campaign over days, at most one row per
    day of the data's span.
    """
    daily = (journeys.where(F.col("first_interaction").isNotNull())
             .groupBy("campaign_id", F.col("first_interaction").alias("reach_day"))
             .agg(F.count(F.lit(1)).alias("new_customers")))
    running = Window.partitionBy("campaign_id").orderBy("reach_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_customers", F.sum("new_customers").over(running).cast("long"))
