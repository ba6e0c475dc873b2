"""How sales relate to the interactions before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.expressions import MONEY_TOTAL, total_money


def first_touches(interactions: DataFrame) -> DataFrame:
    """Per customer and campaign: earliest dated interaction and earliest dated click.

    A sale is touched exactly when the earliest dated interaction of its
    pair is on or before the sale day, so one row per pair is enough and no
    sale is ever paired with every interaction.
    """
    return (interactions.groupBy("customer_id", "campaign_id")
            .agg(F.min("interaction_date").alias("first_touch"),
                 F.min(F.when(F.col("clicked") == 1, F.col("interaction_date"))).alias("first_click")))


def attributed_purchases(enriched: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per campaign: sales, sales after a touch, sales after a click, and split revenue."""
    touches = first_touches(interactions)
    sales = (enriched.select("customer_id", "campaign_id", "sale_date", "amount")
             .join(touches, ["customer_id", "campaign_id"], "left"))
    touched = F.coalesce(F.col("first_touch") <= F.col("sale_date"), F.lit(False))
    clicked = F.coalesce(F.col("first_click") <= F.col("sale_date"), F.lit(False))
    zero = F.lit(0).cast(MONEY_TOTAL)
    return (sales.groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.count(F.when(touched, 1)).alias("touched_sales"),
                 F.count(F.when(clicked, 1)).alias("clicked_sales"),
                 F.coalesce(total_money(F.when(touched, F.col("amount"))), zero).alias("touched_revenue"),
                 F.coalesce(total_money(F.when(~touched, F.col("amount"))), zero).alias("untouched_revenue")))


def days_to_purchase(enriched: DataFrame, journeys: DataFrame) -> DataFrame:
    """Per campaign: days from a customer's first interaction to each of their sales."""
    matched = (enriched.select("customer_id", "campaign_id", "sale_date")
               .join(journeys.where(F.col("first_interaction").isNotNull())
                     .select("customer_id", "campaign_id", "first_interaction"),
                     ["customer_id", "campaign_id"])
               .withColumn("days", F.datediff("sale_date", "first_interaction")))
    return (matched.groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("matched_sales"),
                 F.count(F.when(F.col("days") < 0, 1)).alias("before_first_touch"),
                 F.min("days").cast("int").alias("min_days"),
                 F.max("days").cast("int").alias("max_days"),
                 (F.sum(F.col("days").cast("long")).cast("double") / F.count(F.lit(1))).alias("avg_days")))


def first_touch_channel_revenue(journeys: DataFrame, campaigns: DataFrame, enriched: DataFrame) -> DataFrame:
    """Revenue of buying customers credited to the channel that first reached them.

    A customer's first touch is their dated journey in a clean campaign with
    the earliest first interaction (ties to the lower campaign id). All of
    the customer's enriched sales, in any campaign, go to that channel;
    buyers never reached by a clean campaign form the row with a NULL
    channel. The first touch is a per-customer minimum, aggregated
    partially, so no customer's journeys are gathered in one place.
    """
    touches = (journeys.where(F.col("first_interaction").isNotNull())
               .join(campaigns.select("campaign_id", "channel"), "campaign_id"))
    first = (touches.groupBy("customer_id")
             .agg(F.min(F.struct("first_interaction", "campaign_id", "channel")).alias("_t"))
             .select("customer_id", F.col("_t.channel").alias("channel")))
    buyers = (enriched.groupBy("customer_id")
              .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("sales")))
    return (buyers.join(first, "customer_id", "left")
            .groupBy("channel")
            .agg(F.count(F.lit(1)).alias("customers"), total_money("revenue").alias("revenue"),
                 F.sum("sales").cast("long").alias("sales")))


def last_touch_revenue(enriched: DataFrame, interactions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Sales and revenue credited to the campaign of the buyer's latest message on or before the sale day.

    Messages are reduced to one per customer and day (the lowest campaign id)
    and sales to one row per customer, day and campaign. Both are then sorted
    together and the last message is carried forward, so no sale is paired with
    the messages before it. Sales without a message go to a NULL campaign.
    """
    messages = (interactions.where(F.col("interaction_date").isNotNull())
                .join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
                .groupBy("customer_id", F.col("interaction_date").alias("day"))
                .agg(F.min("campaign_id").alias("message")))
    sales = (enriched.groupBy("customer_id", F.col("sale_date").alias("day"), "campaign_id")
             .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue")))
    earlier = (Window.partitionBy("customer_id").orderBy("day", F.col("message").isNull())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    own = F.when(F.col("campaign_id") == F.col("credited"), F.col("sales")).otherwise(0)
    return (messages.unionByName(sales, allowMissingColumns=True)
            .withColumn("credited", F.last("message", ignorenulls=True).over(earlier)).where(F.col("sales").isNotNull())
            .groupBy(F.col("credited").alias("campaign_id"))
            .agg(F.sum("sales").alias("sales"), total_money("revenue").alias("revenue"), F.sum(own).alias("own_sales")))
