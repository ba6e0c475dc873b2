"""The campaign funnel: journeys, enriched sales and the per-campaign scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.dealing import dealt
from funnelcast.functions.expressions import MONEY_TOTAL, mean_money, month_start, percent, total_money
from funnelcast.functions.ranking import dense_rank_desc

JOURNEY_COLUMNS = ("customer_id", "campaign_id", "opened", "clicked", "first_interaction")
ENRICHED_COLUMNS = ("campaign_id", "customer_id", "sale_id", "amount", "sale_date",
                    "name", "city", "segment", "campaign_name", "channel", "sale_month")
PERFORMANCE_COLUMNS = ("campaign_id", "campaign_name", "channel", "reached", "opens", "clicks",
                       "revenue", "sales", "buyers", "avg_ticket",
                       "open_rate", "click_rate", "conversion_rate")


def customer_journeys(interactions: DataFrame) -> DataFrame:
    """One row per customer and campaign: ever opened, ever clicked, first day.

    Accepts clean interactions, or keyed rows with normalised flags: max and
    min compose, so building journeys straight from the normalised rows
    gives the same table with one shuffle instead of two.
    """
    return (interactions.groupBy("customer_id", "campaign_id")
            .agg(F.max("opened").alias("opened"),
                 F.max("clicked").alias("clicked"),
                 F.min("interaction_date").alias("first_interaction"))
            .select(*JOURNEY_COLUMNS))


def source_journeys(interactions: DataFrame) -> DataFrame:
    """The journeys of a whole source table with normalised flags.

    Nearly every row of it is a pair of its own, so counting while reading would
    hold a task's whole share of the table. Rows are first dealt by pair to as
    many tasks as the session has shuffle partitions.
    """
    return customer_journeys(dealt(interactions, "customer_id", "campaign_id"))


def enriched_purchases(purchases: DataFrame, contacts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Clean sales whose customer and campaign both survive cleaning, with their labels.

    Both joins are plain inner equi-joins; Spark broadcasts the campaign
    dimension when its measured size is under the broadcast threshold and
    falls back to a sort-merge join otherwise. Campaigns are joined first:
    a dominant campaign is then split by adaptive skew-join handling, and the
    rows end up dealt by customer, where aggregates per buyer can use them.
    """
    return (purchases
            .join(campaigns.select("campaign_id", "campaign_name", "channel"), "campaign_id")
            .join(contacts.select("customer_id", "name", "city", "segment"), "customer_id")
            .withColumn("sale_month", month_start("sale_date"))
            .select(*ENRICHED_COLUMNS))


def campaign_engagement(journeys: DataFrame) -> DataFrame:
    """Per campaign: customers reached, customers who opened, customers who clicked.

    Journeys are unique per customer and campaign, so reach is a plain count
    rather than a distinct count, and the aggregation is partial map-side.
    """
    return (journeys.groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("reached"),
                 F.sum("opened").cast("long").alias("opens"),
                 F.sum("clicked").cast("long").alias("clicks")))


def customer_campaign_sales(enriched: DataFrame) -> DataFrame:
    """Per customer and campaign: revenue and number of sales (pre-aggregation step)."""
    return (enriched.groupBy("campaign_id", "customer_id")
            .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("sales")))


def campaign_sales(enriched: DataFrame) -> DataFrame:
    """Per campaign: revenue, sales, distinct buyers and average ticket per sale.

    Distinct buyers come from a first aggregation by (campaign, customer),
    which keeps both stages partial and avoids an expanded distinct plan.
    """
    per_buyer = customer_campaign_sales(enriched)
    return (per_buyer.groupBy("campaign_id")
            .agg(total_money("revenue").alias("revenue"),
                 F.sum("sales").cast("long").alias("sales"),
                 F.count(F.lit(1)).alias("buyers"))
            .withColumn("avg_ticket", mean_money("revenue", "sales"))
            .select("campaign_id", "revenue", "sales", "buyers", "avg_ticket"))


def campaign_performance(campaigns: DataFrame, engagement: DataFrame, sales: DataFrame) -> DataFrame:
    """One scorecard row per clean campaign, zero-filled, with the three rates.

    Every rate divides by customers reached and is 0.0 without reach.
    """
    zero_money = F.lit(0).cast(MONEY_TOTAL)
    joined = (campaigns.select("campaign_id", "campaign_name", "channel")
              .join(engagement, "campaign_id", "left")
              .join(sales, "campaign_id", "left"))
    return joined.select(
        "campaign_id", "campaign_name", "channel",
        F.coalesce("reached", F.lit(0)).cast("long").alias("reached"),
        F.coalesce("opens", F.lit(0)).cast("long").alias("opens"),
        F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
        F.coalesce(F.col("revenue"), zero_money).alias("revenue"),
        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        F.coalesce(F.col("avg_ticket"), zero_money).alias("avg_ticket"),
    ).select(
        "*",
        percent("opens", "reached").alias("open_rate"),
        percent("clicks", "reached").alias("click_rate"),
        percent("buyers", "reached").alias("conversion_rate"),
    )


def campaign_ranking(performance: DataFrame, held: bool = False) -> DataFrame:
    """Dense rank of campaigns by revenue, then conversion rate, both descending.

    Ties share a rank; the campaign id never breaks them. The rank is
    computed without a single-partition window (see ``dense_rank_desc``, also
    for ``held``).
    """
    ranked = dense_rank_desc(performance, ["revenue", "conversion_rate"], rank_col="rank", held=held)
    return ranked.select(*PERFORMANCE_COLUMNS, "rank")


def opened_never_bought(journeys: DataFrame, enriched: DataFrame, contacts: DataFrame) -> DataFrame:
    """Clean contacts who opened some campaign and have no enriched sale at all."""
    # Distinct ids shrink both sides map-side before they are shuffled.
    openers = journeys.where(F.col("opened") == 1).select("customer_id").distinct()
    buyers = enriched.select("customer_id").distinct()
    return (contacts
            .join(openers, "customer_id", "left_semi")
            .join(buyers, "customer_id", "left_anti")
            .select("customer_id", "name", "age", "city", "segment"))


def campaign_repeat_buyers(enriched: DataFrame) -> DataFrame:
    """Per campaign: buyers, buyers with two or more sales in it, and their revenue and share.

    repeat_share is the percentage of buyers who bought again, rounded half
    up to 2 decimals from the exact fraction.
    """
    per_buyer = customer_campaign_sales(enriched)
    repeat = F.col("sales") >= 2
    return (per_buyer.groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count(F.when(repeat, 1)).alias("repeat_buyers"),
                 F.coalesce(total_money(F.when(repeat, F.col("revenue"))), F.lit(0).cast(MONEY_TOTAL))
                 .alias("repeat_revenue"))
            .withColumn("repeat_share", percent("repeat_buyers", "buyers")))
