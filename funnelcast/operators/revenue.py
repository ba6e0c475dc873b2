"""Revenue reports over enriched sales: by dimension, by month, by customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.expressions import (MONEY_TOTAL, mean_money, money, money_ratio, month_start, percent,
                                              signed_percent, total_money, utc_day, valid_amount)
from funnelcast.functions.ranking import dense_rank_desc, top_k, top_k_per_group
from funnelcast.operators.cleaning import PURCHASE_ORDER, keep_first, purchases_valid


def revenue_by_dimension(enriched: DataFrame, dimension: str) -> DataFrame:
    """Revenue and number of sales per value of one column, highest revenue first.

    Values are compared as exact strings. Ties are ordered by the value.
    """
    return (enriched.groupBy(dimension)
            .agg(total_money("amount").alias("revenue"), F.count(F.lit(1)).alias("sales"))
            .orderBy(F.col("revenue").desc(), F.col(dimension).asc_nulls_last()))


def top_dimension_values(by_dimension: DataFrame, dimension: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue rows of a ``revenue_by_dimension`` table."""
    return top_k(by_dimension, [F.col("revenue").desc(), F.col(dimension).asc_nulls_last()], k)


def monthly_sales(enriched: DataFrame) -> DataFrame:
    """Revenue, sales and average ticket per month with a sale, oldest first."""
    return (enriched.groupBy("sale_month")
            .agg(total_money("amount").alias("revenue"), F.count(F.lit(1)).alias("sales"))
            .withColumn("avg_ticket", mean_money("revenue", "sales"))
            .orderBy("sale_month"))


def portfolio_totals(performance: DataFrame) -> DataFrame:
    """Exactly one row: total revenue and total sales, 0 on empty input."""
    return performance.agg(
        F.coalesce(F.sum("revenue").cast(MONEY_TOTAL), F.lit(0).cast(MONEY_TOTAL)).alias("total_revenue"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("long").alias("total_sales"))


def customer_spend(enriched: DataFrame) -> DataFrame:
    """Per buying customer: spend and number of purchases, with clean labels."""
    # The labels depend on the customer id alone; grouping by them keeps the
    # aggregation hash-based (a first() over strings would force sorting).
    return (enriched.groupBy("customer_id", "name", "city", "segment")
            .agg(total_money("amount").alias("spend"), F.count(F.lit(1)).alias("purchases")))


def top_customers(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest spend; equal spends by lower id."""
    ranked = top_k(customer_spend(enriched), [F.col("spend").desc(), F.col("customer_id").asc()], k)
    return ranked.select("customer_id", "name", "city", "segment", "spend", "purchases")


def top_customers_per_city(enriched: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-spending customers of each city, numbered from 1."""
    spend = customer_spend(enriched)
    top = top_k_per_group(spend, ["city"], [F.col("spend").desc(), F.col("customer_id").asc()], k)
    return top.select("city", F.col("position").cast("int"), "customer_id", "name", "spend", "purchases")


def customer_purchase_summary(enriched: DataFrame) -> DataFrame:
    """A purchase profile per buying customer.

    Campaign counts come from a first aggregation by (customer, campaign),
    so no distinct aggregate is needed.
    """
    labels = ["customer_id", "name", "city", "segment"]
    per_campaign = (enriched.groupBy(*labels, "campaign_id")
                    .agg(F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("purchases"),
                         F.min("sale_date").alias("first_purchase"), F.max("sale_date").alias("last_purchase")))
    return (per_campaign.groupBy(*labels)
            .agg(total_money("spend").alias("spend"), F.sum("purchases").cast("long").alias("purchases"),
                 F.count(F.lit(1)).alias("campaigns"),
                 F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase"))
            .withColumn("avg_ticket", mean_money("spend", "purchases")))


def monthly_revenue_growth(monthly: DataFrame) -> DataFrame:
    """Monthly revenue with the previous calendar month, growth and running total.

    The monthly table has one row per month, so the windows hold a bounded
    number of rows (months in the data's span).
    """
    prev = monthly.select(F.add_months("sale_month", 1).alias("sale_month"),
                          F.col("revenue").alias("previous_revenue"))
    ordered = Window.orderBy("sale_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast(MONEY_TOTAL)
    joined = monthly.select("sale_month", "revenue").join(prev, "sale_month", "left")
    previous = F.coalesce(F.col("previous_revenue"), zero)
    return joined.select(
        "sale_month", "revenue", previous.alias("previous_revenue"),
        signed_percent(F.col("revenue") - previous, previous).alias("growth_pct"),
        F.sum("revenue").over(ordered).cast(MONEY_TOTAL).alias("cumulative_revenue"),
    ).orderBy("sale_month")


def city_segment_revenue_rollup(enriched: DataFrame) -> DataFrame:
    """Revenue and sales by (city, segment), per-city subtotals and a grand total."""
    return (enriched.rollup("city", "segment")
            .agg(total_money("amount").alias("revenue"), F.count(F.lit(1)).alias("sales")))


def channel_segment_month_cube(enriched: DataFrame) -> DataFrame:
    """Revenue and sales for every subset of (channel, segment, sale_month)."""
    return (enriched.cube("channel", "segment", "sale_month")
            .agg(F.grouping_id().alias("_gid"), total_money("amount").alias("revenue"),
                 F.count(F.lit(1)).alias("sales"))
            .select("channel", "segment", "sale_month",
                    (F.col("_gid").bitwiseAND(1) + F.shiftright("_gid", 1).bitwiseAND(1)
                     + F.shiftright("_gid", 2).bitwiseAND(1)).cast("int").alias("grouping_level"),
                    "revenue", "sales"))


PIVOT_CHANNELS = {"email": "Email", "sms": "Sms", "push": "Push"}
"""Pivot columns and the normalised channel each one holds."""


def channel_month_revenue_pivot(enriched: DataFrame) -> DataFrame:
    """Monthly revenue split into Email, Sms, Push and every other channel.

    Written as conditional sums rather than ``pivot`` so the column set is
    fixed and no distinct-values job runs first.
    """
    zero = F.lit(0).cast(MONEY_TOTAL)
    known = list(PIVOT_CHANNELS.values())
    sums = [F.coalesce(F.sum(F.when(F.col("channel") == v, F.col("amount"))).cast(MONEY_TOTAL), zero).alias(k)
            for k, v in PIVOT_CHANNELS.items()]
    other = F.coalesce(F.sum(F.when(~F.col("channel").isin(*known), F.col("amount"))).cast(MONEY_TOTAL),
                       zero).alias("other")
    return enriched.groupBy("sale_month").agg(*sums, other)


def revenue_by_age_band(enriched: DataFrame, contacts: DataFrame) -> DataFrame:
    """Revenue, sales and distinct buyers per ten-year band of the buyer's clean age."""
    per_buyer = (enriched.groupBy("customer_id")
                 .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("sales")))
    with_age = per_buyer.join(contacts.select("customer_id", "age"), "customer_id")
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return (with_age.groupBy(band.alias("age_band"))
            .agg(total_money("revenue").alias("revenue"), F.sum("sales").cast("long").alias("sales"),
                 F.count(F.lit(1)).alias("buyers")))


def campaign_start_month_cohorts(performance: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Clean campaigns grouped by start month, with summed reach, buyers and revenue."""
    starts = campaigns.select("campaign_id", month_start("start_date").alias("start_month"))
    return (performance.join(starts, "campaign_id")
            .groupBy("start_month")
            .agg(F.count(F.lit(1)).alias("campaigns"), F.sum("reached").cast("long").alias("reached"),
                 F.sum("buyers").cast("long").alias("buyers"), total_money("revenue").alias("revenue"))
            .withColumn("conversion_rate", percent("buyers", "reached")))


def campaign_costs(costs: DataFrame) -> DataFrame:
    """(campaign_id, cost): the valid bookings of each campaign; rows with one cost_id are copies and count once."""
    return (costs.where(F.col("campaign_id").isNotNull() & valid_amount("amount")).dropDuplicates(["cost_id"])
            .groupBy("campaign_id").agg(total_money(money("amount")).alias("cost")))


def campaign_return_on_spend(scored: DataFrame) -> DataFrame:
    """Revenue per unit of cost for each campaign and its channel, with the dense rank of the channel.

    ``scored`` has campaign_id, channel, revenue and cost, and is read several
    times, so the caller should hold it.
    """
    channels = (scored.groupBy("channel").agg(total_money("revenue").alias("channel_revenue"),
                                              total_money("cost").alias("channel_cost"))
                .withColumn("channel_return", money_ratio("channel_revenue", "channel_cost")))
    ranked = dense_rank_desc(channels, ["channel_return"], rank_col="channel_rank", held=True)
    return (scored.join(ranked, "channel")
            .select("campaign_id", "channel", "revenue", "cost", money_ratio("revenue", "cost").alias("return_on_spend"),
                    "channel_revenue", "channel_cost", "channel_return", "channel_rank"))


def monthly_revenue_revisions(purchases: DataFrame, contacts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """How each sale month's revenue changed with every month in which sales landed.

    ``purchases`` are raw rows with their landing time. The copy of a sale that
    counts can be displaced by a copy that lands later. Each such change takes
    the old copy's amount from its month and adds the new one's, so only changes
    are summed and no state of an earlier month is built again.
    """
    landed = purchases.where(purchases_valid()).withColumn("known_month", month_start(utc_day("loaded_at")))
    best = keep_first(landed, ["sale_id", "known_month"], PURCHASE_ORDER)
    # NULLs sort first in a struct, so a flag before each nullable column puts them last.
    order = [c for name in PURCHASE_ORDER for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    history = Window.partitionBy("sale_id").orderBy("known_month")
    standing = F.min(F.struct(*order)).over(history.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    changed = (best.select("sale_id", "known_month", standing.alias("new"))
               .withColumn("old", F.lag("new").over(history)).where(~F.col("new").eqNullSafe(F.col("old"))))
    steps = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("sale")),
                    F.struct(F.lit(-1).alias("sign"), F.col("old").alias("sale")))
    moves = (changed.select("known_month", F.inline(steps)).where(F.col("sale").isNotNull())
             .select("known_month", "sign", "sale.customer_id", "sale.campaign_id",
                     month_start("sale.sale_date").alias("sale_month"), money("sale.amount").alias("amount"))
             .join(campaigns.select("campaign_id"), "campaign_id").join(contacts.select("customer_id"), "customer_id"))
    monthly = (moves.groupBy("sale_month", "known_month")
               .agg(total_money(F.when(F.col("sign") > 0, F.col("amount")).otherwise(-F.col("amount")))
                    .alias("revenue_change"), F.sum("sign").alias("sales_change"))
               .where("revenue_change != 0 or sales_change != 0"))
    so_far = Window.partitionBy("sale_month").orderBy("known_month")
    return monthly.select("sale_month", "known_month",
                          F.sum("revenue_change").over(so_far).cast(MONEY_TOTAL).alias("revenue"),
                          F.sum("sales_change").over(so_far).alias("sales"), "revenue_change")


def revenue_outlier_days(enriched: DataFrame, weeks: int = 13, factor: int = 5) -> DataFrame:
    """Days whose revenue is far from what their weekday brings in the ``weeks`` weeks before and after.

    ``expected`` is the median revenue of those days and ``spread`` the median
    distance from it. A day is listed if it is more than ``factor`` spreads away.
    Sales are summed per day first; from there on there is a row per calendar day.
    """
    daily = enriched.groupBy("sale_date").agg(total_money("amount").alias("revenue"))
    calendar = daily.agg(F.min("sale_date").alias("a"), F.max("sale_date").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("sale_date"))
    day = F.unix_date("sale_date")
    near = Window.partitionBy(F.dayofweek("sale_date")).orderBy(day).rangeBetween(-7 * weeks, 7 * weeks)

    def twice_median(values: Column) -> Column:
        """The sum of the two middle values, which stays exact."""
        values, n = F.array_sort(values), F.size(values)
        return F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))

    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(30,2)")
    found = (calendar.join(daily, "sale_date", "left").withColumn("revenue", revenue)
             .withColumn("values", F.collect_list("revenue").over(near))
             .withColumn("middle", twice_median(F.col("values")))
             .withColumn("apart", twice_median(F.transform("values", lambda v: F.abs(v * 2 - F.col("middle"))))))
    return (found.where(F.abs(F.col("revenue") * 2 - F.col("middle")) * 2 > F.col("apart") * factor)
            .select("sale_date", F.col("revenue").cast(MONEY_TOTAL).alias("revenue"),
                    (F.col("middle").cast("double") / 2).alias("expected"), (F.col("apart").cast("double") / 4).alias("spread"),
                    F.when(F.col("revenue") * 2 > F.col("middle"), "high").otherwise("low").alias("kind")))
