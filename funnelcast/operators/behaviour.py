"""How customers behave over time: paths to a first purchase, pace, message pressure and repeat buying."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.expressions import MONEY_TOTAL, percent, total_money


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total.cast("double") / count)


def channel_path() -> Column:
    """The channels of a group's messages by day and then channel, equal neighbours once.

    Only distinct (interaction_date, channel) pairs are gathered, so a path is
    bounded by the calendar, not by the number of messages.
    """
    ordered = F.transform(F.array_sort(F.collect_set(F.struct("interaction_date", "channel"))), lambda t: t["channel"])
    return F.filter(ordered, lambda step, i: (i == 0) | (step != F.get(ordered, i - 1)))


def conversion_paths(interactions: DataFrame, campaigns: DataFrame, enriched: DataFrame) -> DataFrame:
    """Buyers and their revenue per sequence of channels that led to the first purchase.

    A buyer's path holds the channels of dated interactions in clean campaigns
    up to the day of the first sale; without any it is ``direct``.
    """
    buyers = (enriched.groupBy("customer_id")
              .agg(F.min("sale_date").alias("first_sale"), F.sum("amount").alias("spend")))
    touches = (interactions.join(campaigns.select("campaign_id", "channel"), "campaign_id")
               .select("customer_id", "interaction_date", "channel")
               .join(buyers.select("customer_id", "first_sale"), "customer_id")
               .where(F.col("interaction_date") <= F.col("first_sale")))
    paths = touches.groupBy("customer_id").agg(F.concat_ws(" > ", channel_path()).alias("path"))
    return (buyers.join(paths, "customer_id", "left")
            .groupBy(F.coalesce("path", F.lit("direct")).alias("path"))
            .agg(F.count(F.lit(1)).alias("customers"), total_money("spend").alias("revenue")))


def customer_profiles(contacts: DataFrame, interactions: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row per clean contact: labels, engagement, purchases and the furthest stage reached.

    ``interactions`` are keyed rows with normalised flags.
    """
    journeys = (interactions.groupBy("customer_id", "campaign_id")
                .agg(F.max("opened").alias("opened"), F.max("clicked").alias("clicked"),
                     F.max("interaction_date").alias("latest")))
    reach = journeys.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("campaigns_reached"), F.sum("opened").alias("campaigns_opened"),
        F.sum("clicked").alias("campaigns_clicked"), F.max("latest").alias("last_interaction"))
    sales = enriched.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), total_money("amount").alias("spend"),
        F.max("sale_date").alias("last_purchase"))
    counts = ("campaigns_reached", "campaigns_opened", "campaigns_clicked", "purchases")
    stage = (F.when(F.col("purchases") > 0, "bought").when(F.col("campaigns_clicked") > 0, "clicked")
             .when(F.col("campaigns_opened") > 0, "opened").when(F.col("campaigns_reached") > 0, "reached")
             .otherwise("none"))
    return (contacts.join(reach, "customer_id", "left").join(sales, "customer_id", "left")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in counts})
            .withColumn("spend", F.coalesce("spend", F.lit(0).cast(MONEY_TOTAL)))
            .select("customer_id", "name", "age", "city", "segment", *counts[:3], "last_interaction",
                    "purchases", "spend", "last_purchase", stage.alias("stage")))


def journey_stage_durations(interactions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per clean campaign: mean days from a customer's first interaction to the first open and the first click."""
    day = F.col("interaction_date")
    firsts = (interactions.where(day.isNotNull()).groupBy("customer_id", "campaign_id")
              .agg(F.min(day).alias("first"), F.min(F.when(F.col("opened") == 1, day)).alias("open"),
                   F.min(F.when(F.col("clicked") == 1, day)).alias("click")))
    per_campaign = firsts.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("journeys"), F.count("open").alias("opened_journeys"),
        F.count("click").alias("clicked_journeys"), F.sum(F.datediff("open", "first")).alias("to_open"),
        F.sum(F.datediff("click", "first")).alias("to_click"))
    return (campaigns.select("campaign_id", "channel").join(per_campaign, "campaign_id")
            .select("campaign_id", "channel", "journeys", "opened_journeys", "clicked_journeys",
                    _mean(F.col("to_open"), F.col("opened_journeys")).alias("avg_days_to_open"),
                    _mean(F.col("to_click"), F.col("clicked_journeys")).alias("avg_days_to_click")))


def message_frequency_response(interactions: DataFrame, campaigns: DataFrame, enriched: DataFrame,
                               days: int = 30) -> DataFrame:
    """Opens, clicks and purchases by the number of messages in the ``days`` days before.

    Messages are first summed per customer and day. The sliding window then
    covers at most one row per calendar day of a customer.
    """
    last_sale = enriched.groupBy("customer_id", "campaign_id").agg(F.max("sale_date").alias("last_sale"))
    bought = F.coalesce(F.col("last_sale") >= F.col("interaction_date"), F.lit(False)).cast("long")
    daily = (interactions.where(F.col("interaction_date").isNotNull())
             .join(campaigns.select("campaign_id"), "campaign_id")
             .join(last_sale, ["customer_id", "campaign_id"], "left")
             .groupBy("customer_id", F.unix_date("interaction_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("messages"), F.sum("opened").alias("opens"),
                  F.sum("clicked").alias("clicks"), F.sum(bought).alias("converted")))
    before = Window.partitionBy("customer_id").orderBy("day").rangeBetween(-days, -1)
    sums = [F.sum(c).alias(c) for c in ("messages", "opens", "clicks", "converted")]
    return (daily.withColumn("recent_messages", F.coalesce(F.sum("messages").over(before), F.lit(0)))
            .groupBy("recent_messages").agg(*sums)
            .select("*", percent("opens", "messages").alias("open_rate"),
                    percent("clicks", "messages").alias("click_rate"),
                    percent("converted", "messages").alias("conversion_rate")))


def purchase_retention_cohorts(enriched: DataFrame) -> DataFrame:
    """Buyers and revenue of each first-purchase month, by calendar months since then."""
    monthly = enriched.groupBy("customer_id", "sale_month").agg(F.sum("amount").alias("spend"))
    cohort = F.min("sale_month").over(Window.partitionBy("customer_id"))
    since = ((F.year("sale_month") - F.year("cohort_month")) * 12
             + F.month("sale_month") - F.month("cohort_month"))
    cells = (monthly.withColumn("cohort_month", cohort).withColumn("months_since", since)
             .groupBy("cohort_month", "months_since")
             .agg(F.count(F.lit(1)).alias("buyers"), total_money("spend").alias("revenue")))
    # Everyone in a cohort buys in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return (cells.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "cohort_size", "buyers", "revenue",
                    percent("buyers", "cohort_size").alias("retention_rate")))


def repeat_purchase_interval(enriched: DataFrame) -> DataFrame:
    """Per segment: mean and median days between consecutive purchases of a customer.

    Sales are counted per customer and day first: n sales on one day give
    n - 1 intervals of 0 days and one interval since the day before. The median is
    read from the histogram of intervals, which has a row per length.
    """
    daily = enriched.groupBy("customer_id", "segment", "sale_date").agg(F.count(F.lit(1)).alias("sales"))
    of_customer = Window.partitionBy("customer_id")
    previous = F.lag("sale_date").over(of_customer.orderBy("sale_date"))
    daily = (daily.withColumn("gap", F.datediff("sale_date", previous))
             .withColumn("all_sales", F.sum("sales").over(of_customer)))
    repeats = (F.col("gap").isNull() & (F.col("all_sales") > 1)).cast("long")
    parts = F.array(F.struct(F.lit(0).alias("days"), (F.col("sales") - 1).alias("n"), repeats.alias("repeats")),
                    F.struct(F.coalesce("gap", F.lit(0)).alias("days"), F.col("gap").isNotNull().cast("long").alias("n"),
                             F.lit(0).cast("long").alias("repeats")))
    lengths = (daily.select("segment", F.inline(parts)).groupBy("segment", "days")
               .agg(F.sum("n").alias("n"), F.sum("repeats").alias("repeats")))
    segment = Window.partitionBy("segment")
    upto = F.sum("n").over(segment.orderBy("days"))
    lengths = lengths.withColumn("upto", upto).withColumn("total", F.sum("n").over(segment))
    # The middle places, counted from 0: the same one if the total is odd.
    low = F.min(F.when(F.col("upto") * 2 > F.col("total") - 1, F.col("days")))
    high = F.min(F.when(F.col("upto") * 2 > F.col("total"), F.col("days")))
    return (lengths.where("total > 0").groupBy("segment")
            .agg(F.sum("repeats").alias("repeat_customers"), F.sum("n").alias("intervals"),
                 _mean(F.sum(F.col("days") * F.col("n")), F.sum("n")).alias("avg_days"),
                 ((low + high) / F.lit(2.0)).alias("median_days")))


def removal_shares(moves: np.ndarray, sales: np.ndarray, losses: np.ndarray) -> np.ndarray:
    """For every point of a chain, the share of the chance of a sale that is left if steps into it are lost.

    ``moves`` counts steps between points, the first of which is the start;
    ``sales`` and ``losses`` count the paths that end after each point. A point
    takes away the chance of ever getting there times the chance of a sale from there.
    """
    leaving = np.maximum(moves.sum(1) + sales + losses, 1)
    visits = np.linalg.inv(np.eye(len(moves)) - moves / leaving[:, None])
    chance = visits @ (sales / leaving)
    return 1 - visits[0] / visits.diagonal() * chance / chance[0]


def channel_removal_effect(interactions: DataFrame, campaigns: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per channel: customers whose path holds it, and the sales chance and revenue left without it.

    Paths of buyers end on the day of their first sale, all others without one;
    buyers whom no message reached before have none. The steps of all paths are
    counted on the cluster. The driver solves the chain of channels, which has a
    point per channel.
    """
    spark = enriched.sparkSession
    buyers = enriched.groupBy("customer_id").agg(F.min("sale_date").alias("first_sale"), F.sum("amount").alias("spend"))
    touches = (interactions.where(F.col("interaction_date").isNotNull())
               .join(campaigns.select("campaign_id", "channel"), "campaign_id")
               .select("customer_id", "interaction_date", "channel").join(buyers, "customer_id", "left")
               .where(F.col("first_sale").isNull() | (F.col("interaction_date") <= F.col("first_sale"))))
    outside = F.array(F.lit(None).cast("string"))
    ends = F.arrays_zip(F.concat(outside, "path").alias("source"), F.concat("path", outside).alias("target"))
    steps = (touches.groupBy("customer_id").agg(channel_path().alias("path"), F.max("spend").alias("spend"))
             .select("path", "spend", F.posexplode(ends).alias("place", "step"))
             .groupBy("step.source", "step.target", F.col("spend").isNotNull().alias("sold"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("spend").alias("spend"),
                  F.count_if(F.array_position("path", F.col("step.target")) == F.col("place") + 1).alias("customers"))
             .collect())
    points = [None, *sorted({r["target"] for r in steps} - {None})]
    moves, ended = np.zeros((len(points), len(points))), {True: np.zeros(len(points)), False: np.zeros(len(points))}
    for r in steps:
        if r["target"] is None:
            ended[r["sold"]][points.index(r["source"])] += r["n"]
        else:
            moves[points.index(r["source"]), points.index(r["target"])] += r["n"]
    rows = []
    if ended[True].any():
        revenue = float(sum(r["spend"] for r in steps if r["sold"] and r["target"] is None))
        left = removal_shares(moves, ended[True], ended[False])
        rows = [(channel, sum(r["customers"] for r in steps if r["target"] == channel), float(share), float(share) * revenue)
                for channel, share in zip(points[1:], left[1:], strict=True)]
    return spark.createDataFrame(rows, "channel string, customers long, remaining_share double, remaining_revenue double")


def time_to_purchase_survival(contacts: DataFrame, interactions: DataFrame, campaigns: DataFrame,
                              enriched: DataFrame) -> DataFrame:
    """Per channel, the share of customers still without a purchase so many days after its first message.

    The Kaplan-Meier estimate: customers who never bought count as waiting up
    to the last day with any sale. Those who bought before the first message, or
    got it after that day, are left out. One date is read on the driver.
    """
    first_sale = enriched.groupBy("customer_id").agg(F.min("sale_date").alias("first_sale"))
    last_day = enriched.agg(F.max("sale_date")).first()[0] or dt.date.min
    waits = (interactions.where(F.col("interaction_date").isNotNull())
             .join(campaigns.select("campaign_id", "channel"), "campaign_id")
             .groupBy("channel", "customer_id").agg(F.min("interaction_date").alias("begin"))
             .join(contacts.select("customer_id"), "customer_id", "left_semi").join(first_sale, "customer_id", "left")
             .withColumn("days", F.datediff(F.coalesce("first_sale", F.lit(last_day)), "begin")).where("days >= 0"))
    lengths = waits.groupBy("channel", "days").agg(F.count(F.lit(1)).alias("ended"), F.count("first_sale").alias("purchases"))
    longer = Window.partitionBy("channel").orderBy(F.desc("days"))
    shorter = Window.partitionBy("channel").orderBy("days")
    return (lengths.withColumn("at_risk", F.sum("ended").over(longer)).where("purchases > 0")
            .select("channel", "days", "at_risk", "purchases",
                    F.product(1 - F.col("purchases") / F.col("at_risk")).over(shorter).alias("share_waiting")))
