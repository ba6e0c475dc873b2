"""Who a set of campaigns reached, what they bought together, and whether a campaign made them buy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.dealing import dealt
from funnelcast.functions.expressions import month_start
from funnelcast.plans.storage import fresh_folder

PURCHASES_PER_TASK = 250_000
"""Campaigns bought from, over all customers, that one task pairs with each other."""


def campaign_audiences(journeys: DataFrame, campaigns: DataFrame) -> DataFrame:
    """(campaign_id, customer_id, opened): every customer reached by a clean campaign, once."""
    return journeys.join(campaigns.select("campaign_id"), "campaign_id", "left_semi").select(
        "campaign_id", "customer_id", "opened")


def combined_reach(audiences: DataFrame, campaign_ids: list[int]) -> DataFrame:
    """One row: the different customers reached by, and opening, at least one of some campaigns."""
    people = audiences.where(F.col("campaign_id").isin(campaign_ids)).groupBy("customer_id").agg(F.max("opened").alias("o"))
    return people.agg(F.count(F.lit(1)).alias("reached"), F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("opened"))


def audience_set_reach(audiences: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Different customers reached by each run of campaign months, per channel and for all channels (NULL).

    A customer counts for a run of months through the first of their months in
    it. So customers are counted once by that month and their month before it,
    and the reach of every run is a sum over these counts, of which there are no
    more than pairs of calendar months.
    """
    scopes = F.explode(F.array("channel", F.lit(None).cast("string"))).alias("channel")
    started = campaigns.select("campaign_id", scopes, month_start("start_date").alias("month"))
    months = started.groupBy("channel", "month").agg(F.count(F.lit(1)).alias("campaigns"))
    # Dealt once by customer, which serves both the months of a customer and those before them.
    people = (dealt(audiences.join(started, "campaign_id"), "customer_id").groupBy("channel", "customer_id", "month")
              .agg(F.max("opened").alias("opened")))
    earlier = Window.partitionBy("channel", "customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opened_month = F.when(F.col("opened") == 1, F.col("month"))
    before = F.when(F.col("kind") == "reached", F.col("reached_before")).otherwise(F.col("opened_before"))
    counts = (people.withColumn("reached_before", F.max("month").over(earlier))
              .withColumn("opened_before", F.max(opened_month).over(earlier))
              .withColumn("kind", F.explode(F.when(F.col("opened") == 1, F.array(F.lit("reached"), F.lit("opened")))
                                            .otherwise(F.array(F.lit("reached")))))
              .groupBy("channel", "month", before.alias("before"), "kind").agg(F.count(F.lit(1)).alias("people")))
    first, last = (months.select(F.col("channel").alias("scope"), F.col("month").alias(name))
                   for name in ("from_month", "to_month"))
    runs = first.join(last.withColumnRenamed("scope", "same"), F.col("scope").eqNullSafe(F.col("same"))
                      & (F.col("from_month") <= F.col("to_month"))).drop("same")
    parts = (months.select("channel", "month", F.lit(None).cast("date").alias("before"), F.lit("campaigns").alias("kind"),
                           F.col("campaigns").alias("people")).unionByName(counts))

    def total(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("people"))), F.lit(0)).alias(kind)

    return (runs.join(parts, F.col("scope").eqNullSafe(F.col("channel")) & F.col("month").between(
                      F.col("from_month"), F.col("to_month")) & (F.col("before").isNull() | (F.col("before") < F.col("from_month"))))
            .groupBy(F.col("scope").alias("channel"), "from_month", "to_month")
            .agg(total("campaigns"), total("reached"), total("opened")))


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, written once to a folder of their own and read from there."""
    path = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def campaigns_bought_together(enriched: DataFrame, min_buyers: int = 5) -> DataFrame:
    """Sets of two or more campaigns that at least ``min_buyers`` customers all bought from, and their lift.

    Sets grow by one campaign at a time, in ascending order. A set has no more
    buyers than any of its pairs, so a customer's set is only joined with pairs of
    that customer that start with its last campaign and have enough buyers. The
    work is dealt by customer to tasks of ``PURCHASES_PER_TASK`` rows. Lift compares
    the share of buyers of the whole set with what independent buying would give.
    """
    bought = _stored(enriched.select("customer_id", "campaign_id").distinct(), "bought")
    rows, customers = bought.agg(F.count(F.lit(1)), F.count_distinct("customer_id")).first()
    single = (bought.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("alone"))
              .where(F.col("alone") >= min_buyers))
    baskets = (bought.join(single, "campaign_id", "left_semi")
               .repartition(1 + rows // PURCHASES_PER_TASK, "customer_id"))
    key = ["before", "campaign_id"]

    def frequent(held: DataFrame) -> DataFrame:
        """The customers' sets, each its last campaign and those ``before`` it, that have enough buyers."""
        enough = held.groupBy(*key).agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= min_buyers)
        return _stored(held.join(enough.select(*key), key, "left_semi"), "sets")

    first = baskets.select("customer_id", F.col("campaign_id").alias("before"))
    pairs = frequent(first.join(baskets, "customer_id").where(F.col("before") < F.col("campaign_id")))
    further = pairs.withColumnRenamed("before", "last")
    held, size, found = pairs, 2, []
    while not found or not held.isEmpty():
        found.append(held.groupBy(*key).agg(F.count(F.lit(1)).alias("buyers"))
                     .select(F.concat_ws(",", *(F.col(c).cast("string") for c in key)).alias("campaigns"),
                             F.lit(size).alias("size"), "buyers"))
        longer = F.concat_ws(",", *(F.col(c).cast("string") for c in key)).alias("before")
        held = frequent(held.select("customer_id", longer, F.col("campaign_id").alias("last"))
                        .join(further, ["customer_id", "last"]).select("customer_id", *key))
        size += 1
    share = F.col("alone") / F.lit(float(max(customers, 1)))
    return (reduce(DataFrame.unionByName, found)
            .withColumn("campaign_id", F.explode(F.split("campaigns", ",").cast("array<long>")))
            .join(single, "campaign_id").groupBy("campaigns", "size", "buyers").agg(F.product(share).alias("expected"))
            .select("campaigns", "size", "buyers", (F.col("buyers") / customers / F.col("expected")).alias("lift")))


def matched_campaign_lift(contacts: DataFrame, campaigns: DataFrame, interactions: DataFrame, enriched: DataFrame,
                          period: int = 30, memory: int = 90) -> DataFrame:
    """Buyers among the customers a campaign reached, against alike customers it did not touch.

    Customers are alike if they share city and segment and both or neither
    bought in the ``memory`` days before the campaign's start. Controls are never
    paired with reached customers, nor listed: whoever is in a city and segment
    and was not touched is a control. So the contacts of each city and segment
    that bought before or after any day are counted once, from the days on which
    a customer enters and leaves these states, and the touched ones are taken
    off. Returns (campaign_id, customers, buyers, expected_buyers, lift).
    """
    cell = ["city", "segment"]
    people = contacts.select("customer_id", *cell)
    days = enriched.groupBy("customer_id", F.unix_date("sale_date").alias("day")).agg(F.count(F.lit(1)))
    previous = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    day, low = F.col("day"), F.lit(-(1 << 30))
    before = F.coalesce("previous", low)

    def span(start: F.Column, end: F.Column, recent: int, buys: int) -> F.Column:
        """From ``start`` to ``end``, the customer counts as having bought recently, buying soon, or both."""
        return F.when(start <= end, F.array(*(F.struct(at.alias("at"), *(F.lit(sign * on).alias(name) for name, on in (
            ("recent", recent), ("buys", buys), ("both", recent * buys)))) for at, sign in ((start, 1), (end + 1, -1)))))

    nothing = F.array().cast("array<struct<at:int,recent:int,buys:int,both:int>>")
    spans = [span(day + 1, F.least(day + memory, F.coalesce("following", day + memory)), 1, 0),
             span(F.greatest(day - period + 1, before + 1), day, 0, 1)]
    both = span(F.greatest(day - period + 1, before + 1), F.least(day, before + memory), 1, 1)
    only_both = F.transform(both, lambda s: F.struct(s["at"], F.lit(0).alias("recent"), F.lit(0).alias("buys"), s["both"]))
    changes = (days.withColumn("previous", previous).withColumn("following", following)
               .select("customer_id", F.inline(F.concat(*(F.coalesce(s, nothing) for s in (*spans, only_both)))))
               .join(people, "customer_id").groupBy(*cell, "at")
               .agg(*(F.sum(c).alias(c) for c in ("recent", "buys", "both"))))

    sale_days = days.groupBy("customer_id").agg(F.collect_list("day").alias("sale_days"))
    start = F.unix_date("start_date")
    touched = (interactions.join(campaigns.select("campaign_id", start.alias("start")), "campaign_id")
               .groupBy("customer_id", "campaign_id", "start")
               .agg(F.max(F.coalesce(F.unix_date("interaction_date").between(F.col("start"), F.col("start") + period - 1),
                                     F.lit(False)).cast("int")).alias("reached"))
               .join(people, "customer_id").join(sale_days, "customer_id", "left"))

    def bought(first: F.Column, last: F.Column) -> F.Column:
        return F.coalesce(F.exists("sale_days", lambda d: d.between(first, last)), F.lit(False)).cast("int")

    groups = (touched.withColumn("bought_before", bought(F.col("start") - memory, F.col("start") - 1))
              .withColumn("buys", bought(F.col("start"), F.col("start") + period - 1))
              .groupBy("campaign_id", "start", *cell, "bought_before")
              .agg(F.count(F.lit(1)).alias("touched"), F.sum("buys").alias("touched_buyers"),
                   F.sum("reached").alias("customers"), F.sum(F.col("reached") * F.col("buys")).alias("buyers"))
              .where("customers > 0"))
    # The state of each city and segment on the days on which campaigns start.
    asked = groups.select(*cell, F.col("start").alias("at")).distinct().withColumn("asked", F.lit(True))
    upto = Window.partitionBy(*cell).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    states = (changes.unionByName(asked, allowMissingColumns=True)
              .select(*cell, F.col("at").alias("start"), "asked",
                      *(F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(f"all_{c}") for c in ("recent", "buys", "both")))
              .where("asked"))
    sizes = people.groupBy(*cell).agg(F.count(F.lit(1)).alias("everyone"))
    was = F.col("bought_before") == 1
    controls = F.when(was, F.col("all_recent")).otherwise(F.col("everyone") - F.col("all_recent")) - F.col("touched")
    buying = F.when(was, F.col("all_both")).otherwise(F.col("all_buys") - F.col("all_both")) - F.col("touched_buyers")
    return (groups.join(states, [*cell, "start"]).join(sizes, cell)
            .withColumn("controls", controls).withColumn("buying", buying).where("controls > 0")
            .groupBy("campaign_id").agg(F.sum("customers").alias("customers"), F.sum("buyers").alias("buyers"),
                                        F.sum(F.col("customers") * F.col("buying") / F.col("controls")).alias("expected_buyers"))
            .withColumn("lift", F.when(F.col("expected_buyers") > 0, F.col("buyers") / F.col("expected_buyers"))))
