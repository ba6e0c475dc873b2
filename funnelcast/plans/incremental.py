"""Incremental maintenance of stored tables from daily loads.

A load is the set of raw rows that landed on one UTC day (``loaded_at``).
A run merges the loads that are new or have grown since they were merged.
Every merge rule here is a minimum or maximum per key, so the order of loads
and merging one twice make no difference. Loads are kept as they came (see
``funnelcast.plans.load_store``) and combined per key when the table is read,
so a run writes only what landed, and a run that stops loses nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelcast.functions.expressions import MONEY_TOTAL, mean_money, money, month_start, utc_day
from funnelcast.operators import cleaning as C
from funnelcast.operators import funnel as FN
from funnelcast.plans.load_store import LoadStore
from funnelcast.sources.schemas import LANDING_TIME


def pending_loads(rows: DataFrame, store: LoadStore) -> list[tuple]:
    """(day, rows, latest landing time) of loads not merged as they are now, oldest first.

    A load that was merged before its day was over has more rows by now and
    is merged again. Only one row per calendar day reaches Spark's driver.
    """
    merged = {(x["load_day"], x["row_count"], x["latest"]) for entry in store.entries() for x in entry["loads"]}
    found = (rows.groupBy(utc_day(LANDING_TIME).alias("load_day"))
             .agg(F.count(F.lit(1)).alias("row_count"), F.max(F.unix_micros(LANDING_TIME)).alias("latest"))
             .collect())
    return sorted(tuple(r) for r in found if tuple(r) not in merged)


def rows_of(rows: DataFrame, loads: list[tuple]) -> DataFrame:
    """The raw rows of some loads; their landing-time range reaches the Parquet scan."""
    days = [day for day, *_ in loads]
    start = dt.datetime.combine(days[0], dt.time.min, tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(days[-1] + dt.timedelta(days=1), dt.time.min, tzinfo=dt.timezone.utc)
    return rows.where((F.col(LANDING_TIME) >= F.lit(start)) & (F.col(LANDING_TIME) < F.lit(end))
                      & utc_day(LANDING_TIME).isin(days))


# --- journeys --------------------------------------------------------------------

JOURNEY_STORE = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("campaign_id", T.LongType()),
    T.StructField("opened", T.IntegerType()), T.StructField("clicked", T.IntegerType()),
    T.StructField("first_interaction", T.DateType()),
])


def combine_journeys(rows: DataFrame) -> DataFrame:
    """Highest flags and earliest day per customer and campaign over the journeys of several loads."""
    return FN.customer_journeys(rows.withColumnRenamed("first_interaction", "interaction_date"))


def load_journeys(interactions: DataFrame) -> DataFrame:
    """The journeys that the raw interactions of one load amount to."""
    return FN.customer_journeys(C.normalise_flags(interactions))


def stored_journeys(store: LoadStore) -> DataFrame:
    return combine_journeys(store.read("journeys", JOURNEY_STORE))


def merge_journeys(spark: SparkSession, interactions: DataFrame, state_dir: str) -> DataFrame:
    """Merge every waiting load of raw interactions into the stored journeys.

    A new (customer, campaign) pair is inserted; an existing one keeps the
    maximum flags and the earliest non-NULL first interaction.
    """
    store = LoadStore(spark, state_dir)
    if loads := pending_loads(interactions, store):
        store.append({"journeys": load_journeys(rows_of(interactions, loads))}, loads=loads)
    store.compact("journeys", JOURNEY_STORE, combine_journeys)
    return stored_journeys(store)


# --- clean sales -----------------------------------------------------------------

SALES_STORE = T.StructType([
    T.StructField("sale_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()), T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("sale_date", T.DateType()), T.StructField("raw_amount", T.DoubleType()),
    T.StructField(LANDING_TIME, T.TimestampType()),
])
SALE_COLUMNS = ["sale_id", "customer_id", "campaign_id", "amount", "sale_date"]


def first_per_sale(rows: DataFrame) -> DataFrame:
    """One row per sale id: the first in the clean survivor order (raw amount, then landing time)."""
    w = Window.partitionBy("sale_id").orderBy(
        *[F.col(c).asc_nulls_last()
          for c in ("sale_date", "customer_id", "campaign_id", "raw_amount", LANDING_TIME)])
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def load_sales(purchases: DataFrame) -> DataFrame:
    """The valid sales among the raw purchases of one load, one row per sale id."""
    return first_per_sale(
        purchases.where(C.purchases_valid())
        .select("sale_id", "customer_id", "campaign_id", money("amount").alias("amount"), "sale_date",
                F.col("amount").alias("raw_amount"), LANDING_TIME))


def stored_sales(store: LoadStore, up_to: int | None = None) -> DataFrame:
    return first_per_sale(store.read("sales", SALES_STORE, up_to)).select(*SALE_COLUMNS)


def merge_purchases(spark: SparkSession, purchases: DataFrame, state_dir: str) -> DataFrame:
    """Merge every waiting load of raw purchases into the stored clean sales.

    The stored table always equals cleaning all rows seen so far: of the rows
    of a sale id, the first in the clean survivor order stays.
    """
    store = LoadStore(spark, state_dir)
    if loads := pending_loads(purchases, store):
        store.append({"sales": load_sales(rows_of(purchases, loads))}, loads=loads)
    store.compact("sales", SALES_STORE, first_per_sale)
    return stored_sales(store)


# --- monthly report ----------------------------------------------------------------

MONTHLY_STORE = T.StructType([
    T.StructField("revenue", T.DecimalType(38, 2)), T.StructField("sales", T.LongType()),
    T.StructField("avg_ticket", T.DecimalType(38, 2)), T.StructField("written", T.LongType()),
    T.StructField("sale_month", T.DateType()),
])


def newest_months(rows: DataFrame) -> DataFrame:
    """The row of each month that was written last."""
    newest = F.max_by(F.struct("revenue", "sales", "avg_ticket", "written"), "written").alias("newest")
    return rows.groupBy("sale_month").agg(newest).select("newest.*", "sale_month")


def changed_sale_months(store: LoadStore, reported: int, added: DataFrame, contacts: DataFrame,
                        campaigns: DataFrame) -> list[dt.date]:
    """Months whose enriched sales differ from those of version ``reported``, given the rows ``added`` since.

    One value per calendar month reaches Spark's driver.
    """
    touched = added.select("sale_id").distinct()

    def enriched(up_to: int | None) -> DataFrame:
        return FN.enriched_purchases(stored_sales(store, up_to).join(touched, "sale_id", "left_semi"),
                                     contacts, campaigns).select("sale_id", "customer_id", "campaign_id", "amount", "sale_month")

    before, after = enriched(reported), enriched(None)
    changed = before.exceptAll(after).unionByName(after.exceptAll(before)).select("sale_month").distinct()
    return [r["sale_month"] for r in changed.collect()]


def refresh_monthly_sales(spark: SparkSession, purchases: DataFrame, contacts: DataFrame, campaigns: DataFrame,
                          state_dir: str) -> DataFrame:
    """Keep a month-partitioned monthly sales report current as purchase loads arrive.

    Only months whose enriched sales differ from those the report was last
    written from are computed again, including months that a replaced sale
    moved out of. A month left without sales gets a row of zero sales, which
    readers skip. A refresh that was cut short is made up for by the next run.
    """
    merge_purchases(spark, purchases, state_dir)
    store = LoadStore(spark, state_dir)
    reported = store.version("monthly_sales")
    added = store.added_since("sales", SALES_STORE, reported)
    if added is not None:
        months = changed_sale_months(store, reported, added, contacts, campaigns)
        fresh = (FN.enriched_purchases(stored_sales(store).where(month_start("sale_date").isin(months)),
                                       contacts, campaigns)
                 .groupBy("sale_month")
                 .agg(F.sum("amount").cast(MONEY_TOTAL).alias("revenue"), F.count(F.lit(1)).alias("sales")))
        rows = (spark.createDataFrame([(m,) for m in months], "sale_month date").join(fresh, "sale_month", "left")
                .select(F.coalesce("revenue", F.lit(0).cast(MONEY_TOTAL)).alias("revenue"),
                        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"), "sale_month",
                        F.lit(store.version() + 1).cast("long").alias("written"))
                .withColumn("avg_ticket", mean_money("revenue", "sales"))
                .select(*MONTHLY_STORE.fieldNames()))
        store.append({"monthly_sales": rows.coalesce(1)}, partition="sale_month")
    store.compact("monthly_sales", MONTHLY_STORE, newest_months, partition="sale_month")
    return (newest_months(store.read("monthly_sales", MONTHLY_STORE)).where("sales > 0")
            .select("sale_month", "revenue", "sales", "avg_ticket"))


# --- metric layer --------------------------------------------------------------------

MESSAGE_STORE = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("campaign_id", T.LongType()),
    T.StructField("month", T.DateType()), T.StructField("opened", T.IntegerType()),
    T.StructField("clicked", T.IntegerType()),
])
METRIC_COUNTS = ("reached", "opened", "clicked", "buyers", "sales")
METRIC_STORE = T.StructType([
    T.StructField("campaign_id", T.LongType()), T.StructField("city", T.StringType()),
    T.StructField("segment", T.StringType()), *[T.StructField(c, T.LongType()) for c in METRIC_COUNTS],
    T.StructField("revenue", T.DecimalType(38, 2)), T.StructField("written", T.LongType()),
    T.StructField("messages_version", T.LongType()), T.StructField("sales_version", T.LongType()),
    T.StructField("month", T.DateType()),
])
"""``written`` is the version that a month was last written in; the other two say which loads it holds."""


def combine_messages(rows: DataFrame) -> DataFrame:
    """Highest flags per customer, campaign and month."""
    return rows.groupBy("customer_id", "campaign_id", "month").agg(F.max("opened").alias("opened"),
                                                                  F.max("clicked").alias("clicked"))


def newest_metrics(rows: DataFrame) -> DataFrame:
    """The rows of each month that were written last."""
    newest = rows.groupBy("month").agg(F.max("written").alias("written"))
    return rows.join(newest, ["month", "written"], "left_semi")


def metric_rows(messages: DataFrame, enriched: DataFrame, contacts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Engagement and sales by campaign, city, segment and month; sales are first summed per customer."""
    keys = ["campaign_id", "city", "segment", "month"]
    engagement = (messages.join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
                  .join(contacts.select("customer_id", "city", "segment"), "customer_id").groupBy(*keys)
                  .agg(F.count(F.lit(1)).alias("reached"), F.sum("opened").alias("opened"), F.sum("clicked").alias("clicked")))
    bought = (enriched.withColumnRenamed("sale_month", "month").groupBy(*keys, "customer_id")
              .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue")).groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("buyers"), F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue")))
    return (engagement.unionByName(bought, allowMissingColumns=True).groupBy(*keys)
            .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in METRIC_COUNTS),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue")))


def refresh_metric_layer(spark: SparkSession, interactions: DataFrame, purchases: DataFrame, contacts: DataFrame,
                         campaigns: DataFrame, state_dir: str) -> DataFrame:
    """Keep one month-partitioned table of engagement and sales current as loads of both sources arrive.

    Waiting loads are merged first. Only months with new interactions or with
    changed sales are then written anew, each with a row without a campaign that
    marks it as written even if nothing is left in it. Every row says which loads
    it was made from, so a run that was cut short is made up for by the next one.
    """
    root = state_dir.rstrip("/")
    messages, sales, metrics = (LoadStore(spark, f"{root}/{part}") for part in ("messages", "sales", "metrics"))
    if loads := pending_loads(interactions, messages):
        landed = C.normalise_flags(rows_of(interactions, loads)).where(F.col("interaction_date").isNotNull())
        monthly = combine_messages(landed.withColumn("month", month_start("interaction_date")))
        messages.append({"messages": monthly}, loads=loads)
    messages.compact("messages", MESSAGE_STORE, combine_messages)
    merge_purchases(spark, purchases, sales.root)

    known = metrics.read("metrics", METRIC_STORE).agg(F.max("messages_version"), F.max("sales_version")).first()
    seen_messages, seen_sales = (version or 0 for version in known)
    months: set[dt.date] = set()
    if (added := messages.added_since("messages", MESSAGE_STORE, seen_messages)) is not None:
        months |= {r["month"] for r in added.select("month").distinct().collect()}
    if (added := sales.added_since("sales", SALES_STORE, seen_sales)) is not None:
        months |= set(changed_sale_months(sales, seen_sales, added, contacts, campaigns))
    if months:
        fresh = metric_rows(
            combine_messages(messages.read("messages", MESSAGE_STORE).where(F.col("month").isin(list(months)))),
            FN.enriched_purchases(stored_sales(sales).where(month_start("sale_date").isin(list(months))), contacts, campaigns),
            contacts, campaigns)
        marks = spark.createDataFrame([(m,) for m in sorted(months)], "month date")
        versions = {"written": metrics.version() + 1, "messages_version": messages.version(), "sales_version": sales.version()}
        rows = (fresh.unionByName(marks, allowMissingColumns=True)
                .withColumns({name: F.lit(version).cast("long") for name, version in versions.items()}))
        metrics.append({"metrics": rows.select(*METRIC_STORE.fieldNames()).repartition("month")}, partition="month")
    metrics.compact("metrics", METRIC_STORE, newest_metrics, partition="month")
    return (newest_metrics(metrics.read("metrics", METRIC_STORE)).where(F.col("campaign_id").isNotNull())
            .select("campaign_id", "city", "segment", "month", *METRIC_COUNTS, "revenue"))
