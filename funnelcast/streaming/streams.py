"""Continuous maintenance of journeys, engagement, clean sales and daily revenue.

Each stream reads raw rows with Structured Streaming and stores every
micro-batch as one load (see ``funnelcast.plans.load_store``). The stream's
checkpoint, kept beside the loads, records progress; a batch that is replayed
after a restart is recognised by its number and not stored again. Tables are
combined per key when read, so they do not depend on how rows were split into
batches. Reports that follow from a table are brought up to date after the
batches of a run, from whatever was stored since they were last written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelcast.functions.expressions import MONEY_TOTAL
from funnelcast.operators import cleaning as C
from funnelcast.operators import funnel as FN
from funnelcast.plans import incremental as INC
from funnelcast.plans.load_store import LoadStore
from funnelcast.sources.schemas import LANDING_TIME, SCHEMAS

LATENESS_DAYS = 3
"""Days after the sale day during which a sale row still counts as on time."""

BYTES_PER_BATCH = 64 << 30
"""Input files that one micro-batch takes, in bytes, so that a long backlog is stored step by step."""


def source_schema(name: str) -> T.StructType:
    return T.StructType(list(SCHEMAS[name].fields) + [T.StructField(LANDING_TIME, T.TimestampType())])


def read_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw rows of one source as a stream from a folder (or file pattern) of Parquet files."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    return spark.readStream.schema(source_schema(name)).option(*limit).parquet(path)


def store_available(stream: DataFrame, store: LoadStore, parts_of: Callable[[DataFrame], dict[str, DataFrame]]) -> None:
    """Store everything available now, one load per micro-batch with the parts made by ``parts_of``, and stop."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if not store.has_batch(batch_id):
            latest = batch.agg(F.max(F.unix_micros(LANDING_TIME))).first()[0]
            store.append(parts_of(batch), batch=batch_id, latest=latest)

    (stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{store.root}/stream_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


# --- journeys --------------------------------------------------------------------

def journeys_stream(spark: SparkSession, interactions: DataFrame, state_dir: str) -> DataFrame:
    """Keep stored journeys current from a stream of raw interactions; return the stored table."""
    store = LoadStore(spark, state_dir)
    store_available(interactions, store, lambda batch: {"journeys": INC.load_journeys(batch)})
    store.compact("journeys", INC.JOURNEY_STORE, INC.combine_journeys)
    return INC.stored_journeys(store)


# --- engagement ------------------------------------------------------------------

ENGAGEMENT_STORE = T.StructType([
    T.StructField("campaign_id", T.LongType()), T.StructField("reached", T.LongType()),
    T.StructField("opens", T.LongType()), T.StructField("clicks", T.LongType()),
])


def newest_engagement(rows: DataFrame) -> DataFrame:
    """The newest figures of each campaign; none of the three ever falls, so they are the highest."""
    return rows.groupBy("campaign_id").agg(*[F.max(c).alias(c) for c in ("reached", "opens", "clicks")])


def changed_engagement(journeys: DataFrame, added: DataFrame) -> DataFrame:
    """Engagement of the campaigns with ``added`` journeys, from the journeys of all loads.

    Campaigns are picked from the counted figures, so that the journeys of a
    campaign are never gathered in one task. Spark still leaves out the others
    before it counts if the list of campaigns is short enough to send to all tasks.
    """
    touched = added.select("campaign_id").distinct()
    return FN.campaign_engagement(INC.combine_journeys(journeys)).join(touched, "campaign_id", "left_semi")


def campaign_engagement_stream(spark: SparkSession, interactions: DataFrame, state_dir: str) -> DataFrame:
    """Live reach, opens and clicks per campaign from a stream of raw interactions.

    Only the figures of campaigns with new interactions are written anew.
    """
    store = LoadStore(spark, state_dir)
    journeys_stream(spark, interactions, state_dir)
    added = store.added_since("journeys", INC.JOURNEY_STORE, store.version("engagement"))
    if added is not None:
        figures = changed_engagement(store.read("journeys", INC.JOURNEY_STORE), added)
        store.append({"engagement": figures.select(*ENGAGEMENT_STORE.fieldNames())})
    store.compact("engagement", ENGAGEMENT_STORE, newest_engagement)
    return newest_engagement(store.read("engagement", ENGAGEMENT_STORE))


# --- quiet customers -------------------------------------------------------------

QUIET_DAYS = 90
"""Days without an open after which a customer counts as quiet."""

ACTIVITY_STORE = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("active_day", T.DateType())])
SPELL_STORE = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("spells", T.ArrayType(T.StructType([
        T.StructField("last_open", T.DateType()), T.StructField("returned_on", T.DateType())]))),
    T.StructField("written", T.LongType()),
])


def active_days(interactions: DataFrame) -> DataFrame:
    """The days on which customers opened a message."""
    opened = C.normalise_flags(interactions).where((F.col("opened") == 1) & F.col("interaction_date").isNotNull())
    return opened.select("customer_id", F.col("interaction_date").alias("active_day")).distinct()


def quiet_spells(activity: DataFrame, today: F.Column, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """(customer_id, spells): every customer's quiet spells; one that still lasts has no ``returned_on``."""
    following = F.lead("active_day").over(Window.partitionBy("customer_id").orderBy("active_day"))
    gap = F.datediff(F.coalesce("returned_on", today), F.col("active_day"))
    spell = F.when(gap > quiet_days, F.struct(F.col("active_day").alias("last_open"), "returned_on"))
    return (activity.distinct().withColumn("returned_on", following)
            .groupBy("customer_id").agg(F.array_sort(F.collect_list(spell)).alias("spells")))


def newest_spells(rows: DataFrame) -> DataFrame:
    """The spells of each customer that were written last."""
    newest = F.max_by(F.struct("spells", "written"), "written").alias("newest")
    return rows.groupBy("customer_id").agg(newest).select("customer_id", "newest.*")


def inactive_customer_stream(spark: SparkSession, interactions: DataFrame, state_dir: str,
                             quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Customers who opened nothing for more than ``quiet_days`` days, from a stream of raw interactions.

    Today is the latest landing day read so far. Spells are written anew for
    customers with new opens and for those whose last open has become old enough
    since, even if nothing of theirs arrived. A late open can shorten, split or
    remove a spell. Returns (customer_id, last_open, returned_on).
    """
    store = LoadStore(spark, state_dir)
    store_available(interactions, store, lambda batch: {"activity": active_days(batch)})
    store.compact("activity", ACTIVITY_STORE, DataFrame.distinct)
    reported = store.version("spells")
    added = store.added_since("activity", ACTIVITY_STORE, reported)
    if added is not None:
        def landed(up_to: int | None) -> F.Column:
            latest = max((r["latest"] for r in store.entries() if r["latest"] is not None
                          and (up_to is None or r["version"] <= up_to)), default=0)
            return F.date_from_unix_date(F.lit(latest // 86_400_000_000).cast("int"))

        activity = store.read("activity", ACTIVITY_STORE)
        quiet_since = F.date_add("last_open", quiet_days)
        due = (activity.groupBy("customer_id").agg(F.max("active_day").alias("last_open"))
               .where((quiet_since >= landed(reported)) & (quiet_since < landed(None))))
        touched = added.select("customer_id").unionByName(due.select("customer_id")).distinct()
        spells = quiet_spells(activity.join(touched, "customer_id", "left_semi"), landed(None), quiet_days)
        written = F.lit(store.version() + 1).cast("long").alias("written")
        store.append({"spells": spells.select("customer_id", "spells", written)})
    store.compact("spells", SPELL_STORE, newest_spells)
    return (newest_spells(store.read("spells", SPELL_STORE))
            .select("customer_id", F.explode("spells").alias("spell")).select("customer_id", "spell.*"))


# --- clean sales with quarantine -----------------------------------------------------

QUARANTINE = T.StructType([*source_schema("purchases").fields, T.StructField("reason", T.StringType())])


def purchases_stream_dedup(spark: SparkSession, purchases: DataFrame, state_dir: str) -> DataFrame:
    """Validated, de-duplicated sales from a stream of raw purchases; return the stored table.

    Invalid rows are set aside with the first rule they fail (see
    ``quarantined_rows``); they count together with the sales of their batch.
    """
    def parts(batch: DataFrame) -> dict[str, DataFrame]:
        rejected = batch.withColumn("reason", C.purchase_rejection()).where(F.col("reason").isNotNull())
        return {"quarantine": rejected.select(*QUARANTINE.fieldNames()), "sales": INC.load_sales(batch)}

    store = LoadStore(spark, state_dir)
    store_available(purchases, store, parts)
    store.compact("sales", INC.SALES_STORE, INC.first_per_sale)
    return INC.stored_sales(store)


def quarantined_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rows the purchase stream set aside, with their reasons."""
    return LoadStore(spark, state_dir).read("quarantine", QUARANTINE)


# --- daily revenue with lateness -------------------------------------------------------

DAILY_STORE = T.StructType([
    T.StructField("sale_date", T.DateType()), T.StructField("revenue", T.DecimalType(38, 2)),
    T.StructField("sales", T.LongType()),
])
LATE_STORE = T.StructType([T.StructField("sale_date", T.DateType()), T.StructField("late_rows", T.LongType())])


def deadline(lateness_days: int) -> F.Column:
    """00:00 UTC of the sale day plus ``lateness_days + 1`` days, in seconds since 1970."""
    return (F.unix_date(F.col("sale_date")) + (lateness_days + 1)).cast("long") * 86400


def daily_figures(sales: DataFrame) -> DataFrame:
    return sales.groupBy("sale_date").agg(F.sum("amount").cast(MONEY_TOTAL).alias("revenue"),
                                          F.count(F.lit(1)).alias("sales"))


def open_days(store: LoadStore) -> DataFrame:
    """Figures so far of the sale days that are not closed."""
    closed = store.read("closed", DAILY_STORE).select("sale_date")
    return daily_figures(INC.stored_sales(store).join(closed, "sale_date", "left_anti"))


def late_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sale_date").agg(F.sum("late_rows").cast("long").alias("late_rows"))


def daily_revenue_stream(spark: SparkSession, purchases: DataFrame, state_dir: str,
                         lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Running revenue per sale day from a stream of raw purchases, counting late rows.

    On-time rows are cleaned into stored sales. Late rows never change revenue
    and are counted per sale day. Lateness is decided per row from its own
    sale day and landing time rather than by an event-time watermark, whose
    progress depends on how rows are split into batches.

    Rows must arrive in landing order. Once a landing time past a day's
    allowance was seen, no row can change that day's revenue or move a sale
    out of it: the day is closed and its figures are written once.
    """
    def parts(batch: DataFrame) -> dict[str, DataFrame]:
        dated = batch.where(F.col("sale_date").isNotNull())
        on_time = F.unix_seconds(F.col(LANDING_TIME)) < deadline(lateness_days)
        return {"sales": INC.load_sales(dated.where(on_time)),
                "late": late_counts(dated.where(~on_time).withColumn("late_rows", F.lit(1)))}

    store = LoadStore(spark, state_dir)
    store_available(purchases, store, parts)
    store.compact("sales", INC.SALES_STORE, INC.first_per_sale)
    store.compact("late", LATE_STORE, late_counts)
    seen = max((r["latest"] for r in store.entries() if r["latest"] is not None), default=None)
    if seen is not None and store.added_since("sales", INC.SALES_STORE, store.version("closed")) is not None:
        store.append({"closed": open_days(store).where(deadline(lateness_days) <= seen // 1_000_000)})
    revenue = store.read("closed", DAILY_STORE).unionByName(open_days(store))
    return (revenue.join(late_counts(store.read("late", LATE_STORE)), "sale_date", "full")
            .select("sale_date", F.coalesce("revenue", F.lit(0).cast(MONEY_TOTAL)).alias("revenue"),
                    F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
                    F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows")))


def closed_days(spark: SparkSession, state_dir: str) -> DataFrame:
    """Sale days whose figures are final."""
    return LoadStore(spark, state_dir).read("closed", DAILY_STORE).select("sale_date")
