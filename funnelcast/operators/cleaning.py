"""Cleaning rules of the four sources.

Each rule filters first and de-duplicates afterwards, so an invalid copy of
a key can never displace a valid one. The surviving duplicate is fixed by an
explicit order on the raw values (ascending, NULLs last), which makes the
output independent of partitioning and of the order rows arrive in.

De-duplication is one shuffle on the key: ``row_number() = 1`` over the key
lets Spark insert a map-side group limit, so a key repeated many times
costs one row per map partition in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.expressions import binary_flag, money, title_channel, valid_amount
from funnelcast.sources.schemas import Sources

DEFAULT_NAME = "Não informado"
DEFAULT_CITY = "Não informada"
DEFAULT_SEGMENT = "Não informado"
DEFAULT_CAMPAIGN_NAME = "Campanha sem nome"
DEFAULT_CHANNEL = "Não informado"
MIN_AGE = 18
MAX_AGE = 100

CONTACT_ORDER = ("name", "age", "city", "segment")
CAMPAIGN_ORDER = ("campaign_name", "channel", "start_date", "end_date")
PURCHASE_ORDER = ("sale_date", "customer_id", "campaign_id", "amount")
INTERACTION_KEY = ("customer_id", "campaign_id", "interaction_date")


def survivor_rank(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Row number of each row within its key, by ``order`` ascending, NULLs last."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return F.row_number().over(w)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the first by ``order`` (ascending, NULLs last)."""
    return (df.withColumn("_survivor", survivor_rank(keys, order))
            .where(F.col("_survivor") == 1).drop("_survivor"))


# --- contacts -----------------------------------------------------------------

def contacts_valid(df: DataFrame) -> Column:
    return F.col("customer_id").isNotNull()


def clean_contacts(contacts: DataFrame, min_age: int = MIN_AGE, max_age: int = MAX_AGE) -> DataFrame:
    """Keyed, de-duplicated contacts with default labels and plausible ages only."""
    kept = keep_first(contacts.where(contacts_valid(contacts)), ["customer_id"], CONTACT_ORDER)
    return kept.select(
        "customer_id",
        F.coalesce("name", F.lit(DEFAULT_NAME)).alias("name"),
        F.when(F.col("age").between(min_age, max_age), F.col("age")).alias("age"),
        F.coalesce("city", F.lit(DEFAULT_CITY)).alias("city"),
        F.coalesce("segment", F.lit(DEFAULT_SEGMENT)).alias("segment"),
    )


# --- campaigns ----------------------------------------------------------------

def campaign_has_key() -> Column:
    return F.col("campaign_id").isNotNull()


def campaign_window_valid() -> Column:
    """Both dates present and the end not before the start.

    Written as a conjunction of plain predicates so the NULL checks reach
    the Parquet scan.
    """
    return F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date"))


def clean_campaigns(campaigns: DataFrame) -> DataFrame:
    """Campaigns with a key and a valid window, one per id, labelled and normalised."""
    valid = campaigns.where(campaign_has_key() & campaign_window_valid())
    kept = keep_first(valid, ["campaign_id"], CAMPAIGN_ORDER)
    return kept.select(
        "campaign_id",
        F.coalesce("campaign_name", F.lit(DEFAULT_CAMPAIGN_NAME)).alias("campaign_name"),
        title_channel(F.coalesce("channel", F.lit(DEFAULT_CHANNEL))).alias("channel"),
        "start_date",
        "end_date",
    )


# --- interactions -------------------------------------------------------------

def interactions_have_keys() -> Column:
    return F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull()


def normalise_flags(interactions: DataFrame) -> DataFrame:
    """Keyed interactions with 0/1 flags; a click counts only with an open on the same row."""
    return interactions.where(interactions_have_keys()).select(
        "customer_id",
        "campaign_id",
        binary_flag("opened").alias("opened"),
        (binary_flag("opened") * binary_flag("clicked")).alias("clicked"),
        "interaction_date",
    )


def clean_interactions(interactions: DataFrame) -> DataFrame:
    """One row per customer, campaign and day with the maximum of each flag.

    NULL-dated rows of a pair form one group. Aggregation is partial
    (map-side) before the shuffle, so hot campaigns shrink early.
    """
    return (normalise_flags(interactions)
            .groupBy(*INTERACTION_KEY)
            .agg(F.max("opened").alias("opened"), F.max("clicked").alias("clicked"))
            .select("customer_id", "campaign_id", "opened", "clicked", "interaction_date"))


# --- purchases ----------------------------------------------------------------

def purchase_rejection(amount: str = "amount") -> Column:
    """First validity rule a raw sale fails, or NULL when it is valid."""
    return (F.when(F.col("sale_id").isNull(), F.lit("null_key"))
            .when(F.col("sale_date").isNull(), F.lit("null_date"))
            .when(~F.coalesce(valid_amount(amount), F.lit(False)), F.lit("invalid_amount")))


def purchases_valid() -> Column:
    """The purchase validity rules as a conjunction, so they reach the Parquet scan."""
    return F.col("sale_id").isNotNull() & F.col("sale_date").isNotNull() & valid_amount("amount")


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Valid sales, one per sale id, with the amount in exact cents."""
    kept = keep_first(purchases.where(purchases_valid()), ["sale_id"], PURCHASE_ORDER)
    return kept.select("sale_id", "customer_id", "campaign_id",
                       money("amount").alias("amount"), "sale_date")


# --- all four -----------------------------------------------------------------

def clean_sources(sources: Sources) -> Sources:
    """Apply each cleaning rule to its own table; no cross-table check is made."""
    return Sources(
        contacts=clean_contacts(sources.contacts),
        campaigns=clean_campaigns(sources.campaigns),
        interactions=clean_interactions(sources.interactions),
        purchases=clean_purchases(sources.purchases),
    )
