"""Data-quality reports: what cleaning removed, duplicates, orphans and lateness."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.expressions import utc_day
from funnelcast.operators import cleaning as C
from funnelcast.sources.schemas import LANDING_TIME, SCHEMAS, Sources

RULES: dict[str, tuple[str, ...]] = {
    "contacts": ("null_key", "duplicate_key"),
    "campaigns": ("null_key", "invalid_window", "duplicate_key"),
    "interactions": ("null_key", "duplicate_key"),
    "purchases": ("null_key", "null_date", "invalid_amount", "duplicate_key"),
}
"""Cleaning rules per source, in the order a removed row is attributed to them."""

KEYS: dict[str, tuple[str, ...]] = {
    "contacts": ("customer_id",),
    "campaigns": ("campaign_id",),
    "interactions": C.INTERACTION_KEY,
    "purchases": ("sale_id",),
}
"""De-duplication key of each source."""


def rejection(source: str) -> Column:
    """First rule (before de-duplication) a raw row of ``source`` fails, or NULL."""
    if source == "contacts":
        return F.when(F.col("customer_id").isNull(), F.lit("null_key"))
    if source == "campaigns":
        return (F.when(~C.campaign_has_key(), F.lit("null_key"))
                .when(~C.campaign_window_valid(), F.lit("invalid_window")))
    if source == "interactions":
        return F.when(~C.interactions_have_keys(), F.lit("null_key"))
    if source == "purchases":
        return C.purchase_rejection()
    raise ValueError(f"unknown source {source}")


def rejected_counts(df: DataFrame, source: str) -> DataFrame:
    """(source, rule, rejected_rows) for one raw table, every rule listed.

    Valid rows are counted per key, invalid rows per rule, with map-side
    partial aggregation; a final one-row aggregate is unpivoted with stack.
    """
    rule = rejection(source)
    keys = KEYS[source]
    grouped = (df.select(rule.alias("_rule"), *[F.when(rule.isNull(), F.col(k)).alias(k) for k in keys])
               .groupBy("_rule", *keys).agg(F.count(F.lit(1)).alias("_n")))
    totals = []
    for r in RULES[source]:
        if r == "duplicate_key":
            expr = F.sum(F.when(F.col("_rule").isNull(), F.col("_n") - 1))
        else:
            expr = F.sum(F.when(F.col("_rule") == r, F.col("_n")))
        totals.append(F.coalesce(expr, F.lit(0)).cast("long").alias(r))
    one_row = grouped.agg(*totals)
    pairs = ", ".join(f"'{r}', `{r}`" for r in RULES[source])
    return one_row.select(F.lit(source).alias("source"),
                          F.expr(f"stack({len(RULES[source])}, {pairs}) AS (rule, rejected_rows)"))


def rejected_rows_by_rule(sources: Sources) -> DataFrame:
    """Rows removed by cleaning, per source and first failed rule."""
    parts = [rejected_counts(df, name) for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ROW_FILE = "_row_file"
ROW_INDEX = "_row_index"
"""Columns that identify a raw row: its file and position in the file."""


def with_row_identity(df: DataFrame) -> DataFrame:
    """Add each raw row's file and position, read from the file source's metadata."""
    return df.select("*", F.col("_metadata.file_path").alias(ROW_FILE),
                     F.col("_metadata.row_index").alias(ROW_INDEX))


def _nulls_last_key(cols: Sequence[str]) -> Column:
    """A struct that orders rows by ``cols`` ascending with NULLs last."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return F.struct(*parts)


def quarantine_invalid_purchases(purchases: DataFrame) -> DataFrame:
    """Every raw sale row that is not its key's surviving clean row, with the reason.

    Expects raw purchases with ``loaded_at`` and the row identity columns of
    ``with_row_identity``. The survivor of each sale id is the minimum of
    its valid rows by the clean order (then landing time and row identity),
    found by a partial aggregation; rows are then matched to it with a join
    that adaptive execution can split, so even a sale id whose copies make
    up a large share of the table is never gathered into one task.
    """
    tagged = purchases.withColumn("reason", C.purchase_rejection())
    valid = tagged.where(F.col("reason").isNull())
    order = [*C.PURCHASE_ORDER, LANDING_TIME, ROW_FILE, ROW_INDEX]
    survivors = valid.groupBy("sale_id").agg(F.min(_nulls_last_key(order)).alias("_first"))
    losers = (valid.join(survivors, "sale_id")
              .where(_nulls_last_key(order) != F.col("_first"))
              .withColumn("reason", F.lit("duplicate_key")))
    cols = [*[f.name for f in SCHEMAS["purchases"].fields], LANDING_TIME, "reason"]
    return tagged.where(F.col("reason").isNotNull()).select(*cols).unionByName(losers.select(*cols))


def duplicate_key_report(sources: Sources) -> DataFrame:
    """Per source: keys seen more than once, extra rows, and keys whose rows disagree.

    Rows are first grouped by their full content (NULL equals NULL and NaN
    equals NaN in Spark grouping), then per key, so the count of distinct
    variants needs no distinct aggregate.
    """
    out = None
    for name, df in sources.items():
        keys = list(KEYS[name])
        ids = [k for k in keys if k != "interaction_date"]
        content = [f.name for f in SCHEMAS[name].fields]
        keyed = keyed_only(df, ids)
        variants = keyed.groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
        per_key = variants.groupBy(*keys).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
        part = per_key.agg(
            F.lit(name).alias("source"),
            F.count(F.when(F.col("_rows") > 1, 1)).alias("duplicate_keys"),
            F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("long").alias("extra_rows"),
            F.count(F.when(F.col("_variants") > 1, 1)).alias("conflicting_keys"))
        out = part if out is None else out.unionByName(part)
    return out


def orphan_purchases(purchases: DataFrame, contacts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Clean sales missing from enriched sales, with which side failed."""
    has_customer = contacts.select("customer_id", F.lit(True).alias("_customer_ok"))
    has_campaign = campaigns.select("campaign_id", F.lit(True).alias("_campaign_ok"))
    joined = (purchases.join(has_customer, "customer_id", "left").join(has_campaign, "campaign_id", "left"))
    cust_ok = F.coalesce(F.col("_customer_ok"), F.lit(False))
    camp_ok = F.coalesce(F.col("_campaign_ok"), F.lit(False))
    reason = (F.when(~cust_ok & ~camp_ok, F.lit("both"))
              .when(~cust_ok, F.lit("customer")).when(~camp_ok, F.lit("campaign")))
    return (joined.where(~(cust_ok & camp_ok))
            .select("sale_id", "customer_id", "campaign_id", "amount", "sale_date", reason.alias("reason")))


def out_of_window_activity(campaigns: DataFrame, interactions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per clean campaign: clean interactions and sales, and those dated outside its window.

    Facts are first reduced to counts per (campaign, day), so only one row
    per campaign-day meets the campaign windows.
    """
    windows = campaigns.select("campaign_id", "start_date", "end_date")

    def per_campaign(facts: DataFrame, day: str, total: str, outside: str) -> DataFrame:
        daily = facts.groupBy("campaign_id", day).agg(F.count(F.lit(1)).alias("_n"))
        out_of = F.coalesce((F.col(day) < F.col("start_date")) | (F.col(day) > F.col("end_date")), F.lit(False))
        return (daily.join(windows, "campaign_id")
                .groupBy("campaign_id")
                .agg(F.sum("_n").cast("long").alias(total),
                     F.coalesce(F.sum(F.when(out_of, F.col("_n"))), F.lit(0)).cast("long").alias(outside)))

    inter = per_campaign(interactions, "interaction_date", "interactions_total", "interactions_outside")
    sales = per_campaign(purchases, "sale_date", "sales_total", "sales_outside")
    cols = ["interactions_total", "interactions_outside", "sales_total", "sales_outside"]
    return (campaigns.select("campaign_id").join(inter, "campaign_id", "left").join(sales, "campaign_id", "left")
            .select("campaign_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]))


def conversion_anomalies(performance: DataFrame) -> DataFrame:
    """Campaigns with buyers but no reach, or more buyers than customers reached."""
    kind = (F.when(F.col("reached") == 0, F.lit("no_reach"))
            .when(F.col("buyers") > F.col("reached"), F.lit("over_100")))
    return (performance.where(F.col("buyers") > 0)
            .select("campaign_id", kind.alias("kind"), "reached", "buyers", "conversion_rate")
            .where(F.col("kind").isNotNull())
            .orderBy("campaign_id"))


def late_arrivals_report(interactions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Raw rows per source and days between the event day and the UTC landing day."""
    def lateness(df: DataFrame, source: str, day: str) -> DataFrame:
        return (df.where(F.col(day).isNotNull())
                .groupBy(F.datediff(utc_day(LANDING_TIME), F.col(day)).cast("int").alias("days_late"))
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(source).alias("source"), "days_late", "row_count"))
    return lateness(interactions, "interactions", "interaction_date").unionByName(
        lateness(purchases, "purchases", "sale_date"))


def keyed_only(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all present."""
    return df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))


def column_catalog(table: DataFrame, source: str) -> DataFrame:
    """One row per column of ``table``: type, rows, gaps, exact distinct values and range.

    All columns are turned into (column, value) rows and counted per value
    before the shuffle, so the table is read once and a frequent value costs
    one row per task. Only the column's position and the value as text are
    held meanwhile; the rest follows from them. NaN is a value but no part of a
    range; 0.0 equals -0.0.
    """
    def exact(name: str, kind: str) -> Column:
        # Adding 0.0 turns -0.0 into 0.0; instants are told apart by their microseconds.
        c = F.col(name)
        return (c + F.lit(0.0) if kind == "double" else F.unix_micros(c) if kind.startswith("timestamp") else c).cast("string")

    def described(name: str, kind: str) -> Column:
        value, none = F.col("value"), F.lit(None)
        number = value.try_cast("double") if kind in ("bigint", "int", "double") else none
        day = (value.try_cast("date") if kind == "date"
               else utc_day(F.timestamp_micros(value.try_cast("long"))) if kind.startswith("timestamp") else none)
        return F.struct(F.lit(name).alias("column_name"),
                        F.lit("timestamp" if kind.startswith("timestamp") else kind).alias("data_type"),
                        number.cast("double").alias("number"), day.cast("date").alias("day"),
                        (F.length(value) if kind == "string" else none).cast("int").alias("length"))

    values = table.select(F.posexplode(F.array(*[exact(name, kind) for name, kind in table.dtypes])).alias("at", "value"))
    about = reduce(lambda chosen, at: chosen.when(F.col("at") == at, described(*table.dtypes[at])),
                   range(1, len(table.dtypes)), F.when(F.col("at") == 0, described(*table.dtypes[0])))
    counted = (values.groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("about", about).select("value", "n", "about.*"))
    number = F.when(~F.isnan("number"), F.col("number"))
    return (counted.groupBy(F.lit(source).alias("source"), "column_name", "data_type")
            .agg(F.sum("n").alias("row_count"),
                 F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
                 F.count("value").alias("distinct_values"),
                 F.min(number).alias("min_number"), F.max(number).alias("max_number"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.max("length").alias("max_length")))


def daily_load_checks(interactions: DataFrame, purchases: DataFrame, days: int = 28) -> DataFrame:
    """Every day's load of both sources with its rows, invalid rows and status.

    A load is what landed on one UTC day; days without rows are loads too. The
    status is the first that applies: ``missing``, ``invalid`` (over 5% of the
    rows), ``small`` (under half the median of the ``days`` days before), ``ok``.
    """
    faults = {"interactions": (interactions, ~C.interactions_have_keys()),
              "purchases": (purchases, C.purchase_rejection().isNotNull())}
    loads = reduce(DataFrame.unionByName, (
        rows.groupBy(F.lit(source).alias("source"), utc_day(LANDING_TIME).alias("load_date"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(fault).alias("invalid_rows"))
        for source, (rows, fault) in faults.items()))
    calendar = loads.groupBy("source").agg(F.explode(F.sequence(F.min("load_date"), F.max("load_date"))).alias("load_date"))
    before = F.array_sort(F.collect_list("row_count").over(
        Window.partitionBy("source").orderBy("load_date").rowsBetween(-days, -1)))
    n = F.size("before")
    middle = F.get("before", F.floor((n - 1) / 2).cast("int")) + F.get("before", F.floor(n / 2).cast("int"))
    status = (F.when(F.col("row_count") == 0, "missing").when(F.col("invalid_rows") * 20 > F.col("row_count"), "invalid")
              .when((n > 0) & (F.col("row_count") * 4 < middle), "small").otherwise("ok"))
    return (calendar.join(loads, ["source", "load_date"], "left")
            .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("row_count", "invalid_rows")}).withColumn("before", before)
            .select("source", "load_date", "row_count", "invalid_rows", status.alias("status")))
