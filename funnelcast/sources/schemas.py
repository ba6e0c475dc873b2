"""Fixed schemas of the four source tables and the loader that enforces them."""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONTACTS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("segment", T.StringType()),
])

CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

INTERACTIONS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("opened", T.IntegerType()),
    T.StructField("clicked", T.IntegerType()),
    T.StructField("interaction_date", T.DateType()),
])

PURCHASES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("sale_date", T.DateType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "contacts": CONTACTS,
    "campaigns": CAMPAIGNS,
    "interactions": INTERACTIONS,
    "purchases": PURCHASES,
}

LANDING_TIME = "loaded_at"
"""Optional column of the fact tables: when the row landed."""


class SourceError(ValueError):
    """A source table is missing or does not have its fixed schema."""


@dataclass(frozen=True)
class Sources:
    """The four raw tables, as read."""

    contacts: DataFrame
    campaigns: DataFrame
    interactions: DataFrame
    purchases: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def conform(df: DataFrame, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Check ``df`` against the fixed schema of ``name`` and project it.

    Every documented column must be present with its exact type; other
    columns are dropped unless listed in ``keep``. Raises SourceError.
    """
    schema = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in actual:
            raise SourceError(f"{name}: missing column {field.name}")
        if actual[field.name] != field.dataType:
            raise SourceError(
                f"{name}: column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    extra = [c for c in keep if c in actual]
    return df.select(*[f.name for f in schema.fields], *extra)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Read one source table from ``root/name.parquet`` with its fixed schema."""
    path = table_path(root, name)
    if "://" not in path and not os.path.exists(path):
        raise SourceError(f"{name}: source not found at {path}")
    try:
        df = spark.read.parquet(path)
    except Exception as exc:  # analysis error: path missing on a remote store
        raise SourceError(f"{name}: cannot read {path}: {exc}") from exc
    return conform(df, name, keep)


def load_sources(spark: SparkSession, root: str, with_landing_time: bool = False) -> Sources:
    """Load the four source tables lazily, failing on a missing or mis-typed one."""
    keep = (LANDING_TIME,) if with_landing_time else ()
    return Sources(**{name: read_table(spark, root, name, keep) for name in SCHEMAS})
