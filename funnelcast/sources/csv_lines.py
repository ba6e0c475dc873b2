"""Permissive reading of landed CSV text with the fixed source schemas.

Landed files arrive as rows of text (file, line number, feed, line). Each
data line is split with Spark's CSV reader into string fields bound by
position, and every field is then converted with an explicit rule, so a bad
field becomes NULL without dropping the line and no schema is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelcast.sources.schemas import SCHEMAS, SourceError, Sources

FEEDS = ("contacts", "campaigns", "interactions", "purchases")

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


class EmptyFeed(ValueError):
    """A feed has no landed line at all."""


def typed_field(text: Column, data_type: T.DataType) -> Column:
    """Convert one text field to ``data_type``; anything not in the accepted form is NULL.

    Integers: optional minus and digits that fit the type. Dates: yyyy-mm-dd
    naming a real day. Doubles: a decimal number with optional sign,
    fraction and exponent, or ``NaN``.
    """
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(data_type))
    if isinstance(data_type, T.DateType):
        return F.when(text.rlike(DATE_TEXT), text.try_cast(data_type))
    if isinstance(data_type, T.DoubleType):
        return (F.when(text == "NaN", F.lit(float("nan")))
                .when(text.rlike(DECIMAL_TEXT), text.try_cast(data_type)))
    return text


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Data lines of one feed as typed rows, keyed by (file_name, line_no).

    Line 1 of every file (the header, whatever its names) and lines with no
    characters are skipped; every other line gives exactly one row.
    """
    schema = SCHEMAS[feed]
    text_schema = ", ".join(f"`{f.name}` STRING" for f in schema.fields)
    data = lines.where((F.col("feed") == feed) & (F.col("line_no") > 1) & (F.col("line") != ""))
    parsed = data.select("file_name", "line_no", F.from_csv("line", text_schema, CSV_OPTIONS).alias("_f"))
    return parsed.select("file_name", "line_no",
                         *[typed_field(F.col(f"_f.{f.name}"), f.dataType).alias(f.name) for f in schema.fields])


def unreadable_fields(lines: DataFrame, feed: str) -> DataFrame:
    """Every non-empty field of a feed's data lines that ``parse_feed`` turns into NULL or leaves out.

    Returns (file_name, line_no, field_no, feed, column_name, value); the column
    is NULL for fields beyond the last one. The most separators in any line, a
    single number, are read first, so that no field is missed.
    """
    columns = SCHEMAS[feed].fields
    data = lines.where((F.col("feed") == feed) & (F.col("line_no") > 1) & (F.col("line") != ""))
    most = data.agg(F.max(F.length("line") - F.length(F.replace("line", F.lit(","))))).first()[0] or 0
    width = max(len(columns), most + 1)
    split = F.from_csv("line", ", ".join(f"f{i} STRING" for i in range(width)), CSV_OPTIONS).alias("f")
    fields = []
    for i in range(width):
        text, column = F.col(f"f.f{i}"), columns[i] if i < len(columns) else None
        lost = text != "" if column is None else (text != "") & typed_field(text, column.dataType).isNull()
        fields.append(F.when(lost, F.struct(F.lit(i + 1).alias("field_no"), F.lit(column and column.name).cast("string")
                                            .alias("column_name"), text.alias("value"))))
    return (data.select("file_name", "line_no", "feed", split)
            .select("file_name", "line_no", "feed", F.explode(F.array_compact(F.array(*fields))).alias("lost"))
            .select("file_name", "line_no", "lost.field_no", "feed", "lost.column_name", "lost.value"))


def require_feeds(lines: DataFrame) -> None:
    """Fail when a feed has no line, before anything is derived or written.

    Runs one small aggregate (a row per feed) on the cluster.
    """
    known = lines.where(F.col("feed").isin(*FEEDS))
    present = {r["feed"] for r in known.groupBy("feed").agg(F.count(F.lit(1))).collect()}
    missing = [f for f in FEEDS if f not in present]
    if missing:
        raise EmptyFeed(f"no landed lines for feed(s): {', '.join(missing)}")


def parse_sources(lines: DataFrame, check: bool = True) -> Sources:
    """The four feeds parsed into source tables with their fixed schemas."""
    if check:
        require_feeds(lines)
    return Sources(**{f: parse_feed(lines, f).drop("file_name", "line_no") for f in FEEDS})


def read_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read CSV files of one source with its fixed schema, permissively.

    The files are comma-separated UTF-8 with a header line whose names are
    ignored: fields bind by position, missing trailing fields are NULL and
    extra fields are dropped. Each field is converted with the same rules
    as landed lines, so a bad field is NULL and the line is kept.
    """
    schema = SCHEMAS[feed]
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.schema(text).option("header", True).option("encoding", "UTF-8")
           .option("enforceSchema", True).options(**CSV_OPTIONS).csv(path))
    return raw.select(*[typed_field(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def load_csv_sources(spark: SparkSession, folder: str) -> Sources:
    """The four sources from ``folder/<source>.csv`` (a file or a folder of files)."""
    root = folder.rstrip("/")
    out = {}
    for feed in FEEDS:
        path = f"{root}/{feed}.csv"
        if "://" not in path and not os.path.exists(path):
            raise SourceError(f"{feed}: source not found at {path}")
        out[feed] = read_csv(spark, path, feed)
    return Sources(**out)
