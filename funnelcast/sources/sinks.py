"""Report sinks: CSV and Parquet folders, and month-partitioned Parquet.

Writers replace only the folder they target. Writes are parallel (one file
per task); a single output file is opt-in because it funnels the last stage
through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORMATS = ("csv", "parquet")

CSV_NULL_MARKER = "\u0000null\u0000"
"""Read-side NULL token that never occurs in data, so only an unquoted empty
field (how NULL is written) reads as NULL and a quoted empty field reads back
as the empty string."""


class UnknownFormat(ValueError):
    pass


def check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise UnknownFormat(f"unknown report format {fmt!r}; expected one of {FORMATS}")
    return fmt


def write_report(df: DataFrame, path: str, fmt: str, single_file: bool = False) -> None:
    """Replace ``path`` with the report in the given format."""
    check_format(fmt)
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        (writer.option("header", True).option("encoding", "UTF-8")
         .option("quote", '"').option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        writer.parquet(path)


def read_report(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read a report folder back with the report's own schema."""
    check_format(fmt)
    spark.catalog.refreshByPath(path)
    if fmt == "csv":
        return (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
                .option("quote", '"').option("escape", '"').option("multiLine", True)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .option("nullValue", CSV_NULL_MARKER).option("mode", "FAILFAST").csv(path))
    return spark.read.schema(schema).parquet(path)


def write_by_month(df: DataFrame, path: str, month_col: str = "sale_month") -> None:
    """Write Parquet partitioned by month, replacing only the months present in ``df``.

    No shuffle: each task writes one file per month it holds, so a busy
    month is spread over many tasks instead of one.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(month_col).parquet(path))
