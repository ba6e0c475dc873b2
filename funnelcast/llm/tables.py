"""Reading inputs and storing intermediate tables for the text and vector operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from funnelcast.plans.storage import fresh_folder

#: Documents that a task works on before it hands over their results.
ROWS_AT_ONCE = 500


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS_AT_ONCE``, so that a task never holds the results of many texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then read the same rows however often they run, also after
    an executor is lost, instead of computing them again.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
