"""Dealing rows to tasks whose memory must stay small."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to all shuffle partitions of the session.

    Spark may merge the partitions of other shuffles up to a size in compressed
    bytes, which can be many million narrow rows in one task. It keeps these.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
