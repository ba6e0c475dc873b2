"""Stored tables that grow by whole loads and survive a stop at any point.

Every load goes to a folder of its own that nothing reads yet. One row added
to the ledger then makes it count, so a run that stops earlier leaves the
table as it was. No stored file is ever changed: readers combine the rows of
all loads that count. From time to time ``compact`` writes the combined rows
to a new folder that takes the place of the earlier ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from funnelcast.plans.storage import refreshed

LEDGER = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("parts", T.ArrayType(T.StringType())),
    T.StructField("replaces", T.BooleanType()),
    T.StructField("batch", T.LongType()),
    T.StructField("latest", T.LongType()),
    T.StructField("loads", T.ArrayType(T.StructType([
        T.StructField("load_day", T.DateType()), T.StructField("row_count", T.LongType()),
        T.StructField("latest", T.LongType())]))),
])
"""What is known of each load; ``latest`` is the highest landing time, in microseconds since 1970."""

COMPACT_AFTER = 64
"""Folders of one part that are read together before they are combined into one."""


class LoadStore:
    """A folder of loads, each with one or more named parts, and the ledger of those that count.

    One writer at a time is assumed. The ledger has a row per load or
    micro-batch, which is all that is read on Spark's driver.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger = f"{self.root}/ledger"

    def entries(self) -> list[Row]:
        """Ledger rows, oldest first."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.ledger)
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return []
        rows = self.spark.read.schema(LEDGER).parquet(refreshed(self.spark, self.ledger)).collect()
        return sorted(rows, key=lambda r: r["version"])

    def version(self, part: str | None = None) -> int:
        """The newest version, or the newest that wrote ``part``; 0 if there is none."""
        return max((r["version"] for r in self.entries() if part is None or part in r["parts"]), default=0)

    def _folders(self, part: str, up_to: int | None = None) -> list[str]:
        rows = [r for r in self.entries() if part in r["parts"] and (up_to is None or r["version"] <= up_to)]
        start = max((i for i, r in enumerate(rows) if r["replaces"]), default=0)
        return [f"{self.root}/{r['folder']}/part={part}" for r in rows[start:]]

    def _read(self, folders: list[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", self.root).parquet(*folders)
        return rows.select(*schema.fieldNames())

    def read(self, part: str, schema: T.StructType, up_to: int | None = None) -> DataFrame:
        """Rows of ``part`` in all loads that count, as of version ``up_to`` if given; not yet combined."""
        return self._read(self._folders(part, up_to), schema)

    def added_since(self, part: str, schema: T.StructType, version: int) -> DataFrame | None:
        """Rows that loads after ``version`` added to ``part``, or None if there was no load."""
        rows = [r for r in self.entries() if part in r["parts"] and r["version"] > version and not r["replaces"]]
        return self._read([f"{self.root}/{r['folder']}/part={part}" for r in rows], schema) if rows else None

    def write_part(self, df: DataFrame, path: str, partition: str | None) -> None:
        writer = df.write if partition is None else df.write.partitionBy(partition)
        writer.parquet(path)

    def commit(self, entry: tuple) -> None:
        """Add one ledger row. It is a single file, which appears whole or not at all."""
        self.spark.createDataFrame([entry], LEDGER).coalesce(1).write.mode("append").parquet(self.ledger)

    def append(self, parts: dict[str, DataFrame], batch: int | None = None, latest: int | None = None,
               loads: list[tuple] = (), replaces: bool = False, partition: str | None = None) -> None:
        """Write the parts of one load and make them count together."""
        version = self.version() + 1
        folder = f"load={version:08d}-{uuid.uuid4().hex}"
        for name, df in parts.items():
            self.write_part(df, f"{self.root}/{folder}/part={name}", partition)
        self.commit((version, folder, list(parts), replaces, batch, latest, list(loads)))

    def has_batch(self, batch: int) -> bool:
        """A micro-batch that is replayed after a restart may have been stored already."""
        return any(r["batch"] == batch for r in self.entries())

    def compact(self, part: str, schema: T.StructType, combine: Callable[[DataFrame], DataFrame],
                partition: str | None = None) -> None:
        """Store the combined rows of ``part`` as one folder once many have gathered."""
        if len(self._folders(part)) > COMPACT_AFTER:
            whole = combine(self.read(part, schema)).select(*schema.fieldNames())
            self.append({part: whole}, replaces=True, partition=partition)
