"""The whole reporting job and its export steps.

The job validates and loads the sources, writes the clean tables, builds
journeys and enriched sales once (persisted for the duration of the job and
released in ``finally``), derives the seven reports and writes each as CSV
and Parquet under ``root/<format>/<report>``. Every write replaces only its
own folder, so a rerun after a stop leaves the same outputs.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.operators import cleaning as C
from funnelcast.operators import funnel as FN
from funnelcast.plans.reports import Base, SourceBase, performance, reports
from funnelcast.plans.storage import refreshed
from funnelcast.sources.schemas import Sources
from funnelcast.sources.sinks import FORMATS, check_format, read_report, write_by_month, write_report


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_rows(df: DataFrame, **labels: str) -> DataFrame:
    """One row: the given labels and the row count of ``df``."""
    return df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count")


EXPORT_THREADS = 4
"""Reports written at the same time; each report's last stages are small, so
concurrent jobs keep the cluster busy."""


def _write_both(df: DataFrame, root: str, name: str, formats: list[str]) -> None:
    hold = len(formats) > 1
    if hold:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for fmt in formats:
            write_report(df, f"{root}/{fmt}/{name}", fmt)
    finally:
        if hold:
            df.unpersist()


def export_reports(spark: SparkSession, named: dict[str, DataFrame], root: str,
                   formats: Iterable[str] = FORMATS, threads: int = EXPORT_THREADS) -> DataFrame:
    """Write each report in each format under ``root/<format>/<name>``.

    A report is computed once and kept across its writes; reports are
    written concurrently. Returns (report, format, row_count) read back
    from every folder.
    """
    formats = [check_format(f) for f in formats]
    root = root.rstrip("/")
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        for done in [pool.submit(_write_both, df, root, name, formats) for name, df in named.items()]:
            done.result()
    return union_all(
        count_rows(read_report(spark, f"{root}/{fmt}/{name}", fmt, df.schema), report=name, format=fmt)
        for name, df in named.items() for fmt in formats)


def write_clean_tables(spark: SparkSession, raw: Sources, root: str, threads: int = EXPORT_THREADS) -> Sources:
    """Clean each source, write it to ``root/<source>`` as Parquet (concurrently), and read it back."""
    clean = C.clean_sources(raw)
    paths = {name: f"{root.rstrip('/')}/{name}" for name, _ in clean.items()}
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        for done in [pool.submit(df.write.mode("overwrite").parquet, paths[name]) for name, df in clean.items()]:
            done.result()
    return Sources(**{name: spark.read.schema(df.schema).parquet(refreshed(spark, paths[name]))
                      for name, df in clean.items()})


def clean_source_counts(raw: Sources, clean: Sources) -> DataFrame:
    """(source, raw_rows, clean_rows) for the four sources."""
    parts = []
    for (name, r), (_, c) in zip(raw.items(), clean.items()):
        parts.append(count_rows(r, source=name, kind="raw"))
        parts.append(count_rows(c, source=name, kind="clean"))
    return (union_all(parts).groupBy("source")
            .agg(F.sum(F.when(F.col("kind") == "raw", F.col("row_count"))).cast("long").alias("raw_rows"),
                 F.sum(F.when(F.col("kind") == "clean", F.col("row_count"))).cast("long").alias("clean_rows")))


def base_from_clean(clean: Sources) -> Base:
    """Journeys and enriched sales over already-clean tables."""
    return Base(
        contacts=clean.contacts,
        campaigns=clean.campaigns,
        interactions=clean.interactions,
        purchases=clean.purchases,
        journeys=FN.customer_journeys(clean.interactions),
        enriched=FN.enriched_purchases(clean.purchases, clean.contacts, clean.campaigns),
    )


def export_from_base(spark: SparkSession, base: Base | SourceBase, root: str) -> DataFrame:
    """Derive and write the seven reports, holding journeys, enriched sales and the scorecard meanwhile.

    Several reports read these three, so they are persisted for the duration
    of the export and released afterwards, also on failure. Nothing but the
    reports is written to shared storage.
    """
    held = [base.journeys.persist(StorageLevel.MEMORY_AND_DISK),
            base.enriched.persist(StorageLevel.MEMORY_AND_DISK)]
    scorecard = performance(base).persist(StorageLevel.MEMORY_AND_DISK)
    held.append(scorecard)
    try:
        return export_reports(spark, reports(base, scorecard), root)
    finally:
        for df in held:
            df.unpersist()


def run_report_suite(spark: SparkSession, raw: Sources, root: str) -> DataFrame:
    """The whole job over loaded sources; returns the 14 read-back row counts.

    The clean tables go to ``root/clean/<source>``, the reports to
    ``root/<format>/<report>``.
    """
    root = root.rstrip("/")
    clean = write_clean_tables(spark, raw, f"{root}/clean")
    return export_from_base(spark, base_from_clean(clean), root)


def write_report_round_trip(spark: SparkSession, report: DataFrame, path: str, fmt: str) -> DataFrame:
    """Replace ``path`` with the report and return what reads back, with the report's schema."""
    write_report(report, path, fmt)
    return read_report(spark, path, fmt, report.schema)


def export_by_month(spark: SparkSession, enriched: DataFrame, path: str) -> DataFrame:
    """Write enriched sales partitioned by month; per month, rows and revenue read back."""
    write_by_month(enriched, path)
    back = spark.read.schema(enriched.schema).parquet(refreshed(spark, path))
    return (back.groupBy("sale_month")
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("amount").cast("decimal(38,2)").alias("revenue")))


__all__ = ["export_reports", "run_report_suite", "write_clean_tables", "clean_source_counts",
           "write_report_round_trip", "export_by_month", "base_from_clean"]
