"""Sinks and whole-job runs: round trips, read-back counts and failure modes."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from funnelcast import jobs
from funnelcast.sources.schemas import SourceError
from funnelcast.sources.sinks import UnknownFormat, write_report


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("job", [jobs.write_csv_report, jobs.write_parquet_report])
def test_report_round_trip_is_exact(spark, small, scratch, job):
    out = f"{scratch}/perf"
    sibling = f"{scratch}/keep"
    os.makedirs(sibling)
    back = job(spark, small, out)
    perf = jobs.campaign_performance(spark, small)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in perf.schema]
    assert _rows(back) == _rows(perf)
    assert os.path.isdir(sibling)
    # A second write replaces the folder instead of appending.
    assert back.count() == job(spark, small, out).count()


def test_csv_keeps_empty_strings_and_nulls_apart(spark, scratch):
    df = spark.createDataFrame([(1, "", None), (2, 'a,"b"\nc', "x")], "id bigint, a string, b string")
    from funnelcast.plans.suite import write_report_round_trip
    back = write_report_round_trip(spark, df, f"{scratch}/t", "csv")
    assert _rows(back) == _rows(df)


def test_export_reports_counts_match_reports(spark, small, scratch):
    counts = {(r["report"], r["format"]): r["row_count"]
              for r in jobs.export_reports(spark, small, f"{scratch}/out").collect()}
    assert len(counts) == 14
    expected = {"campaign_performance": jobs.campaign_performance, "revenue_by_city": jobs.revenue_by_city,
                "revenue_by_segment": jobs.revenue_by_segment, "campaign_ranking": jobs.campaign_ranking,
                "top_customers": jobs.top_customers, "opened_never_bought": jobs.opened_never_bought,
                "monthly_sales": jobs.monthly_sales}
    for name, job in expected.items():
        n = job(spark, small).count()
        assert counts[(name, "csv")] == n
        assert counts[(name, "parquet")] == n
    assert sorted(os.listdir(f"{scratch}/out")) == ["csv", "parquet"]


def test_unknown_format_is_rejected(spark, scratch):
    with pytest.raises(UnknownFormat):
        write_report(spark.range(1), f"{scratch}/x", "json")
    assert not os.path.exists(f"{scratch}/x")


def test_report_suite_writes_clean_tables_and_reruns_identically(spark, small, scratch):
    first = _rows(jobs.report_suite(spark, small, f"{scratch}/suite"))
    assert sorted(os.listdir(f"{scratch}/suite/clean")) == ["campaigns", "contacts", "interactions", "purchases"]
    again = _rows(jobs.report_suite(spark, small, f"{scratch}/suite"))
    assert first == again
    assert len(first) == 14


def test_missing_source_fails_before_writing(spark, small, scratch):
    partial = f"{scratch}/partial"
    os.makedirs(partial)
    for t in ("contacts", "campaigns", "interactions"):
        shutil.copy(f"{small}/{t}.parquet", f"{partial}/{t}.parquet")
    with pytest.raises(SourceError):
        jobs.report_suite(spark, partial, f"{scratch}/never")
    assert not os.path.exists(f"{scratch}/never")


def test_mistyped_source_fails(spark, small, scratch):
    bad = f"{scratch}/bad"
    os.makedirs(bad)
    for t in ("contacts", "campaigns", "interactions"):
        shutil.copy(f"{small}/{t}.parquet", f"{bad}/{t}.parquet")
    (spark.read.parquet(f"{small}/purchases.parquet").withColumn("amount", F.col("amount").cast("string"))
     .write.parquet(f"{bad}/purchases.parquet"))
    with pytest.raises(SourceError):
        jobs.load_sources(spark, bad)


def test_clean_sources_counts(spark, small, scratch):
    got = {r["source"]: (r["raw_rows"], r["clean_rows"]) for r in jobs.clean_sources(spark, small, scratch).collect()}
    assert got["contacts"][1] == jobs.clean_contacts(spark, small).count()
    assert got["purchases"][1] == jobs.clean_purchases(spark, small).count()
    assert got["interactions"][0] == spark.read.parquet(f"{small}/interactions.parquet").count()
    assert all(c <= r for r, c in got.values())


def test_month_partitioned_export_matches_monthly_sales(spark, small, scratch):
    got = _rows(jobs.purchases_by_month_export(spark, small, f"{scratch}/m"))
    monthly = _rows(jobs.monthly_sales(spark, small).select("sale_month", "sales", "revenue"))
    assert got == monthly
    months = [d for d in os.listdir(f"{scratch}/m") if d.startswith("sale_month=")]
    assert len(months) == len(got)


def test_csv_suite_matches_suite_over_parsed_feeds(spark, small, scratch):
    counts = {(r["report"], r["format"]): r["row_count"]
              for r in jobs.csv_report_suite(spark, small, f"{scratch}/csv_suite").collect()}
    assert len(counts) == 14
    assert counts[("campaign_performance", "csv")] == jobs.parse_campaign_lines(spark, small) \
        .where("campaign_id is not null and end_date >= start_date").select("campaign_id").distinct().count()


def test_suite_from_csv_files(spark, small, scratch):
    from funnelcast.plans.suite import run_report_suite, write_report_round_trip
    from funnelcast.sources.schemas import Sources, load_sources
    # CSV reads an empty field as NULL, so compare with sources whose empty strings are NULL.
    raw = load_sources(spark, small)
    blanked = {}
    for name, df in raw.items():
        cols = [F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
        blanked[name] = df.select(*cols)
        write_report_round_trip(spark, blanked[name], f"{scratch}/in/{name}.csv", "csv")
    from_csv = _rows(jobs.report_suite_from_csv_files(spark, f"{scratch}/in", f"{scratch}/out"))
    expected = _rows(run_report_suite(spark, Sources(**blanked), f"{scratch}/out2"))
    assert from_csv == expected


def test_export_releases_held_data(spark, small, scratch):
    spark.catalog.clearCache()
    jobs.report_suite(spark, small, f"{scratch}/suite").collect()
    held = spark.sparkContext._jsc.sc().getPersistentRDDs()
    assert held.size() == 0


def test_report_suite_leaves_only_its_outputs(spark, small, scratch):
    import os
    from funnelcast.plans.storage import shared_root

    def stored():
        root = shared_root(spark).removeprefix("file:")
        return {f"{folder}/{name}" for folder, _, names in os.walk(root) for name in names}

    before = stored()
    jobs.report_suite(spark, small, f"{scratch}/suite").collect()
    assert stored() == before
    assert sorted(os.listdir(f"{scratch}/suite")) == ["clean", "csv", "parquet"]


def test_a_job_needs_only_the_tables_it_reads(spark, small, scratch):
    import os
    for name in ("contacts", "campaigns", "purchases"):
        os.symlink(f"{small}/{name}.parquet", f"{scratch}/{name}.parquet")
    assert _rows(jobs.revenue_by_city(spark, scratch)) == _rows(jobs.revenue_by_city(spark, small))
