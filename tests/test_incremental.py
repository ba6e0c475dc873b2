"""Incremental merges equal the batch jobs, also when loads come in parts or are merged twice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelcast import jobs
from funnelcast.plans import incremental as INC
from funnelcast.plans import load_store
from funnelcast.plans.load_store import LoadStore
from funnelcast.sources.schemas import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


#: In the middle of a day, so that a first run sees only part of that day's load.
MIDDAY = dt.datetime(2025, 1, 7, 12, tzinfo=dt.timezone.utc)


def _first_half(raw):
    return raw.where(F.col("loaded_at") < F.lit(MIDDAY))


def test_journeys_merge_after_a_run_in_the_middle_of_a_day(spark, folder, scratch):
    raw = read_table(spark, folder, "interactions", ("loaded_at",))
    INC.merge_journeys(spark, _first_half(raw), scratch)
    assert _rows(INC.merge_journeys(spark, raw, scratch)) == _rows(jobs.customer_journeys(spark, folder))
    store = LoadStore(spark, scratch)
    assert store.version() == 2 and INC.pending_loads(raw, store) == []
    again = [x["load_day"] for x in store.entries()[1]["loads"]]
    assert min(again) == MIDDAY.date()


def test_load_merged_twice_changes_nothing(spark, folder, scratch):
    raw = read_table(spark, folder, "purchases", ("loaded_at",))
    INC.merge_purchases(spark, _first_half(raw), scratch)
    LoadStore(spark, scratch).append({"sales": INC.load_sales(_first_half(raw))})
    assert _rows(INC.merge_purchases(spark, raw, scratch)) == _rows(jobs.clean_purchases(spark, folder))


def test_monthly_refresh_rewrites_changed_months_only(spark, folder, scratch, monkeypatch):
    monkeypatch.setattr(load_store, "COMPACT_AFTER", 1)
    raw = read_table(spark, folder, "purchases", ("loaded_at",))
    contacts, campaigns = jobs.clean_contacts(spark, folder), jobs.clean_campaigns(spark, folder)
    INC.refresh_monthly_sales(spark, _first_half(raw), contacts, campaigns, scratch)
    first = LoadStore(spark, scratch).version()
    got = INC.refresh_monthly_sales(spark, raw, contacts, campaigns, scratch)
    assert _rows(got) == _rows(jobs.monthly_sales(spark, folder))
    store = LoadStore(spark, scratch)
    report = store.added_since("monthly_sales", INC.MONTHLY_STORE, first)
    assert 0 < report.count() < got.count()


def test_month_that_a_sale_moves_out_of(spark, scratch):
    """Made-up sales: a copy of the only May sale arrives later with an April date."""
    schema = "sale_id long, customer_id long, campaign_id long, amount double, sale_date date, loaded_at timestamp"
    first = [(1, 1, 1, 10.0, dt.date(2024, 5, 1), dt.datetime(2024, 5, 1, 9))]
    second = [*first, (1, 1, 1, 10.0, dt.date(2024, 4, 30), dt.datetime(2024, 5, 2, 9))]
    contacts = spark.createDataFrame([(1, "Ana", 30, "Natal", "Retail")],
                                     "customer_id long, name string, age int, city string, segment string")
    campaigns = spark.createDataFrame([(1, "Spring", "Email")],
                                      "campaign_id long, campaign_name string, channel string")
    for rows, month in ((first, dt.date(2024, 5, 1)), (second, dt.date(2024, 4, 1))):
        got = INC.refresh_monthly_sales(spark, spark.createDataFrame(rows, schema), contacts, campaigns, scratch)
        assert [(r["sale_month"], r["sales"]) for r in got.collect()] == [(month, 1)]


def test_metric_layer_rewrites_changed_months_only(spark, folder, scratch, monkeypatch):
    monkeypatch.setattr(load_store, "COMPACT_AFTER", 1)
    sales, messages = (read_table(spark, folder, name, ("loaded_at",)) for name in ("purchases", "interactions"))
    contacts, campaigns = jobs.clean_contacts(spark, folder), jobs.clean_campaigns(spark, folder)
    INC.refresh_metric_layer(spark, _first_half(messages), _first_half(sales), contacts, campaigns, scratch)
    store = LoadStore(spark, f"{scratch}/metrics")
    first = store.version()
    got = _rows(INC.refresh_metric_layer(spark, messages, sales, contacts, campaigns, scratch))
    assert got == _rows(jobs.metric_layer_refresh(spark, folder, f"{scratch}/whole"))
    written = {r[0] for r in store.added_since("metrics", INC.METRIC_STORE, first).select("month").distinct().collect()}
    known = {r[3] for r in got}
    assert written & known and known - written
    last = store.version()
    assert _rows(INC.refresh_metric_layer(spark, messages, sales, contacts, campaigns, scratch)) == got
    assert store.version() == last
