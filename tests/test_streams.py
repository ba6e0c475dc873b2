"""Streams give the batch answers whatever the batch sizes, and survive a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from funnelcast import jobs
from funnelcast.functions.expressions import utc_day
from funnelcast.jobs_sql import DAILY_REVENUE_STREAM
from funnelcast.sources.schemas import read_table
from funnelcast.streaming import streams as ST

from .compare import assert_same, duck


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _land(spark, folder, name, landing, months):
    """Write the raw table as one file per landing month, for months in ``months``."""
    raw = read_table(spark, folder, name, ("loaded_at",))
    month = F.date_format(utc_day("loaded_at"), "yyyy-MM")
    for m in months:
        out = f"{landing}/{m}"
        if not os.path.exists(out):
            raw.where(month == m).coalesce(1).write.parquet(out)
    return f"{landing}/*"


def _months(spark, folder, name):
    raw = read_table(spark, folder, name, ("loaded_at",))
    return sorted(r[0] for r in raw.select(F.date_format(utc_day("loaded_at"), "yyyy-MM")).distinct().collect())


def test_journeys_stream_restart(spark, folder, scratch):
    months = _months(spark, folder, "interactions")
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    half = months[: len(months) // 2]
    ST.journeys_stream(spark, ST.read_stream(spark, _land(spark, folder, "interactions", landing, half),
                                             "interactions", files_per_batch=3), state)
    path = _land(spark, folder, "interactions", landing, months)
    got = ST.journeys_stream(spark, ST.read_stream(spark, path, "interactions", files_per_batch=4), state)
    assert _rows(got) == _rows(jobs.customer_journeys(spark, folder))


def test_engagement_stream_small_batches(spark, folder, scratch):
    months = _months(spark, folder, "interactions")
    path = _land(spark, folder, "interactions", f"{scratch}/landing", months)
    got = ST.campaign_engagement_stream(spark, ST.read_stream(spark, path, "interactions", files_per_batch=5),
                                        f"{scratch}/state")
    assert _rows(got) == _rows(jobs.campaign_engagement(spark, folder))


def test_purchases_stream_equals_clean_and_quarantines(spark, folder, scratch):
    months = _months(spark, folder, "purchases")
    path = _land(spark, folder, "purchases", f"{scratch}/landing", months)
    state = f"{scratch}/state"
    got = ST.purchases_stream_dedup(spark, ST.read_stream(spark, path, "purchases", files_per_batch=4), state)
    assert _rows(got) == _rows(jobs.clean_purchases(spark, folder))
    invalid = jobs.quarantine_invalid_purchases(spark, folder).where("reason != 'duplicate_key'")
    q = ST.quarantined_rows(spark, state)
    assert q.count() == invalid.count()


def test_daily_revenue_stream_matches_sql_in_batches(spark, folder, scratch):
    months = _months(spark, folder, "purchases")
    path = _land(spark, folder, "purchases", f"{scratch}/landing", months)
    state = f"{scratch}/state"
    got = ST.daily_revenue_stream(spark, ST.read_stream(spark, path, "purchases", files_per_batch=6), state)
    assert_same(got, duck(folder), DAILY_REVENUE_STREAM)
    closed = ST.closed_days(spark, state).count()
    assert 0 < closed <= got.count()


def test_daily_revenue_lateness_and_closing(spark, scratch):
    import datetime as dt
    from decimal import Decimal
    from funnelcast.sources.schemas import PURCHASES
    # Made-up sales: day 1 gets an on-time sale, a copy landing late and an invalid late row.
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 10)
    t = dt.datetime
    first = [(1, 1, 1, 10.0, d1, t(2024, 3, 2, 12)), (2, 1, 1, 5.0, d2, t(2024, 3, 10, 1))]
    second = [(1, 1, 1, 1.0, d1, t(2024, 3, 5, 0, 0, 1)), (3, 1, 1, -2.0, d1, t(2024, 3, 9)),
              (4, 1, 1, 7.0, d2, t(2024, 3, 13, 23, 59))]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PURCHASES.fields) + ", loaded_at timestamp"
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/landing/{i}")
    state = f"{scratch}/state"
    got = {r["sale_date"]: tuple(r)[1:] for r in ST.daily_revenue_stream(
        spark, ST.read_stream(spark, f"{scratch}/landing/*", "purchases", files_per_batch=1), state).collect()}
    assert got == {d1: (Decimal("10.00"), 1, 2), d2: (Decimal("12.00"), 2, 0)}
    # The highest landing time (2024-03-13 23:59) has passed day 1's allowance, not day 10's.
    assert [r["sale_date"] for r in ST.closed_days(spark, state).collect()] == [d1]


def test_daily_revenue_is_the_same_in_one_batch_and_in_two(spark, scratch):
    """Made-up sale that lands dated 1 May, then again dated 30 April."""
    import datetime as dt
    from decimal import Decimal
    schema = "sale_id long, customer_id long, campaign_id long, amount double, sale_date date, loaded_at timestamp"
    rows = [(1, 1, 1, 10.0, dt.date(2024, 5, 1), dt.datetime(2024, 5, 1, 9)),
            (1, 1, 1, 10.0, dt.date(2024, 4, 30), dt.datetime(2024, 5, 2, 9))]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{scratch}/landing/{i}")
    for files in (1, 2):
        got = ST.daily_revenue_stream(spark, ST.read_stream(spark, f"{scratch}/landing/*", "purchases", files),
                                      f"{scratch}/state{files}")
        assert _rows(got) == [(dt.date(2024, 4, 30), Decimal("10.00"), 1, 0)]


def test_quiet_customers_in_pieces_and_all_at_once(spark, folder, scratch):
    months = _months(spark, folder, "interactions")
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    for upto, batch in ((len(months) // 3, 4), (len(months) // 2, 2), (len(months), 50)):
        path = _land(spark, folder, "interactions", landing, months[:upto])
        got = ST.inactive_customer_stream(spark, ST.read_stream(spark, path, "interactions", files_per_batch=batch), state)
    assert _rows(got) == _rows(jobs.inactive_customer_stream(spark, folder, f"{scratch}/whole"))


def test_a_customer_turns_quiet_without_a_row_of_their_own(spark, scratch):
    def land(name, rows):
        table = spark.createDataFrame(rows, "customer_id long, day string, landed string").selectExpr(
            "customer_id", "1L as campaign_id", "1 as opened", "0 as clicked", "date(day) as interaction_date",
            "timestamp(landed) as loaded_at")
        table.coalesce(1).write.parquet(f"{scratch}/in/{name}")
        stream = ST.read_stream(spark, f"{scratch}/in/*", "interactions")
        found = ST.inactive_customer_stream(spark, stream, f"{scratch}/state").collect()
        return sorted((r.customer_id, str(r.last_open), str(r.returned_on)) for r in found)

    assert land("a", [(1, "2025-01-01", "2025-01-02"), (2, "2025-01-01", "2025-01-02")]) == []
    assert land("b", [(2, "2025-03-30", "2025-04-01")]) == []
    assert land("c", [(2, "2025-04-01", "2025-04-02")]) == [(1, "2025-01-01", "None")]
    assert land("d", [(1, "2025-04-20", "2025-04-21")]) == [(1, "2025-01-01", "2025-04-20")]
    # A late row splits the gap into two short ones.
    assert land("e", [(1, "2025-02-15", "2025-04-22")]) == []
