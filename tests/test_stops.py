"""Stored tables give the batch answer after a stop before any of their writes."""

from __future__ import annotations

import pytest

from funnelcast import jobs
from funnelcast.plans.load_store import LoadStore

JOBS = {
    jobs.journeys_incremental_merge: jobs.customer_journeys,
    jobs.purchases_incremental_merge: jobs.clean_purchases,
    jobs.monthly_sales_incremental_refresh: jobs.monthly_sales,
    jobs.journeys_stream: jobs.customer_journeys,
    jobs.campaign_engagement_stream: jobs.campaign_engagement,
    jobs.purchases_stream_dedup: jobs.clean_purchases,
    jobs.daily_revenue_stream: jobs.daily_revenue_stream,
}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stop_before_every_write(spark, data_root, scratch, monkeypatch, job):
    folder = f"{data_root}/sf0.001"
    expected = _rows(JOBS[job](spark, folder))
    write, commit = LoadStore.write_part, LoadStore.commit
    writes = 0

    def stopping_at(stop, original):
        def run(*args, **kwargs):
            nonlocal writes
            writes += 1
            if writes == stop:
                raise RuntimeError("stopped")
            return original(*args, **kwargs)
        return run

    stop = 0
    while True:
        stop, writes = stop + 1, 0
        monkeypatch.setattr(LoadStore, "write_part", stopping_at(stop, write))
        monkeypatch.setattr(LoadStore, "commit", stopping_at(stop, commit))
        state = f"{scratch}/{stop}"
        try:
            job(spark, folder, state)
        except Exception as stopped:
            assert "stopped" in str(stopped)
        else:
            break
        assert _rows(job(spark, folder, state)) == expected
    assert stop > 2
