"""Large tables are dealt to many tasks before their rows are held for counting (all rows are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from funnelcast.operators import audiences as AU
from funnelcast.operators import breakdowns as BD
from funnelcast.operators import funnel as FN
from funnelcast.operators import quality as Q
from funnelcast.plans.reports import SourceBase
from funnelcast.sources.schemas import INTERACTIONS, SCHEMAS

DAY = dt.date(2024, 5, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_journeys_of_a_table_are_dealt_before_they_are_counted(spark):
    rows = spark.createDataFrame([(1, 10, 0, 0, DAY), (1, 10, 1, 0, None), (2, 10, 0, 0, None)], INTERACTIONS)
    journeys = FN.source_journeys(rows)
    plan = _plan(journeys)
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert "REPARTITION_BY_NUM" in plan
    assert sorted(map(tuple, journeys.collect())) == [(1, 10, 1, 0, DAY), (2, 10, 0, 0, None)]


@pytest.mark.parametrize("dimension", ["city", "segment"])
def test_funnels_count_dealt_journeys(spark, dimension):
    tables = {"contacts": [(1, "a", 30, "x", "x"), (2, "b", 30, "y", "y")], "campaigns": [(10, "c", "email", DAY, DAY)],
              "interactions": [(1, 10, 1, 0, DAY), (1, 10, 0, 0, DAY), (2, 10, 0, 0, DAY)], "purchases": [(7, 1, 10, 5.0, DAY)]}
    b = SourceBase(lambda name: spark.createDataFrame(tables[name], SCHEMAS[name]))
    funnel = BD.dimension_funnel(b.journeys, b.contacts, b.campaigns, b.enriched, dimension)
    assert "REPARTITION_BY_NUM" in _plan(funnel)
    got = sorted(tuple(r)[:5] for r in funnel.collect())
    assert got == [("x", 1, 1, 0, 1), ("y", 1, 0, 0, 0)]


def test_reach_of_months_is_dealt_once_by_customer(spark):
    campaigns = spark.createDataFrame([(10, "a", dt.date(2024, 1, 5)), (11, "b", dt.date(2024, 2, 5))],
                                      "campaign_id long, channel string, start_date date")
    audiences = spark.createDataFrame([(10, 1, 1), (11, 1, 0), (11, 2, 0)], "campaign_id long, customer_id long, opened int")
    runs = AU.audience_set_reach(audiences, campaigns)
    assert "REPARTITION_BY_NUM" in _plan(runs)
    both = runs.where("channel is null and from_month < to_month").collect()
    assert [tuple(r)[3:] for r in both] == [(2, 2, 1)]


def test_catalogue_holds_only_position_and_value_while_counting(spark):
    early = dt.datetime(1969, 12, 31, 12, tzinfo=dt.timezone.utc)
    rows = [(0.0, "ab", early, DAY, 2**53 + 1), (-0.0, "", early, None, -5), (float("nan"), None, None, None, None)]
    catalog = Q.column_catalog(spark.createDataFrame(rows, "x double, t string, at timestamp, day date, n long"), "s")
    assert "Aggregate [at#" in catalog._jdf.queryExecution().optimizedPlan().toString()
    got = {r.column_name: tuple(r)[2:] for r in catalog.collect()}
    assert got == {
        "x": ("double", 3, 0, 2, 0.0, 0.0, None, None, None), "t": ("string", 3, 1, 2, None, None, None, None, 2),
        "at": ("timestamp", 3, 1, 1, None, None, early.date(), early.date(), None),
        "day": ("date", 3, 2, 1, None, None, DAY, DAY, None), "n": ("bigint", 3, 1, 2, -5.0, float(2**53 + 1), None, None, None)}
