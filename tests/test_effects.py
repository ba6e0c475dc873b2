"""Campaign effects against brute force and examples worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from funnelcast import jobs
from funnelcast.operators import audiences as AU
from funnelcast.operators import behaviour as BH
from funnelcast.operators import revenue as R
from funnelcast.sources.csv_lines import FEEDS, parse_feed
from funnelcast.sources.schemas import SCHEMAS

DAY = dt.date(2025, 1, 1)


def chance_of_sale(paths: list[tuple[list[str], bool]], without: str | None = None) -> float:
    """The chance that a walk along the counted steps ends in a sale, by following it until nothing is left."""
    steps: dict[str, Counter] = defaultdict(Counter)
    for path, sold in paths:
        for a, b in itertools.pairwise(["start", *path, "sale" if sold else "lost"]):
            steps[a][b] += 1
    at, sold = Counter({"start": 1.0}), 0.0
    for _ in range(2000):
        after: Counter = Counter()
        for a, share in at.items():
            for b, n in steps[a].items():
                after[b] += share * n / steps[a].total()
        sold += after.pop("sale", 0)
        after.pop("lost", 0)
        after.pop(without, 0)
        at = after
    return sold


def test_removal_equals_walking_the_chain(spark):
    rng = random.Random(4)
    interactions, sales, paths, spent = [], [], [], 0
    for customer in range(200):
        days = sorted(rng.sample(range(60), rng.randint(1, 5)))
        channels = [rng.randrange(4) for _ in days]
        sold = rng.random() < 0.4
        interactions += [(customer, c, DAY + dt.timedelta(d)) for c, d in zip(channels, days, strict=True)]
        if sold:
            sales.append((customer, 2.5, DAY + dt.timedelta(days[-1])))
            spent += 2.5
        paths.append(([f"ch{a}" for a, _ in itertools.groupby(channels)], sold))
    sales.append((999, 7.0, DAY))
    got = BH.channel_removal_effect(
        spark.createDataFrame(interactions, "customer_id long, campaign_id long, interaction_date date"),
        spark.createDataFrame([(i, f"ch{i}") for i in range(5)], "campaign_id long, channel string"),
        spark.createDataFrame(sales, "customer_id long, amount double, sale_date date")).collect()
    assert {r.channel for r in got} == {f"ch{i}" for i in range(4)}
    for r in got:
        share = chance_of_sale(paths, r.channel) / chance_of_sale(paths)
        assert r.remaining_share == pytest.approx(share) and r.remaining_revenue == pytest.approx(share * spent)
        assert r.customers == sum(r.channel in path for path, _ in paths)


def test_a_channel_on_every_path_leaves_nothing():
    left = BH.removal_shares(np.array([[0, 4], [0, 0.0]]), np.array([0, 1.0]), np.array([0, 3.0]))
    assert left[1] == pytest.approx(0)


def test_every_set_bought_by_five_customers_is_found(spark):
    rng = random.Random(2)
    baskets = [set(rng.sample(range(8, 13), rng.randint(1, 4))) for _ in range(40)]
    rows = [(i, c) for i, basket in enumerate(baskets) for c in basket for _ in range(rng.randint(1, 2))]
    got = {r.campaigns: (r["size"], r.buyers, pytest.approx(r.lift)) for r in
           AU.campaigns_bought_together(spark.createDataFrame(rows, "customer_id long, campaign_id long")).collect()}
    expected = {}
    for size in range(2, 6):
        for chosen in itertools.combinations(range(8, 13), size):
            buyers = sum(set(chosen) <= b for b in baskets)
            if buyers >= 5:
                alone = np.prod([sum(c in b for b in baskets) / 40 for c in chosen])
                expected[",".join(map(str, chosen))] = (size, buyers, buyers / 40 / alone)
    assert got == expected and expected


def test_sets_do_not_depend_on_how_customers_are_dealt(spark, monkeypatch):
    rows = [(i, c) for i in range(12) for c in (5, 40, 300, 1000)[: 2 + i % 3]]
    monkeypatch.setattr(AU, "PURCHASES_PER_TASK", 5)
    got = {r.campaigns: r.buyers for r in
           AU.campaigns_bought_together(spark.createDataFrame(rows, "customer_id long, campaign_id long"), 4).collect()}
    assert got == {"5,40": 12, "5,300": 8, "40,300": 8, "5,40,300": 8, "5,1000": 4, "40,1000": 4, "300,1000": 4,
                   "5,40,1000": 4, "5,300,1000": 4, "40,300,1000": 4, "5,40,300,1000": 4}


def test_nobody_bought_anything(spark):
    sales = spark.createDataFrame([], "customer_id long, campaign_id long, amount decimal(18,2), sale_date date")
    assert AU.campaigns_bought_together(sales).count() == R.revenue_outlier_days(sales).count() == 0


def test_reach_of_any_combination_is_exact(spark):
    rows = [(1, 10, 1), (1, 11, 0), (2, 10, 0), (2, 12, 0), (3, 13, 1)]
    audiences = spark.createDataFrame(rows, "campaign_id long, customer_id long, opened int")
    assert tuple(AU.combined_reach(audiences, [1, 2]).first()) == (3, 1)
    assert tuple(AU.combined_reach(audiences, [2, 3]).first()) == (3, 1)
    assert tuple(AU.combined_reach(audiences, []).first()) == (0, 0)


def test_weak_weekends_are_ordinary_and_planted_days_are_not(spark):
    rows = []
    for i in range(140):
        day = DAY + dt.timedelta(i)
        amount = {50: 900, 80: 1}.get(i, (10 if day.weekday() > 4 else 100) + i % 3)
        rows.append((day, amount))
    sales = spark.createDataFrame(rows, "sale_date date, amount int")
    assert {(r.sale_date - DAY).days: r.kind for r in R.revenue_outlier_days(sales).collect()} == {50: "high", 80: "low"}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_lost_fields_are_those_the_parser_blanks(spark, data_root, scratch, name):
    folder = f"{data_root}/{name}"
    lines = spark.read.parquet(f"{folder}/inbound_lines.parquet")
    expected = set()
    for feed in FEEDS:
        names = SCHEMAS[feed].names
        parsed = {(r.file_name, r.line_no): r for r in parse_feed(lines, feed).collect()}
        for r in lines.where((lines.feed == feed) & (lines.line_no > 1) & (lines.line != "")).collect():
            for i, value in enumerate(next(csv.reader([r.line]))):
                kept = parsed[r.file_name, r.line_no][names[i]] is not None if i < len(names) else False
                if value and not kept:
                    expected.add((r.file_name, r.line_no, i + 1, feed, names[i] if i < len(names) else None, value))
    got = list(map(tuple, jobs.unreadable_fields(spark, folder, f"{scratch}/lost").collect()))
    assert len(got) == len(set(got)) and set(got) == expected and expected
