"""Model jobs: held-out ranking quality and a stable four-means partition."""

from __future__ import annotations

import datetime as dt

import pytest

from funnelcast import jobs
from funnelcast.operators import modeling as MD


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def auc(pairs):
    """Area under the ROC curve by ranks, ties counted as half."""
    pairs = sorted(pairs)
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if pairs[k][1] == 1)
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_propensity_scores_held_out_journeys(spark, folder):
    out = jobs.purchase_propensity(spark, folder)
    rows = out.collect()
    journeys = jobs.customer_journeys(spark, folder).where("customer_id % 5 = 0").count()
    assert len(rows) == journeys
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert auc([(r["score"], r["label"]) for r in rows]) >= 0.75


def test_clusters_are_a_stable_four_means_partition(spark, folder):
    rows = jobs.customer_value_clusters(spark, folder).collect()
    assert len(rows) == jobs.customer_purchase_summary(spark, folder).count()
    feats = [(r["recency_days"], r["frequency"], r["monetary"]) for r in rows]
    n = len(feats)
    means = [sum(f[i] for f in feats) / n for i in range(3)]
    sds = [(sum((f[i] - means[i]) ** 2 for f in feats) / n) ** 0.5 for i in range(3)]
    z = [tuple((f[i] - means[i]) / sds[i] if sds[i] else 0.0 for i in range(3)) for f in feats]
    clusters = [r["cluster"] for r in rows]
    assert set(clusters) == {0, 1, 2, 3}
    centre = {}
    for c in set(clusters):
        members = [p for p, k in zip(z, clusters) if k == c]
        centre[c] = [sum(p[i] for p in members) / len(members) for i in range(3)]

    def d(p, c):
        return sum((p[i] - c[i]) ** 2 for i in range(3)) ** 0.5
    for p, k in zip(z, clusters):
        own = d(p, centre[k])
        assert all(own <= d(p, centre[o]) + 1e-9 for o in centre)


@pytest.mark.parametrize("spends, clusters", [([1] * 300 + [1_000, 1_000_000, 1_000_000_000], 4), ([5] * 9 + [7] * 3, 2)])
def test_no_cluster_is_empty_while_customers_differ(spark, spends, clusters):
    """Made-up spends of very different size, and fewer different customers than clusters."""
    rows = [(i, spend, dt.date(2025, 1, 1)) for i, spend in enumerate(spends)]
    sales = spark.createDataFrame(rows, "customer_id long, amount long, sale_date date")
    found = MD.customer_value_clusters(sales).collect()
    assert len({r["cluster"] for r in found}) == len({(r["monetary"], r["cluster"]) for r in found}) == clusters
