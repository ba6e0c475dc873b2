"""Cleaning and scorecard rules on small hand-built rows (all names and values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from funnelcast.operators import cleaning as C
from funnelcast.operators import funnel as FN
from funnelcast.operators import revenue as R
from funnelcast.sources.schemas import CAMPAIGNS, CONTACTS, INTERACTIONS, PURCHASES

D = dt.date


def test_contacts_need_a_key_and_get_default_labels(spark):
    df = spark.createDataFrame([(71, "Zeca", 52, "Olinda", "Health"), (71, "Bia", 52, "Olinda", "Health"),
                                (None, "Rui", 33, "Olinda", "Health"), (88, "Lia", 140, None, "Finance"),
                                (93, None, 64, "Belém", None)], CONTACTS)
    got = sorted((r["customer_id"], r["name"], r["age"], r["city"], r["segment"])
                 for r in C.clean_contacts(df).collect())
    assert got == [(71, "Bia", 52, "Olinda", "Health"), (88, "Lia", None, "Não informada", "Finance"),
                   (93, "Não informado", 64, "Belém", "Não informado")]


def test_age_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(i, "x", a, "c", "s") for i, a in enumerate([17, 18, 100, 101, -3])], CONTACTS)
    got = {r["customer_id"]: r["age"] for r in C.clean_contacts(df).collect()}
    assert got == {0: None, 1: 18, 2: 100, 3: None, 4: None}


def test_contacts_cleaning_is_idempotent(spark):
    df = spark.createDataFrame([(1, None, 200, None, ""), (1, "b", 20, "c", "d"), (2, " x", 50, "c ", "s")], CONTACTS)
    once = C.clean_contacts(df)
    assert sorted(once.collect()) == sorted(C.clean_contacts(once).collect())


def test_campaign_windows_and_channels(spark):
    rows = [(1, "a", " SMS ", D(2024, 1, 2), D(2024, 1, 1)),   # end before start
            (2, "b", None, D(2024, 1, 1), D(2024, 1, 1)),       # one-day campaign
            (3, "c", "in-app MESSAGE", None, D(2024, 1, 1)),    # no start
            (4, None, "   ", D(2024, 1, 1), D(2024, 2, 1)),
            (5, "e", "\tSMS", D(2024, 1, 1), D(2024, 2, 1)),
            (6, "f", " SMS ", D(2024, 1, 1), D(2024, 2, 1)),
            (7, "g", "in-app MESSAGE", D(2024, 1, 1), D(2024, 2, 1)),
            # an invalid copy never displaces a valid one
            (6, "a", "Push", D(2024, 3, 1), D(2024, 2, 1))]
    got = {r["campaign_id"]: r for r in C.clean_campaigns(spark.createDataFrame(rows, CAMPAIGNS)).collect()}
    assert set(got) == {2, 4, 5, 6, 7}
    assert got[2]["channel"] == "Não Informado"
    assert (got[4]["campaign_name"], got[4]["channel"]) == ("Campanha sem nome", "")
    assert got[5]["channel"] == "\tsms"
    assert got[6]["channel"] == "Sms" and got[6]["campaign_name"] == "f"
    assert got[7]["channel"] == "In-app Message"


def test_clicks_count_only_with_an_open_on_the_same_row(spark):
    day = D(2025, 6, 3)
    rows = [(501, 7, 1, 0, day), (502, 7, 0, 1, day), (503, 7, 1, 1, day), (503, 7, 1, 1, day), (503, 7, 1, 1, day)]
    got = sorted((r["customer_id"], r["opened"], r["clicked"])
                 for r in C.clean_interactions(spark.createDataFrame(rows, INTERACTIONS)).collect())
    assert got == [(501, 1, 0), (502, 0, 0), (503, 1, 1)]


def test_interaction_flags_and_same_day_conflicts(spark):
    rows = [(1, 1, 0, 0, D(2024, 1, 1)), (1, 1, 1, 1, D(2024, 1, 1)),
            (2, 1, 2, 1, D(2024, 1, 1)), (3, 1, -1, None, None), (4, 1, None, 1, None), (4, 1, 1, 0, None),
            (None, 1, 1, 1, D(2024, 1, 1))]
    got = {(r["customer_id"], r["interaction_date"]): (r["opened"], r["clicked"])
           for r in C.clean_interactions(spark.createDataFrame(rows, INTERACTIONS)).collect()}
    assert got == {(1, D(2024, 1, 1)): (1, 1), (2, D(2024, 1, 1)): (0, 0), (3, None): (0, 0), (4, None): (1, 0)}


def test_a_journey_joins_all_days_of_a_customer_in_a_campaign(spark):
    rows = [(9, 3, 1, 0, D(2025, 5, 20)), (9, 3, 0, 0, D(2025, 5, 4)), (9, 3, 1, 1, D(2025, 7, 1)),
            (9, 4, 0, 0, D(2025, 5, 2))]
    got = {r["campaign_id"]: (r["opened"], r["clicked"], r["first_interaction"])
           for r in FN.customer_journeys(C.clean_interactions(spark.createDataFrame(rows, INTERACTIONS))).collect()}
    assert got == {3: (1, 1, D(2025, 5, 4)), 4: (0, 0, D(2025, 5, 2))}


def test_click_on_another_day_than_open_does_not_count(spark):
    df = spark.createDataFrame([(1, 10, 1, 0, D(2024, 1, 1)), (1, 10, 0, 1, D(2024, 1, 2)),
                                (2, 10, 0, 0, None)], INTERACTIONS)
    got = {r["customer_id"]: tuple(r)[2:] for r in FN.customer_journeys(C.clean_interactions(df)).collect()}
    assert got == {1: (1, 0, D(2024, 1, 1)), 2: (0, 0, None)}


def test_purchases_amount_rules(spark):
    rows = [(1, 1, 10, 48.377, D(2025, 8, 9)), (2, 4, 10, -0.01, D(2025, 8, 9)), (3, 6, 12, 0.0, D(2025, 9, 1)),
            (4, 1, 10, 0.004, D(2026, 1, 1)), (5, 1, 10, 1.005, D(2026, 1, 1)),
            (6, 1, 10, float("nan"), D(2026, 1, 1)), (7, 1, 10, float("inf"), D(2026, 1, 1)),
            (8, 1, 10, 1e30, D(2026, 1, 1)), (9, 1, 10, None, D(2026, 1, 1)), (10, 1, 10, 5.0, None),
            (None, 1, 10, 5.0, D(2026, 1, 1)),
            (11, 1, 10, -5.0, D(2026, 1, 1)), (11, 2, 10, 10.0, D(2026, 1, 5))]
    got = {r["sale_id"]: r["amount"] for r in C.clean_purchases(spark.createDataFrame(rows, PURCHASES)).collect()}
    assert got == {1: Decimal("48.38"), 4: Decimal("0.00"), 5: Decimal("1.01"), 11: Decimal("10.00")}


def test_purchase_survivor_is_first_in_order(spark):
    rows = [(1, 2, 10, 9.0, D(2024, 1, 2)), (1, 3, 10, 1.0, D(2024, 1, 1)), (1, None, 10, 1.0, D(2024, 1, 1))]
    row = C.clean_purchases(spark.createDataFrame(rows, PURCHASES)).first()
    assert (row["customer_id"], row["amount"]) == (3, Decimal("1.00"))


def _performance(spark, campaigns, journeys, sales):
    c = spark.createDataFrame(campaigns, "campaign_id bigint, campaign_name string, channel string")
    j = spark.createDataFrame(journeys, "customer_id bigint, campaign_id bigint, opened int, clicked int")
    s = spark.createDataFrame(sales, "sale_id bigint, customer_id bigint, campaign_id bigint, amount decimal(18,2)")
    return {r["campaign_id"]: r for r in
            FN.campaign_performance(c, FN.campaign_engagement(j), FN.campaign_sales(s)).collect()}


def test_scorecard_rates_and_ticket(spark):
    got = _performance(spark, [(77, "Inverno", "Push")], [(i, 77, int(i < 6), int(i < 2)) for i in range(8)],
                       [(1, 0, 77, Decimal("19.90")), (2, 0, 77, Decimal("5.05")), (3, 5, 77, Decimal("50.00")),
                        (4, 7, 77, Decimal("0.06"))])[77]
    assert (got["revenue"], got["avg_ticket"], got["buyers"]) == (Decimal("75.01"), Decimal("18.75"), 3)
    assert (got["open_rate"], got["click_rate"], got["conversion_rate"]) == (75.0, 25.0, 37.5)


def test_rates_round_half_up_from_exact_fraction(spark):
    journeys = [(i, 1, int(i < 23), int(i < 8)) for i in range(160)]
    got = _performance(spark, [(1, "a", "Sms")], journeys, [])[1]
    assert (got["open_rate"], got["click_rate"]) == (14.38, 5.0)


def test_conversion_is_not_clamped_and_idle_campaigns_show_zeros(spark):
    got = _performance(spark, [(1, "a", "Email"), (2, "b", "Email"), (3, "c", "Push")],
                       [(1, 1, 1, 0)],
                       [(1, 1, 1, Decimal(5)), (2, 2, 1, Decimal(5)), (3, 3, 2, Decimal(7))])
    assert got[1]["conversion_rate"] == 200.0
    assert got[2]["conversion_rate"] == 0.0 and got[2]["buyers"] == 1
    assert (got[3]["reached"], got[3]["revenue"], got[3]["avg_ticket"], got[3]["open_rate"]) == \
        (0, Decimal("0.00"), Decimal("0.00"), 0.0)


def test_mean_ticket_rounds_half_up_exactly(spark):
    s = spark.createDataFrame([(1, 1, 1, Decimal("0.01")), (2, 1, 1, Decimal("0.02"))],
                              "sale_id bigint, customer_id bigint, campaign_id bigint, amount decimal(18,2)")
    assert FN.campaign_sales(s).first()["avg_ticket"] == Decimal("0.02")


def test_opened_never_bought_counts_only_enriched_sales(spark):
    journeys = spark.createDataFrame([(1, 10, 1, 0, None), (2, 10, 1, 0, None), (3, 10, 0, 0, None)],
                                     "customer_id bigint, campaign_id bigint, opened int, clicked int, "
                                     "first_interaction date")
    contacts = spark.createDataFrame([(i, "n", None, "c", "s") for i in (1, 2, 3)], CONTACTS)
    # Customer 1 bought in another campaign; customer 2's only sale was removed with its campaign.
    enriched = spark.createDataFrame([(1, 11)], "customer_id bigint, campaign_id bigint")
    got = [r["customer_id"] for r in FN.opened_never_bought(journeys, enriched, contacts).collect()]
    assert got == [2]


def test_top_customers_ties_go_to_lower_ids(spark):
    e = spark.createDataFrame([(i, 1, i, Decimal(10), "n", "c", "s") for i in range(11, 0, -1)],
                              "customer_id bigint, campaign_id bigint, sale_id bigint, amount decimal(18,2), "
                              "name string, city string, segment string")
    assert [r["customer_id"] for r in R.top_customers(e).collect()] == list(range(1, 11))


def test_monthly_sales_skips_empty_months(spark):
    e = spark.createDataFrame([(D(2024, 1, 1), Decimal(5)), (D(2024, 3, 1), Decimal(7))],
                              "sale_month date, amount decimal(18,2)")
    assert [r["sale_month"] for r in R.monthly_sales(e).collect()] == [D(2024, 1, 1), D(2024, 3, 1)]


def test_portfolio_totals_on_empty_input(spark):
    perf = spark.createDataFrame([], "revenue decimal(38,2), sales bigint")
    row = R.portfolio_totals(perf).collect()
    assert len(row) == 1 and (row[0]["total_revenue"], row[0]["total_sales"]) == (Decimal("0.00"), 0)


def test_campaign_and_interaction_cleaning_are_idempotent(spark, data_root):
    from funnelcast.sources.schemas import read_table
    folder = f"{data_root}/odd"
    campaigns = C.clean_campaigns(read_table(spark, folder, "campaigns"))
    assert campaigns.exceptAll(C.clean_campaigns(campaigns)).count() == 0
    assert campaigns.count() == C.clean_campaigns(campaigns).count()
    interactions = C.clean_interactions(read_table(spark, folder, "interactions"))
    again = C.clean_interactions(interactions)
    assert interactions.count() == again.count() and interactions.exceptAll(again).count() == 0


def test_cleaning_sales_twice_drops_zero_cent_sales(spark):
    rows = [(1, 1, 1, 0.004, D(2024, 1, 1)), (2, 1, 1, 3.0, D(2024, 1, 1))]
    once = C.clean_purchases(spark.createDataFrame(rows, PURCHASES))
    again = C.clean_purchases(once.withColumn("amount", once["amount"].cast("double")))
    assert once.count() == 2 and [r["sale_id"] for r in again.collect()] == [2]


def test_single_file_export(spark, tmp_path):
    import os
    from funnelcast.sources.sinks import read_report, write_report
    df = spark.range(100).repartition(4).selectExpr("id", "cast(id as string) as s")
    write_report(df, str(tmp_path / "one"), "csv", single_file=True)
    parts = [f for f in os.listdir(tmp_path / "one") if f.startswith("part-")]
    assert len(parts) == 1
    assert read_report(spark, str(tmp_path / "one"), "csv", df.schema).count() == 100
