"""The report layer: base tables built once, and every report derived from them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.operators import cleaning as C
from funnelcast.operators import funnel as FN
from funnelcast.operators import revenue as R


@dataclass(frozen=True)
class Base:
    """Clean dimensions and facts plus the two derived base tables."""

    contacts: DataFrame
    campaigns: DataFrame
    interactions: DataFrame
    purchases: DataFrame
    journeys: DataFrame
    enriched: DataFrame


class SourceBase:
    """The tables of ``Base`` derived from raw sources, each read only when first used."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read = read

    @cached_property
    def contacts(self) -> DataFrame:
        return C.clean_contacts(self._read("contacts"))

    @cached_property
    def campaigns(self) -> DataFrame:
        return C.clean_campaigns(self._read("campaigns"))

    @cached_property
    def interactions(self) -> DataFrame:
        return C.clean_interactions(self._read("interactions"))

    @cached_property
    def purchases(self) -> DataFrame:
        return C.clean_purchases(self._read("purchases"))

    @cached_property
    def journeys(self) -> DataFrame:
        return FN.source_journeys(C.normalise_flags(self._read("interactions")))

    @cached_property
    def enriched(self) -> DataFrame:
        return FN.enriched_purchases(self.purchases, self.contacts, self.campaigns)


def performance(base: Base | SourceBase) -> DataFrame:
    return FN.campaign_performance(base.campaigns, FN.campaign_engagement(base.journeys),
                                   FN.campaign_sales(base.enriched))


REPORTS = ("campaign_performance", "revenue_by_city", "revenue_by_segment", "campaign_ranking",
           "top_customers", "opened_never_bought", "monthly_sales")
"""The seven exported reports, in export order."""


def reports(base: Base | SourceBase, perf: DataFrame) -> dict[str, DataFrame]:
    """The seven exported reports, each in its documented order.

    ``perf`` is the scorecard, held by the caller because two reports read it.
    """
    return {
        "campaign_performance": perf.orderBy(F.col("revenue").desc(), F.col("campaign_id")),
        "revenue_by_city": R.revenue_by_dimension(base.enriched, "city"),
        "revenue_by_segment": R.revenue_by_dimension(base.enriched, "segment"),
        "campaign_ranking": FN.campaign_ranking(perf, held=True).orderBy("rank", "campaign_id"),
        "top_customers": R.top_customers(base.enriched),
        "opened_never_bought": FN.opened_never_bought(base.journeys, base.enriched, base.contacts)
        .orderBy("customer_id"),
        "monthly_sales": R.monthly_sales(base.enriched),
    }
