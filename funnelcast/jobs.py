"""Ready-to-run jobs: each takes a session and the folder holding the source
tables (``contacts``, ``campaigns``, ``interactions``, ``purchases``,
``inbound_lines`` and ``campaign_costs`` as Parquet) and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls; the building
blocks they compose live in ``funnelcast.operators`` and ``funnelcast.plans``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.operators import approximate as AP
from funnelcast.operators import attribution as AT
from funnelcast.operators import audiences as AU
from funnelcast.operators import behaviour as BH
from funnelcast.operators import breakdowns as BD
from funnelcast.operators import cleaning as C
from funnelcast.operators import funnel as FN
from funnelcast.operators import modeling as MD
from funnelcast.operators import quality as Q
from funnelcast.operators import revenue as R
from funnelcast.plans import charts as CH
from funnelcast.plans import incremental as INC
from funnelcast.plans import suite as SU
from funnelcast.plans.reports import SourceBase, performance
from funnelcast.plans.storage import ensure_checkpoint_dir, fresh_folder, refreshed
from funnelcast.sources.csv_lines import FEEDS, load_csv_sources, parse_feed, parse_sources, unreadable_fields as lost_fields
from funnelcast.sources import schemas as S
from funnelcast.streaming import streams as ST


def _base(spark: SparkSession, source_dir: str) -> SourceBase:
    return SourceBase(lambda name: S.read_table(spark, source_dir, name))


def _raw(spark: SparkSession, source_dir: str, name: str, landing_time: bool = False) -> DataFrame:
    return S.read_table(spark, source_dir, name, (S.LANDING_TIME,) if landing_time else ())


# --- sources and cleaning ------------------------------------------------------

def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each source table, after checking its schema."""
    raw = S.load_sources(spark, source_dir)
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("source"), "row_count")
             for n, df in raw.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contacts with a key, one per customer, default labels filled and impossible ages blanked."""
    return C.clean_contacts(_raw(spark, source_dir, "contacts"))


def clean_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns with a key and a valid window, one per id, with default labels and a normalised channel."""
    return C.clean_campaigns(_raw(spark, source_dir, "campaigns"))


def clean_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed interactions with 0/1 flags, one row per customer, campaign and day."""
    return C.clean_interactions(_raw(spark, source_dir, "interactions"))


def clean_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid sales (key, date, positive representable amount), one per sale id, amount in cents."""
    return C.clean_purchases(_raw(spark, source_dir, "purchases"))


# --- base tables and the scorecard ---------------------------------------------

def customer_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's journey per campaign: ever opened, ever clicked, first interaction day."""
    return FN.source_journeys(C.normalise_flags(_raw(spark, source_dir, "interactions")))


def enriched_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sales whose customer and campaign survive cleaning, with their labels and sale month."""
    return _base(spark, source_dir).enriched


def campaign_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers reached, opening and clicking per campaign present in the journeys."""
    return FN.campaign_engagement(customer_journeys(spark, source_dir))


def campaign_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, sales, distinct buyers and average ticket per campaign over enriched sales."""
    return FN.campaign_sales(_base(spark, source_dir).enriched)


def campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scorecard: one row per clean campaign with reach, sales and reach-based rates."""
    return performance(_base(spark, source_dir))


def campaign_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scorecard with the dense rank by revenue, then conversion rate."""
    return FN.campaign_ranking(campaign_performance(spark, source_dir))


def opened_never_bought(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean contacts who opened a campaign but have no enriched sale, by customer id."""
    b = _base(spark, source_dir)
    return FN.opened_never_bought(b.journeys, b.enriched, b.contacts).orderBy("customer_id")


# --- revenue -------------------------------------------------------------------

def revenue_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and sales per customer city, highest revenue first."""
    return R.revenue_by_dimension(_base(spark, source_dir).enriched, "city")


def revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and sales per customer segment, highest revenue first."""
    return R.revenue_by_dimension(_base(spark, source_dir).enriched, "segment")


def revenue_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and sales per normalised campaign channel, highest revenue first."""
    return R.revenue_by_dimension(_base(spark, source_dir).enriched, "channel")


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, sales and average ticket per month with a sale, oldest first."""
    return R.monthly_sales(_base(spark, source_dir).enriched)


def portfolio_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: total revenue and total sales over all clean campaigns."""
    return R.portfolio_totals(campaign_performance(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest spend, ties to the lower id."""
    return R.top_customers(_base(spark, source_dir).enriched)


def top_customers_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three highest-spending customers of each city."""
    return R.top_customers_per_city(_base(spark, source_dir).enriched)


def top_campaigns_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten clean campaigns with the highest revenue, ties to the lower id."""
    return CH.top_campaigns_by_revenue(campaign_performance(spark, source_dir))


def top_campaigns_by_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten clean campaigns with the highest conversion rate, ties to the lower id."""
    return CH.top_campaigns_by_conversion(campaign_performance(spark, source_dir))


def top_cities_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten cities with the highest revenue."""
    return R.top_dimension_values(revenue_by_city(spark, source_dir), "city")


def top_segments_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten segments with the highest revenue."""
    return R.top_dimension_values(revenue_by_segment(spark, source_dir), "segment")


def customer_purchase_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """A purchase profile per buying customer: spend, purchases, campaigns, first and last purchase, ticket."""
    return R.customer_purchase_summary(_base(spark, source_dir).enriched)


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with the previous month, growth percentage and running total."""
    return R.monthly_revenue_growth(monthly_sales(spark, source_dir))


def city_segment_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and sales by city and segment, with city subtotals and a grand total."""
    return R.city_segment_revenue_rollup(_base(spark, source_dir).enriched)


def channel_segment_month_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and sales for every combination and subtotal of channel, segment and month."""
    return R.channel_segment_month_cube(_base(spark, source_dir).enriched)


def channel_month_revenue_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue split into Email, Sms, Push and other channels."""
    return R.channel_month_revenue_pivot(_base(spark, source_dir).enriched)


def revenue_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, sales and distinct buyers per ten-year band of the buyer's clean age."""
    b = _base(spark, source_dir)
    return R.revenue_by_age_band(b.enriched, b.contacts)


def campaign_start_month_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean campaigns grouped by start month with summed reach, buyers, revenue and conversion."""
    b = _base(spark, source_dir)
    return R.campaign_start_month_cohorts(performance(b), b.campaigns)


# --- breakdowns ----------------------------------------------------------------

def channel_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign metrics summed per normalised channel, with reach-based rates."""
    return BD.channel_funnel(campaign_performance(spark, source_dir))


def segment_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys, opens, clicks, conversions and revenue per customer segment, over clean campaigns."""
    b = _base(spark, source_dir)
    return BD.dimension_funnel(b.journeys, b.contacts, b.campaigns, b.enriched, "segment")


def city_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys, opens, clicks, conversions and revenue per customer city, over clean campaigns."""
    b = _base(spark, source_dir)
    return BD.dimension_funnel(b.journeys, b.contacts, b.campaigns, b.enriched, "city")


def campaign_channel_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each campaign's share of its channel's revenue and its dense rank within the channel."""
    return BD.campaign_channel_share(campaign_performance(spark, source_dir))


def top_campaigns_per_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three highest-revenue clean campaigns of each channel."""
    return BD.top_campaigns_per_channel(campaign_performance(spark, source_dir))


def channel_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers reached by campaigns of both channels, per channel pair."""
    return BD.channel_overlap(customer_journeys(spark, source_dir), clean_campaigns(spark, source_dir))


def monthly_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys started, opened and clicked per month of first interaction, with rates."""
    return BD.monthly_engagement(customer_journeys(spark, source_dir), clean_campaigns(spark, source_dir))


def campaign_daily_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers first reached per campaign and day, with cumulative reach."""
    return BD.campaign_daily_reach(customer_journeys(spark, source_dir))


# --- attribution ---------------------------------------------------------------

def attributed_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign, sales that followed an interaction or a click, and the revenue split."""
    b = _base(spark, source_dir)
    return AT.attributed_purchases(b.enriched, C.normalise_flags(_raw(spark, source_dir, "interactions")))


def first_touch_channel_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers' revenue credited to the channel of the clean campaign that reached them first."""
    b = _base(spark, source_dir)
    return AT.first_touch_channel_revenue(b.journeys, b.campaigns, b.enriched)


def campaign_repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers, repeat buyers, their revenue and the repeat share per campaign."""
    return FN.campaign_repeat_buyers(_base(spark, source_dir).enriched)


def days_to_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from first interaction to each sale, summarised per campaign."""
    b = _base(spark, source_dir)
    return AT.days_to_purchase(b.enriched, b.journeys)


def last_touch_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and revenue credited to the campaign of the last message before each sale."""
    b = _base(spark, source_dir)
    return AT.last_touch_revenue(b.enriched, C.normalise_flags(_raw(spark, source_dir, "interactions")), b.campaigns)


def channel_removal_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance of a sale and the revenue left if a channel were dropped."""
    b = _base(spark, source_dir)
    return BH.channel_removal_effect(C.normalise_flags(_raw(spark, source_dir, "interactions")), b.campaigns, b.enriched)


def matched_campaign_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers each campaign reached against what alike customers it did not reach suggest."""
    b = _base(spark, source_dir)
    return AU.matched_campaign_lift(b.contacts, b.campaigns, C.normalise_flags(_raw(spark, source_dir, "interactions")),
                                    b.enriched)


# --- audiences -----------------------------------------------------------------

def audience_set_reach(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store every clean campaign's audience; the exact reach of every run of campaign months."""
    b = _base(spark, source_dir)
    path = output_dir or fresh_folder(spark, "audiences")
    AU.campaign_audiences(b.journeys, b.campaigns).write.mode("overwrite").parquet(path)
    return AU.audience_set_reach(spark.read.parquet(refreshed(spark, path)), b.campaigns)


def campaigns_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of campaigns that share at least five buyers, with their lift."""
    return AU.campaigns_bought_together(_base(spark, source_dir).enriched)


# --- behaviour over time and return on spend -----------------------------------

def conversion_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers and revenue per sequence of channels that led to the first purchase."""
    b = _base(spark, source_dir)
    return BH.conversion_paths(C.normalise_flags(_raw(spark, source_dir, "interactions")), b.campaigns, b.enriched)


def customer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact data, engagement, purchases and the furthest stage of every clean contact."""
    b = _base(spark, source_dir)
    return BH.customer_profiles(b.contacts, C.normalise_flags(_raw(spark, source_dir, "interactions")), b.enriched)


def journey_stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days from first interaction to first open and first click, per clean campaign."""
    return BH.journey_stage_durations(C.normalise_flags(_raw(spark, source_dir, "interactions")),
                                      clean_campaigns(spark, source_dir))


def message_frequency_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opens, clicks and purchases by how many messages a customer got in the 30 days before."""
    b = _base(spark, source_dir)
    return BH.message_frequency_response(b.interactions, b.campaigns, b.enriched)


def time_to_purchase_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel, the share of customers still without a purchase so many days after its first message."""
    b = _base(spark, source_dir)
    return BH.time_to_purchase_survival(b.contacts, C.normalise_flags(_raw(spark, source_dir, "interactions")),
                                        b.campaigns, b.enriched)


def revenue_outlier_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with unusually high or low revenue for their weekday."""
    return R.revenue_outlier_days(_base(spark, source_dir).enriched)


def purchase_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by month of first purchase: how many buy again in each later month, and for how much."""
    return BH.purchase_retention_cohorts(_base(spark, source_dir).enriched)


def repeat_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and median days between consecutive purchases of a customer, per segment."""
    return BH.repeat_purchase_interval(_base(spark, source_dir).enriched)


def monthly_revenue_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's revenue was restated as late and corrected sales landed."""
    b = _base(spark, source_dir)
    return R.monthly_revenue_revisions(_raw(spark, source_dir, "purchases", landing_time=True), b.contacts, b.campaigns)


def campaign_return_on_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per unit of cost for every clean campaign and its channel (also reads ``campaign_costs``)."""
    costs = R.campaign_costs(spark.read.parquet(S.table_path(source_dir, "campaign_costs")))
    scored = (campaign_performance(spark, source_dir).select("campaign_id", "channel", "revenue")
              .join(costs, "campaign_id", "left")
              .withColumn("cost", F.coalesce("cost", F.lit(0).cast("decimal(38,2)"))))
    ensure_checkpoint_dir(spark)
    return R.campaign_return_on_spend(scored.checkpoint())


# --- quality -------------------------------------------------------------------

CATALOGUED = ("contacts", "campaigns", "interactions", "purchases", "campaign_costs")


def source_catalog(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write a catalogue of every source column (type, gaps, distinct values, range) and return that table."""
    parts = [Q.column_catalog(spark.read.parquet(S.table_path(source_dir, name)), name) for name in CATALOGUED]
    path = output_dir or fresh_folder(spark, "catalog")
    reduce(DataFrame.unionByName, parts).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(refreshed(spark, path))


def rejected_rows_by_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows removed by cleaning, per source and first failed rule."""
    return Q.rejected_rows_by_rule(S.load_sources(spark, source_dir))


def quarantine_invalid_purchases(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every raw sale row that cleaning removes to its own table, unchanged, with the reason; return that table."""
    rows = Q.with_row_identity(_raw(spark, source_dir, "purchases", landing_time=True))
    path = output_dir or fresh_folder(spark, "quarantine")
    Q.quarantine_invalid_purchases(rows).write.mode("overwrite").parquet(path)
    return spark.read.parquet(refreshed(spark, path))


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source: repeated keys, extra rows and keys whose copies disagree."""
    return Q.duplicate_key_report(S.load_sources(spark, source_dir))


def orphan_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sales no report counts because their customer or campaign is missing or removed."""
    b = _base(spark, source_dir)
    return Q.orphan_purchases(b.purchases, b.contacts, b.campaigns)


def out_of_window_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clean campaign, interactions and sales dated outside its window."""
    b = _base(spark, source_dir)
    return Q.out_of_window_activity(b.campaigns, b.interactions, b.purchases)


def conversion_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns with buyers but no reach, or more buyers than customers reached."""
    return Q.conversion_anomalies(campaign_performance(spark, source_dir))


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw interaction and sale rows per number of days between the event and its landing."""
    return Q.late_arrivals_report(_raw(spark, source_dir, "interactions", landing_time=True),
                                  _raw(spark, source_dir, "purchases", landing_time=True))


def daily_load_checks(spark: SparkSession, source_dir: str, alerts_dir: str | None = None) -> DataFrame:
    """Status of every day's load of interactions and sales; those not ``ok`` are written as alerts."""
    checks = Q.daily_load_checks(_raw(spark, source_dir, "interactions", landing_time=True),
                                 _raw(spark, source_dir, "purchases", landing_time=True))
    path = alerts_dir or fresh_folder(spark, "load_alerts")
    checks.where("status != 'ok'").coalesce(1).write.mode("overwrite").parquet(path)
    return checks


def unreadable_fields(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every landed CSV value that the fixed schemas lose to a table of its own; return that table."""
    lines, path = _lines(spark, source_dir), output_dir or fresh_folder(spark, "unreadable_fields")
    reduce(DataFrame.unionByName, (lost_fields(lines, feed) for feed in FEEDS)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(refreshed(spark, path))


# --- chart and dashboard data --------------------------------------------------

def monthly_revenue_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly revenue line as (position, label, value) for plotting."""
    return CH.monthly_revenue_series(monthly_sales(spark, source_dir))


def chart_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The points of the five report charts as (chart, position, label, value)."""
    b = _base(spark, source_dir)
    return CH.chart_series(performance(b), R.revenue_by_dimension(b.enriched, "segment"),
                           R.revenue_by_dimension(b.enriched, "city"), R.monthly_sales(b.enriched))


def dashboard_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dashboard figure as (panel, position, label, value)."""
    b = _base(spark, source_dir)
    return CH.dashboard_figures(performance(b), R.revenue_by_dimension(b.enriched, "segment"),
                                R.monthly_sales(b.enriched))


# --- landed CSV lines ----------------------------------------------------------

def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(S.table_path(source_dir, "inbound_lines"))


def parse_contact_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed contact CSV lines read with the contact schema, one row per data line."""
    return parse_feed(_lines(spark, source_dir), "contacts")


def parse_campaign_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed campaign CSV lines read with the campaign schema, one row per data line."""
    return parse_feed(_lines(spark, source_dir), "campaigns")


def parse_interaction_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed interaction CSV lines read with the interaction schema, one row per data line."""
    return parse_feed(_lines(spark, source_dir), "interactions")


def parse_purchase_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed purchase CSV lines read with the sales schema, one row per data line."""
    return parse_feed(_lines(spark, source_dir), "purchases")


# --- writing and whole-job runs ------------------------------------------------
# Jobs that write take an optional output folder; without one they write to a
# fresh folder under the session's shared checkpoint folder.

def write_csv_report(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the scorecard as a CSV folder and return what reads back."""
    path = output_dir or fresh_folder(spark, "campaign_performance_csv")
    return SU.write_report_round_trip(spark, campaign_performance(spark, source_dir), path, "csv")


def write_parquet_report(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the scorecard as a Parquet folder and return what reads back."""
    path = output_dir or fresh_folder(spark, "campaign_performance_parquet")
    return SU.write_report_round_trip(spark, campaign_performance(spark, source_dir), path, "parquet")


def export_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the seven reports as CSV and Parquet; row counts read back per report and format."""
    root = output_dir or fresh_folder(spark, "reports")
    return SU.export_from_base(spark, _base(spark, source_dir), root)


def clean_sources(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the four clean tables; raw and clean row counts per source."""
    raw = S.load_sources(spark, source_dir)
    root = output_dir or fresh_folder(spark, "clean")
    return SU.clean_source_counts(raw, SU.write_clean_tables(spark, raw, root))


def report_suite(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole job from the source tables: clean tables, seven reports in two formats, read-back counts."""
    raw = S.load_sources(spark, source_dir)
    return SU.run_report_suite(spark, raw, output_dir or fresh_folder(spark, "report_suite"))


def csv_report_suite(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole job from landed CSV lines: parse, clean, derive and export the seven reports."""
    raw = parse_sources(_lines(spark, source_dir))
    return SU.run_report_suite(spark, raw, output_dir or fresh_folder(spark, "csv_report_suite"))


def purchases_by_month_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write enriched sales partitioned by month; per month, rows and revenue read back."""
    path = output_dir or fresh_folder(spark, "enriched_by_month")
    return SU.export_by_month(spark, _base(spark, source_dir).enriched, path)


# --- approximate -----------------------------------------------------------------

def approx_campaign_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers reached per campaign (within 10%)."""
    return AP.approx_campaign_reach(C.normalise_flags(_raw(spark, source_dir, "interactions")))


def approx_monthly_unique_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact sales and estimated distinct buyers per sale month (within 10%)."""
    return AP.approx_monthly_unique_buyers(_base(spark, source_dir).enriched)


def approx_purchase_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale amount per channel."""
    return AP.approx_purchase_amount_quantiles(_base(spark, source_dir).enriched)


# --- incremental -------------------------------------------------------------------

def journeys_incremental_merge(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stored journeys kept current by merging daily interaction loads; returns the stored table."""
    return INC.merge_journeys(spark, _raw(spark, source_dir, "interactions", landing_time=True),
                              state_dir or fresh_folder(spark, "journeys_state"))


def purchases_incremental_merge(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stored clean sales kept current by merging daily purchase loads; returns the stored table."""
    return INC.merge_purchases(spark, _raw(spark, source_dir, "purchases", landing_time=True),
                               state_dir or fresh_folder(spark, "sales_state"))


def monthly_sales_incremental_refresh(spark: SparkSession, source_dir: str,
                                      state_dir: str | None = None) -> DataFrame:
    """Month-partitioned monthly sales refreshed per daily load; returns the stored report."""
    return INC.refresh_monthly_sales(spark, _raw(spark, source_dir, "purchases", landing_time=True),
                                     clean_contacts(spark, source_dir), clean_campaigns(spark, source_dir),
                                     state_dir or fresh_folder(spark, "monthly_state"))


def metric_layer_refresh(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """One table of engagement and sales by campaign, city, segment and month, kept current per daily load."""
    return INC.refresh_metric_layer(spark, _raw(spark, source_dir, "interactions", landing_time=True),
                                    _raw(spark, source_dir, "purchases", landing_time=True),
                                    clean_contacts(spark, source_dir), clean_campaigns(spark, source_dir),
                                    state_dir or fresh_folder(spark, "metric_layer"))


# --- streaming -----------------------------------------------------------------------
# Each stream job reads the raw table as a stream and processes what is available.

def _stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    # A glob naming the table selects its file (or folder of part files) only.
    return ST.read_stream(spark, f"{source_dir.rstrip('/')}/{{{name}.parquet}}", name)


def journeys_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Journeys maintained from interactions read as a stream; returns the stored table."""
    return ST.journeys_stream(spark, _stream(spark, source_dir, "interactions"),
                              state_dir or fresh_folder(spark, "journeys_stream"))


def campaign_engagement_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Reach, opens and clicks per campaign maintained from a stream of interactions."""
    return ST.campaign_engagement_stream(spark, _stream(spark, source_dir, "interactions"),
                                         state_dir or fresh_folder(spark, "engagement_stream"))


def inactive_customer_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Customers who opened nothing for more than 90 days, and when they returned, from a stream of interactions."""
    return ST.inactive_customer_stream(spark, _stream(spark, source_dir, "interactions"),
                                       state_dir or fresh_folder(spark, "inactive_customers"))


def purchases_stream_dedup(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Sales validated and de-duplicated from a stream of purchases; returns the stored table."""
    return ST.purchases_stream_dedup(spark, _stream(spark, source_dir, "purchases"),
                                     state_dir or fresh_folder(spark, "purchases_stream"))


def daily_revenue_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Revenue per sale day from a stream of purchases, with late rows counted per day."""
    return ST.daily_revenue_stream(spark, _stream(spark, source_dir, "purchases"),
                                   state_dir or fresh_folder(spark, "daily_revenue_stream"))


# --- models ----------------------------------------------------------------------------

def purchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out journeys scored by a model of which journeys end in a purchase."""
    b = _base(spark, source_dir)
    return MD.purchase_propensity(b.journeys, b.contacts, b.campaigns, b.enriched)


def customer_value_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customers in four value clusters by recency, frequency and spend."""
    ensure_checkpoint_dir(spark)
    return MD.customer_value_clusters(_base(spark, source_dir).enriched)


# --- CSV files -------------------------------------------------------------------------

def report_suite_from_csv_files(spark: SparkSession, csv_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole job over ``<source>.csv`` files (header, comma, UTF-8) instead of Parquet tables."""
    raw = load_csv_sources(spark, csv_dir)
    return SU.run_report_suite(spark, raw, output_dir or fresh_folder(spark, "csv_files_report_suite"))
