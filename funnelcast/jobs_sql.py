"""DuckDB SQL stating what the jobs in ``funnelcast.jobs`` return.

Each constant states what one job returns, directly over the raw tables
registered as views named ``contacts``, ``campaigns``, ``interactions``,
``purchases``, ``inbound_lines`` and ``campaign_costs``. The tests run them with DuckDB and
compare the answers with the Spark jobs. Money is rounded half up from the
shortest decimal form of each double, and means and rates use integer
division, exactly as the jobs do.
"""

# Common table expressions: clean tables, journeys, enriched sales and the scorecard.
BASE = r"""
clean_contacts AS (
  SELECT customer_id, coalesce(name, 'Não informado') AS name,
         CASE WHEN age BETWEEN 18 AND 100 THEN age END AS age,
         coalesce(city, 'Não informada') AS city, coalesce(segment, 'Não informado') AS segment
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
          ORDER BY name ASC NULLS LAST, age ASC NULLS LAST, city ASC NULLS LAST, segment ASC NULLS LAST) AS rn
        FROM contacts WHERE customer_id IS NOT NULL)
  WHERE rn = 1
),
clean_campaigns AS (
  SELECT campaign_id, coalesce(campaign_name, 'Campanha sem nome') AS campaign_name,
         array_to_string(list_transform(string_split(trim(coalesce(channel, 'Não informado')), ' '),
                         lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS channel,
         start_date, end_date
  FROM (SELECT *, row_number() OVER (PARTITION BY campaign_id
          ORDER BY campaign_name ASC NULLS LAST, channel ASC NULLS LAST, start_date ASC NULLS LAST,
                   end_date ASC NULLS LAST) AS rn
        FROM campaigns
        WHERE campaign_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
          AND end_date >= start_date)
  WHERE rn = 1
),
flagged_interactions AS (
  SELECT customer_id, campaign_id,
         CASE WHEN opened IS NOT DISTINCT FROM 1 THEN 1 ELSE 0 END AS opened,
         CASE WHEN opened IS NOT DISTINCT FROM 1 AND clicked IS NOT DISTINCT FROM 1 THEN 1 ELSE 0 END AS clicked,
         interaction_date
  FROM interactions WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL
),
clean_interactions AS (
  SELECT customer_id, campaign_id, max(opened) AS opened, max(clicked) AS clicked, interaction_date
  FROM flagged_interactions GROUP BY customer_id, campaign_id, interaction_date
),
journeys AS (
  SELECT customer_id, campaign_id, max(opened) AS opened, max(clicked) AS clicked,
         min(interaction_date) AS first_interaction
  FROM clean_interactions GROUP BY customer_id, campaign_id
),
valid_purchases AS (
  SELECT * FROM purchases
  WHERE sale_id IS NOT NULL AND sale_date IS NOT NULL AND amount > 0 AND NOT isnan(amount)
    AND TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) IS NOT NULL
),
clean_purchases AS (
  SELECT sale_id, customer_id, campaign_id, CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS amount, sale_date
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_id
          ORDER BY sale_date ASC NULLS LAST, customer_id ASC NULLS LAST, campaign_id ASC NULLS LAST,
                   amount ASC NULLS LAST) AS rn
        FROM valid_purchases)
  WHERE rn = 1
),
enriched AS (
  SELECT p.campaign_id, p.customer_id, p.sale_id, p.amount, p.sale_date, c.name, c.city, c.segment,
         m.campaign_name, m.channel, CAST(date_trunc('month', p.sale_date) AS DATE) AS sale_month
  FROM clean_purchases p JOIN clean_contacts c ON p.customer_id = c.customer_id
  JOIN clean_campaigns m ON p.campaign_id = m.campaign_id
),
engagement AS (
  SELECT campaign_id, count(*) AS reached, CAST(sum(opened) AS BIGINT) AS opens,
         CAST(sum(clicked) AS BIGINT) AS clicks
  FROM journeys GROUP BY campaign_id
),
campaign_sales AS (
  SELECT campaign_id, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS sales,
         count(DISTINCT customer_id) AS buyers,
         CAST((CAST(sum(amount) * 100 AS HUGEINT) * 2 + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100
           AS avg_cents
  FROM enriched GROUP BY campaign_id
),
performance AS (
  SELECT c.campaign_id, c.campaign_name, c.channel,
         coalesce(e.reached, 0) AS reached, coalesce(e.opens, 0) AS opens, coalesce(e.clicks, 0) AS clicks,
         coalesce(s.revenue, 0)::DECIMAL(38,2) AS revenue, coalesce(s.sales, 0) AS sales,
         coalesce(s.buyers, 0) AS buyers, coalesce(s.avg_cents, 0)::DECIMAL(38,2) AS avg_ticket,
         CASE WHEN coalesce(e.reached, 0) > 0 THEN ((20000 * e.opens + e.reached) // (2 * e.reached)) / 100.0
              ELSE 0.0 END::DOUBLE AS open_rate,
         CASE WHEN coalesce(e.reached, 0) > 0 THEN ((20000 * e.clicks + e.reached) // (2 * e.reached)) / 100.0
              ELSE 0.0 END::DOUBLE AS click_rate,
         CASE WHEN coalesce(e.reached, 0) > 0
              THEN ((20000 * coalesce(s.buyers, 0) + e.reached) // (2 * e.reached)) / 100.0
              ELSE 0.0 END::DOUBLE AS conversion_rate
  FROM clean_campaigns c LEFT JOIN engagement e USING (campaign_id) LEFT JOIN campaign_sales s USING (campaign_id)
)
"""


def _with(select: str) -> str:
    return "WITH " + BASE.strip() + "\n" + select.strip() + "\n"


CLEAN_CONTACTS = _with("SELECT * FROM clean_contacts")
CLEAN_CAMPAIGNS = _with("SELECT * FROM clean_campaigns")
CLEAN_INTERACTIONS = _with(
    "SELECT customer_id, campaign_id, opened, clicked, interaction_date FROM clean_interactions")
CLEAN_PURCHASES = _with("SELECT * FROM clean_purchases")
CUSTOMER_JOURNEYS = _with("SELECT * FROM journeys")
ENRICHED_PURCHASES = _with("SELECT * FROM enriched")
CAMPAIGN_ENGAGEMENT = _with("SELECT * FROM engagement")
CAMPAIGN_SALES = _with(
    "SELECT campaign_id, revenue, sales, buyers, avg_cents::DECIMAL(38,2) AS avg_ticket FROM campaign_sales")
CAMPAIGN_PERFORMANCE = _with("SELECT * FROM performance")
CAMPAIGN_RANKING = _with("""
SELECT *, CAST(dense_rank() OVER (ORDER BY revenue DESC, conversion_rate DESC) AS INTEGER) AS rank
FROM performance""")
PORTFOLIO_TOTALS = _with("""
SELECT coalesce(sum(revenue), 0)::DECIMAL(38,2) AS total_revenue, coalesce(sum(sales), 0)::BIGINT AS total_sales
FROM performance""")
OPENED_NEVER_BOUGHT = _with("""
SELECT c.* FROM clean_contacts c
WHERE c.customer_id IN (SELECT customer_id FROM journeys WHERE opened = 1)
  AND c.customer_id NOT IN (SELECT customer_id FROM enriched)
ORDER BY c.customer_id""")


def _by(dim: str) -> str:
    return _with(f"""
SELECT {dim}, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS sales
FROM enriched GROUP BY {dim} ORDER BY revenue DESC, {dim} ASC NULLS LAST""")


REVENUE_BY_CITY = _by("city")
REVENUE_BY_SEGMENT = _by("segment")
REVENUE_BY_CHANNEL = _by("channel")
TOP_CITIES_BY_REVENUE = REVENUE_BY_CITY.rstrip() + " LIMIT 10\n"
TOP_SEGMENTS_BY_REVENUE = REVENUE_BY_SEGMENT.rstrip() + " LIMIT 10\n"
MONTHLY = """monthly AS (
  SELECT sale_month, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS sales,
         (CAST((CAST(sum(amount) * 100 AS HUGEINT) * 2 + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100)
           ::DECIMAL(38,2) AS avg_ticket
  FROM enriched GROUP BY sale_month)"""
MONTHLY_SALES = _with(", " + MONTHLY + " SELECT * FROM monthly ORDER BY sale_month")
TOP_CUSTOMERS = _with("""
SELECT customer_id, any_value(name) AS name, any_value(city) AS city, any_value(segment) AS segment,
       CAST(sum(amount) AS DECIMAL(38,2)) AS spend, count(*) AS purchases
FROM enriched GROUP BY customer_id ORDER BY spend DESC, customer_id LIMIT 10""")
TOP_CAMPAIGNS_BY_REVENUE = _with("""
SELECT campaign_id, campaign_name, revenue FROM performance ORDER BY revenue DESC, campaign_id LIMIT 10""")
TOP_CAMPAIGNS_BY_CONVERSION = _with("""
SELECT campaign_id, campaign_name, conversion_rate FROM performance
ORDER BY conversion_rate DESC, campaign_id LIMIT 10""")
LOAD_SOURCES = """
SELECT 'contacts' AS source, count(*) AS row_count FROM contacts
UNION ALL SELECT 'campaigns', count(*) FROM campaigns
UNION ALL SELECT 'interactions', count(*) FROM interactions
UNION ALL SELECT 'purchases', count(*) FROM purchases
"""


def _rate(num: str, den: str) -> str:
    return (f"CASE WHEN {den} > 0 THEN ((20000 * {num} + {den}) // (2 * {den})) / 100.0 "
            f"ELSE 0.0 END::DOUBLE")


CHANNEL_FUNNEL = _with(f"""
SELECT channel, count(*) AS campaigns, sum(reached)::BIGINT AS reached, sum(opens)::BIGINT AS opens,
       sum(clicks)::BIGINT AS clicks, sum(buyers)::BIGINT AS buyers, sum(sales)::BIGINT AS sales,
       sum(revenue)::DECIMAL(38,2) AS revenue,
       {_rate('sum(opens)', 'sum(reached)')} AS open_rate,
       {_rate('sum(clicks)', 'sum(reached)')} AS click_rate,
       {_rate('sum(buyers)', 'sum(reached)')} AS conversion_rate
FROM performance GROUP BY channel""")


def _dimension_funnel(dim: str) -> str:
    return _with(f"""
, flow AS (
  SELECT c.{dim} AS dim, count(*) AS journeys, sum(j.opened)::BIGINT AS opens, sum(j.clicked)::BIGINT AS clicks,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM enriched e
                          WHERE e.customer_id = j.customer_id AND e.campaign_id = j.campaign_id)) AS converted
  FROM journeys j JOIN clean_contacts c USING (customer_id)
  WHERE j.campaign_id IN (SELECT campaign_id FROM clean_campaigns)
  GROUP BY c.{dim}),
rev AS (SELECT {dim} AS dim, sum(amount)::DECIMAL(38,2) AS revenue FROM enriched GROUP BY {dim})
SELECT coalesce(f.dim, r.dim) AS {dim}, coalesce(journeys, 0) AS journeys, coalesce(opens, 0) AS opens,
       coalesce(clicks, 0) AS clicks, coalesce(converted, 0) AS converted,
       coalesce(revenue, 0)::DECIMAL(38,2) AS revenue,
       {_rate('coalesce(opens, 0)', 'coalesce(journeys, 0)')} AS open_rate,
       {_rate('coalesce(clicks, 0)', 'coalesce(journeys, 0)')} AS click_rate,
       {_rate('coalesce(converted, 0)', 'coalesce(journeys, 0)')} AS conversion_rate
FROM flow f FULL JOIN rev r ON f.dim = r.dim""")


SEGMENT_FUNNEL = _dimension_funnel("segment")
CITY_FUNNEL = _dimension_funnel("city")
CUSTOMER_PURCHASE_SUMMARY = _with("""
SELECT customer_id, any_value(name) AS name, any_value(city) AS city, any_value(segment) AS segment,
       sum(amount)::DECIMAL(38,2) AS spend, count(*) AS purchases, count(DISTINCT campaign_id) AS campaigns,
       min(sale_date) AS first_purchase, max(sale_date) AS last_purchase,
       (CAST((CAST(sum(amount) * 100 AS HUGEINT) * 2 + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100)
         ::DECIMAL(38,2) AS avg_ticket
FROM enriched GROUP BY customer_id""")
MONTHLY_REVENUE_GROWTH = _with(", " + MONTHLY + """
SELECT m.sale_month, m.revenue, coalesce(p.revenue, 0)::DECIMAL(38,2) AS previous_revenue,
       CASE WHEN coalesce(p.revenue, 0) > 0 THEN
         sign(m.revenue - p.revenue) *
         ((CAST(abs(m.revenue - p.revenue) * 100 AS HUGEINT) * 20000 + CAST(p.revenue * 100 AS HUGEINT))
          // (2 * CAST(p.revenue * 100 AS HUGEINT))) / 100.0
       END::DOUBLE AS growth_pct,
       sum(m.revenue) OVER (ORDER BY m.sale_month)::DECIMAL(38,2) AS cumulative_revenue
FROM monthly m LEFT JOIN monthly p ON p.sale_month = m.sale_month - INTERVAL 1 MONTH
ORDER BY m.sale_month""")
CITY_SEGMENT_REVENUE_ROLLUP = _with("""
SELECT city, segment, sum(amount)::DECIMAL(38,2) AS revenue, count(*) AS sales
FROM enriched GROUP BY ROLLUP (city, segment)""")
CHANNEL_SEGMENT_MONTH_CUBE = _with("""
SELECT channel, segment, sale_month,
       CAST((grouping(channel) + grouping(segment) + grouping(sale_month)) AS INTEGER) AS grouping_level,
       sum(amount)::DECIMAL(38,2) AS revenue, count(*) AS sales
FROM enriched GROUP BY CUBE (channel, segment, sale_month)""")
CHANNEL_MONTH_REVENUE_PIVOT = _with("""
SELECT sale_month,
       coalesce(sum(amount) FILTER (WHERE channel = 'Email'), 0)::DECIMAL(38,2) AS email,
       coalesce(sum(amount) FILTER (WHERE channel = 'Sms'), 0)::DECIMAL(38,2) AS sms,
       coalesce(sum(amount) FILTER (WHERE channel = 'Push'), 0)::DECIMAL(38,2) AS push,
       coalesce(sum(amount) FILTER (WHERE channel NOT IN ('Email', 'Sms', 'Push')), 0)::DECIMAL(38,2) AS other
FROM enriched GROUP BY sale_month""")
REVENUE_BY_AGE_BAND = _with("""
SELECT CAST(floor(c.age / 10) * 10 AS INTEGER) AS age_band, sum(e.amount)::DECIMAL(38,2) AS revenue,
       count(*) AS sales, count(DISTINCT e.customer_id) AS buyers
FROM enriched e JOIN clean_contacts c USING (customer_id) GROUP BY 1""")
CAMPAIGN_START_MONTH_COHORTS = _with(f"""
SELECT CAST(date_trunc('month', c.start_date) AS DATE) AS start_month, count(*) AS campaigns,
       sum(p.reached)::BIGINT AS reached, sum(p.buyers)::BIGINT AS buyers, sum(p.revenue)::DECIMAL(38,2) AS revenue,
       {_rate('sum(p.buyers)', 'sum(p.reached)')} AS conversion_rate
FROM performance p JOIN clean_campaigns c USING (campaign_id) GROUP BY 1""")
CAMPAIGN_CHANNEL_SHARE = _with("""
, totals AS (SELECT channel, sum(revenue)::DECIMAL(38,2) AS channel_revenue FROM performance GROUP BY channel)
SELECT p.campaign_id, p.channel, p.revenue, t.channel_revenue,
       CASE WHEN t.channel_revenue <> 0 THEN p.revenue::DOUBLE / t.channel_revenue::DOUBLE ELSE 0.0 END AS share,
       CAST(dense_rank() OVER (PARTITION BY p.channel ORDER BY p.revenue DESC) AS INTEGER) AS rank_in_channel
FROM performance p JOIN totals t USING (channel)""")
TOP_CAMPAIGNS_PER_CHANNEL = _with("""
SELECT channel, position, campaign_id, campaign_name, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY channel ORDER BY revenue DESC, campaign_id) AS INTEGER) AS position
  FROM performance) WHERE position <= 3""")
TOP_CUSTOMERS_PER_CITY = _with("""
SELECT city, position, customer_id, name, spend, purchases FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY spend DESC, customer_id) AS INTEGER) AS position
  FROM (SELECT customer_id, any_value(name) AS name, any_value(city) AS city,
               sum(amount)::DECIMAL(38,2) AS spend, count(*) AS purchases
        FROM enriched GROUP BY customer_id)) WHERE position <= 3""")
CHANNEL_OVERLAP = _with("""
, reached AS (SELECT DISTINCT j.customer_id, c.channel FROM journeys j JOIN clean_campaigns c USING (campaign_id))
SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS customers
FROM reached a JOIN reached b ON a.customer_id = b.customer_id AND a.channel < b.channel
GROUP BY 1, 2""")
MONTHLY_ENGAGEMENT = _with(f"""
SELECT CAST(date_trunc('month', first_interaction) AS DATE) AS engagement_month, count(*) AS journeys,
       count(DISTINCT customer_id) AS customers, sum(opened)::BIGINT AS opens, sum(clicked)::BIGINT AS clicks,
       {_rate('sum(opened)', 'count(*)')} AS open_rate, {_rate('sum(clicked)', 'count(*)')} AS click_rate
FROM journeys WHERE first_interaction IS NOT NULL AND campaign_id IN (SELECT campaign_id FROM clean_campaigns)
GROUP BY 1""")
CAMPAIGN_DAILY_REACH = _with("""
SELECT campaign_id, first_interaction AS reach_day, count(*) AS new_customers,
       sum(count(*)) OVER (PARTITION BY campaign_id ORDER BY first_interaction)::BIGINT AS cumulative_customers
FROM journeys WHERE first_interaction IS NOT NULL GROUP BY 1, 2""")
ATTRIBUTED_PURCHASES = _with("""
, marked AS (
  SELECT e.campaign_id, e.amount,
         EXISTS (SELECT 1 FROM clean_interactions i WHERE i.customer_id = e.customer_id
                 AND i.campaign_id = e.campaign_id AND i.interaction_date <= e.sale_date) AS touched,
         EXISTS (SELECT 1 FROM clean_interactions i WHERE i.customer_id = e.customer_id
                 AND i.campaign_id = e.campaign_id AND i.interaction_date <= e.sale_date
                 AND i.clicked = 1) AS clicked
  FROM enriched e)
SELECT campaign_id, count(*) AS sales, count(*) FILTER (WHERE touched) AS touched_sales,
       count(*) FILTER (WHERE clicked) AS clicked_sales,
       coalesce(sum(amount) FILTER (WHERE touched), 0)::DECIMAL(38,2) AS touched_revenue,
       coalesce(sum(amount) FILTER (WHERE NOT touched), 0)::DECIMAL(38,2) AS untouched_revenue
FROM marked GROUP BY campaign_id""")
DAYS_TO_PURCHASE = _with("""
, matched AS (
  SELECT e.campaign_id, CAST(e.sale_date - j.first_interaction AS INTEGER) AS days
  FROM enriched e JOIN journeys j USING (customer_id, campaign_id) WHERE j.first_interaction IS NOT NULL)
SELECT campaign_id, count(*) AS matched_sales, count(*) FILTER (WHERE days < 0) AS before_first_touch,
       min(days) AS min_days, max(days) AS max_days, sum(days)::BIGINT::DOUBLE / count(*) AS avg_days
FROM matched GROUP BY campaign_id""")
ORPHAN_PURCHASES = _with("""
SELECT p.*, CASE WHEN c.customer_id IS NULL AND m.campaign_id IS NULL THEN 'both'
                 WHEN c.customer_id IS NULL THEN 'customer' ELSE 'campaign' END AS reason
FROM clean_purchases p LEFT JOIN clean_contacts c USING (customer_id)
LEFT JOIN clean_campaigns m USING (campaign_id)
WHERE c.customer_id IS NULL OR m.campaign_id IS NULL""")
OUT_OF_WINDOW_ACTIVITY = _with("""
, i AS (SELECT c.campaign_id, count(*) AS total,
               count(*) FILTER (WHERE x.interaction_date < c.start_date OR x.interaction_date > c.end_date) AS outside
        FROM clean_campaigns c JOIN clean_interactions x USING (campaign_id) GROUP BY 1),
s AS (SELECT c.campaign_id, count(*) AS total,
             count(*) FILTER (WHERE x.sale_date < c.start_date OR x.sale_date > c.end_date) AS outside
      FROM clean_campaigns c JOIN clean_purchases x USING (campaign_id) GROUP BY 1)
SELECT c.campaign_id, coalesce(i.total, 0) AS interactions_total, coalesce(i.outside, 0) AS interactions_outside,
       coalesce(s.total, 0) AS sales_total, coalesce(s.outside, 0) AS sales_outside
FROM clean_campaigns c LEFT JOIN i USING (campaign_id) LEFT JOIN s USING (campaign_id)""")
CONVERSION_ANOMALIES = _with("""
SELECT campaign_id, CASE WHEN reached = 0 THEN 'no_reach' ELSE 'over_100' END AS kind, reached, buyers,
       conversion_rate
FROM performance WHERE buyers > 0 AND (reached = 0 OR buyers > reached) ORDER BY campaign_id""")
LATE_ARRIVALS_REPORT = """
SELECT 'interactions' AS source,
       CAST(CAST(timezone('UTC', loaded_at) AS DATE) - interaction_date AS INTEGER) AS days_late, count(*) AS row_count
FROM interactions WHERE interaction_date IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'purchases', CAST(CAST(timezone('UTC', loaded_at) AS DATE) - sale_date AS INTEGER), count(*)
FROM purchases WHERE sale_date IS NOT NULL GROUP BY 1, 2
"""
REJECTED_ROWS_BY_RULE = _with("""
, v AS (SELECT count(*) AS n FROM valid_purchases)
SELECT 'contacts' AS source, 'null_key' AS rule, (SELECT count(*) FROM contacts WHERE customer_id IS NULL) AS rejected_rows
UNION ALL SELECT 'contacts', 'duplicate_key',
  (SELECT count(*) FROM contacts WHERE customer_id IS NOT NULL) - (SELECT count(*) FROM clean_contacts)
UNION ALL SELECT 'campaigns', 'null_key', (SELECT count(*) FROM campaigns WHERE campaign_id IS NULL)
UNION ALL SELECT 'campaigns', 'invalid_window', (SELECT count(*) FROM campaigns WHERE campaign_id IS NOT NULL
  AND NOT coalesce(end_date >= start_date, false))
UNION ALL SELECT 'campaigns', 'duplicate_key', (SELECT count(*) FROM campaigns WHERE campaign_id IS NOT NULL
  AND coalesce(end_date >= start_date, false)) - (SELECT count(*) FROM clean_campaigns)
UNION ALL SELECT 'interactions', 'null_key',
  (SELECT count(*) FROM interactions WHERE customer_id IS NULL OR campaign_id IS NULL)
UNION ALL SELECT 'interactions', 'duplicate_key',
  (SELECT count(*) FROM flagged_interactions) - (SELECT count(*) FROM clean_interactions)
UNION ALL SELECT 'purchases', 'null_key', (SELECT count(*) FROM purchases WHERE sale_id IS NULL)
UNION ALL SELECT 'purchases', 'null_date', (SELECT count(*) FROM purchases WHERE sale_id IS NOT NULL
  AND sale_date IS NULL)
UNION ALL SELECT 'purchases', 'invalid_amount', (SELECT count(*) FROM purchases WHERE sale_id IS NOT NULL
  AND sale_date IS NOT NULL) - (SELECT n FROM v)
UNION ALL SELECT 'purchases', 'duplicate_key', (SELECT n FROM v) - (SELECT count(*) FROM clean_purchases)""")


def _duplicates(source: str, table: str, keys: str, content: str, keyed: str) -> str:
    return f"""
SELECT '{source}' AS source, count(*) FILTER (WHERE n > 1) AS duplicate_keys,
       coalesce(sum(n - 1), 0)::BIGINT AS extra_rows, count(*) FILTER (WHERE variants > 1) AS conflicting_keys
FROM (SELECT {keys}, sum(c) AS n, count(*) AS variants
      FROM (SELECT {content}, count(*) AS c FROM {table} WHERE {keyed} GROUP BY ALL) GROUP BY {keys})"""


DUPLICATE_KEY_REPORT = " UNION ALL ".join([
    _duplicates("contacts", "contacts", "customer_id", "customer_id, name, age, city, segment",
                "customer_id IS NOT NULL"),
    _duplicates("campaigns", "campaigns", "campaign_id",
                "campaign_id, campaign_name, channel, start_date, end_date", "campaign_id IS NOT NULL"),
    _duplicates("interactions", "interactions", "customer_id, campaign_id, interaction_date",
                "customer_id, campaign_id, opened, clicked, interaction_date",
                "customer_id IS NOT NULL AND campaign_id IS NOT NULL"),
    _duplicates("purchases", "purchases", "sale_id", "sale_id, customer_id, campaign_id, amount, sale_date",
                "sale_id IS NOT NULL"),
])
MONTHLY_REVENUE_SERIES = _with(", " + MONTHLY + """
SELECT CAST(row_number() OVER (ORDER BY sale_month) AS INTEGER) AS position,
       strftime(sale_month, '%Y-%m-%d') AS label, coalesce(revenue::DOUBLE, 0.0) AS value
FROM monthly""")

ALL = {
    "load_sources": LOAD_SOURCES,
    "clean_contacts": CLEAN_CONTACTS,
    "clean_campaigns": CLEAN_CAMPAIGNS,
    "clean_interactions": CLEAN_INTERACTIONS,
    "clean_purchases": CLEAN_PURCHASES,
    "customer_journeys": CUSTOMER_JOURNEYS,
    "enriched_purchases": ENRICHED_PURCHASES,
    "campaign_engagement": CAMPAIGN_ENGAGEMENT,
    "campaign_sales": CAMPAIGN_SALES,
    "campaign_performance": CAMPAIGN_PERFORMANCE,
    "campaign_ranking": CAMPAIGN_RANKING,
    "portfolio_totals": PORTFOLIO_TOTALS,
    "opened_never_bought": OPENED_NEVER_BOUGHT,
    "revenue_by_city": REVENUE_BY_CITY,
    "revenue_by_segment": REVENUE_BY_SEGMENT,
    "revenue_by_channel": REVENUE_BY_CHANNEL,
    "top_cities_by_revenue": TOP_CITIES_BY_REVENUE,
    "top_segments_by_revenue": TOP_SEGMENTS_BY_REVENUE,
    "monthly_sales": MONTHLY_SALES,
    "top_customers": TOP_CUSTOMERS,
    "top_campaigns_by_revenue": TOP_CAMPAIGNS_BY_REVENUE,
    "top_campaigns_by_conversion": TOP_CAMPAIGNS_BY_CONVERSION,
    "channel_funnel": CHANNEL_FUNNEL,
    "segment_funnel": SEGMENT_FUNNEL,
    "city_funnel": CITY_FUNNEL,
    "customer_purchase_summary": CUSTOMER_PURCHASE_SUMMARY,
    "monthly_revenue_growth": MONTHLY_REVENUE_GROWTH,
    "city_segment_revenue_rollup": CITY_SEGMENT_REVENUE_ROLLUP,
    "channel_segment_month_cube": CHANNEL_SEGMENT_MONTH_CUBE,
    "channel_month_revenue_pivot": CHANNEL_MONTH_REVENUE_PIVOT,
    "revenue_by_age_band": REVENUE_BY_AGE_BAND,
    "campaign_start_month_cohorts": CAMPAIGN_START_MONTH_COHORTS,
    "campaign_channel_share": CAMPAIGN_CHANNEL_SHARE,
    "top_campaigns_per_channel": TOP_CAMPAIGNS_PER_CHANNEL,
    "top_customers_per_city": TOP_CUSTOMERS_PER_CITY,
    "channel_overlap": CHANNEL_OVERLAP,
    "monthly_engagement": MONTHLY_ENGAGEMENT,
    "campaign_daily_reach": CAMPAIGN_DAILY_REACH,
    "attributed_purchases": ATTRIBUTED_PURCHASES,
    "days_to_purchase": DAYS_TO_PURCHASE,
    "orphan_purchases": ORPHAN_PURCHASES,
    "out_of_window_activity": OUT_OF_WINDOW_ACTIVITY,
    "conversion_anomalies": CONVERSION_ANOMALIES,
    "late_arrivals_report": LATE_ARRIVALS_REPORT,
    "rejected_rows_by_rule": REJECTED_ROWS_BY_RULE,
    "duplicate_key_report": DUPLICATE_KEY_REPORT,
    "monthly_revenue_series": MONTHLY_REVENUE_SERIES,
}
"""Expected-result SQL per job name."""

DAILY_REVENUE_STREAM = r"""
WITH dated AS (SELECT * FROM purchases WHERE sale_date IS NOT NULL),
flagged AS (
  SELECT *, epoch(loaded_at) < (CAST(sale_date - DATE '1970-01-01' AS BIGINT) + 4) * 86400 AS on_time FROM dated),
valid AS (
  SELECT * FROM flagged
  WHERE on_time AND sale_id IS NOT NULL AND amount > 0 AND NOT isnan(amount)
    AND TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) IS NOT NULL),
clean AS (
  SELECT sale_date, CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY sale_date ASC NULLS LAST,
          customer_id ASC NULLS LAST, campaign_id ASC NULLS LAST, amount ASC NULLS LAST) AS rn FROM valid)
  WHERE rn = 1),
rev AS (SELECT sale_date, sum(amount)::DECIMAL(38,2) AS revenue, count(*) AS sales FROM clean GROUP BY 1),
late AS (SELECT sale_date, count(*) AS late_rows FROM flagged WHERE NOT on_time GROUP BY 1)
SELECT coalesce(r.sale_date, l.sale_date) AS sale_date, coalesce(r.revenue, 0)::DECIMAL(38,2) AS revenue,
       coalesce(r.sales, 0) AS sales, coalesce(l.late_rows, 0) AS late_rows
FROM rev r FULL JOIN late l ON r.sale_date = l.sale_date
"""

ALL.update({
    "daily_revenue_stream": DAILY_REVENUE_STREAM,
    "journeys_stream": CUSTOMER_JOURNEYS,
    "journeys_incremental_merge": CUSTOMER_JOURNEYS,
    "campaign_engagement_stream": CAMPAIGN_ENGAGEMENT,
    "purchases_stream_dedup": CLEAN_PURCHASES,
    "purchases_incremental_merge": CLEAN_PURCHASES,
    "monthly_sales_incremental_refresh": MONTHLY_SALES,
})

_TOP_SEGMENTS = "(SELECT segment, sum(amount)::DECIMAL(38,2) AS revenue FROM enriched GROUP BY segment)"
_TOP_CITIES = "(SELECT city, sum(amount)::DECIMAL(38,2) AS revenue FROM enriched GROUP BY city)"

CHART_SERIES = _with(", " + MONTHLY + f"""
SELECT 'campaign_revenue' AS chart, position, label, value FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, campaign_id) AS INTEGER) AS position,
         campaign_name AS label, revenue::DOUBLE AS value FROM performance) WHERE position <= 10
UNION ALL
SELECT 'segment_revenue', position, label, value FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, segment ASC NULLS LAST) AS INTEGER) AS position,
         segment AS label, revenue::DOUBLE AS value FROM {_TOP_SEGMENTS}) WHERE position <= 10
UNION ALL
SELECT 'city_revenue', position, label, value FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, city ASC NULLS LAST) AS INTEGER) AS position,
         city AS label, revenue::DOUBLE AS value FROM {_TOP_CITIES}) WHERE position <= 10
UNION ALL
SELECT 'campaign_conversion', position, label, value FROM (
  SELECT CAST(row_number() OVER (ORDER BY conversion_rate DESC, campaign_id) AS INTEGER) AS position,
         campaign_name AS label, conversion_rate AS value FROM performance) WHERE position <= 10
UNION ALL
SELECT 'monthly_revenue', CAST(row_number() OVER (ORDER BY sale_month) AS INTEGER),
       strftime(sale_month, '%Y-%m-%d'), coalesce(revenue::DOUBLE, 0.0) FROM monthly""")

DASHBOARD_FIGURES = _with(", " + MONTHLY + f"""
SELECT 'total_revenue' AS panel, 1 AS position, '' AS label, coalesce(sum(revenue), 0)::DOUBLE AS value
FROM performance
UNION ALL SELECT 'total_sales', 1, '', coalesce(sum(sales), 0)::DOUBLE FROM performance
UNION ALL
SELECT 'segment_revenue', CAST(row_number() OVER (ORDER BY revenue DESC, segment ASC NULLS LAST) AS INTEGER),
       segment, revenue::DOUBLE FROM {_TOP_SEGMENTS}
UNION ALL
SELECT 'monthly_revenue', CAST(row_number() OVER (ORDER BY sale_month) AS INTEGER),
       strftime(sale_month, '%Y-%m-%d'), coalesce(revenue::DOUBLE, 0.0) FROM monthly
UNION ALL
SELECT 'top_campaigns', position, label, value FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, campaign_id) AS INTEGER) AS position,
         campaign_name AS label, revenue::DOUBLE AS value FROM performance) WHERE position <= 10""")

_REPORT_COUNTS = """
, report_counts AS (
  SELECT 'campaign_performance' AS report, count(*) AS row_count FROM performance
  UNION ALL SELECT 'revenue_by_city', count(DISTINCT city) FROM enriched
  UNION ALL SELECT 'revenue_by_segment', count(DISTINCT segment) FROM enriched
  UNION ALL SELECT 'campaign_ranking', count(*) FROM performance
  UNION ALL SELECT 'top_customers', least(10, count(DISTINCT customer_id)) FROM enriched
  UNION ALL SELECT 'opened_never_bought', count(*) FROM clean_contacts c
    WHERE c.customer_id IN (SELECT customer_id FROM journeys WHERE opened = 1)
      AND c.customer_id NOT IN (SELECT customer_id FROM enriched)
  UNION ALL SELECT 'monthly_sales', count(DISTINCT sale_month) FROM enriched)
SELECT report, f.format, row_count FROM report_counts CROSS JOIN (VALUES ('csv'), ('parquet')) f(format)"""

EXPORT_REPORTS = _with(_REPORT_COUNTS)
REPORT_SUITE = EXPORT_REPORTS
CLEAN_SOURCES = _with("""
SELECT 'contacts' AS source, (SELECT count(*) FROM contacts) AS raw_rows, (SELECT count(*) FROM clean_contacts) AS clean_rows
UNION ALL SELECT 'campaigns', (SELECT count(*) FROM campaigns), (SELECT count(*) FROM clean_campaigns)
UNION ALL SELECT 'interactions', (SELECT count(*) FROM interactions), (SELECT count(*) FROM clean_interactions)
UNION ALL SELECT 'purchases', (SELECT count(*) FROM purchases), (SELECT count(*) FROM clean_purchases)""")
PURCHASES_BY_MONTH_EXPORT = _with("""
SELECT sale_month, count(*) AS row_count, sum(amount)::DECIMAL(38,2) AS revenue FROM enriched GROUP BY sale_month""")

ALL.update({
    "chart_series": CHART_SERIES,
    "dashboard_figures": DASHBOARD_FIGURES,
    "write_csv_report": CAMPAIGN_PERFORMANCE,
    "write_parquet_report": CAMPAIGN_PERFORMANCE,
    "export_reports": EXPORT_REPORTS,
    "report_suite": REPORT_SUITE,
    "clean_sources": CLEAN_SOURCES,
    "purchases_by_month_export": PURCHASES_BY_MONTH_EXPORT,
})

FIRST_TOUCH_CHANNEL_REVENUE = _with("""
, touches AS (
  SELECT j.customer_id, j.first_interaction, j.campaign_id, c.channel
  FROM journeys j JOIN clean_campaigns c USING (campaign_id) WHERE j.first_interaction IS NOT NULL),
first_touch AS (
  SELECT customer_id, channel FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY first_interaction, campaign_id) AS rn
    FROM touches) WHERE rn = 1),
buyers AS (SELECT customer_id, sum(amount) AS revenue, count(*) AS sales FROM enriched GROUP BY customer_id)
SELECT f.channel, count(*) AS customers, sum(b.revenue)::DECIMAL(38,2) AS revenue, sum(b.sales)::BIGINT AS sales
FROM buyers b LEFT JOIN first_touch f USING (customer_id) GROUP BY f.channel""")

CAMPAIGN_REPEAT_BUYERS = _with(f"""
, per_buyer AS (SELECT campaign_id, customer_id, sum(amount) AS revenue, count(*) AS sales
                FROM enriched GROUP BY 1, 2)
SELECT campaign_id, count(*) AS buyers, count(*) FILTER (WHERE sales >= 2) AS repeat_buyers,
       coalesce(sum(revenue) FILTER (WHERE sales >= 2), 0)::DECIMAL(38,2) AS repeat_revenue,
       {_rate('count(*) FILTER (WHERE sales >= 2)', 'count(*)')} AS repeat_share
FROM per_buyer GROUP BY campaign_id""")

ALL.update({
    "first_touch_channel_revenue": FIRST_TOUCH_CHANNEL_REVENUE,
    "campaign_repeat_buyers": CAMPAIGN_REPEAT_BUYERS,
})

QUARANTINE_INVALID_PURCHASES = r"""
WITH tagged AS (
  SELECT *, CASE WHEN sale_id IS NULL THEN 'null_key'
                 WHEN sale_date IS NULL THEN 'null_date'
                 WHEN amount IS NULL OR isnan(amount) OR amount <= 0
                      OR TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) IS NULL THEN 'invalid_amount'
            END AS reason
  FROM purchases),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY sale_date ASC NULLS LAST, customer_id ASC NULLS LAST,
                               campaign_id ASC NULLS LAST, amount ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
  FROM tagged WHERE reason IS NULL)
SELECT sale_id, customer_id, campaign_id, amount, sale_date, loaded_at, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT sale_id, customer_id, campaign_id, amount, sale_date, loaded_at, 'duplicate_key' FROM ranked WHERE rn > 1
"""

ALL["quarantine_invalid_purchases"] = QUARANTINE_INVALID_PURCHASES

CONVERSION_PATHS = _with("""
, buyers AS (SELECT customer_id, min(sale_date) AS first_sale, sum(amount) AS spend FROM enriched GROUP BY 1),
steps AS (
  SELECT customer_id, interaction_date, m.channel,
         lag(m.channel) OVER (PARTITION BY customer_id ORDER BY interaction_date, m.channel) AS before
  FROM clean_interactions i JOIN clean_campaigns m USING (campaign_id) JOIN buyers b USING (customer_id)
  WHERE interaction_date <= first_sale),
paths AS (
  SELECT customer_id, string_agg(channel, ' > ' ORDER BY interaction_date, channel) AS path
  FROM steps WHERE channel IS DISTINCT FROM before GROUP BY 1)
SELECT coalesce(path, 'direct') AS path, count(*) AS customers, sum(spend)::DECIMAL(38,2) AS revenue
FROM buyers LEFT JOIN paths USING (customer_id) GROUP BY 1""")

CUSTOMER_PROFILES = _with("""
, reach AS (SELECT customer_id, count(*) AS reached, sum(opened) AS opened, sum(clicked) AS clicked
            FROM journeys GROUP BY 1),
latest AS (SELECT customer_id, max(interaction_date) AS last_interaction FROM clean_interactions GROUP BY 1),
sales AS (SELECT customer_id, count(*) AS purchases, sum(amount) AS spend, max(sale_date) AS last_purchase
          FROM enriched GROUP BY 1)
SELECT customer_id, name, age, city, segment, coalesce(reached, 0) AS campaigns_reached,
       coalesce(opened, 0)::BIGINT AS campaigns_opened, coalesce(clicked, 0)::BIGINT AS campaigns_clicked,
       last_interaction, coalesce(purchases, 0) AS purchases, coalesce(spend, 0)::DECIMAL(38,2) AS spend, last_purchase,
       CASE WHEN purchases > 0 THEN 'bought' WHEN clicked > 0 THEN 'clicked' WHEN opened > 0 THEN 'opened'
            WHEN reached > 0 THEN 'reached' ELSE 'none' END AS stage
FROM clean_contacts LEFT JOIN reach USING (customer_id) LEFT JOIN latest USING (customer_id)
LEFT JOIN sales USING (customer_id)""")

JOURNEY_STAGE_DURATIONS = _with("""
, firsts AS (
  SELECT customer_id, campaign_id, min(interaction_date) AS f,
         min(interaction_date) FILTER (WHERE opened = 1) AS o, min(interaction_date) FILTER (WHERE clicked = 1) AS c
  FROM clean_interactions WHERE interaction_date IS NOT NULL GROUP BY 1, 2)
SELECT campaign_id, channel, count(*) AS journeys, count(o) AS opened_journeys, count(c) AS clicked_journeys,
       avg(o - f) AS avg_days_to_open, avg(c - f) AS avg_days_to_click
FROM firsts JOIN clean_campaigns USING (campaign_id) GROUP BY 1, 2""")

MESSAGE_FREQUENCY_RESPONSE = _with(f"""
, messages AS (
  SELECT i.*, count(*) OVER (PARTITION BY customer_id ORDER BY interaction_date
                             RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS recent,
         EXISTS (SELECT 1 FROM enriched e WHERE e.customer_id = i.customer_id AND e.campaign_id = i.campaign_id
                 AND e.sale_date >= i.interaction_date) AS bought
  FROM clean_interactions i SEMI JOIN clean_campaigns USING (campaign_id) WHERE interaction_date IS NOT NULL),
counts AS (
  SELECT recent AS recent_messages, count(*) AS messages, sum(opened)::BIGINT AS opens, sum(clicked)::BIGINT AS clicks,
         count(*) FILTER (WHERE bought) AS converted FROM messages GROUP BY 1)
SELECT *, {_rate('opens', 'messages')} AS open_rate, {_rate('clicks', 'messages')} AS click_rate,
       {_rate('converted', 'messages')} AS conversion_rate FROM counts""")

PURCHASE_RETENTION_COHORTS = _with(f"""
, cohorts AS (SELECT customer_id, min(sale_month) AS cohort_month FROM enriched GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
cells AS (
  SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INT AS months_since,
         count(DISTINCT customer_id) AS buyers, sum(amount)::DECIMAL(38,2) AS revenue
  FROM enriched JOIN cohorts USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, months_since, cohort_size, buyers, revenue, {_rate('buyers', 'cohort_size')} AS retention_rate
FROM cells JOIN sizes USING (cohort_month)""")

REPEAT_PURCHASE_INTERVAL = _with("""
, gaps AS (SELECT customer_id, segment, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date)
             AS days FROM enriched)
SELECT segment, count(DISTINCT customer_id) AS repeat_customers, count(*) AS intervals, avg(days) AS avg_days,
       median(days)::DOUBLE AS median_days
FROM gaps WHERE days IS NOT NULL GROUP BY segment""")

# Builds the state at the end of every month from scratch.
MONTHLY_REVENUE_REVISIONS = _with("""
, landings AS (SELECT *, date_trunc('month', loaded_at AT TIME ZONE 'UTC')::DATE AS landed FROM valid_purchases),
months AS (SELECT DISTINCT landed AS known_month FROM landings),
states AS (
  SELECT known_month, customer_id, campaign_id, date_trunc('month', sale_date)::DATE AS sale_month,
         CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM (SELECT *, row_number() OVER (PARTITION BY known_month, sale_id ORDER BY sale_date, customer_id ASC NULLS LAST,
                                     campaign_id ASC NULLS LAST, amount) AS rn
        FROM months JOIN landings ON landed <= known_month) WHERE rn = 1),
figures AS (
  SELECT sale_month, known_month, sum(amount) AS revenue, count(*) AS sales
  FROM states SEMI JOIN clean_contacts USING (customer_id) SEMI JOIN clean_campaigns USING (campaign_id) GROUP BY 1, 2),
complete AS (
  SELECT sale_month, known_month, coalesce(revenue, 0) AS revenue, coalesce(sales, 0) AS sales
  FROM (SELECT DISTINCT sale_month FROM figures) CROSS JOIN months LEFT JOIN figures USING (sale_month, known_month)),
steps AS (
  SELECT *, revenue - coalesce(lag(revenue) OVER w, 0) AS change, sales - coalesce(lag(sales) OVER w, 0) AS more
  FROM complete WINDOW w AS (PARTITION BY sale_month ORDER BY known_month))
SELECT sale_month, known_month, revenue::DECIMAL(38,2) AS revenue, sales, change::DECIMAL(38,2) AS revenue_change
FROM steps WHERE change <> 0 OR more <> 0""")


def _ratio(revenue: str, cost: str) -> str:
    return (f"CASE WHEN {cost} > 0 THEN (({revenue} * 100)::HUGEINT * 200 + ({cost} * 100)::HUGEINT) "
            f"// (({cost} * 100)::HUGEINT * 2) / 100.0 END::DOUBLE")


CAMPAIGN_RETURN_ON_SPEND = _with(f"""
, bookings AS (
  SELECT DISTINCT * FROM campaign_costs
  WHERE amount > 0 AND NOT isnan(amount) AND TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) IS NOT NULL),
costs AS (SELECT campaign_id, sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2))) AS cost FROM bookings GROUP BY 1),
scored AS (SELECT campaign_id, channel, revenue, coalesce(cost, 0)::DECIMAL(38,2) AS cost
           FROM performance LEFT JOIN costs USING (campaign_id)),
channels AS (SELECT channel, sum(revenue)::DECIMAL(38,2) AS channel_revenue, sum(cost)::DECIMAL(38,2) AS channel_cost
             FROM scored GROUP BY 1),
returns AS (SELECT *, {_ratio('channel_revenue', 'channel_cost')} AS channel_return FROM channels),
ranked AS (SELECT *, dense_rank() OVER (ORDER BY channel_return DESC NULLS LAST)::INT AS channel_rank FROM returns)
SELECT campaign_id, channel, revenue, cost, {_ratio('revenue', 'cost')} AS return_on_spend, channel_revenue,
       channel_cost, channel_return, channel_rank FROM scored JOIN ranked USING (channel)""")


def _column(source: str, name: str, kind: str) -> str:
    number, day = kind in ("bigint", "int", "double"), kind in ("date", "timestamp")
    real = f"CASE WHEN NOT isnan({name}::DOUBLE) THEN {name}::DOUBLE END" if number else "NULL"
    date = f"({name} AT TIME ZONE 'UTC')::DATE" if kind == "timestamp" else name if day else "NULL"
    return (f"SELECT '{source}' AS source, '{name}' AS column_name, '{kind}' AS data_type, count(*) AS row_count, "
            f"count(*) - count({name}) AS null_rows, count(DISTINCT {name}) AS distinct_values, "
            f"min({real})::DOUBLE AS min_number, max({real})::DOUBLE AS max_number, min({date})::DATE AS first_day, "
            f"max({date})::DATE AS last_day, {f'max(length({name}))' if kind == 'string' else 'NULL'}::INT AS max_length "
            f"FROM {source}")


SOURCE_CATALOG = " UNION ALL ".join(_column(source, *column.split()) for source, columns in {
    "contacts": "customer_id bigint, name string, age int, city string, segment string",
    "campaigns": "campaign_id bigint, campaign_name string, channel string, start_date date, end_date date",
    "interactions": "customer_id bigint, campaign_id bigint, opened int, clicked int, interaction_date date, "
                    "loaded_at timestamp",
    "purchases": "sale_id bigint, customer_id bigint, campaign_id bigint, amount double, sale_date date, "
                 "loaded_at timestamp",
    "campaign_costs": "cost_id bigint, campaign_id bigint, amount double, cost_date date",
}.items() for column in columns.split(", "))

ALL.update({
    "conversion_paths": CONVERSION_PATHS,
    "customer_profiles": CUSTOMER_PROFILES,
    "journey_stage_durations": JOURNEY_STAGE_DURATIONS,
    "message_frequency_response": MESSAGE_FREQUENCY_RESPONSE,
    "purchase_retention_cohorts": PURCHASE_RETENTION_COHORTS,
    "repeat_purchase_interval": REPEAT_PURCHASE_INTERVAL,
    "monthly_revenue_revisions": MONTHLY_REVENUE_REVISIONS,
    "campaign_return_on_spend": CAMPAIGN_RETURN_ON_SPEND,
    "source_catalog": SOURCE_CATALOG,
})

LAST_TOUCH_REVENUE = _with("""
, messages AS (
  SELECT customer_id, interaction_date AS day, min(campaign_id) AS credited
  FROM clean_interactions SEMI JOIN clean_campaigns USING (campaign_id) WHERE interaction_date IS NOT NULL GROUP BY 1, 2),
credits AS (
  SELECT e.campaign_id, e.amount, m.credited
  FROM enriched e ASOF LEFT JOIN messages m ON e.customer_id = m.customer_id AND e.sale_date >= m.day)
SELECT credited AS campaign_id, count(*) AS sales, sum(amount)::DECIMAL(38,2) AS revenue,
       count(*) FILTER (WHERE campaign_id = credited) AS own_sales
FROM credits GROUP BY 1""")

# Compares every reached customer with every contact.
MATCHED_CAMPAIGN_LIFT = _with("""
, pairs AS (
  SELECT m.campaign_id, m.start_date, c.customer_id, c.city, c.segment, max(i.customer_id) IS NOT NULL AS touched,
         coalesce(bool_or(i.interaction_date BETWEEN m.start_date AND m.start_date + 29), false) AS reached
  FROM clean_campaigns m CROSS JOIN clean_contacts c
  LEFT JOIN clean_interactions i ON i.campaign_id = m.campaign_id AND i.customer_id = c.customer_id
  GROUP BY ALL),
states AS (
  SELECT p.campaign_id, p.city, p.segment, p.customer_id, touched, reached,
         coalesce(bool_or(sale_date BETWEEN start_date - 90 AND start_date - 1), false) AS before,
         coalesce(bool_or(sale_date BETWEEN start_date AND start_date + 29), false)::INT AS buys
  FROM pairs p LEFT JOIN enriched e ON e.customer_id = p.customer_id
  GROUP BY ALL),
cells AS (
  SELECT campaign_id, count(*) FILTER (WHERE reached) AS customers, sum(buys) FILTER (WHERE reached) AS buyers,
         avg(buys) FILTER (WHERE NOT touched) AS share
  FROM states GROUP BY campaign_id, city, segment, before)
SELECT campaign_id, sum(customers)::BIGINT AS customers, sum(buyers)::BIGINT AS buyers,
       sum(customers * share) AS expected_buyers,
       CASE WHEN sum(customers * share) > 0 THEN sum(buyers) / sum(customers * share) END AS lift
FROM cells WHERE customers > 0 AND share IS NOT NULL GROUP BY campaign_id""")

AUDIENCE_SET_REACH = _with("""
, started AS (
  SELECT campaign_id, channel, date_trunc('month', start_date)::DATE AS month FROM clean_campaigns
  UNION ALL SELECT campaign_id, NULL, date_trunc('month', start_date)::DATE FROM clean_campaigns),
months AS (SELECT DISTINCT channel, month FROM started),
runs AS (SELECT a.channel, a.month AS from_month, b.month AS to_month
         FROM months a JOIN months b ON a.channel IS NOT DISTINCT FROM b.channel AND a.month <= b.month)
SELECT r.channel, from_month, to_month, count(DISTINCT s.campaign_id) AS campaigns,
       count(DISTINCT j.customer_id) AS reached, count(DISTINCT j.customer_id) FILTER (WHERE opened = 1) AS opened
FROM runs r JOIN started s ON s.channel IS NOT DISTINCT FROM r.channel AND s.month BETWEEN from_month AND to_month
LEFT JOIN journeys j ON j.campaign_id = s.campaign_id GROUP BY ALL""")

TIME_TO_PURCHASE_SURVIVAL = _with("""
, first_sales AS (SELECT customer_id, min(sale_date) AS sold FROM enriched GROUP BY 1),
begins AS (
  SELECT channel, customer_id, min(interaction_date) AS begin
  FROM clean_interactions JOIN clean_campaigns USING (campaign_id) SEMI JOIN clean_contacts USING (customer_id)
  WHERE interaction_date IS NOT NULL GROUP BY 1, 2),
waits AS (
  SELECT channel, sold, coalesce(sold, (SELECT max(sale_date) FROM enriched)) - begin AS days
  FROM begins LEFT JOIN first_sales USING (customer_id)),
ends AS (SELECT channel, days, count(*) AS purchases FROM waits WHERE days >= 0 AND sold IS NOT NULL GROUP BY 1, 2),
risks AS (SELECT e.*, (SELECT count(*) FROM waits w WHERE w.channel = e.channel AND w.days >= e.days) AS at_risk FROM ends e)
SELECT channel, days::INT AS days, at_risk, purchases,
       product(1 - purchases / at_risk) OVER (PARTITION BY channel ORDER BY days) AS share_waiting
FROM risks""")

REVENUE_OUTLIER_DAYS = _with("""
, days AS (
  SELECT day::DATE AS day, coalesce(sum(amount), 0)::DECIMAL(38,2) AS revenue
  FROM (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS day FROM enriched)
  LEFT JOIN enriched ON sale_date = day GROUP BY 1),
near AS (
  SELECT a.day, a.revenue, b.revenue AS other
  FROM days a JOIN days b ON abs(a.day - b.day) <= 91 AND (a.day - b.day) % 7 = 0),
centres AS (SELECT day, revenue, median(other::DECIMAL(18,4)) AS expected FROM near GROUP BY 1, 2),
spreads AS (
  SELECT day, revenue, expected, median(abs(other - expected)::DECIMAL(18,4)) AS spread
  FROM near JOIN centres USING (day, revenue) GROUP BY 1, 2, 3)
SELECT day AS sale_date, revenue, expected::DOUBLE AS expected, spread::DOUBLE AS spread,
       CASE WHEN revenue > expected THEN 'high' ELSE 'low' END AS kind
FROM spreads WHERE abs(revenue - expected) > 5 * spread""")

DAILY_LOAD_CHECKS = """
WITH landed AS (
  SELECT 'interactions' AS source, (loaded_at AT TIME ZONE 'UTC')::DATE AS load_date,
         customer_id IS NULL OR campaign_id IS NULL AS invalid FROM interactions
  UNION ALL
  SELECT 'purchases', (loaded_at AT TIME ZONE 'UTC')::DATE,
         NOT coalesce(sale_id IS NOT NULL AND sale_date IS NOT NULL AND amount > 0 AND NOT isnan(amount)
                      AND TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) IS NOT NULL, false) FROM purchases),
calendar AS (
  SELECT source, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
  FROM landed GROUP BY source),
loads AS (
  SELECT source, load_date, count(invalid) AS row_count, count(*) FILTER (WHERE invalid) AS invalid_rows
  FROM calendar LEFT JOIN landed USING (source, load_date) GROUP BY 1, 2),
compared AS (
  SELECT a.*, (SELECT median(b.row_count) FROM loads b WHERE b.source = a.source
               AND b.load_date BETWEEN a.load_date - 28 AND a.load_date - 1) AS usual FROM loads a)
SELECT source, load_date, row_count, invalid_rows,
       CASE WHEN row_count = 0 THEN 'missing' WHEN invalid_rows * 20 > row_count THEN 'invalid'
            WHEN row_count < usual / 2 THEN 'small' ELSE 'ok' END AS status
FROM compared"""

ALL.update({
    "last_touch_revenue": LAST_TOUCH_REVENUE,
    "matched_campaign_lift": MATCHED_CAMPAIGN_LIFT,
    "audience_set_reach": AUDIENCE_SET_REACH,
    "time_to_purchase_survival": TIME_TO_PURCHASE_SURVIVAL,
    "revenue_outlier_days": REVENUE_OUTLIER_DAYS,
    "daily_load_checks": DAILY_LOAD_CHECKS,
})

METRIC_LAYER_REFRESH = _with("""
, reach AS (
  SELECT campaign_id, city, segment, date_trunc('month', interaction_date)::DATE AS month,
         count(DISTINCT customer_id) AS reached, count(DISTINCT customer_id) FILTER (WHERE opened = 1) AS opened,
         count(DISTINCT customer_id) FILTER (WHERE clicked = 1) AS clicked
  FROM clean_interactions JOIN clean_contacts USING (customer_id) SEMI JOIN clean_campaigns USING (campaign_id)
  WHERE interaction_date IS NOT NULL GROUP BY ALL),
sold AS (
  SELECT campaign_id, city, segment, sale_month AS month, count(DISTINCT customer_id) AS buyers, count(*) AS sales,
         sum(amount) AS revenue
  FROM enriched GROUP BY ALL)
SELECT campaign_id, city, segment, month, coalesce(reached, 0) AS reached, coalesce(opened, 0) AS opened,
       coalesce(clicked, 0) AS clicked, coalesce(buyers, 0) AS buyers, coalesce(sales, 0) AS sales,
       coalesce(revenue, 0)::DECIMAL(38,2) AS revenue
FROM reach FULL JOIN sold USING (campaign_id, city, segment, month)""")

INACTIVE_CUSTOMER_STREAM = _with("""
, active AS (
  SELECT customer_id, interaction_date AS last_open,
         lead(interaction_date) OVER (PARTITION BY customer_id ORDER BY interaction_date) AS returned_on
  FROM (SELECT DISTINCT customer_id, interaction_date FROM clean_interactions
        WHERE opened = 1 AND interaction_date IS NOT NULL))
SELECT * FROM active
WHERE coalesce(returned_on, (SELECT max((loaded_at AT TIME ZONE 'UTC')::DATE) FROM interactions)) - last_open > 90""")

ALL.update({"metric_layer_refresh": METRIC_LAYER_REFRESH, "inactive_customer_stream": INACTIVE_CUSTOMER_STREAM})
