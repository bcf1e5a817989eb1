"""DuckDB statements that state what the jobs return, used to test them.

Every statement runs over the input tables registered as views under their
names (``raw_events``, ``customer_status``, ...). The bronze and gold layers
are restated as common table expressions, so a statement reads like the
definition of its report.
Queries whose result is learned, approximate or sampled have no statement.
"""

from __future__ import annotations

from typing import NamedTuple

NOW = "TIMESTAMP '2026-01-01 00:00:00'"
AS_OF = "DATE '2026-01-01'"

# What the two bronze tables take from a payload: column, type and path. Written out here and not
# imported, so that a wrong path in the jobs shows as a difference.
CUSTOMER_PATHS = """
event_id string $.event_id
customer_id string $.customer_id
last_profile_update timestamp $.timestamp
customer_segment string $.data.customer_segment
age bigint $.data.age
annual_income bigint $.data.income
state string $.data.location.state
city string $.data.location.city
zip_code string $.data.location.zip_code
days_since_last_purchase bigint $.data.behavioral_metrics.days_since_last_purchase
total_orders bigint $.data.behavioral_metrics.total_orders
avg_order_value double $.data.behavioral_metrics.avg_order_value
churn_probability double $.data.behavioral_metrics.churn_probability
lifetime_value double $.data.behavioral_metrics.lifetime_value
primary_category string $.data.preferences.primary_category
communication_channel string $.data.preferences.communication_channel
price_sensitivity double $.data.preferences.price_sensitivity
"""

PURCHASE_PATHS = """
event_id string $.event_id
customer_id string $.customer_id
order_id string $.data.order_id
purchase_timestamp timestamp $.timestamp
product_id string $.data.product_details.product_id
product_category string $.data.product_details.category
product_subcategory string $.data.product_details.subcategory
brand string $.data.product_details.brand
unit_price double $.data.product_details.unit_price
quantity bigint $.data.product_details.quantity
line_total double $.data.product_details.total_amount
subtotal double $.data.pricing.subtotal
discount_amount double $.data.pricing.discount_amount
tax_amount double $.data.pricing.tax_amount
shipping_cost double $.data.pricing.shipping_cost
final_total double $.data.pricing.final_total
sales_channel string $.data.channel.platform
device_type string $.data.channel.device_type
payment_method string $.data.channel.payment_method
warehouse_id string $.data.fulfillment.warehouse_id
shipping_method string $.data.fulfillment.shipping_method
estimated_delivery_date timestamp $.data.fulfillment.estimated_delivery
customer_segment string $.data.ml_features.customer_segment
is_repeat_customer boolean $.data.ml_features.is_repeat_customer
cart_abandonment_risk double $.data.ml_features.cart_abandonment_risk
return_probability double $.data.ml_features.return_probability
upsell_potential double $.data.ml_features.upsell_potential
"""

TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


class Field(NamedTuple):
    name: str
    kind: str
    path: str

    @property
    def checked(self) -> bool:
        """Whether an unreadable value keeps the row out."""
        return self.kind in ("bigint", "double", "timestamp")


CUSTOMER_FIELDS, PURCHASE_FIELDS = ([Field(*line.split()) for line in paths.split("\n") if line]
                                    for paths in (CUSTOMER_PATHS, PURCHASE_PATHS))


def _typed(text: str, kind: str) -> str:
    if kind == "string":
        return text
    if kind == "timestamp":
        return (f"CASE WHEN regexp_matches({text}, '{TIME}') "
                f"THEN TRY_CAST(replace({text}, ' ', 'T') AS TIMESTAMP) END")
    return f"TRY_CAST({text} AS {kind.upper()})"


def _shred(fields, name: str) -> str:
    texts = ",\n    ".join(f"json_extract_string(doc, '{f.path}') AS \"t_{f.name}\"" for f in fields)
    typed = ",\n    ".join(f"{_typed(chr(34) + 't_' + f.name + chr(34), f.kind)} AS {f.name}" for f in fields)
    bad = " OR ".join(f"(\"t_{f.name}\" IS NOT NULL AND {_typed(chr(34) + 't_' + f.name + chr(34), f.kind)} IS NULL)"
                      for f in fields if f.checked)
    return f"""{name}_text AS (
  SELECT rid, event_type AS envelope_type, created_at AS envelope_created_at, event_id AS envelope_event_id,
    json_extract_string(doc, '$.event_type') AS doc_type,
    {texts}
  FROM parsed WHERE doc IS NOT NULL
),
{name}_typed AS (
  SELECT *, {typed},
    ({bad}) AS bad
  FROM {name}_text
)"""


PARSED = r"""parsed AS (
  SELECT row_number() OVER () AS rid, *,
    CASE WHEN regexp_matches(raw_data, '^\s*\{') AND json_valid(raw_data) THEN raw_data END AS doc
  FROM raw_events
)"""

_CUSTOMER_COLS = ", ".join(f.name for f in CUSTOMER_FIELDS)
_PURCHASE_COLS = ", ".join(f.name for f in PURCHASE_FIELDS)

BRONZE = f"""{PARSED},
{_shred(CUSTOMER_FIELDS, 'cust')},
{_shred(PURCHASE_FIELDS, 'purch')},
stg_customers AS (
  SELECT {_CUSTOMER_COLS}, {NOW} AS created_at, {NOW} AS updated_at
  FROM cust_typed WHERE doc_type = 'customer_profile' AND customer_id IS NOT NULL AND NOT bad
),
stg_purchases AS (
  SELECT {_PURCHASE_COLS}, {NOW} AS created_at, {NOW} AS updated_at
  FROM purch_typed WHERE doc_type = 'purchase' AND event_id IS NOT NULL AND customer_id IS NOT NULL
    AND order_id IS NOT NULL AND NOT bad
)"""

GOLD = f"""{BRONZE},
fct_sales AS (
  SELECT event_id, customer_id, order_id, product_id, product_category, brand, purchase_timestamp,
    CAST(purchase_timestamp AS DATE) AS purchase_date,
    CAST(year(purchase_timestamp) AS BIGINT) AS purchase_year,
    CAST(quarter(purchase_timestamp) AS BIGINT) AS purchase_quarter,
    CAST(month(purchase_timestamp) AS BIGINT) AS purchase_month,
    quantity, unit_price, final_total, discount_amount,
    unit_price * 0.4 * quantity AS estimated_gross_margin,
    sales_channel, customer_segment, is_repeat_customer,
    COALESCE(final_total >= 100, false) AS high_value_order,
    CASE WHEN final_total >= 200 THEN 'High Value' WHEN final_total >= 100 THEN 'Medium Value'
         ELSE 'Standard Value' END AS revenue_tier,
    {NOW} AS updated_at
  FROM stg_purchases
),
latest_profiles AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY last_profile_update DESC NULLS LAST, event_id DESC NULLS LAST) AS rn
    FROM stg_customers) WHERE rn = 1
),
dim_customers AS (
  SELECT customer_id, customer_segment, age,
    CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
         WHEN age BETWEEN 36 AND 45 THEN '36-45' WHEN age BETWEEN 46 AND 55 THEN '46-55'
         WHEN age BETWEEN 56 AND 65 THEN '56-65' ELSE '65+' END AS age_group,
    annual_income,
    CASE WHEN annual_income < 30000 THEN 'Low Income' WHEN annual_income <= 60000 THEN 'Middle Income'
         WHEN annual_income <= 100000 THEN 'Upper Middle Income' ELSE 'High Income' END AS income_bracket,
    state, city, primary_category, communication_channel, price_sensitivity, total_orders,
    total_orders * avg_order_value AS total_spent, avg_order_value,
    CAST(NULL AS TIMESTAMP) AS first_purchase_date, CAST(NULL AS TIMESTAMP) AS last_purchase_date,
    COALESCE(days_since_last_purchase, 0) AS customer_tenure_days,
    0.0::DOUBLE AS annual_purchase_frequency, 'web' AS preferred_sales_channel,
    'credit_card' AS preferred_payment_method,
    CASE WHEN avg_order_value >= 100 THEN 'High Value' WHEN avg_order_value >= 50 THEN 'Medium Value'
         ELSE 'Low Value' END AS value_segment,
    CASE WHEN days_since_last_purchase <= 30 THEN 'Highly Engaged'
         WHEN days_since_last_purchase <= 90 THEN 'Moderately Engaged' ELSE 'At Risk' END AS engagement_level,
    churn_probability, lifetime_value,
    CASE WHEN total_orders >= 5 THEN 'Loyal' WHEN total_orders >= 2 THEN 'Repeat' ELSE 'New' END AS loyalty_tier,
    'Digital Adopter' AS digital_adoption_level, {NOW} AS updated_at
  FROM latest_profiles
)"""

DERIVED_TYPE = ("CASE WHEN regexp_matches(customer_id, '^CUST_[0-9]+$') AND "
                "TRY_CAST(substr(customer_id, 6) AS DECIMAL(38,0)) BETWEEN 1000000000 AND 1100000000 "
                "THEN 'CORE_LOYAL' ELSE 'SLIDING_WINDOW' END")

CHURN_SCORE = """CASE WHEN d.customer_tenure_days IS NULL OR d.total_orders IS NULL THEN NULL ELSE
  round(least(0.95, greatest(0.01,
    least(0.8, d.customer_tenure_days / 365.0)
    * greatest(0.1, 1 - COALESCE(s.avg_order_value, 0) / 200.0)
    * greatest(0.1, 1 - d.total_orders / 50.0)
    * CASE d.customer_segment WHEN 'premium' THEN 0.3 WHEN 'regular' THEN 0.7
                              WHEN 'occasional' THEN 1.2 ELSE 1.0 END)), 4) END"""

PEAKS = "CAST(json(seasonal_peak_months) AS INTEGER[])"

SEASON = """CASE WHEN p.peaks IS NULL OR {m} IS NULL THEN NULL
  WHEN list_contains(p.peaks, {m}) THEN 'peak'
  WHEN list_contains(p.peaks, CASE WHEN {m} = 1 THEN 12 ELSE {m} - 1 END) THEN 'shoulder'
  ELSE 'off' END"""

ACCEPTED_REVIEWS = """accepted_reviews AS (
  SELECT review_id, review_date, rating, review_category, review_text,
    COALESCE(helpful_count, 0) AS helpful_count, COALESCE(verified_purchase, false) AS verified_purchase
  FROM reviews
  WHERE review_id IS NOT NULL AND review_date IS NOT NULL AND rating IS NOT NULL
    AND review_category IS NOT NULL AND review_text IS NOT NULL
    AND length(review_id) <= 50 AND length(review_category) <= 50 AND length(review_text) <= 5000
)"""

STATUS_MERGE = f"""applied AS (
  SELECT * FROM status_changes WHERE change_type IN ('activate', 'churn')
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) AS rl,
            row_number() OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS rf
  FROM applied
),
folded AS (
  SELECT customer_id,
    max(CASE WHEN rl = 1 THEN change_type END) AS last_type,
    max(CASE WHEN rl = 1 THEN changed_at END) AS last_at,
    max(CASE WHEN change_type = 'activate' THEN changed_at END) AS last_activation,
    max(CASE WHEN rf = 1 THEN customer_type END) AS first_type
  FROM ranked GROUP BY customer_id
),
merged AS (
  SELECT COALESCE(s.customer_id, f.customer_id) AS customer_id,
    CASE WHEN s.customer_id IS NOT NULL THEN s.customer_type
         ELSE COALESCE(f.first_type, {DERIVED_TYPE.replace('customer_id', 'f.customer_id')}) END AS customer_type,
    CASE WHEN f.customer_id IS NOT NULL THEN f.last_type = 'activate' ELSE s.is_active_in_generator END
      AS is_active_in_generator,
    CASE WHEN f.customer_id IS NOT NULL AND f.last_activation IS NOT NULL THEN f.last_activation
         WHEN s.customer_id IS NOT NULL THEN s.last_activity_date ELSE {NOW} END AS last_activity_date,
    CASE WHEN f.customer_id IS NOT NULL THEN (CASE WHEN f.last_type = 'churn' THEN f.last_at END)
         ELSE s.churn_date END AS churn_date,
    CASE WHEN s.customer_id IS NOT NULL THEN s.created_at ELSE {NOW} END AS created_at,
    CASE WHEN f.customer_id IS NOT NULL THEN {NOW} ELSE s.updated_at END AS updated_at
  FROM customer_status s FULL OUTER JOIN folded f ON s.customer_id = f.customer_id
)"""


def _bronze_over(source: str, tag: str) -> str:
    """The bronze CTEs over ``source`` with every CTE name suffixed by ``tag``."""
    text = BRONZE
    for name in ("stg_customers", "stg_purchases", "cust_text", "cust_typed", "purch_text", "purch_typed",
                 "parsed"):
        text = text.replace(name, f"{name}_{tag}")
    return text.replace("FROM raw_events", f"FROM {source}")


BATCHES = """raw_b1 AS (SELECT * FROM raw_events WHERE created_at < TIMESTAMP '2025-07-01 00:00:00'),
raw_b2 AS (SELECT * FROM raw_events WHERE created_at >= TIMESTAMP '2025-07-01 00:00:00' OR created_at IS NULL)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


QUERIES: dict[str, str] = {
    "segment_revenue": _with(GOLD, """SELECT customer_segment, count(*) AS transactions,
  avg(final_total) AS avg_order_value, sum(final_total) AS total_revenue
FROM fct_sales GROUP BY customer_segment"""),

    "daily_sales": _with(GOLD, """SELECT purchase_date, count(*) AS transactions, sum(final_total) AS revenue,
  avg(final_total) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers
FROM fct_sales GROUP BY purchase_date ORDER BY purchase_date NULLS LAST"""),

    "category_performance": _with(GOLD, """SELECT customer_segment, product_category, count(*) AS transactions,
  sum(final_total) AS total_revenue, avg(final_total) AS avg_order_value
FROM fct_sales GROUP BY ALL
ORDER BY customer_segment NULLS LAST, total_revenue DESC NULLS LAST, product_category NULLS LAST"""),

    "revenue_pivot": _with(GOLD, """SELECT product_category,
  COALESCE(sum(final_total) FILTER (WHERE customer_segment = 'premium'), 0) AS premium,
  COALESCE(sum(final_total) FILTER (WHERE customer_segment = 'regular'), 0) AS regular,
  COALESCE(sum(final_total) FILTER (WHERE customer_segment = 'occasional'), 0) AS occasional
FROM fct_sales GROUP BY product_category"""),

    "most_recent_sales": _with(GOLD, """SELECT row_number() OVER (ORDER BY purchase_timestamp DESC NULLS LAST,
    event_id ASC NULLS LAST) AS rank, event_id, customer_id, purchase_timestamp, product_category,
  final_total, customer_segment
FROM fct_sales ORDER BY purchase_timestamp DESC NULLS LAST, event_id ASC NULLS LAST LIMIT 10"""),

    "customer_totals": _with(GOLD, f"""SELECT customer_id, count(*) AS total_orders,
  COALESCE(sum(final_total), 0) AS total_spent, COALESCE(sum(final_total), 0) AS lifetime_value,
  COALESCE(sum(final_total), 0) / count(*) AS avg_order_value,
  max(purchase_timestamp) AS last_purchase_date,
  date_diff('day', CAST(max(purchase_timestamp) AS DATE), {AS_OF}) AS days_since_last_purchase
FROM fct_sales GROUP BY customer_id"""),

    "running_customer_stats": _with(GOLD, """SELECT event_id, customer_id, purchase_timestamp,
  row_number() OVER w AS cumulative_orders,
  sum(final_total) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_spend,
  row_number() OVER w > 1 AS is_repeat
FROM fct_sales
WINDOW w AS (PARTITION BY customer_id ORDER BY purchase_timestamp ASC NULLS LAST, event_id ASC NULLS LAST)"""),

    "product_top_sellers": _with(GOLD, """SELECT product_category, CAST(rank AS INTEGER) AS rank, product_id, units,
  revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC, product_id) AS rank
  FROM (SELECT product_category, product_id, sum(quantity) AS units,
          COALESCE(sum(final_total), 0) AS revenue
        FROM fct_sales WHERE product_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 10"""),

    "calendar_factors": _with(GOLD + f""",
peaks AS (SELECT category_name, {PEAKS} AS peaks FROM product_categories)""",
        f"""SELECT f.event_id, f.purchase_date, f.product_category,
  {SEASON.format(m='month(f.purchase_date)')} AS season_class,
  CASE {SEASON.format(m='month(f.purchase_date)')} WHEN 'peak' THEN 1.2 WHEN 'shoulder' THEN 1.1
    WHEN 'off' THEN 1.0 END AS price_factor,
  [0.9, 0.9, 0.9, 1.0, 1.1, 1.2, 1.1][isodow(f.purchase_date)] AS weekday_factor,
  pow(1.15, date_diff('day', DATE '2022-01-01', f.purchase_date) / 365.25) AS growth_factor
FROM fct_sales f LEFT JOIN peaks p ON f.product_category = p.category_name"""),

    "monthly_segment_category_revenue": _with(GOLD + f""",
peaks AS (SELECT category_name, {PEAKS} AS peaks FROM product_categories),
monthly AS (SELECT date_trunc('month', purchase_date)::DATE AS month, customer_segment, product_category,
  count(*) AS transactions, sum(final_total) AS revenue
  FROM fct_sales WHERE purchase_date IS NOT NULL GROUP BY ALL)""",
        f"""SELECT m.month, m.customer_segment, m.product_category, m.transactions, m.revenue,
  {SEASON.format(m='month(m.month)')} AS season_class
FROM monthly m LEFT JOIN peaks p ON m.product_category = p.category_name"""),

    "channel_mix_monthly": _with(BRONZE + """,
monthly AS (SELECT date_trunc('month', purchase_timestamp)::DATE AS month, sales_channel, device_type,
  count(*) AS transactions, sum(final_total) AS revenue
  FROM stg_purchases WHERE purchase_timestamp IS NOT NULL GROUP BY ALL)""",
        """SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY month) IS NULL
    OR sum(revenue) OVER (PARTITION BY month) = 0 THEN NULL
  ELSE revenue / sum(revenue) OVER (PARTITION BY month) END AS revenue_share
FROM monthly"""),

    "warehouse_daily_load": _with(BRONZE + """,
daily AS (SELECT CAST(purchase_timestamp AS DATE) AS ship_date, warehouse_id, sum(quantity) AS units,
  count(DISTINCT order_id) AS orders FROM stg_purchases WHERE purchase_timestamp IS NOT NULL GROUP BY ALL)""",
        """SELECT d.ship_date, d.warehouse_id, d.units, d.orders, w.capacity, d.units / w.capacity AS utilisation
FROM daily d LEFT JOIN warehouses w ON d.warehouse_id = w.warehouse_id"""),

    "discount_rate_by_segment": _with(GOLD, """SELECT customer_segment, count(*) AS transactions,
  count(*) FILTER (WHERE discount_amount > 0) AS discounted,
  count(*) FILTER (WHERE discount_amount > 0) / count(*) AS discounted_share,
  avg(CASE WHEN discount_amount > 0 AND unit_price * quantity > 0
      THEN discount_amount / (unit_price * quantity) END) AS avg_discount_rate
FROM fct_sales GROUP BY customer_segment"""),

    "repeat_purchase_rate_monthly": _with(GOLD + """,
bm AS (SELECT DISTINCT customer_id, date_trunc('month', purchase_date)::DATE AS month FROM fct_sales
  WHERE purchase_date IS NOT NULL AND customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS first_month FROM bm GROUP BY customer_id)""",
        """SELECT bm.month, count(*) AS buyers, count(*) FILTER (WHERE f.first_month < bm.month) AS repeat_buyers,
  count(*) FILTER (WHERE f.first_month < bm.month) / count(*) AS repeat_rate
FROM bm JOIN firsts f USING (customer_id) GROUP BY bm.month"""),

    "cohort_retention": _with(GOLD + """,
bm AS (SELECT DISTINCT customer_id, date_trunc('month', purchase_date)::DATE AS month FROM fct_sales
  WHERE purchase_date IS NOT NULL AND customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM bm GROUP BY customer_id),
cells AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, bm.month) AS INTEGER) AS months_since,
  count(*) AS active_customers FROM bm JOIN firsts f USING (customer_id) GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)""",
        """SELECT c.cohort_month, c.months_since, c.active_customers, s.cohort_size,
  c.active_customers / s.cohort_size AS retention
FROM cells c JOIN sizes s USING (cohort_month)"""),

    "order_summary": _with(BRONZE + f""",
lines AS (SELECT DISTINCT {_PURCHASE_COLS} FROM stg_purchases)""",
        """SELECT order_id, min(customer_id) AS customer_id, count(DISTINCT customer_id) AS customers,
  count(*) AS lines, sum(quantity) AS units, sum(final_total) AS order_total,
  count(DISTINCT product_category) AS categories, min(purchase_timestamp) AS first_purchase_time
FROM lines GROUP BY order_id"""),

    "dedupe_events": """SELECT event_id, event_type, timestamp, raw_data, min(created_at) AS created_at,
  count(*) AS delivery_count,
  count(*) OVER (PARTITION BY event_id) > 1 AS id_reused
FROM raw_events GROUP BY event_id, event_type, timestamp, raw_data""",

    "event_id_collisions": """SELECT event_id, count(DISTINCT (event_type, timestamp, raw_data)) AS versions,
  count(*) AS deliveries, min(created_at) AS first_created, max(created_at) AS last_created
FROM raw_events GROUP BY event_id HAVING count(DISTINCT (event_type, timestamp, raw_data)) >= 2""",

    "late_arrival_report": """WITH l AS (
  SELECT event_type, created_at,
    epoch_us(created_at) - epoch_us(timestamp) AS late
  FROM raw_events)
SELECT event_type,
  CASE WHEN created_at IS NULL THEN 'unknown' WHEN late < 0 THEN 'negative'
       WHEN late < 3600000000 THEN '<1h' WHEN late < 86400000000 THEN '1h-1d'
       WHEN late < 604800000000 THEN '1d-7d' WHEN late < 2592000000000 THEN '7d-30d' ELSE '>30d' END AS band,
  count(*) AS events, max(CAST(floor(late / 1000000) AS BIGINT)) AS max_lateness_seconds
FROM l GROUP BY ALL""",

    "data_freshness": "SELECT max(created_at) AS last_update FROM raw_events",

    "historical_patterns": f"""WITH recent AS (
  SELECT * FROM raw_events WHERE timestamp >= TIMESTAMP '2025-12-02 00:00:00')
SELECT 'Daily Events' AS metric, strftime(CAST(timestamp AS DATE), '%Y-%m-%d') AS time_period,
  CAST(count(*) AS DOUBLE) AS value, 'Number of events per day' AS description
FROM recent GROUP BY 2
UNION ALL
SELECT 'Weekly Revenue', strftime(date_trunc('week', timestamp), '%Y-%m-%d'),
  sum(TRY_CAST(json_extract_string(CASE WHEN json_valid(raw_data) THEN raw_data END,
      '$.data.pricing.final_total') AS DOUBLE)), 'Total revenue per week'
FROM recent WHERE event_type = 'purchase' GROUP BY 2
UNION ALL
SELECT 'New Customers', strftime(CAST(timestamp AS DATE), '%Y-%m-%d'),
  CAST(count(DISTINCT json_extract_string(CASE WHEN json_valid(raw_data) THEN raw_data END,
      '$.customer_id')) AS DOUBLE), 'Unique customers per day'
FROM recent WHERE event_type = 'customer_profile_update' GROUP BY 2
ORDER BY 1, 2""",

    "layer_summary": _with(GOLD, """SELECT * FROM (
  SELECT 'Raw' AS layer, 'RAW_RETAIL_EVENTS' AS table_name, (SELECT count(*) FROM raw_events) AS record_count
  UNION ALL SELECT 'Bronze', 'STG_CUSTOMERS', (SELECT count(*) FROM stg_customers)
  UNION ALL SELECT 'Bronze', 'STG_PURCHASES', (SELECT count(*) FROM stg_purchases)
  UNION ALL SELECT 'Gold', 'DIM_CUSTOMERS', (SELECT count(*) FROM dim_customers)
  UNION ALL SELECT 'Gold', 'FCT_SALES', (SELECT count(*) FROM fct_sales))
ORDER BY layer, table_name"""),

    "land_events": _with(PARSED + """,
docs AS (SELECT raw_data, json_extract_string(doc, '$.event_id') AS event_id,
  json_extract_string(doc, '$.event_type') AS event_type,
  json_extract_string(doc, '$.timestamp') AS ts_text FROM parsed WHERE doc IS NOT NULL),
typed AS (SELECT *, """ + _typed("ts_text", "timestamp") + """ AS ts FROM docs)""",
        f"""SELECT event_id, event_type, ts AS timestamp, raw_data, {NOW} AS created_at,
  CAST(ts AS DATE) AS event_date
FROM typed WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL"""),

    "bronze_customers": _with(BRONZE, "SELECT * FROM stg_customers"),
    "bronze_purchases": _with(BRONZE, "SELECT * FROM stg_purchases"),

    "quarantine_bad_events": _with(BRONZE + """,
checks AS (
  SELECT q.event_id, q.event_type, q.created_at, q.doc IS NULL AS unparsed,
    json_extract_string(q.doc, '$.event_type') AS doc_type,
    json_extract_string(q.doc, '$.customer_id') AS doc_customer,
    c.bad AS cust_bad,
    (p.bad OR p.event_id IS NULL OR p.order_id IS NULL) AS purch_bad
  FROM parsed q
  LEFT JOIN cust_typed c ON c.rid = q.rid
  LEFT JOIN purch_typed p ON p.rid = q.rid
),
reasons AS (
  SELECT event_id, event_type, created_at,
    CASE WHEN unparsed THEN 'unparseable_json'
         WHEN doc_type IS DISTINCT FROM event_type THEN 'type_mismatch'
         WHEN event_type IN ('purchase', 'customer_profile') AND doc_customer IS NULL
           THEN 'missing_customer_id'
         WHEN event_type = 'customer_profile' AND cust_bad THEN 'bad_value'
         WHEN event_type = 'purchase' AND purch_bad THEN 'bad_value' END AS reason
  FROM checks
)""", "SELECT * FROM reasons WHERE reason IS NOT NULL"),

    "refresh_dim_customers": _with(GOLD, "SELECT * FROM dim_customers"),
    "refresh_fct_sales": _with(GOLD, "SELECT * FROM fct_sales"),

    "segment_profile": _with(GOLD, """SELECT customer_segment, count(*) AS customer_count, avg(age) AS avg_age,
  avg(annual_income) AS avg_income, avg(total_orders) AS avg_orders, avg(avg_order_value) AS avg_order_value,
  avg(churn_probability) AS avg_churn
FROM dim_customers GROUP BY customer_segment ORDER BY customer_count DESC, customer_segment NULLS LAST"""),

    "id_cohorts": _with(GOLD, """SELECT substr(customer_id, 6, 10) AS cohort, count(*) AS customers
FROM dim_customers GROUP BY 1"""),

    "at_risk_customers": _with(GOLD, """SELECT row_number() OVER (ORDER BY total_spent DESC, customer_id) AS rank,
  customer_id, customer_segment, total_spent, churn_probability, engagement_level,
  customer_tenure_days AS days_since_last_purchase
FROM dim_customers
WHERE customer_segment = 'premium' AND churn_probability > 0.5 AND total_spent > 1000
ORDER BY total_spent DESC, customer_id LIMIT 20"""),

    "value_at_risk": _with(GOLD + """,
top AS (SELECT total_spent FROM dim_customers
  WHERE customer_segment = 'premium' AND churn_probability > 0.5 AND total_spent > 1000
  ORDER BY total_spent DESC, customer_id LIMIT 20)""",
        "SELECT count(*) AS customers, COALESCE(sum(total_spent), 0) AS value_at_risk FROM top"),

    "churn_score": _with(GOLD, f"""SELECT d.customer_id, d.customer_segment, {CHURN_SCORE} AS churn_score
FROM dim_customers d LEFT JOIN customer_segments s ON d.customer_segment = s.segment_name"""),

    "customer_features": _with(GOLD, """SELECT customer_id, customer_segment, age, annual_income, total_orders,
  total_spent, avg_order_value, customer_tenure_days, churn_probability,
  CAST(COALESCE(preferred_sales_channel = 'web', false) AS INTEGER) AS is_web,
  CAST(COALESCE(preferred_sales_channel = 'mobile', false) AS INTEGER) AS is_mobile,
  CAST(COALESCE(engagement_level = 'Highly Engaged', false) AS INTEGER) AS is_highly_engaged
FROM dim_customers
WHERE total_orders > 0 AND customer_segment IS NOT NULL AND age IS NOT NULL"""),

    "customer_lookup": _with(GOLD, """SELECT p.customer_id, p.customer_segment,
  COALESCE(p.total_orders, 0) AS total_orders, COALESCE(p.avg_order_value, 0) AS avg_order_value,
  COALESCE(p.lifetime_value, 0) AS lifetime_value, p.churn_probability, s.customer_type, s.last_activity_date
FROM latest_profiles p LEFT JOIN customer_status s ON p.customer_id = s.customer_id
WHERE CASE WHEN s.customer_id IS NOT NULL THEN s.is_active_in_generator
           ELSE p.customer_id LIKE 'CUST_10%' END"""),

    "active_customers": _with(BRONZE + """,
seg AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
    ORDER BY last_profile_update DESC NULLS LAST, event_id DESC NULLS LAST) AS rn
  FROM stg_customers WHERE customer_segment = 'premium') WHERE rn = 1)""",
        """SELECT p.customer_id, p.customer_segment, p.last_profile_update, p.age, p.annual_income, p.total_orders
FROM seg p LEFT JOIN customer_status s ON p.customer_id = s.customer_id
WHERE p.customer_id LIKE 'CUST_10%' OR COALESCE(s.is_active_in_generator, false) OR s.customer_id IS NULL"""),

    "customer_360": _with(GOLD + """,
totals AS (SELECT customer_id, count(*) AS n, COALESCE(sum(final_total), 0) AS spend,
  max(purchase_timestamp) AS last_ts FROM fct_sales GROUP BY customer_id)""",
        f"""SELECT d.customer_id, d.customer_segment, d.value_segment, d.loyalty_tier, {CHURN_SCORE} AS churn_score,
  COALESCE(t.n, 0) AS purchase_orders, COALESCE(t.spend, 0) AS purchase_spend,
  t.last_ts AS last_purchase_date, st.customer_type, st.is_active_in_generator AS is_active
FROM dim_customers d
LEFT JOIN customer_segments s ON d.customer_segment = s.segment_name
LEFT JOIN totals t ON d.customer_id = t.customer_id
LEFT JOIN customer_status st ON d.customer_id = st.customer_id"""),

    "upsert_customer_status": _with(STATUS_MERGE, "SELECT * FROM merged"),

    "classify_customer_type": f"""SELECT customer_id, customer_type AS stored_type, {DERIVED_TYPE} AS derived_type,
  COALESCE(customer_type = {DERIVED_TYPE}, false) AS matches
FROM customer_status""",

    "lifecycle_counts": """SELECT count(*) FILTER (WHERE customer_type = 'CORE_LOYAL') AS core_customers,
  count(*) FILTER (WHERE customer_type = 'SLIDING_WINDOW' AND is_active_in_generator) AS active_sliding,
  count(*) FILTER (WHERE customer_type = 'SLIDING_WINDOW' AND NOT is_active_in_generator) AS inactive_sliding
FROM customer_status""",

    "active_as_of": """WITH dates AS (
  SELECT CAST(d AS DATE) AS as_of_date FROM generate_series(DATE '2023-01-01', DATE '2025-12-01',
    INTERVAL 1 MONTH) t(d)),
types AS (SELECT DISTINCT customer_type FROM customer_status)
SELECT d.as_of_date, t.customer_type,
  (SELECT count(*) FROM customer_status s WHERE s.customer_type IS NOT DISTINCT FROM t.customer_type
     AND CAST(s.created_at AS DATE) <= d.as_of_date
     AND (s.churn_date IS NULL OR CAST(s.churn_date AS DATE) > d.as_of_date)) AS active_customers
FROM dates d, types t""",

    "update_segment_config": f"""SELECT segment_name, weight,
  CASE WHEN segment_name = 'premium' THEN 200.0 ELSE avg_order_value END AS avg_order_value,
  purchase_frequency, description, created_at,
  CASE WHEN segment_name = 'premium' THEN {NOW} ELSE updated_at END AS updated_at
FROM customer_segments""",

    "load_reviews": _with(ACCEPTED_REVIEWS, "SELECT * FROM accepted_reviews"),

    "review_summary": _with(ACCEPTED_REVIEWS, """SELECT count(*) AS review_count,
  CAST(round(CAST(sum(rating) AS DECIMAL(38, 10)) / count(rating), 2) AS DOUBLE) AS avg_rating
FROM accepted_reviews"""),

    "review_rating_by_category": _with(ACCEPTED_REVIEWS, """SELECT review_category, count(*) AS reviews,
  avg(rating) AS avg_rating, count(*) FILTER (WHERE rating IN (1, 2)) / count(*) AS low_share,
  count(*) FILTER (WHERE verified_purchase) / count(*) AS verified_share
FROM accepted_reviews GROUP BY review_category"""),

    "compare_runs": """WITH ends AS (
  SELECT (SELECT run_id FROM generation_runs ORDER BY run_timestamp, run_id LIMIT 1) AS id1,
         (SELECT run_id FROM generation_runs ORDER BY run_timestamp DESC, run_id DESC LIMIT 1) AS id2),
r1 AS (SELECT g.* FROM generation_runs g, ends WHERE g.run_id = ends.id1),
r2 AS (SELECT g.* FROM generation_runs g, ends WHERE g.run_id = ends.id2)
SELECT 'Run Info' AS component, 'INFO' AS status,
  'Run 1: ' || strftime(r1.run_timestamp, '%Y-%m-%d %H:%M:%S.%f') || ' | Run 2: '
    || strftime(r2.run_timestamp, '%Y-%m-%d %H:%M:%S.%f') AS details
FROM r1, r2
UNION ALL
SELECT c.component,
  CASE WHEN c.a IS NOT NULL AND c.b IS NOT NULL AND c.a = c.b THEN 'UNCHANGED' ELSE 'CHANGED' END,
  CASE WHEN c.a IS NOT NULL AND c.b IS NOT NULL AND c.a = c.b THEN 'No changes detected'
       WHEN c.a IS NOT NULL AND c.b IS NOT NULL THEN 'Checksum changed: ' || c.a || ' → ' || c.b END
FROM (SELECT 'Customer Segments' AS component, r1.customer_segments_checksum AS a,
        r2.customer_segments_checksum AS b FROM r1, r2
      UNION ALL SELECT 'Product Categories', r1.product_categories_checksum, r2.product_categories_checksum
        FROM r1, r2
      UNION ALL SELECT 'Generation Parameters', r1.generation_parameters_checksum,
        r2.generation_parameters_checksum FROM r1, r2) c""",

    "run_snapshot": """WITH last AS (SELECT * FROM generation_runs ORDER BY run_timestamp DESC, run_id DESC LIMIT 1)
SELECT 'Customer Segments' AS component_name, customer_segments_snapshot AS data_snapshot FROM last
UNION ALL SELECT 'Product Categories', product_categories_snapshot FROM last
UNION ALL SELECT 'Marketing Channels', marketing_channels_snapshot FROM last
UNION ALL SELECT 'Warehouses', warehouses_snapshot FROM last
UNION ALL SELECT 'Generation Parameters', generation_parameters_snapshot FROM last""",

    "audit_history": """WITH w AS (
  SELECT *, row_number() OVER (ORDER BY run_timestamp, run_id) AS pos,
    lag(customer_segments_checksum) OVER o AS p1, lag(product_categories_checksum) OVER o AS p2,
    lag(marketing_channels_checksum) OVER o AS p3, lag(warehouses_checksum) OVER o AS p4,
    lag(generation_parameters_checksum) OVER o AS p5, lag(customer_lifecycle_checksum) OVER o AS p6
  FROM generation_runs WINDOW o AS (ORDER BY run_timestamp, run_id))
SELECT run_id, run_timestamp, execution_status, events_generated, execution_time_seconds,
  CASE WHEN pos = 1 THEN NULL WHEN customer_segments_checksum IS NULL OR p1 IS NULL THEN true
       ELSE customer_segments_checksum <> p1 END AS customer_segments_changed,
  CASE WHEN pos = 1 THEN NULL WHEN product_categories_checksum IS NULL OR p2 IS NULL THEN true
       ELSE product_categories_checksum <> p2 END AS product_categories_changed,
  CASE WHEN pos = 1 THEN NULL WHEN marketing_channels_checksum IS NULL OR p3 IS NULL THEN true
       ELSE marketing_channels_checksum <> p3 END AS marketing_channels_changed,
  CASE WHEN pos = 1 THEN NULL WHEN warehouses_checksum IS NULL OR p4 IS NULL THEN true
       ELSE warehouses_checksum <> p4 END AS warehouses_changed,
  CASE WHEN pos = 1 THEN NULL WHEN generation_parameters_checksum IS NULL OR p5 IS NULL THEN true
       ELSE generation_parameters_checksum <> p5 END AS generation_parameters_changed,
  CASE WHEN pos = 1 THEN NULL WHEN customer_lifecycle_checksum IS NULL OR p6 IS NULL THEN true
       ELSE customer_lifecycle_checksum <> p6 END AS customer_lifecycle_changed
FROM w ORDER BY run_timestamp DESC, run_id DESC LIMIT 20""",

    "reprice_purchases": _with(BRONZE + """,
d AS (SELECT event_id, final_total AS stated_final_total,
  CAST(unit_price AS DECIMAL(20,6)) AS p, CAST(quantity AS DECIMAL(20,0)) AS q,
  COALESCE(CAST(discount_amount AS DECIMAL(20,6)), 0) AS disc,
  COALESCE(CAST(shipping_cost AS DECIMAL(20,6)), 0) AS ship FROM stg_purchases),
s AS (SELECT *, round(p * q, 2) AS sub FROM d),
t AS (SELECT *, round((sub - disc) * 0.08, 2) AS tax FROM s)""",
        """SELECT event_id, CAST(sub AS DOUBLE) AS subtotal, CAST(tax AS DOUBLE) AS tax_amount,
  CAST(round(sub - disc + tax + ship, 2) AS DOUBLE) AS final_total, stated_final_total,
  COALESCE(sub IS NULL OR stated_final_total IS NULL
    OR abs(round(sub - disc + tax + ship, 2) - CAST(stated_final_total AS DECIMAL(18,6))) > 0.01, true) AS mismatch
FROM t"""),

    "trailing_history": _with(GOLD + """,
daily AS (SELECT purchase_date, sum(final_total) AS revenue FROM fct_sales
  WHERE purchase_date IS NOT NULL GROUP BY purchase_date)""",
        """SELECT purchase_date, revenue FROM daily
WHERE purchase_date >= (SELECT max(purchase_date) FROM daily) - INTERVAL 1000 DAY"""),

    "file_catalog": """SELECT path, relative_path, length, modification_time FROM image_catalog
WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^.*\\.jpg$')""",

    "image_duplicate_files": """WITH d AS (SELECT path, md5(content) AS content_md5, octet_length(content) AS len
  FROM image_catalog WHERE octet_length(content) > 0),
g AS (SELECT content_md5, len, count(*) AS copies, min(path) AS first FROM d GROUP BY ALL HAVING count(*) >= 2)
SELECT d.path, d.content_md5, g.copies, d.path = g.first AS is_first FROM d JOIN g USING (content_md5, len)""",

    "stream_new_events": "SELECT event_id, event_type, timestamp, raw_data, created_at FROM raw_events",

    "stream_raw_to_bronze": _with(BRONZE, """SELECT 'stg_customers' AS table_name, count(*) AS rows
FROM stg_customers UNION ALL SELECT 'stg_purchases', count(*) FROM stg_purchases"""),

    "stream_customer_state": _with(BRONZE, """SELECT customer_id, count(*) AS total_orders,
  COALESCE(sum(final_total), 0) AS total_spent, max(purchase_timestamp) AS last_purchase_timestamp
FROM stg_purchases GROUP BY customer_id"""),

    "incremental_fct_refresh": _with(BATCHES + ",\n" + _bronze_over("raw_b1", "b1") + ",\n"
                                     + _bronze_over("raw_b2", "b2"), """SELECT CAST(1 AS INTEGER) AS batch,
  (SELECT count(*) FROM stg_purchases_b1) AS rows_loaded, CAST(0 AS BIGINT) AS rows_skipped
UNION ALL
SELECT 2,
  (SELECT count(*) FROM stg_purchases_b2 WHERE event_id NOT IN (SELECT event_id FROM stg_purchases_b1)),
  (SELECT count(*) FROM stg_purchases_b2 WHERE event_id IN (SELECT event_id FROM stg_purchases_b1))"""),

    "incremental_dim_refresh": _with(BATCHES + ",\n" + _bronze_over("raw_b1", "b1") + ",\n"
                                     + _bronze_over("raw_b2", "b2") + """,
latest_b1 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
  ORDER BY last_profile_update DESC NULLS LAST, event_id DESC NULLS LAST) AS rn FROM stg_customers_b1) WHERE rn = 1),
latest_b2 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
  ORDER BY last_profile_update DESC NULLS LAST, event_id DESC NULLS LAST) AS rn FROM stg_customers_b2) WHERE rn = 1),
picked AS (SELECT 1 AS batch, * FROM latest_b1
  UNION ALL SELECT 2, * FROM latest_b2 WHERE customer_id NOT IN (SELECT customer_id FROM latest_b1))""",
        """SELECT customer_id, CAST(batch AS INTEGER) AS batch, customer_segment, total_orders, avg_order_value,
  churn_probability,
  CASE WHEN total_orders >= 5 THEN 'Loyal' WHEN total_orders >= 2 THEN 'Repeat' ELSE 'New' END AS loyalty_tier
FROM picked"""),

    "typed_parameters": r"""WITH p AS (
  SELECT *, regexp_replace(parameter_value, '^"(.*)"$', '\1') AS bare FROM generation_parameters)
SELECT parameter_name, parameter_type,
  CASE WHEN parameter_type = 'NUMBER' AND regexp_matches(bare, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
       THEN TRY_CAST(trim(bare) AS DOUBLE) END AS number_value,
  CASE WHEN parameter_type = 'BOOLEAN' THEN lower(bare) IN ('true', '1', 'yes') END AS boolean_value,
  CASE WHEN parameter_type = 'ARRAY' AND json_valid(parameter_value) AND json_type(parameter_value) = 'ARRAY'
       THEN json_extract_string(parameter_value, '$[*]') END AS array_value,
  CASE WHEN parameter_type = 'OBJECT' AND json_valid(parameter_value) AND json_type(parameter_value) = 'OBJECT'
       THEN CAST(json(parameter_value) AS VARCHAR) END AS object_value,
  CASE WHEN parameter_type IS NULL OR parameter_type NOT IN ('NUMBER', 'BOOLEAN', 'ARRAY', 'OBJECT')
       THEN bare END AS string_value
FROM p""",

    "data_quality_summary": _with(BRONZE + """,
flags AS (
  SELECT q.event_type,
    q.doc IS NULL AS unparsed,
    json_extract_string(q.doc, '$.event_type') AS doc_type,
    json_extract_string(q.doc, '$.customer_id') AS doc_customer,
    c.bad AS cust_bad, c.customer_id AS c_customer,
    (p.bad OR p.event_id IS NULL OR p.order_id IS NULL) AS purch_bad,
    p.customer_id AS p_customer, p.event_id AS p_event, p.order_id AS p_order, p.bad AS p_bad
  FROM parsed q
  LEFT JOIN cust_typed c ON c.rid = q.rid
  LEFT JOIN purch_typed p ON p.rid = q.rid
),
marked AS (
  SELECT event_type,
    COALESCE(doc_type = 'customer_profile' AND c_customer IS NOT NULL AND NOT cust_bad, false) AS to_customers,
    COALESCE(doc_type = 'purchase' AND p_event IS NOT NULL AND p_customer IS NOT NULL AND p_order IS NOT NULL
             AND NOT p_bad, false) AS to_purchases,
    CASE WHEN unparsed THEN 'unparseable_json'
         WHEN doc_type IS DISTINCT FROM event_type THEN 'type_mismatch'
         WHEN event_type IN ('purchase', 'customer_profile') AND doc_customer IS NULL THEN 'missing_customer_id'
         WHEN event_type = 'customer_profile' AND cust_bad THEN 'bad_value'
         WHEN event_type = 'purchase' AND purch_bad THEN 'bad_value' END AS reason
  FROM flags
)""", """SELECT event_type, count(*) AS raw_rows,
  count(*) FILTER (WHERE to_customers) AS loaded_customers,
  count(*) FILTER (WHERE to_purchases) AS loaded_purchases,
  count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined,
  count(*) FILTER (WHERE reason = 'unparseable_json') AS unparseable_json,
  count(*) FILTER (WHERE reason = 'type_mismatch') AS type_mismatch,
  count(*) FILTER (WHERE reason = 'missing_customer_id') AS missing_customer_id,
  count(*) FILTER (WHERE reason = 'bad_value') AS bad_value
FROM marked GROUP BY event_type"""),

    "stream_status_merge": _with(STATUS_MERGE, "SELECT * FROM merged"),

    "stream_raw_to_gold": _with(GOLD, """SELECT 'dim_customers' AS table_name, count(*) AS rows FROM dim_customers
UNION ALL SELECT 'fct_sales', count(*) FROM fct_sales"""),
}


def all_queries() -> dict[str, str]:
    return dict(QUERIES)
