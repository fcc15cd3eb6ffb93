"""Reference SQL (DuckDB dialect) for the RFM scores, over ``order_lines``."""

from shipshape.plans.reports_sql import _BASE
from shipshape.plans.star_sql import pct2, ratio2, trimmed

RFM_SCORES_SQL = _BASE + """
, b AS (SELECT customer_id, CAST(date_diff('day', last_order_day, (SELECT max(last_order_day) FROM ca)) AS INTEGER)
               AS recency_days, total_orders AS frequency,
               coalesce(total_spent, CAST(0 AS DECIMAL(28,2))) AS monetary
        FROM ca WHERE last_order_day IS NOT NULL),
s AS (SELECT *, CAST(6 - ntile(5) OVER (ORDER BY recency_days, customer_id) AS INTEGER) AS r_score,
             CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, customer_id) AS INTEGER) AS f_score,
             CAST(6 - ntile(5) OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS m_score
      FROM b)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score * 100 + f_score * 10 + m_score AS INTEGER) AS rfm
FROM s
"""

ORDER_BASKETS_SQL = _BASE + f"""
, b AS (SELECT {trimmed('a.raw_order_id')} AS source_order_id, a.qty, a.sales, s.late_delivery_risk
        FROM accepted a LEFT JOIN shipping_details s USING (order_id))
SELECT source_order_id, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(sales) AS DECIMAL(28,2)) AS basket_value,
       count(*) FILTER (WHERE late_delivery_risk = 1) AS late_lines,
       count(*) FILTER (WHERE late_delivery_risk = 1) = count(*) AS all_late
FROM b WHERE source_order_id IS NOT NULL GROUP BY source_order_id
"""

SHIPPING_MODE_PROMISE_GAP_SQL = _BASE + f"""
, d AS (SELECT dp.shipping_mode, o.year_month, dp.delay_days FROM dp JOIN fact_orders o USING (order_id)
        WHERE o.year_month IS NOT NULL)
SELECT shipping_mode, year_month, count(*) AS shipments,
       {ratio2('sum(delay_days)', 'count(delay_days)')} AS mean_delay_days,
       {pct2('count(*) FILTER (WHERE delay_days > 0)', 'count(delay_days)')} AS beyond_promise_pct
FROM d GROUP BY shipping_mode, year_month
"""

CUSTOMER_RECENCY_ALERTS_SQL = _BASE + """
, m AS (SELECT max(last_order_day) AS latest FROM ca)
SELECT customer_id, customer_name, customer_segment, last_order_day,
       CAST(date_diff('day', last_order_day, (SELECT latest FROM m)) AS INTEGER) AS days_since_last_order,
       total_orders, total_spent
FROM ca WHERE last_order_day IS NOT NULL AND date_diff('day', last_order_day, (SELECT latest FROM m)) > 90
"""
