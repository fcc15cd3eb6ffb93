"""Reference SQL (DuckDB dialect) for the dashboard reports, over ``order_lines``.

Each constant extends the star CTEs of ``star_sql`` with the report's own steps.
"""

from __future__ import annotations

from shipshape.plans.star_sql import (
    CATEGORY_PERFORMANCE_SQL,
    CUSTOMER_ANALYSIS_SQL,
    DELIVERY_PERFORMANCE_SQL,
    EXECUTIVE_KPIS_SQL,
    PRODUCT_SALES_SQL,
    STAR_SQL,
    pct2,
    ratio2,
)


def _body(view_sql: str) -> str:
    """The final SELECT of a view query, to reuse as a CTE."""
    return view_sql[len(STAR_SQL):]


_VIEWS = (
    f", ek AS ({_body(EXECUTIVE_KPIS_SQL)})"
    f", dp AS ({_body(DELIVERY_PERFORMANCE_SQL)})"
    f", ps AS ({_body(PRODUCT_SALES_SQL)})"
    f", ca AS ({_body(CUSTOMER_ANALYSIS_SQL)})"
    f", cp AS ({_body(CATEGORY_PERFORMANCE_SQL)})"
    ", shipped AS (SELECT o.*, s.shipping_mode, s.late_delivery_risk, s.days_for_shipping_real "
    "FROM fact_orders o JOIN shipping_details s USING (order_id))"
    ", fp AS (SELECT o.*, p.category_name, p.department_name FROM fact_orders o JOIN products p USING (product_id))"
)
_BASE = STAR_SQL + _VIEWS

MONTHLY_TREND_SQL = _BASE + f"""
, m AS (
  SELECT year_month, total_revenue AS revenue, total_profit AS profit, on_time_pct,
         CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) AS mn
  FROM ek WHERE year_month IS NOT NULL
), t AS (
  SELECT a.*, (SELECT b.revenue FROM m b WHERE b.mn = a.mn - 1) AS prev_revenue,
         (SELECT max(b.revenue) FROM m b WHERE b.mn <= a.mn) AS peak_revenue,
         (SELECT sum(b.revenue) FROM m b WHERE b.mn BETWEEN a.mn - 2 AND a.mn) AS s3,
         (SELECT count(b.revenue) FROM m b WHERE b.mn BETWEEN a.mn - 2 AND a.mn) AS c3
  FROM m a
)
SELECT year_month, revenue, profit, on_time_pct, CAST(prev_revenue AS DECIMAL(28,2)) AS prev_revenue,
       CAST(revenue - prev_revenue AS DECIMAL(28,2)) AS revenue_change,
       {pct2('revenue - prev_revenue', 'prev_revenue')} AS revenue_change_pct,
       CAST(peak_revenue AS DECIMAL(28,2)) AS peak_revenue,
       {pct2('peak_revenue - revenue', 'peak_revenue')} AS drawdown_pct,
       {ratio2('s3', 'c3')} AS revenue_avg_3m
FROM t ORDER BY year_month
"""

DELIVERY_SPLIT_SQL = _BASE + f"""
, g AS (SELECT delivery_category, count(*) AS shipments, CAST(sum(order_value) AS DECIMAL(28,2)) AS order_value
        FROM dp GROUP BY delivery_category)
SELECT delivery_category, shipments, {pct2('shipments', '(SELECT sum(shipments) FROM g)')} AS share_pct,
       order_value, {pct2('order_value', '(SELECT sum(order_value) FROM g)')} AS value_share_pct
FROM g
"""

SHIPPING_MODE_PERFORMANCE_SQL = _BASE + f"""
, g AS (SELECT shipping_mode, count(*) AS shipments,
          {ratio2('sum(days_for_shipping_real)', 'count(days_for_shipping_real)')} AS avg_real_days,
          {ratio2('sum(days_for_shipment_scheduled)', 'count(days_for_shipment_scheduled)')} AS avg_scheduled_days,
          {pct2('count(*) FILTER (WHERE late_delivery_risk = 1)', 'count(*)')} AS late_rate_pct
        FROM dp GROUP BY shipping_mode)
SELECT shipping_mode, shipments, {pct2('shipments', '(SELECT sum(shipments) FROM g)')} AS volume_share_pct,
       avg_real_days, avg_scheduled_days, late_rate_pct
FROM g
"""

_GEO_LEVEL = """
SELECT '{lvl}' AS level, {lvl} AS area, count(*) AS shipments,
       count(*) FILTER (WHERE late_delivery_risk = 1) AS late, sum(sales) AS s
FROM shipped GROUP BY {lvl}
"""

LATE_BY_GEOGRAPHY_SQL = _BASE + f"""
, g AS ({_GEO_LEVEL.format(lvl='market')} UNION ALL {_GEO_LEVEL.format(lvl='order_region')}
        UNION ALL {_GEO_LEVEL.format(lvl='order_state')})
SELECT level, area, shipments, late, {pct2('late', 'shipments')} AS late_rate_pct,
       {pct2('shipments', '(SELECT count(*) FROM shipped)')} AS volume_share_pct,
       {pct2('s', '(SELECT sum(sales) FROM shipped)')} AS sales_share_pct
FROM g
"""

TOP_PROBLEM_AREAS_SQL = _BASE + f"""
, g AS (SELECT order_region, shipping_mode, count(*) FILTER (WHERE late_delivery_risk = 1) AS late_deliveries,
               count(*) AS shipments FROM shipped GROUP BY order_region, shipping_mode)
SELECT CAST(row_number() OVER (ORDER BY late_deliveries DESC, order_region ASC NULLS LAST,
                               shipping_mode ASC NULLS LAST) AS INTEGER) AS rank,
       order_region, shipping_mode, late_deliveries, shipments,
       {pct2('late_deliveries', 'shipments')} AS late_rate_pct
FROM g ORDER BY rank LIMIT 10
"""


def _mode_cell(value: str, name: str) -> str:
    late = f"count(*) FILTER (WHERE shipping_mode = '{value}' AND late_delivery_risk = 1)"
    rows = f"count(*) FILTER (WHERE shipping_mode = '{value}')"
    return f"{pct2(late, rows)} AS {name}"


LATE_RATE_MATRIX_SQL = _BASE + f"""
SELECT order_region, {_mode_cell('Standard Class', 'standard_class')},
       {_mode_cell('Second Class', 'second_class')}, {_mode_cell('First Class', 'first_class')},
       {_mode_cell('Same Day', 'same_day')}
FROM shipped GROUP BY order_region
"""

DELAY_SEVERITY_SQL = _BASE + f"""
, b AS (SELECT band FROM (VALUES ('on time or early'), ('1 day'), ('2-3 days'), ('4+ days'), ('unknown')) v(band)),
d AS (SELECT CASE WHEN delay_days IS NULL THEN 'unknown' WHEN delay_days <= 0 THEN 'on time or early'
                  WHEN delay_days = 1 THEN '1 day' WHEN delay_days <= 3 THEN '2-3 days' ELSE '4+ days' END AS band
      FROM dp),
g AS (SELECT b.band, count(d.band) AS shipments FROM b LEFT JOIN d USING (band) GROUP BY b.band)
SELECT band, shipments, {pct2('shipments', '(SELECT count(*) FROM dp)')} AS share_pct FROM g
"""

CATEGORY_CONTRIBUTION_SQL = _BASE + f"""
, g AS (SELECT category_name, CAST(sum(sales) AS DECIMAL(28,2)) AS revenue,
               CAST(sum(profit_per_order) AS DECIMAL(28,2)) AS profit FROM fp GROUP BY category_name)
SELECT category_name, revenue, {pct2('revenue', '(SELECT sum(sales) FROM fp)')} AS revenue_share_pct,
       profit, {pct2('profit', 'revenue')} AS margin_pct
FROM g
"""

DEPARTMENT_CONCENTRATION_SQL = _BASE + f"""
, g AS (SELECT department_name, CAST(sum(profit_per_order) AS DECIMAL(28,2)) AS profit FROM fp GROUP BY department_name),
r AS (SELECT *, row_number() OVER (ORDER BY profit DESC NULLS LAST, department_name ASC NULLS LAST) AS rk FROM g)
SELECT department_name, profit, {pct2('profit', '(SELECT sum(profit_per_order) FROM fp)')} AS profit_share_pct,
       CAST(rk AS INTEGER) AS rank,
       {pct2('(SELECT sum(b.profit) FROM r b WHERE b.rk <= r.rk)', '(SELECT sum(profit_per_order) FROM fp)')} AS cumulative_share_pct
FROM r
"""

TOP_CATEGORY_TREND_SQL = _BASE + """
, t AS (SELECT category_name, sum(sales) AS rev FROM fp GROUP BY category_name),
k AS (SELECT category_name, CAST(row_number() OVER (ORDER BY rev DESC NULLS LAST, category_name ASC NULLS LAST) AS INTEGER) AS category_rank
      FROM t ORDER BY category_rank LIMIT 5)
SELECT f.category_name, k.category_rank, f.year_month, CAST(sum(f.sales) AS DECIMAL(28,2)) AS revenue
FROM fp f JOIN k ON f.category_name IS NOT DISTINCT FROM k.category_name
WHERE f.year_month IS NOT NULL
GROUP BY f.category_name, k.category_rank, f.year_month
"""

CATEGORY_MONTH_MATRIX_SQL = _BASE + f"""
, months AS (SELECT DISTINCT year_month FROM fp WHERE year_month IS NOT NULL),
cats AS (SELECT DISTINCT category_name FROM fp),
cells AS (SELECT c.category_name, m.year_month,
                 CAST(coalesce((SELECT sum(f.sales) FROM fp f WHERE f.category_name IS NOT DISTINCT FROM c.category_name
                                AND f.year_month = m.year_month), 0) AS DECIMAL(28,2)) AS revenue
          FROM cats c, months m),
st AS (SELECT category_name, {ratio2('sum(revenue)', 'count(revenue)')} AS category_mean,
              CAST(round(stddev_samp(CAST(revenue AS DOUBLE)), 2) AS DECIMAL(28,2)) AS category_stddev
       FROM cells GROUP BY category_name)
SELECT c.category_name, c.year_month, c.revenue, st.category_mean, st.category_stddev
FROM cells c JOIN st ON c.category_name IS NOT DISTINCT FROM st.category_name
"""

PRODUCT_PROFIT_TIERS_SQL = _BASE + f"""
, t AS (SELECT product_id, total_profit,
               ntile(10) OVER (ORDER BY total_profit DESC NULLS LAST, product_id) AS tier FROM ps),
g AS (SELECT CAST(tier AS INTEGER) AS tier, count(*) AS products,
             CAST(sum(total_profit) AS DECIMAL(28,2)) AS profit,
             count(*) FILTER (WHERE total_profit < 0) AS loss_making FROM t GROUP BY tier)
SELECT tier, products, profit, {pct2('profit', '(SELECT sum(profit) FROM g)')} AS profit_share_pct, loss_making
FROM g
"""

UNDERPERFORMING_PRODUCTS_SQL = _BASE + """
SELECT product_id, product_name, category_name, department_name, total_revenue, total_profit,
       profit_margin_pct
FROM ps WHERE profit_margin_pct < 0
"""

SEGMENT_SUMMARY_SQL = _BASE + f"""
, g AS (SELECT customer_segment, count(*) AS customers, CAST(sum(total_spent) AS DECIMAL(28,2)) AS revenue
        FROM ca GROUP BY customer_segment)
SELECT customer_segment, customers, {pct2('customers', '(SELECT count(*) FROM ca)')} AS customer_share_pct,
       revenue, {pct2('revenue', '(SELECT sum(total_spent) FROM ca)')} AS revenue_share_pct,
       {ratio2('revenue', 'customers')} AS lifetime_value
FROM g
"""

CUSTOMER_GEOGRAPHY_SQL = _BASE + f"""
, g AS (SELECT 'customer_state' AS level, customer_state AS area, count(*) AS customers FROM ca GROUP BY customer_state
        UNION ALL
        SELECT 'customer_country', customer_country, count(*) FROM ca GROUP BY customer_country)
SELECT level, area, customers, {pct2('customers', '(SELECT count(*) FROM ca)')} AS share_pct FROM g
"""

TOP_CUSTOMERS_SQL = _BASE + f"""
, r AS (SELECT *, row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) AS rk FROM ca)
SELECT CAST(rk AS INTEGER) AS rank, customer_id, customer_name, customer_segment, total_orders, total_spent,
       {pct2('total_spent', '(SELECT sum(total_spent) FROM ca)')} AS revenue_share_pct,
       {pct2('(SELECT sum(b.total_spent) FROM r b WHERE b.rk <= r.rk)', '(SELECT sum(total_spent) FROM ca)')} AS cumulative_share_pct
FROM r WHERE rk <= 20
"""

QUARTERLY_SEASONALITY_SQL = _BASE + f"""
, q AS (SELECT CAST(substr(o.year_month, 1, 4) AS INTEGER) AS order_year,
               CAST((CAST(substr(o.year_month, 6, 2) AS INTEGER) - 1) // 3 + 1 AS INTEGER) AS quarter,
               CAST(sum(o.sales) AS DECIMAL(28,2)) AS revenue,
               {pct2('count(*) FILTER (WHERE s.late_delivery_risk = 1)', 'count(*)')} AS late_rate_pct
        FROM fact_orders o LEFT JOIN shipping_details s USING (order_id)
        WHERE o.year_month IS NOT NULL GROUP BY 1, 2),
m AS (SELECT a.*, (SELECT avg(b.revenue) FROM q b WHERE b.order_year = a.order_year AND b.quarter <> a.quarter) AS mean_other,
             (SELECT sum(b.revenue) FROM q b WHERE b.order_year = a.order_year AND b.quarter <> a.quarter) AS sum_other,
             (SELECT count(b.revenue) FROM q b WHERE b.order_year = a.order_year AND b.quarter <> a.quarter) AS n_other
      FROM q a)
SELECT order_year, quarter, revenue, late_rate_pct,
       CASE WHEN n_other > 0 THEN {pct2('revenue * n_other - sum_other', 'sum_other')} END AS uplift_pct
FROM m
"""

MEASURES_DRILLDOWN_SQL = _BASE + f"""
, f AS (SELECT o.order_id, o.customer_id, o.market, o.sales, o.profit_per_order,
               CAST(substr(o.year_month, 1, 4) AS INTEGER) AS order_year, s.late_delivery_risk,
               s.days_for_shipping_real
        FROM fact_orders o LEFT JOIN shipping_details s USING (order_id) WHERE o.year_month IS NOT NULL),
g AS (SELECT market, order_year, CAST(grouping(market) + grouping(order_year) AS INTEGER) AS level,
             CAST(sum(sales) AS DECIMAL(28,2)) AS revenue, CAST(sum(profit_per_order) AS DECIMAL(28,2)) AS profit,
             count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
             {pct2('sum(profit_per_order)', 'sum(sales)')} AS margin_pct,
             {pct2('count(*) FILTER (WHERE late_delivery_risk = 0)', 'count(*)')} AS on_time_pct,
             {pct2('count(*) FILTER (WHERE late_delivery_risk = 1)', 'count(*)')} AS late_pct,
             {ratio2('sum(days_for_shipping_real)', 'count(days_for_shipping_real)')} AS avg_delivery_days
      FROM f GROUP BY ROLLUP (market, order_year))
SELECT market, order_year, level, revenue, profit, orders, customers, margin_pct, on_time_pct, late_pct,
       avg_delivery_days, {ratio2('revenue', 'customers')} AS lifetime_value
FROM g
"""
