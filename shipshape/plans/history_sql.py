"""Reference SQL (DuckDB dialect) for baskets, drill-downs, customer history and restatements."""

from __future__ import annotations

from shipshape.plans.star_sql import STAR_SQL, integer, order_day, pct2, present, ratio2

_ATTRIBUTES = ["customer_segment", "customer_city", "customer_state", "customer_country"]

BOUGHT_TOGETHER_SQL = STAR_SQL + f"""
, items AS (SELECT DISTINCT {integer('raw_order_id')} AS basket, product_id FROM accepted
            WHERE {integer('raw_order_id')} IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM items a JOIN items b ON a.basket = b.basket AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together / a.n AS confidence_ab, orders_together / b.n AS confidence_ba,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT basket) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
"""


def _drill(name: str, measures: list[str], by: list[str], where: str, sets: str) -> str:
    first, second = [*by, "NULL", "NULL"][:2]
    level = f"grouping({first}) + grouping({second})" if by else "0"
    values = ", ".join(f"('{m}', CAST({m} AS DECIMAL(28,2)))" for m in measures)
    return f"""
SELECT '{name}' AS request, level, key_1, key_2, m.measure, m.value
FROM (SELECT CAST({level} AS INTEGER) AS level, CAST({first} AS VARCHAR) AS key_1, CAST({second} AS VARCHAR) AS key_2,
             sum(sales) AS revenue, sum(profit_per_order) AS profit, count(DISTINCT order_id) AS orders,
             count(DISTINCT customer_id) AS customers, {pct2('sum(profit_per_order)', 'sum(sales)')} AS margin_pct,
             {pct2('count(*) FILTER (WHERE late_delivery_risk = 0)', 'count(*)')} AS on_time_pct,
             {pct2('count(*) FILTER (WHERE late_delivery_risk = 1)', 'count(*)')} AS late_pct,
             {ratio2('sum(days_for_shipping_real)', 'count(days_for_shipping_real)')} AS avg_delivery_days,
             {ratio2('sum(sales)', 'count(DISTINCT customer_id)')} AS lifetime_value
      FROM details WHERE {where} {sets}) g, LATERAL (VALUES {values}) m(measure, value)"""


DASHBOARD_DRILLDOWN_SQL = STAR_SQL + f"""
, details AS (SELECT o.*, p.department_name, c.customer_segment, s.shipping_mode, s.late_delivery_risk, s.days_for_shipping_real
              FROM fact_orders o JOIN products p USING (product_id) JOIN customers c USING (customer_id)
              LEFT JOIN shipping_details s USING (order_id))
{_drill('late', ['orders', 'late_pct', 'avg_delivery_days'], ['order_region', 'shipping_mode'],
        "market = 'LATAM'", 'GROUP BY order_region, shipping_mode')}
UNION ALL {_drill('season', ['revenue', 'margin_pct', 'customers', 'lifetime_value'], ['department_name', 'customer_segment'],
                  "substr(year_month, 6, 2) IN ('10', '11', '12')", 'GROUP BY ROLLUP (department_name, customer_segment)')}
UNION ALL {_drill('all', ['revenue', 'profit', 'orders', 'customers', 'margin_pct', 'on_time_pct', 'late_pct',
                          'avg_delivery_days', 'lifetime_value'], [], 'true', 'HAVING count(*) > 0')}
"""

_CLOCK = "regexp_extract({present}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} ([0-9]{{1,2}}:[0-9]{{2}})', 1)"
_ORDERED = present("order_date_dateorders")
_AT = (f"coalesce({order_day(_ORDERED)} + try_cast(nullif({_CLOCK.format(present=_ORDERED)}, '') || ':00' AS TIME), "
       f"CAST({order_day(_ORDERED)} AS TIMESTAMP))")

CUSTOMER_HISTORY_SQL = f"""
WITH l AS (SELECT DISTINCT src_file, src_line, {integer('customer_id')} AS source_customer_id, {_AT} AS placed,
                  {', '.join(f'{present(c)} AS {c}' for c in _ATTRIBUTES)} FROM order_lines),
k AS (SELECT * FROM l WHERE source_customer_id IS NOT NULL AND placed IS NOT NULL),
f AS (SELECT source_customer_id, placed, src_file, src_line,
             {', '.join(f'last_value({c} IGNORE NULLS) OVER w AS {c}' for c in _ATTRIBUTES)}
      FROM k WINDOW w AS (PARTITION BY source_customer_id ORDER BY placed, src_file, src_line)),
t AS (SELECT source_customer_id, placed, count(*) AS lines,
             {', '.join(f'arg_max_null({c}, (src_file, src_line)) AS {c}' for c in _ATTRIBUTES)} FROM f GROUP BY 1, 2),
c AS (SELECT *, row_number() OVER w = 1 OR
             ({', '.join(_ATTRIBUTES)}) IS DISTINCT FROM ({', '.join(f'lag({c}) OVER w' for c in _ATTRIBUTES)}) AS new
      FROM t WINDOW w AS (PARTITION BY source_customer_id ORDER BY placed)),
v AS (SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY source_customer_id ORDER BY placed) AS version FROM c),
g AS (SELECT source_customer_id, CAST(version AS INTEGER) AS version, {', '.join(f'any_value({c}) AS {c}' for c in _ATTRIBUTES)},
             min(placed) AS valid_from, CAST(sum(lines) AS BIGINT) AS lines FROM v GROUP BY 1, 2)
SELECT source_customer_id, version, {', '.join(_ATTRIBUTES)}, valid_from,
       lead(valid_from) OVER (PARTITION BY source_customer_id ORDER BY version) AS valid_to, lines FROM g
"""

MONTH_RESTATEMENT_SQL = STAR_SQL + f"""
, f AS (SELECT o.year_month AS m, strftime(l.received_at, '%Y-%m') AS arrived, o.sales, o.profit_per_order
        FROM fact_orders o JOIN accepted a USING (order_id) JOIN lines l ON (l.src_file, l.src_line) = (a.src_file, a.src_line)
        WHERE o.year_month IS NOT NULL),
months AS (SELECT strftime(range, '%Y-%m') AS as_of FROM range(
             (SELECT strptime(min(m), '%Y-%m') FROM f), (SELECT strptime(max(arrived), '%Y-%m') + INTERVAL 1 DAY FROM f),
             INTERVAL 1 MONTH)),
r AS (SELECT g.m AS order_month, as_of AS as_of_month, count(f.m) AS orders, CAST(sum(f.sales) AS DECIMAL(28,2)) AS revenue,
             CAST(sum(f.profit_per_order) AS DECIMAL(28,2)) AS profit
      FROM (SELECT DISTINCT m FROM f) g JOIN months ON as_of >= g.m LEFT JOIN f ON f.m = g.m AND f.arrived <= as_of GROUP BY 1, 2)
SELECT r.*, {pct2('r.revenue', 'last.revenue')} AS known_pct
FROM r JOIN r last ON last.order_month = r.order_month AND last.as_of_month = (SELECT max(as_of_month) FROM r)
"""

COHORT_RETENTION_SQL = STAR_SQL + f"""
, f AS (SELECT customer_id, year_month AS m, coalesce(sales, 0) AS sales,
               min(year_month) OVER (PARTITION BY customer_id) AS cohort FROM fact_orders WHERE year_month IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS size FROM f GROUP BY 1),
months AS (SELECT strftime(range, '%Y-%m') AS m FROM range(
             (SELECT strptime(min(m), '%Y-%m') FROM f), (SELECT strptime(max(m), '%Y-%m') + INTERVAL 1 DAY FROM f), INTERVAL 1 MONTH)),
g AS (SELECT s.cohort, months.m, size, count(DISTINCT customer_id) AS active, coalesce(sum(sales), 0) AS revenue
      FROM sizes s JOIN months ON months.m >= s.cohort LEFT JOIN f ON f.cohort = s.cohort AND f.m = months.m GROUP BY ALL)
SELECT cohort AS cohort_month,
       CAST(date_diff('month', strptime(cohort, '%Y-%m'), strptime(m, '%Y-%m')) AS INTEGER) AS months_since,
       size AS cohort_size, active AS active_customers, {pct2('active', 'size')} AS retention_pct,
       CAST(revenue AS DECIMAL(28,2)) AS revenue,
       {ratio2('sum(revenue) OVER (PARTITION BY cohort ORDER BY m)', 'size')} AS lifetime_value
FROM g
"""

OVERDUE_SHIPMENTS_SQL = STAR_SQL + f"""
, due AS (SELECT order_item_id, min(order_id) AS order_id, arg_min_null(sales, order_id) AS sales,
                 arg_min({order_day('order_date')} + days_for_shipment_scheduled + 1, order_id) AS due_at
          FROM fact_orders JOIN shipping_details USING (order_id)
          WHERE year_month IS NOT NULL AND days_for_shipment_scheduled IS NOT NULL GROUP BY 1),
r AS (SELECT order_item_id, min(ingested_at) FILTER (
               WHERE days_for_shipping_real IS NOT NULL OR delivery_status = 'Shipping canceled') AS settled_at
      FROM shipment_updates GROUP BY 1)
SELECT order_item_id, order_id, CAST(due_at AS TIMESTAMP) AS due_at, sales, settled_at FROM due JOIN r USING (order_item_id)
WHERE due_at <= (SELECT max(ingested_at) FROM shipment_updates) AND (settled_at IS NULL OR settled_at > due_at)
"""

DISCONTINUE_PRODUCTS_SQL = STAR_SQL + """
, p AS (SELECT product_id, sum(profit_per_order) AS profit FROM fact_orders GROUP BY 1),
t AS (SELECT product_id, ntile(10) OVER (ORDER BY profit DESC NULLS LAST, product_id) AS tier FROM p),
doomed AS (SELECT product_id FROM t WHERE tier >= 8),
lost AS (SELECT product_id, count(DISTINCT customer_id) AS n FROM fact_orders
         WHERE product_id IN (FROM doomed)
           AND customer_id NOT IN (SELECT customer_id FROM fact_orders WHERE product_id NOT IN (FROM doomed)) GROUP BY 1)
SELECT product_id, any_value(product_name) AS product_name, count(*) AS orders_deleted,
       count(s.order_id) AS shipping_deleted, CAST(sum(sales) AS DECIMAL(28,2)) AS revenue_deleted,
       CAST(sum(profit_per_order) AS DECIMAL(28,2)) AS profit_deleted, coalesce(any_value(lost.n), 0) AS customers_lost
FROM fact_orders o JOIN doomed USING (product_id) JOIN products USING (product_id)
LEFT JOIN shipping_details s USING (order_id) LEFT JOIN lost USING (product_id)
GROUP BY product_id
"""
