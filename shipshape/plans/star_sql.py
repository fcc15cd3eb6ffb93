"""Reference SQL (DuckDB dialect) that derives the star and its views from ``order_lines``.

Written independently of the DataFrame code as a second statement of the same
rules, so tests can compare the two. Each constant is a complete query over the
staged export registered as ``order_lines``. The star CTEs name the fact
``fact_orders``.
"""

from __future__ import annotations

from shipshape.schema import EXPORT_COLUMNS, MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
# Unicode white space code points (see functions.cleaning).
_WS_CODES = [9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
_WS = " || ".join(f"chr({c})" for c in _WS_CODES)
_NUM = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_MDY = r"^(\d{1,2})/(\d{1,2})/(\d{4})"


def present(c: str) -> str:
    return f"(CASE WHEN NOT ({c} IS NULL OR {c} IN ({_TOKENS})) THEN {c} END)"


def trimmed(c: str) -> str:
    return f"trim({present(c)}, {_WS})"


def decimal(c: str) -> str:
    t = trimmed(c)
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DECIMAL(38,18)) END)"


def integer(c: str, typ: str = "BIGINT") -> str:
    return f"TRY_CAST(trunc({decimal(c)}) AS {typ})"


def money(c: str) -> str:
    return f"TRY_CAST(round({decimal(c)}, 2) AS DECIMAL(18,2))"


def double(c: str) -> str:
    t = trimmed(c)
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END)"


def product_key(c: str) -> str:
    t = trimmed(c)
    return f"(CASE WHEN {t} <> '' AND {t} <> 'nan' THEN {t} END)"


def order_day(c: str) -> str:
    parts = [f"regexp_extract({c}, '{_MDY}', {i})" for i in (3, 1, 2)]
    text = f"{parts[0]} || '-' || lpad({parts[1]}, 2, '0') || '-' || lpad({parts[2]}, 2, '0')"
    return f"CAST(try_strptime({text}, '%Y-%m-%d') AS DATE)"


def year_month(c: str) -> str:
    return f"strftime({order_day(c)}, '%Y-%m')"


def ratio2(n: str, d: str) -> str:
    nn = f"CAST(({n}) * 100 AS HUGEINT)"
    dd = f"CAST(({d}) * 100 AS HUGEINT)"
    q = f"((200 * abs({nn}) + abs({dd})) // (2 * abs({dd})))"
    signed = f"(CASE WHEN ({nn} < 0) <> ({dd} < 0) THEN -{q} ELSE {q} END)"
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL "
            f"ELSE CAST(CAST({signed} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(28,2)) END)")


def pct2(n: str, d: str) -> str:
    return ratio2(f"({n}) * 100", d)


def first(c: str) -> str:
    return f"arg_min({c}, (src_file, src_line)) FILTER (WHERE {c} IS NOT NULL) AS {c}"


_CUST_TEXT = ["customer_fname", "customer_lname", "customer_email", "customer_segment",
              "customer_city", "customer_state", "customer_country", "customer_zipcode",
              "customer_street"]
_CUST = _CUST_TEXT + ["latitude", "longitude"]
_PROD = ["product_card_id", "category_name", "department_name", "product_price",
         "product_description", "product_image", "product_status"]
_RAW = ", ".join(f"l.{c} AS raw_{c}" for c in EXPORT_COLUMNS)

STAR_SQL = f"""
WITH
lines AS (
  SELECT * EXCLUDE (_k) FROM (
    SELECT *, row_number() OVER (PARTITION BY src_file, src_line) AS _k FROM order_lines) WHERE _k = 1
),
cust_lines AS (
  SELECT {integer('customer_id')} AS source_customer_id,
         {', '.join(present(c) + ' AS ' + c for c in _CUST)}, src_file, src_line
  FROM order_lines
),
cust_first AS (
  SELECT source_customer_id, {', '.join(first(c) for c in _CUST)}
  FROM cust_lines WHERE source_customer_id IS NOT NULL GROUP BY source_customer_id
),
customers AS (
  SELECT row_number() OVER (ORDER BY source_customer_id) AS customer_id, source_customer_id,
         coalesce(customer_fname, '') AS customer_fname, coalesce(customer_lname, '') AS customer_lname,
         coalesce(customer_email, 'customer_' || CAST(source_customer_id AS VARCHAR) || '@placeholder.com') AS customer_email,
         customer_segment, customer_city, customer_state, customer_country, customer_zipcode,
         customer_street, {double('latitude')} AS latitude, {double('longitude')} AS longitude
  FROM cust_first
),
prod_lines AS (
  SELECT {product_key('product_name')} AS product_name,
         {', '.join(present(c) + ' AS ' + c for c in _PROD)}, src_file, src_line
  FROM order_lines
),
prod_first AS (
  SELECT product_name, {', '.join(first(c) for c in _PROD)}
  FROM prod_lines WHERE product_name IS NOT NULL GROUP BY product_name
),
prod_cand AS (
  SELECT product_name, {integer('product_card_id', 'INTEGER')} AS product_card_id, category_name,
         department_name, {money('product_price')} AS product_price, product_description,
         product_image, {integer('product_status', 'INTEGER')} AS product_status
  FROM prod_first
),
products AS (
  SELECT row_number() OVER (ORDER BY product_name) AS product_id, *
  FROM prod_cand
  WHERE NOT (coalesce(product_price < 0, false) OR coalesce(product_status NOT IN (0, 1), false))
),
cand AS (
  SELECT l.src_file, l.src_line, c.customer_id, p.product_id,
         {integer('l.order_item_id')} AS item_id, {present('l.order_date_dateorders')} AS odate,
         {integer('l.order_item_quantity', 'INTEGER')} AS qty,
         {money('l.sales_per_customer')} AS sales, {money('l.order_item_discount')} AS discount,
         {money('l.order_profit_per_order')} AS profit, {_RAW}
  FROM lines l
  LEFT JOIN customers c ON c.source_customer_id = {integer('l.customer_id')}
  LEFT JOIN products p ON p.product_name = {product_key('l.product_name')}
),
cand_reason AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN 'no_customer'
                 WHEN product_id IS NULL THEN 'no_product'
                 WHEN item_id IS NULL OR odate IS NULL OR coalesce(qty <= 0, false)
                      OR coalesce(sales < 0, false) THEN 'error' END AS reason
  FROM cand
),
accepted AS (
  SELECT row_number() OVER (ORDER BY src_file, src_line) AS order_id, *
  FROM cand_reason WHERE reason IS NULL
),
fact_orders AS (
  SELECT order_id, item_id AS order_item_id, customer_id, product_id,
         raw_order_date_dateorders AS order_date, raw_order_date_dateorders AS order_date_dateorders,
         {year_month('raw_order_date_dateorders')} AS year_month, qty AS order_quantity, sales,
         discount, profit AS profit_per_order, raw_order_status AS order_status, raw_market AS market,
         raw_order_region AS order_region, raw_order_country AS order_country,
         raw_order_city AS order_city, raw_order_state AS order_state, raw_order_zipcode AS order_zipcode
  FROM accepted
),
ship_cand AS (
  SELECT src_file, src_line, order_id, raw_shipping_date_dateorders AS shipping_date,
         raw_shipping_mode AS shipping_mode,
         {integer('raw_days_for_shipping_real', 'INTEGER')} AS days_for_shipping_real,
         {integer('raw_days_for_shipment_scheduled', 'INTEGER')} AS days_for_shipment_scheduled,
         raw_delivery_status AS delivery_status,
         {integer('raw_late_delivery_risk', 'INTEGER')} AS late_delivery_risk
  FROM accepted
),
ship_reason AS (
  SELECT *, CASE WHEN coalesce(days_for_shipping_real < 0, false)
                   OR coalesce(days_for_shipment_scheduled < 0, false)
                   OR coalesce(late_delivery_risk NOT IN (0, 1), false) THEN 'error' END AS reason
  FROM ship_cand
),
shipping_details AS (
  SELECT row_number() OVER (ORDER BY order_id) AS shipping_id, order_id, shipping_date,
         shipping_mode, days_for_shipping_real, days_for_shipment_scheduled, delivery_status,
         late_delivery_risk
  FROM ship_reason WHERE reason IS NULL
),
rejected_lines AS (
  SELECT 'orders' AS table_name, src_file, src_line, reason FROM cand_reason WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'shipping_details', src_file, src_line, 'no_order' FROM cand_reason WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'shipping_details', src_file, src_line, 'error' FROM ship_reason WHERE reason IS NOT NULL
)
"""


def _late(v: int) -> str:
    return f"count(*) FILTER (WHERE s.late_delivery_risk = {v})"


CUSTOMER_DIMENSION_SQL = STAR_SQL + "SELECT * FROM customers"

PRODUCT_DIMENSION_SQL = STAR_SQL + "SELECT * FROM products"

ORDER_FACT_SQL = STAR_SQL + "SELECT * FROM fact_orders"

SHIPPING_FACT_SQL = STAR_SQL + "SELECT * FROM shipping_details"

REJECTED_LINES_SQL = STAR_SQL + "SELECT * FROM rejected_lines"

SKIP_SUMMARY_SQL = STAR_SQL + """
SELECT table_name, reason, count(*) AS row_count FROM rejected_lines GROUP BY table_name, reason
"""

TABLE_COUNTS_SQL = STAR_SQL + """
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS row_count
UNION ALL SELECT 'products', (SELECT count(*) FROM products)
UNION ALL SELECT 'orders', (SELECT count(*) FROM fact_orders)
UNION ALL SELECT 'shipping_details', (SELECT count(*) FROM shipping_details)
"""

BUILD_STAR_SQL = STAR_SQL + """
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS row_count, 0::BIGINT AS rejected_count
UNION ALL SELECT 'products', (SELECT count(*) FROM products),
  (SELECT count(*) FROM prod_cand) - (SELECT count(*) FROM products)
UNION ALL SELECT 'orders', (SELECT count(*) FROM fact_orders),
  (SELECT count(*) FROM rejected_lines WHERE table_name = 'orders')
UNION ALL SELECT 'shipping_details', (SELECT count(*) FROM shipping_details),
  (SELECT count(*) FROM rejected_lines WHERE table_name = 'shipping_details')
"""

BUSINESS_METRICS_SQL = STAR_SQL + f"""
SELECT count(DISTINCT order_id) AS total_orders, CAST(sum(sales) AS DECIMAL(28,2)) AS total_revenue,
       {ratio2('sum(sales)', 'count(sales)')} AS avg_order_value,
       CAST(sum(order_quantity) AS BIGINT) AS total_units
FROM fact_orders
"""

DELIVERY_METRICS_SQL = STAR_SQL + f"""
SELECT CASE WHEN count(*) > 0 THEN {_late(1)} END AS late_deliveries,
       CASE WHEN count(*) > 0 THEN {_late(0)} END AS on_time_deliveries,
       {pct2(_late(0), 'count(*)')} AS on_time_pct
FROM shipping_details s
"""

EXECUTIVE_KPIS_SQL = STAR_SQL + f"""
SELECT o.year_month, count(DISTINCT o.order_id) AS total_orders,
       count(DISTINCT o.customer_id) AS unique_customers,
       CAST(sum(o.order_quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(o.sales) AS DECIMAL(28,2)) AS total_revenue,
       CAST(sum(o.profit_per_order) AS DECIMAL(28,2)) AS total_profit,
       {ratio2('sum(o.sales)', 'count(o.sales)')} AS avg_order_value,
       {pct2('sum(o.profit_per_order)', 'sum(o.sales)')} AS profit_margin_pct,
       {_late(1)} AS late_deliveries,
       {pct2(_late(0), 'count(*)')} AS on_time_pct
FROM fact_orders o LEFT JOIN shipping_details s USING (order_id)
WHERE o.order_date IS NOT NULL AND o.order_date <> ''
GROUP BY o.year_month ORDER BY o.year_month NULLS LAST
"""

DELIVERY_PERFORMANCE_SQL = STAR_SQL + """
SELECT o.order_id, o.order_date, o.market, o.order_region, o.order_country, s.shipping_mode,
       s.delivery_status, s.days_for_shipping_real, s.days_for_shipment_scheduled,
       CAST(s.days_for_shipping_real - s.days_for_shipment_scheduled AS INTEGER) AS delay_days,
       s.late_delivery_risk,
       CASE WHEN s.late_delivery_risk = 1 THEN 'Late' ELSE 'On Time' END AS delivery_category,
       o.sales AS order_value
FROM fact_orders o JOIN shipping_details s USING (order_id)
"""

PRODUCT_SALES_SQL = STAR_SQL + f"""
SELECT p.product_id, p.product_name, p.category_name, p.department_name, p.product_price,
       count(*) AS order_count, CAST(sum(o.order_quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(o.sales) AS DECIMAL(28,2)) AS total_revenue,
       CAST(sum(o.profit_per_order) AS DECIMAL(28,2)) AS total_profit,
       {ratio2('sum(o.sales)', 'count(o.sales)')} AS avg_sale_value,
       {pct2('sum(o.profit_per_order)', 'sum(o.sales)')} AS profit_margin_pct
FROM fact_orders o JOIN products p USING (product_id)
GROUP BY p.product_id, p.product_name, p.category_name, p.department_name, p.product_price
"""

CUSTOMER_ANALYSIS_SQL = STAR_SQL + f"""
SELECT c.customer_id, c.customer_fname || ' ' || c.customer_lname AS customer_name,
       c.customer_segment, c.customer_city, c.customer_state, c.customer_country,
       count(*) AS total_orders, CAST(sum(o.order_quantity) AS BIGINT) AS total_items,
       CAST(sum(o.sales) AS DECIMAL(28,2)) AS total_spent,
       {ratio2('sum(o.sales)', 'count(o.sales)')} AS avg_order_value,
       max(o.order_date) AS last_order_date, {_late(1)} AS late_deliveries,
       max({order_day('o.order_date')}) AS last_order_day
FROM fact_orders o JOIN customers c USING (customer_id)
LEFT JOIN shipping_details s USING (order_id)
GROUP BY c.customer_id, c.customer_fname, c.customer_lname, c.customer_segment, c.customer_city,
         c.customer_state, c.customer_country
"""

GEOGRAPHIC_SALES_SQL = STAR_SQL + f"""
SELECT o.market, o.order_region, o.order_country, o.order_state,
       count(DISTINCT o.order_id) AS total_orders, count(DISTINCT o.customer_id) AS unique_customers,
       CAST(sum(o.sales) AS DECIMAL(28,2)) AS total_revenue,
       CAST(sum(o.profit_per_order) AS DECIMAL(28,2)) AS total_profit,
       {pct2(_late(0), 'count(*)')} AS on_time_pct
FROM fact_orders o JOIN shipping_details s USING (order_id)
GROUP BY o.market, o.order_region, o.order_country, o.order_state
"""

CATEGORY_PERFORMANCE_SQL = STAR_SQL + f"""
SELECT o.year_month, p.department_name, p.category_name, count(DISTINCT o.order_id) AS total_orders,
       CAST(sum(o.order_quantity) AS BIGINT) AS units_sold,
       CAST(sum(o.sales) AS DECIMAL(28,2)) AS total_revenue,
       CAST(sum(o.profit_per_order) AS DECIMAL(28,2)) AS total_profit,
       {pct2('sum(o.profit_per_order)', 'sum(o.sales)')} AS profit_margin_pct
FROM fact_orders o JOIN products p USING (product_id)
WHERE o.order_date IS NOT NULL AND o.order_date <> ''
GROUP BY o.year_month, p.department_name, p.category_name
ORDER BY o.year_month NULLS LAST
"""

ORDER_DETAILS_SQL = STAR_SQL + """
SELECT o.order_id, o.order_date, o.year_month, c.customer_id,
       c.customer_fname || ' ' || c.customer_lname AS customer_name, c.customer_segment,
       c.customer_city, p.product_id, p.product_name, p.category_name, p.department_name,
       o.order_quantity, o.sales, o.discount, o.profit_per_order, o.market, o.order_region,
       o.order_country, s.shipping_mode, s.delivery_status, s.days_for_shipping_real,
       s.late_delivery_risk,
       CASE WHEN s.late_delivery_risk = 1 THEN 'Late' ELSE 'On Time' END AS delivery_category
FROM fact_orders o JOIN customers c USING (customer_id) JOIN products p USING (product_id)
LEFT JOIN shipping_details s USING (order_id)
"""

KPI_CARDS_SQL = STAR_SQL + f"""
SELECT CAST(sum(o.sales) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(o.profit_per_order) AS DECIMAL(28,2)) AS profit,
       count(DISTINCT o.order_id) AS orders,
       {pct2('sum(o.profit_per_order)', 'sum(o.sales)')} AS margin_pct,
       {pct2(_late(0), 'count(*)')} AS on_time_pct
FROM fact_orders o LEFT JOIN shipping_details s USING (order_id)
"""
