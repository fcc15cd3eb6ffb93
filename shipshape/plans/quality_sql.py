"""Reference SQL (DuckDB dialect) for the quality, integrity and export reports."""

from __future__ import annotations

from shipshape.plans.reports_sql import _BASE
from shipshape.plans.star_sql import (
    CATEGORY_PERFORMANCE_SQL,
    CUSTOMER_ANALYSIS_SQL,
    DELIVERY_PERFORMANCE_SQL,
    EXECUTIVE_KPIS_SQL,
    GEOGRAPHIC_SALES_SQL,
    ORDER_DETAILS_SQL,
    PRODUCT_SALES_SQL,
    STAR_SQL,
    _TOKENS,
    decimal,
    integer,
    money,
    order_day,
    pct2,
    present,
    trimmed,
)
from shipshape.schema import EXPORT_COLUMNS, NUMERIC_EXPORT_COLUMNS

_LINES = STAR_SQL


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


_RANGE = {
    "order_item_quantity": lambda c: f"{integer(c, 'INTEGER')} <= 0",
    "sales_per_customer": lambda c: f"{money(c)} < 0",
    "product_price": lambda c: f"{money(c)} < 0",
    "product_status": lambda c: f"{integer(c, 'INTEGER')} NOT IN (0, 1)",
    "late_delivery_risk": lambda c: f"{integer(c, 'INTEGER')} NOT IN (0, 1)",
    "days_for_shipping_real": lambda c: f"{integer(c, 'INTEGER')} < 0",
    "days_for_shipment_scheduled": lambda c: f"{integer(c, 'INTEGER')} < 0",
}


def _quality_row(c: str) -> str:
    unread = (f"count(*) FILTER (WHERE NOT {_missing(c)} AND {decimal(c)} IS NULL)"
              if c in NUMERIC_EXPORT_COLUMNS else "0")
    rng = f"count(*) FILTER (WHERE coalesce({_RANGE[c](c)}, false))" if c in _RANGE else "0"
    return (f"SELECT '{c}' AS column_name, count(*) AS total, count(*) FILTER (WHERE {_missing(c)}) AS missing, "
            f"CAST({unread} AS BIGINT) AS unreadable, CAST({rng} AS BIGINT) AS out_of_range FROM lines")


STAGING_QUALITY_REPORT_SQL = _LINES + "\n UNION ALL ".join(_quality_row(c) for c in EXPORT_COLUMNS)

DUPLICATE_LINES_REPORT_SQL = _LINES + f"""
, k AS (SELECT {trimmed('order_item_id')} AS id, * FROM order_lines
        WHERE NOT (order_item_id IS NULL OR order_item_id IN ({_TOKENS})))
SELECT id AS order_item_id, count(*) AS copies, count(DISTINCT (src_file, src_line)) AS positions,
       count(DISTINCT src_file) AS files,
       count(DISTINCT ({', '.join(EXPORT_COLUMNS)})) = 1 AS identical
FROM k GROUP BY id HAVING count(*) > 1
"""

_HM = r"^\d{1,2}/\d{1,2}/\d{4} (\d{1,2}):(\d{2})"

ARRIVAL_LATENESS_SQL = _LINES + f"""
, t AS (SELECT received_at, {present('order_date_dateorders')} AS o FROM lines),
t2 AS (SELECT received_at, {order_day('o')} AS d, regexp_extract(o, '{_HM}', 1) AS hh,
              regexp_extract(o, '{_HM}', 2) AS mi FROM t),
t3 AS (SELECT received_at,
              CASE WHEN d IS NOT NULL THEN try_strptime(strftime(d, '%Y-%m-%d') || ' ' ||
                   (CASE WHEN hh <> '' THEN lpad(hh, 2, '0') || ':' || mi ELSE '00:00' END), '%Y-%m-%d %H:%M')
              END AS placed FROM t2),
t4 AS (SELECT placed, floor(date_diff('second', placed, received_at) / 86400.0) AS days FROM t3),
t5 AS (SELECT CASE WHEN placed IS NULL THEN 'unknown' WHEN days < 1 THEN 'under 1 day'
                   WHEN days <= 7 THEN '1 to 7 days' WHEN days <= 30 THEN '8 to 30 days'
                   WHEN days <= 365 THEN '31 to 365 days' ELSE 'over 365 days' END AS band FROM t4),
b AS (SELECT band FROM (VALUES ('under 1 day'), ('1 to 7 days'), ('8 to 30 days'), ('31 to 365 days'),
                               ('over 365 days'), ('unknown')) v(band))
SELECT b.band, count(t5.band) AS lines, {pct2('count(t5.band)', '(SELECT count(*) FROM lines)')} AS share_pct
FROM b LEFT JOIN t5 USING (band) GROUP BY b.band
"""

HEAVY_HITTER_CUSTOMERS_SQL = _LINES + f"""
, g AS (SELECT {integer('customer_id')} AS source_customer_id, count(*) AS n FROM lines GROUP BY 1)
SELECT source_customer_id, CAST(n AS DOUBLE) AS lines_estimate,
       n * 100.0 / (SELECT count(*) FROM lines) AS share_pct_estimate
FROM g WHERE n >= 0.01 * (SELECT count(*) FROM lines)
"""

LOAD_RECONCILIATION_SQL = _LINES + """
, per_line AS (
  SELECT l.src_file, l.src_line, a.order_id IS NOT NULL AS accepted,
         r.reason AS order_reason,
         s.order_id IS NOT NULL AS shipped,
         rs.reason AS ship_reason
  FROM lines l
  LEFT JOIN accepted a USING (src_file, src_line)
  LEFT JOIN (SELECT * FROM rejected_lines WHERE table_name = 'orders') r USING (src_file, src_line)
  LEFT JOIN shipping_details s ON s.order_id = a.order_id
  LEFT JOIN (SELECT * FROM rejected_lines WHERE table_name = 'shipping_details' AND reason = 'error') rs
    USING (src_file, src_line)
)
SELECT src_file, count(*) AS lines, count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE order_reason = 'no_customer') AS no_customer,
       count(*) FILTER (WHERE order_reason = 'no_product') AS no_product,
       count(*) FILTER (WHERE order_reason = 'error') AS error,
       count(*) FILTER (WHERE shipped) AS shipped,
       count(*) FILTER (WHERE ship_reason = 'error') AS shipping_error
FROM per_line GROUP BY src_file
"""


def _total(sql: str, col: str, name: str) -> str:
    return f"SELECT '{name}' AS source, CAST(sum({col}) AS DECIMAL(28,2)) AS total_revenue FROM ({sql[len(STAR_SQL):]})"


REVENUE_RECONCILIATION_SQL = STAR_SQL + f"""
, t AS (
  {_total(EXECUTIVE_KPIS_SQL, 'total_revenue', 'executive_kpis')}
  UNION ALL {_total(PRODUCT_SALES_SQL, 'total_revenue', 'product_sales')}
  UNION ALL {_total(CUSTOMER_ANALYSIS_SQL, 'total_spent', 'customer_analysis')}
  UNION ALL {_total(CATEGORY_PERFORMANCE_SQL, 'total_revenue', 'category_performance')}
  UNION ALL {_total(ORDER_DETAILS_SQL, 'sales', 'order_details')}
  UNION ALL SELECT 'business_metrics', CAST(sum(sales) AS DECIMAL(28,2)) FROM fact_orders
)
SELECT source, total_revenue,
       total_revenue IS NOT DISTINCT FROM (SELECT CAST(sum(sales) AS DECIMAL(28,2)) FROM fact_orders) AS matches
FROM t
"""

_ORDER_RULE_ROWS = """
SELECT 'orders' AS table_name, 'item_id_not_null' AS rule, count(*) FILTER (WHERE item_id IS NULL) AS violations FROM oc
UNION ALL SELECT 'orders', 'date_not_null', count(*) FILTER (WHERE odate IS NULL) FROM oc
UNION ALL SELECT 'orders', 'quantity_positive', count(*) FILTER (WHERE qty <= 0) FROM oc
UNION ALL SELECT 'orders', 'sales_not_negative', count(*) FILTER (WHERE sales < 0) FROM oc
"""

CONSTRAINT_VIOLATIONS_SQL = STAR_SQL + f"""
, oc AS (SELECT * FROM cand_reason WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)
SELECT 'customers' AS table_name, 'fname_not_null' AS rule, count(*) FILTER (WHERE customer_fname IS NULL) AS violations FROM customers
UNION ALL SELECT 'customers', 'lname_not_null', count(*) FILTER (WHERE customer_lname IS NULL) FROM customers
UNION ALL SELECT 'customers', 'email_not_null', count(*) FILTER (WHERE customer_email IS NULL) FROM customers
UNION ALL SELECT 'products', 'name_not_null', count(*) FILTER (WHERE product_name IS NULL) FROM prod_cand
UNION ALL SELECT 'products', 'price_not_negative', count(*) FILTER (WHERE product_price < 0) FROM prod_cand
UNION ALL SELECT 'products', 'status_is_flag', count(*) FILTER (WHERE product_status NOT IN (0, 1)) FROM prod_cand
UNION ALL {_ORDER_RULE_ROWS}
UNION ALL SELECT 'shipping_details', 'real_days_not_negative', count(*) FILTER (WHERE days_for_shipping_real < 0) FROM ship_cand
UNION ALL SELECT 'shipping_details', 'scheduled_days_not_negative', count(*) FILTER (WHERE days_for_shipment_scheduled < 0) FROM ship_cand
UNION ALL SELECT 'shipping_details', 'late_flag_is_flag', count(*) FILTER (WHERE late_delivery_risk NOT IN (0, 1)) FROM ship_cand
"""

DEDUPE_CUSTOMERS_BY_EMAIL_SQL = STAR_SQL + f"""
, k AS (SELECT lower({trimmed('customer_email')}) AS key, * FROM customers WHERE customer_email <> 'XXXXXXXXX')
SELECT key AS customer_email, min(source_customer_id) AS source_customer_id, count(*) AS customers_merged,
       {', '.join(f'arg_min({c}, source_customer_id) FILTER (WHERE {c} IS NOT NULL) AS {c}' for c in
                  ['customer_fname', 'customer_lname', 'customer_segment', 'customer_city', 'customer_state',
                   'customer_country', 'customer_zipcode', 'customer_street', 'latitude', 'longitude'])}
FROM k GROUP BY key
"""

UNIQUE_EMAIL_CUSTOMERS_SQL = STAR_SQL + """
, j AS (SELECT source_customer_id, customer_email,
               source_customer_id = min(source_customer_id) OVER (PARTITION BY customer_email) AS accepted
        FROM customers)
SELECT source_customer_id, customer_email, accepted,
       CASE WHEN accepted THEN row_number() OVER (PARTITION BY accepted ORDER BY source_customer_id) END AS customer_id
FROM j
"""


def _count(sql: str, name: str) -> str:
    return f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({sql[len(STAR_SQL):]})"


VIEW_ROW_COUNTS_SQL = STAR_SQL + " UNION ALL ".join([
    _count(EXECUTIVE_KPIS_SQL, "v_executive_kpis"),
    _count(DELIVERY_PERFORMANCE_SQL, "v_delivery_performance"),
    _count(PRODUCT_SALES_SQL, "v_product_sales"),
    _count(CUSTOMER_ANALYSIS_SQL, "v_customer_analysis"),
    _count(GEOGRAPHIC_SALES_SQL, "v_geographic_sales"),
    _count(CATEGORY_PERFORMANCE_SQL, "v_category_performance"),
    _count(ORDER_DETAILS_SQL, "v_order_details"),
])

__all__ = ["_BASE"]
