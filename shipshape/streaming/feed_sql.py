"""Reference SQL (DuckDB dialect) for the final results of the feed streams."""

from shipshape.plans.star_sql import STAR_SQL, pct2

SHIPMENT_FEED_DEDUP_SQL = """
SELECT DISTINCT update_id, order_item_id, order_id, reported_at, ingested_at, shipping_date, shipping_mode,
       days_for_shipping_real, days_for_shipment_scheduled, delivery_status, late_delivery_risk
FROM shipment_updates
"""

SHIPMENT_STATUS_UPSERT_SQL = """
WITH r AS (SELECT DISTINCT * FROM shipment_updates),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY reported_at DESC, update_id DESC) AS rn,
                  count(*) OVER (PARTITION BY order_item_id) AS reports
           FROM r)
SELECT order_item_id, order_id, update_id, reported_at, shipping_date, shipping_mode, days_for_shipping_real,
       days_for_shipment_scheduled, delivery_status, late_delivery_risk, reports
FROM ranked WHERE rn = 1
"""

LATE_REPORT_WINDOWS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM shipment_updates),
d AS (SELECT date_trunc('day', reported_at) AS window_start, shipping_mode, late_delivery_risk FROM r
      WHERE date_diff('second', reported_at, ingested_at) <= 30 * 86400 AND days_for_shipping_real IS NOT NULL)
SELECT CAST(window_start AS TIMESTAMP) AS window_start, shipping_mode, count(*) AS delivered,
       count(*) FILTER (WHERE late_delivery_risk = 1) AS late,
       {pct2("count(*) FILTER (WHERE late_delivery_risk = 1)", "count(*)")} AS late_rate_pct
FROM d GROUP BY 1, 2
"""

SHIPPING_FEED_MERGE_SQL = STAR_SQL + f"""
, st AS ({SHIPMENT_STATUS_UPSERT_SQL})
SELECT o.order_id,
       CASE WHEN st.order_item_id IS NOT NULL THEN 'feed' WHEN s.order_id IS NOT NULL THEN 'export' ELSE 'none' END
         AS source,
       {", ".join(f"CASE WHEN st.order_item_id IS NOT NULL THEN st.{c} ELSE s.{c} END AS {c}" for c in
                  ["shipping_date", "shipping_mode", "days_for_shipping_real", "days_for_shipment_scheduled",
                   "delivery_status", "late_delivery_risk"])}
FROM fact_orders o LEFT JOIN st ON st.order_item_id = o.order_item_id
LEFT JOIN shipping_details s ON s.order_id = o.order_id
"""
