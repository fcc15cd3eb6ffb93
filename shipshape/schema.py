"""Column lists, Spark schemas and constraint profiles of the order star.

The staged export is one wide text row per order line. The star built from it
has four tables: customers, products, orders (the fact) and shipping_details.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The export's header names, in file order, and the snake-case column each maps to.
EXPORT_HEADER = [
    ("Type", "type"),
    ("Days for shipping (real)", "days_for_shipping_real"),
    ("Days for shipment (scheduled)", "days_for_shipment_scheduled"),
    ("Benefit per order", "benefit_per_order"),
    ("Sales per customer", "sales_per_customer"),
    ("Delivery Status", "delivery_status"),
    ("Late_delivery_risk", "late_delivery_risk"),
    ("Category Id", "category_id"),
    ("Category Name", "category_name"),
    ("Customer City", "customer_city"),
    ("Customer Country", "customer_country"),
    ("Customer Email", "customer_email"),
    ("Customer Fname", "customer_fname"),
    ("Customer Id", "customer_id"),
    ("Customer Lname", "customer_lname"),
    ("Customer Password", "customer_password"),
    ("Customer Segment", "customer_segment"),
    ("Customer State", "customer_state"),
    ("Customer Street", "customer_street"),
    ("Customer Zipcode", "customer_zipcode"),
    ("Department Id", "department_id"),
    ("Department Name", "department_name"),
    ("Latitude", "latitude"),
    ("Longitude", "longitude"),
    ("Market", "market"),
    ("Order City", "order_city"),
    ("Order Country", "order_country"),
    ("Order Customer Id", "order_customer_id"),
    ("order date (DateOrders)", "order_date_dateorders"),
    ("Order Id", "order_id"),
    ("Order Item Cardprod Id", "order_item_cardprod_id"),
    ("Order Item Discount", "order_item_discount"),
    ("Order Item Discount Rate", "order_item_discount_rate"),
    ("Order Item Id", "order_item_id"),
    ("Order Item Product Price", "order_item_product_price"),
    ("Order Item Profit Ratio", "order_item_profit_ratio"),
    ("Order Item Quantity", "order_item_quantity"),
    ("Sales", "sales"),
    ("Order Item Total", "order_item_total"),
    ("Order Profit Per Order", "order_profit_per_order"),
    ("Order Region", "order_region"),
    ("Order State", "order_state"),
    ("Order Status", "order_status"),
    ("Order Zipcode", "order_zipcode"),
    ("Product Card Id", "product_card_id"),
    ("Product Category Id", "product_category_id"),
    ("Product Description", "product_description"),
    ("Product Image", "product_image"),
    ("Product Name", "product_name"),
    ("Product Price", "product_price"),
    ("Product Status", "product_status"),
    ("shipping date (DateOrders)", "shipping_date_dateorders"),
    ("Shipping Mode", "shipping_mode"),
]

EXPORT_COLUMNS = [name for _, name in EXPORT_HEADER]

# Export columns that hold numbers; the rest are free text.
NUMERIC_EXPORT_COLUMNS = [
    "days_for_shipping_real", "days_for_shipment_scheduled", "benefit_per_order",
    "sales_per_customer", "late_delivery_risk", "category_id", "customer_id",
    "department_id", "latitude", "longitude", "order_customer_id", "order_id",
    "order_item_cardprod_id", "order_item_discount", "order_item_discount_rate",
    "order_item_id", "order_item_product_price", "order_item_profit_ratio",
    "order_item_quantity", "sales", "order_item_total", "order_profit_per_order",
    "product_card_id", "product_category_id", "product_price", "product_status",
]

# Whole-field values that mean "no value" in the export (the usual CSV null markers).
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

LINE_KEY = ["src_file", "src_line"]

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType(), False),
        T.StructField("src_line", T.LongType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS]
)

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "money": MONEY,
}


def _fields(spec: str, not_null: set[str]) -> list[T.StructField]:
    out = []
    for part in spec.split(","):
        name, type_name = part.split()
        out.append(T.StructField(name, _TYPES[type_name], name not in not_null))
    return out


CUSTOMERS_SCHEMA = T.StructType(_fields(
    "customer_id bigint, source_customer_id bigint, customer_fname string, "
    "customer_lname string, customer_email string, customer_segment string, "
    "customer_city string, customer_state string, customer_country string, "
    "customer_zipcode string, customer_street string, latitude double, longitude double",
    {"customer_id", "customer_fname", "customer_lname", "customer_email"},
))

PRODUCTS_SCHEMA = T.StructType(_fields(
    "product_id bigint, product_name string, product_card_id int, category_name string, "
    "department_name string, product_price money, product_description string, "
    "product_image string, product_status int",
    {"product_id", "product_name"},
))

ORDERS_SCHEMA = T.StructType(_fields(
    "order_id bigint, order_item_id bigint, customer_id bigint, product_id bigint, "
    "order_date string, order_date_dateorders string, year_month string, order_quantity int, "
    "sales money, discount money, profit_per_order money, "
    "order_status string, market string, order_region string, order_country string, "
    "order_city string, order_state string, order_zipcode string",
    {"order_id", "order_item_id", "customer_id", "product_id", "order_date"},
))

SHIPPING_SCHEMA = T.StructType(_fields(
    "shipping_id bigint, order_id bigint, shipping_date string, shipping_mode string, "
    "days_for_shipping_real int, days_for_shipment_scheduled int, delivery_status string, "
    "late_delivery_risk int",
    {"shipping_id", "order_id"},
))

STAR_TABLES = {
    "customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "orders": ORDERS_SCHEMA,
    "shipping_details": SHIPPING_SCHEMA,
}

# Creation order: parents before children.
TABLE_ORDER = ["customers", "products", "orders", "shipping_details"]


@dataclass(frozen=True)
class Profile:
    """A constraint profile: which rules a load enforces and what it stores."""

    name: str
    value_rules: bool
    unique_email: bool
    load_timestamp: bool


PROFILES = {
    "checked": Profile("checked", value_rules=True, unique_email=False, load_timestamp=True),
    "unique_email": Profile("unique_email", value_rules=False, unique_email=True, load_timestamp=False),
}


def table_schema(table: str, profile: str = "checked") -> T.StructType:
    """Stored schema of a star table under a profile (created_at appended when stamped)."""
    schema = STAR_TABLES[table]
    if PROFILES[profile].load_timestamp:
        return T.StructType(schema.fields + [T.StructField("created_at", T.TimestampNTZType(), True)])
    return schema
