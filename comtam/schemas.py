"""Table and message schemas.

Message payloads are declared with every field as text: JSON numbers land in
a string field unchanged, so one malformed field never nulls its neighbours,
and typed conversion happens afterwards with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import types as T

OPEN_END = "9999-12-31 00:00:00"  # effective_to of a version that is still open

# Order status names and their keys in the status dimension.
ORDER_STATUSES = [
    (1, "PENDING", "Order placed, not yet finished"),
    (2, "COMPLETED", "Order paid and served"),
    (3, "CANCELED", "Order canceled before completion"),
]
TERMINAL_STATUSES = ["COMPLETED", "CANCELED"]

CDC_META_FIELDS = ["__deleted", "__op", "__table", "__db", "__ts_ms", "__source_ts_ms"]

ORDER_ROW_FIELDS = [
    "order_id", "customer_id", "branch_id", "payment_id", "total_amount",
    "created_at", "completed_at", "canceled_at", "status",
]
ITEM_ROW_FIELDS = [
    "order_items_id", "order_id", "product_id", "quantity",
    "unit_price", "unit_cost", "created_at",
]


def text_struct(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


ORDER_PAYLOAD = text_struct(ORDER_ROW_FIELDS + CDC_META_FIELDS)
ITEM_PAYLOAD = text_struct(ITEM_ROW_FIELDS + CDC_META_FIELDS)

MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

INGEST_FIELDS = [
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("ingest_date", T.DateType()),
]
VALIDITY_FIELDS = [
    T.StructField("effective_from", T.TimestampType()),
    T.StructField("effective_to", T.TimestampType()),
    T.StructField("is_current", T.BooleanType()),
]

BRONZE_MESSAGE_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + INGEST_FIELDS)


def _ts(name):
    return T.StructField(name, T.TimestampType())


def _long(name):
    return T.StructField(name, T.LongType())


def _str(name):
    return T.StructField(name, T.StringType())


def _money(name, precision=10):
    return T.StructField(name, T.DecimalType(precision, 0))


CUSTOMERS = T.StructType([
    _long("customer_id"), _str("name"), T.StructField("birthday", T.DateType()), _str("city"),
    _str("phone"), _str("customer_segment"), _ts("registration_date"), _ts("updated_at"),
])
BRANCHES = T.StructType([
    _long("branch_id"), _str("name"), _str("city"), _str("address"), _str("phone"),
    _str("status"), _ts("created_at"), _ts("updated_at"),
])
PRODUCTS = T.StructType([
    _long("product_id"), _str("product_name"), _money("price"), _money("cost"),
    _long("category_id"), _ts("created_at"), _ts("updated_at"),
])
PAYMENTS = T.StructType([
    _long("payment_id"), _str("payment_type"), _str("bank_name"), _ts("created_at"), _ts("updated_at"),
])
CATEGORIES = T.StructType([
    _long("category_id"), _str("name"), _ts("created_at"), _ts("updated_at"),
])

SOURCE_TABLES = {
    "customers": CUSTOMERS,
    "branches": BRANCHES,
    "products": PRODUCTS,
    "payments": PAYMENTS,
    "categories": CATEGORIES,
}

SILVER_ORDERS = T.StructType([
    _long("order_id"), _long("customer_id"), _long("branch_id"), _long("payment_id"),
    _money("total_amount", 12), _ts("created_at"), _ts("completed_at"), _ts("canceled_at"),
    _str("status_name"), *INGEST_FIELDS,
])
SILVER_ORDER_ITEMS = T.StructType([
    _long("order_id"), _long("order_items_id"), _long("product_id"),
    T.StructField("quantity", T.IntegerType()), _money("unit_cost"), _money("unit_price"),
    _ts("created_at"), *INGEST_FIELDS,
])

SILVER_PRODUCTS = T.StructType([
    _long("product_id"), _str("product_name"), _money("price"), _money("cost"),
    _str("category_name"), _ts("created_at"), _ts("updated_at"), *INGEST_FIELDS, *VALIDITY_FIELDS,
])
SILVER_CUSTOMERS = T.StructType(CUSTOMERS.fields + INGEST_FIELDS + VALIDITY_FIELDS)
SILVER_BRANCHES = T.StructType(BRANCHES.fields + INGEST_FIELDS + VALIDITY_FIELDS)
SILVER_PAYMENTS = T.StructType(PAYMENTS.fields + INGEST_FIELDS + VALIDITY_FIELDS)

FACT_ORDER_LINE = T.StructType([
    T.StructField("order_date_key", T.IntegerType()), _long("order_items_id"), _long("order_id"),
    _str("product_key"), _str("customer_key"), _str("branch_key"), _str("payment_key"),
    T.StructField("quantity", T.IntegerType()), _money("unit_cost"), _money("unit_price"),
    _ts("created_at"), _ts("completed_at"), _ts("canceled_at"), _long("status_key"),
])
FACT_COLUMNS = FACT_ORDER_LINE.fieldNames()
