"""Gold jobs: keyed dimensions, the status and date dimensions, and the
order-line fact."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comtam import schemas
from comtam.functions.calendar import DEFAULT_END, DEFAULT_START, dim_date
from comtam.functions.columns import date_key, surrogate_key
from comtam.operators.joins import (
    header_line_join,
    point_in_time_join,
    resolve_overlaps,
    status_lookup_join,
)
from comtam.operators.merges import merge_upsert
from comtam.sources.tables import Lakehouse

VALIDITY = ["effective_from", "effective_to", "is_current"]


def dim_customers(history: DataFrame) -> DataFrame:
    """Every customer version keyed; phone, birthday and audit columns left out."""
    return history.select(
        surrogate_key("customer_id", "effective_from").alias("customer_key"),
        "customer_id", "name", "city", "customer_segment", "registration_date", *VALIDITY,
    )


def dim_branches(history: DataFrame) -> DataFrame:
    """Every branch version keyed; address and phone left out."""
    return history.select(
        surrogate_key("branch_id", "effective_from").alias("branch_key"),
        "branch_id", "name", "city", "status", "created_at", *VALIDITY,
    )


def dim_products(history: DataFrame) -> DataFrame:
    """Every product version keyed, with its price, cost and category name."""
    return history.select(
        surrogate_key("product_id", "effective_from").alias("product_key"),
        "product_id", "product_name", "price", "cost", "category_name", *VALIDITY,
    )


def dim_payments(history: DataFrame) -> DataFrame:
    """Every payment method version keyed, with its type and bank."""
    return history.select(
        surrogate_key("payment_id", "effective_from").alias("payment_key"),
        "payment_id", "payment_type", "bank_name", *VALIDITY,
    )


DIM_BUILDERS = {
    "customers": dim_customers,
    "branches": dim_branches,
    "products": dim_products,
    "payments": dim_payments,
}
DIM_TABLES = {
    "customers": "gold.dim_customers",
    "branches": "gold.dim_branches",
    "products": "gold.dim_products",
    "payments": "gold.dim_payments",
}


def fact_versions(entity: str, history: DataFrame) -> DataFrame:
    """What the fact needs of a silver history: id, surrogate key and validity.

    A customer who returns with an older update time has versions that overlap.
    Of those valid at a moment, the one opened by the latest snapshot counts, so
    that no order line appears twice.
    """
    key, name = {"customers": ("customer_id", "customer_key"), "branches": ("branch_id", "branch_key"),
                 "products": ("product_id", "product_key"), "payments": ("payment_id", "payment_key")}[entity]
    keyed = history.select(key, surrogate_key(key, "effective_from").alias(name), "effective_from", "effective_to", "ingest_date")
    return resolve_overlaps(keyed, key)


def dim_order_status(spark: SparkSession) -> DataFrame:
    """The three order statuses; replaced, never appended, on each run."""
    return spark.createDataFrame(schemas.ORDER_STATUSES, "status_key long, status_name string, description string")


def dim_date_table(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return dim_date(spark, start, end)


def _event_days(df: DataFrame, ts_col: str, days: Iterable | None) -> DataFrame:
    if days is None:
        return df
    wanted = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in days]
    return df.where(F.to_date(F.col(ts_col)).isin(wanted))


def build_fact(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    statuses: DataFrame,
    event_days: Iterable | None = None,
    how: str = "inner",
) -> DataFrame:
    """Order lines with the dimension versions valid when they happened.

    Customer, branch and payment versions are those valid at the order's
    ``created_at``; the product version is the one valid at the line's. The
    four dimensions come from :func:`fact_versions`. A line must fall on its order's calendar day, so each event day is built from that
    day's orders and lines alone. Prices come from the line, not the
    dimension. ``event_days`` limits the build to some days (partition-pruned
    when the inputs are day-partitioned tables).
    """
    o = _event_days(orders, "created_at", event_days).select(
        "order_id", "customer_id", "branch_id", "payment_id",
        F.col("created_at").alias("o_created_at"), "completed_at", "canceled_at", "status_name",
    )
    i = _event_days(items, "created_at", event_days).select(
        "order_items_id", "order_id", "product_id", "quantity", "unit_cost", "unit_price",
        F.col("created_at").alias("i_created_at"),
    )
    j = header_line_join(i, o, "order_id", how)
    same_day = F.to_date("i_created_at") == F.to_date("o_created_at")
    j = j.where(same_day) if how == "inner" else j.withColumn("_same_day", same_day)
    j = point_in_time_join(j, customers, "customer_id", "o_created_at", how, keep=["customer_key"])
    j = point_in_time_join(j, branches, "branch_id", "o_created_at", how, keep=["branch_key"])
    j = point_in_time_join(j, payments, "payment_id", "o_created_at", how, keep=["payment_key"])
    j = point_in_time_join(j, products, "product_id", "i_created_at", how, keep=["product_key"])
    if how == "inner":
        j = status_lookup_join(j, statuses)
    else:
        j = j.join(F.broadcast(statuses.select("status_name", "status_key")), "status_name", "left")
    cols = [
        date_key("i_created_at").alias("order_date_key"),
        "order_items_id", "order_id", "product_key", "customer_key", "branch_key", "payment_key",
        "quantity", "unit_cost", "unit_price",
        F.col("o_created_at").alias("created_at"), "completed_at", "canceled_at", "status_key",
    ]
    return j.select(*cols) if how == "inner" else j.select(*cols, "product_id", "i_created_at", "_same_day")


FACT_TABLE = "gold.fact_order_line"


def upsert_fact(lake: Lakehouse, fact_rows: DataFrame, days: Iterable | None = None) -> None:
    """Upsert fact rows by ``order_items_id`` into the day-partitioned fact.

    Only the event days of ``fact_rows`` (``days`` when the caller knows
    them) are read and rewritten; a line's day never changes because stored
    silver lines are immutable. A duplicate source key fails the write.
    """
    if days is None:
        days = [r[0] for r in fact_rows.select(F.to_date("created_at").alias("d")).distinct().collect()]
    days = sorted(set(days))
    if not days:
        return
    target = lake.read_by_day(FACT_TABLE, schemas.FACT_ORDER_LINE, days=days)
    merged = merge_upsert(target, fact_rows.select(*schemas.FACT_COLUMNS), ["order_items_id"], check_duplicates="inline")
    lake.write_by_day(merged, FACT_TABLE, "created_at", mode="partitions")


def publish_dimension(lake: Lakehouse, entity: str, history: DataFrame) -> None:
    """Replace a gold dimension whole from its silver history."""
    lake.overwrite(DIM_BUILDERS[entity](history), DIM_TABLES[entity], staged=False)
