"""Access to landed data: bronze snapshot tables and change-message logs.

Landed tables live as ``<folder>/<name>.parquet``. Timestamps are stored as
UTC instants; with the session zone pinned to UTC, event times (local
wall-clock values stored as if UTC) read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comtam.session import configure

SNAPSHOT_TABLES = {
    "customers": "customer_snapshots",
    "branches": "branch_snapshots",
    "products": "product_snapshots",
    "payments": "payment_snapshots",
    "categories": "category_snapshots",
}
ORDER_LOG = "order_messages"
ITEM_LOG = "item_messages"
CHANGE_EVENTS = "change_events"


def landed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table; Catalyst prunes columns and pushes filters into the scan."""
    configure(spark)
    return spark.read.parquet(landed_path(data_dir, name))


def read_snapshots(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """All daily snapshots of one master table (``customers``, ``branches``, ...)."""
    return read_landed(spark, data_dir, SNAPSHOT_TABLES[entity])


def read_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, ORDER_LOG)


def read_item_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, ITEM_LOG)


def read_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, CHANGE_EVENTS)
