"""Decoding of the raw change feed (before/after events) into flat rows.

This is the message shaping a log connector does on its way to the landed
logs: unwrap the new row image, rewrite deletes as flagged rows, and route
events of the captured tables to their topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comtam import schemas
from comtam.operators.cdc import rewrite_deletes, route_change_events, unwrap_change_events
from comtam.sources.landed import read_change_events

ORDERS_TOPIC = "pos.public.orders"
CAPTURED_TABLES = ["public.orders", "public.order_items"]
TOPIC_PREFIX = "pos"


def _orders_only(events: DataFrame) -> DataFrame:
    return events.where(F.col("topic") == ORDERS_TOPIC)


def cdc_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """New row images of order change events with operation and timing fields."""
    flat = unwrap_change_events(_orders_only(read_change_events(spark, data_dir)), schemas.ORDER_ROW_FIELDS)
    return flat.select(
        "partition", "offset",
        *[F.col(c).try_cast("long").alias(c) for c in ("order_id", "customer_id", "branch_id", "payment_id")],
        "total_amount",
        *[F.col(c).try_cast("long").alias(c) for c in ("created_at", "completed_at", "canceled_at")],
        "status", "__op", "__table", "__db", "__ts_ms", "__source_ts_ms",
    )


def cdc_delete_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order change events with deletes turned into flagged last-known rows;
    tombstones dropped."""
    rows = rewrite_deletes(_orders_only(read_change_events(spark, data_dir)), schemas.ORDER_ROW_FIELDS)
    return rows.select(
        "partition", "offset", F.col("order_id").try_cast("long").alias("order_id"),
        "status", "total_amount", "__op", "__deleted",
    ).where(F.col("order_id").isNotNull())


def cdc_table_route(
    spark: SparkSession, data_dir: str, tables: list[str] = CAPTURED_TABLES, prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Events of the captured tables, each labelled with its topic name."""
    return route_change_events(read_change_events(spark, data_dir), tables, prefix)
