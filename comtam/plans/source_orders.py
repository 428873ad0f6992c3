"""The source's orders as they stand now, and stored orders that differ.

Silver orders are inserted once and never change. The mirror follows every
insert, update and delete instead, so the two together show what was corrected
after an order had been stored.

The stored mirror keeps each order's last state with its place in the order of
changes, deletes included: a message that comes late or again then loses against
it, whatever the batches. States are laid out by ranges of ids. Ids ascend, so a
batch rewrites the few ranges of recent orders only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comtam import schemas
from comtam.operators.cdc import decode_order_messages
from comtam.operators.cleaning import keep_best
from comtam.plans.star import Star, published_star
from comtam.sources.tables import Lakehouse

MIRROR_TABLE = "silver.orders_mirror"
IDS_IN_RANGE = 1_000_000
RANGE = "id_range"
DELETE = 2

MIRROR = T.StructType([
    *(schemas.SILVER_ORDERS[name] for name in schemas.ORDER_ROW_FIELDS if name != "status"), T.StructField("status", T.StringType()),
])
STATES = T.StructType([
    *MIRROR.fields, T.StructField("changed_ms", T.LongType()), T.StructField("change", T.IntegerType()), T.StructField("offset", T.LongType()),
])


def place_of_change() -> list[Column]:
    """Where a decoded message stands in the order of changes."""
    kind = F.when(F.col("__op") == "d", DELETE).when(F.col("__op") == "u", 1).otherwise(0)
    return [F.col("__source_ts_ms").alias("changed_ms"), kind.alias("change"), F.col("offset")]


def last_states(states: DataFrame, key: str = "order_id") -> DataFrame:
    """Per order (or other ``key``) the state with the latest change: by source
    time (null first), then deletes after updates after anything else, then by
    offset."""
    return keep_best(states, [key], [F.col("changed_ms"), F.col("change"), F.col("offset")])


def order_states(messages: DataFrame) -> DataFrame:
    """The last state of each order in ``messages``; messages without a readable
    value or an order id are passed over."""
    states = decode_order_messages(messages).where("parsed and order_id is not null").select(*MIRROR.fieldNames(), *place_of_change())
    return last_states(states)


def existing_orders(states: DataFrame) -> DataFrame:
    """The orders whose last change isn't a delete."""
    return states.where(F.col("change") != DELETE).select(*MIRROR.fieldNames())


def orders_mirror_sink(lake: Lakehouse) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink that applies a batch of change messages to the
    stored mirror. Applying a batch again changes nothing."""
    laid_out = T.StructType([*STATES.fields, T.StructField(RANGE, T.LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        new = order_states(batch).withColumn(RANGE, F.floor(F.col("order_id") / IDS_IN_RANGE).cast("long")).persist()
        ranges = [r[0] for r in new.select(RANGE).distinct().collect()]
        if ranges:
            stored = lake.read(MIRROR_TABLE, laid_out).where(F.col(RANGE).isin(ranges))
            merged = last_states(stored.unionByName(new)).hint("rebalance", RANGE)
            lake.overwrite_partitions(merged, MIRROR_TABLE, [RANGE])
        new.unpersist()

    return write


def read_orders_mirror(lake: Lakehouse) -> DataFrame:
    """The orders that exist at the source now, one row each."""
    return existing_orders(lake.read(MIRROR_TABLE, STATES))


def order_drift(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Stored orders that the source has since deleted, or holds with another
    status or amount: the first of these reasons, both versions, and by how much
    completed revenue changes. Orders that agree have no row."""
    revenue = lambda status, amount: F.when(F.col(status) == "COMPLETED", F.coalesce(amount, F.lit(0))).otherwise(0)
    now = source.select("order_id", F.col("status").alias("source_status"), F.col("total_amount").alias("source_amount"), F.lit(True).alias("exists"))
    both = stored.select("order_id", F.col("status_name").alias("stored_status"), F.col("total_amount").alias("stored_amount")).join(now, "order_id", "left")
    reason = (
        F.when(F.col("exists").isNull(), "deleted")
        .when(~F.col("stored_status").eqNullSafe(F.col("source_status")), "status")
        .when(~F.col("stored_amount").eqNullSafe(F.col("source_amount")), "amount")
    )
    change = revenue("source_status", F.col("source_amount")) - revenue("stored_status", F.col("stored_amount"))
    return both.withColumn("reason", reason).where("reason is not null").select(
        "order_id", "reason", "stored_status", "source_status", "stored_amount", "source_amount",
        change.cast(T.DecimalType(13, 0)).alias("revenue_change"),
    )


def stored_order_drift(star: Star) -> DataFrame:
    """:func:`order_drift` of the silver orders against all change messages."""
    return order_drift(star.orders, existing_orders(order_states(star.order_log)))


def stored_order_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders that were corrected, canceled or deleted at the source."""
    return stored_order_drift(published_star(spark, data_dir))
