"""Checks between what the source sends and what the lakehouse makes of it:
fields of change messages, and completed revenue from stage to stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comtam import schemas
from comtam.plans.source_orders import existing_orders, order_states
from comtam.plans.star import Star, published_star
from comtam.sources.landed import read_item_log, read_order_log

# ------------------------------------------------------------- message fields

_META = [name for name in schemas.CDC_META_FIELDS if name != "__deleted"]
DECLARED_FIELDS = {
    "orders": [*schemas.ORDER_ROW_FIELDS, *_META],
    "order_items": [*schemas.ITEM_ROW_FIELDS, *_META],
}


def payload_fields(messages: DataFrame) -> DataFrame:
    """(field, json_type, ingest_date) of every field of every message whose value
    is a JSON object with a payload object; names are told apart by case."""
    payload = messages.select("ingest_date", F.expr("try_variant_get(try_parse_json(value), '$.payload', 'variant')").alias("payload"))
    objects = payload.where(F.schema_of_variant("payload").startswith("OBJECT"))
    fields = objects.lateralJoin(messages.sparkSession.tvf.variant_explode(F.col("payload").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    json_type = (
        F.when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind)).otherwise("number")
    )
    return fields.select(F.col("key").alias("field"), json_type.alias("json_type"), "ingest_date")


def message_schema_drift(logs: dict[str, DataFrame]) -> DataFrame:
    """Fields found in the messages of each log (by its table's name) with their
    types, how often and when, and whether they are declared. A declared field
    that no message has is listed as ``missing``."""
    spark = next(iter(logs.values())).sparkSession
    found = None
    for table, log in logs.items():
        rows = payload_fields(log).groupBy("field", "json_type").agg(
            F.count(F.lit(1)).alias("messages"), F.min("ingest_date").alias("first_date"), F.max("ingest_date").alias("last_date"))
        rows = rows.select(F.lit(table).alias("table_name"), "*")
        found = rows if found is None else found.unionByName(rows)
    names = [(table, field) for table in logs for field in DECLARED_FIELDS[table]]
    declared = spark.createDataFrame(names, "table_name string, field string").withColumn("declared", F.lit(True))
    return found.join(declared, ["table_name", "field"], "full").select(
        "table_name", "field", F.coalesce("json_type", F.lit("missing")).alias("json_type"), F.coalesce("messages", F.lit(0)).alias("messages"),
        "first_date", "last_date", F.coalesce("declared", F.lit(False)).alias("declared"))


def message_schema_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the order and order-line messages against those declared."""
    return message_schema_drift({"orders": read_order_log(spark, data_dir), "order_items": read_item_log(spark, data_dir)})


# ---------------------------------------------------------- completed revenue

MONEY = "decimal(38,0)"
COUNTS = ("source_orders", "stored_orders", "fact_orders")
SUMS = ("source_revenue", "stored_revenue", "line_revenue", "fact_revenue")
GROUP = ("event_date", "branch_id")


def source_to_fact_reconciliation(star: Star) -> DataFrame:
    """Completed orders and revenue per event day and branch, at the source, in
    stored orders, in their stored lines and in the fact.

    Each stage is summed by itself, lines before they meet their order; then the
    small sums are put side by side. Groups without a completed order anywhere
    have no row."""
    day = F.to_date("created_at").alias("event_date")
    value = F.col("quantity").cast(MONEY) * F.col("unit_price")
    source = existing_orders(order_states(star.order_log)).where("status = 'COMPLETED'")
    stored = star.completed_orders()
    lines = star.items.groupBy("order_id").agg(F.sum(value).cast(MONEY).alias("line_value"))
    branches = star.dim_branches.groupBy("branch_key").agg(F.max("branch_id").alias("branch_id"))
    stages = [
        source.groupBy(day, "branch_id").agg(F.count("order_id").alias("source_orders"), F.sum("total_amount").alias("source_revenue")),
        stored.join(lines, "order_id", "left").groupBy(day, "branch_id").agg(
            F.count("order_id").alias("stored_orders"), F.sum("total_amount").alias("stored_revenue"), F.sum("line_value").alias("line_revenue")),
        star.completed_fact().join(branches, "branch_key").groupBy(day, "branch_id").agg(
            F.countDistinct("order_id").alias("fact_orders"), F.sum(value).alias("fact_revenue")),
    ]
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    together = None
    for stage in stages:
        typed = stage.select(*GROUP, *(F.col(c).cast("long" if c in COUNTS else MONEY).alias(c) for c in stage.columns if c not in GROUP))
        together = typed if together is None else together.unionByName(typed, allowMissingColumns=True)
    return together.groupBy(*GROUP).agg(*(total(c, "long") for c in COUNTS), *(total(c, MONEY) for c in SUMS))


def source_to_fact_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per day and branch from the source to the fact."""
    return source_to_fact_reconciliation(published_star(spark, data_dir))
