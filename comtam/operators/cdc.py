"""Change-data-capture decoding.

Two message shapes arrive:

* landed log messages whose JSON ``value`` holds a flattened ``payload`` row
  plus ``__op``/``__table``/... metadata (the connector already unwrapped it);
* raw change events with ``before``/``after`` row images, ``op`` and a
  ``source`` block, which :func:`unwrap_change_events` flattens the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comtam import schemas
from comtam.functions.columns import epoch_micros_to_timestamp, string_to_decimal

SOURCE_BLOCK = schemas.text_struct(["db", "schema", "table", "ts_ms"])


def message_projection(df: DataFrame) -> DataFrame:
    """Key and value as text plus the log position columns (topic, partition,
    offset, timestamp); a broker's binary key and value become strings."""
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def parse_payload(df: DataFrame, payload_schema: T.StructType, value_col: str = "value") -> DataFrame:
    """Parse ``value`` as ``{"payload": {...}}`` and lift the payload fields to
    columns named ``p_<field>`` (all text). ``parsed`` is false for a null value,
    malformed JSON, or a JSON document without a payload object."""
    envelope = T.StructType([T.StructField("payload", payload_schema)])
    parsed = F.from_json(F.col(value_col), envelope).getField("payload")
    return df.withColumn("_payload", parsed).select(
        *[c for c in df.columns],
        F.col("_payload").isNotNull().alias("parsed"),
        *[F.col("_payload").getField(f).alias(f"p_{f}") for f in payload_schema.fieldNames()],
    )


def _meta_columns() -> list[Column]:
    return [
        F.col("p___op").alias("__op"),
        F.col("p___deleted").alias("__deleted"),
        F.col("p___table").alias("__table"),
        F.col("p___db").alias("__db"),
        F.col("p___ts_ms").try_cast("long").alias("__ts_ms"),
        F.col("p___source_ts_ms").try_cast("long").alias("__source_ts_ms"),
    ]


def decode_order_messages(messages: DataFrame) -> DataFrame:
    """Typed order rows from landed order messages, one per message row.

    Keeps the log position and ingest stamps so later steps can order and
    audit. Conversions never fail: bad text becomes null.
    """
    p = parse_payload(messages, schemas.ORDER_PAYLOAD)
    return p.select(
        "topic", "partition", "offset", "ingest_ts", "ingest_date", "parsed",
        F.col("p_order_id").try_cast("long").alias("order_id"),
        F.col("p_customer_id").try_cast("long").alias("customer_id"),
        F.col("p_branch_id").try_cast("long").alias("branch_id"),
        F.col("p_payment_id").try_cast("long").alias("payment_id"),
        F.col("p_total_amount").alias("total_amount_text"),
        string_to_decimal("p_total_amount", 12).alias("total_amount"),
        epoch_micros_to_timestamp("p_created_at").alias("created_at"),
        epoch_micros_to_timestamp("p_completed_at").alias("completed_at"),
        epoch_micros_to_timestamp("p_canceled_at").alias("canceled_at"),
        F.col("p_status").alias("status"),
        *_meta_columns(),
    )


def decode_item_messages(messages: DataFrame) -> DataFrame:
    """Typed order-item rows from landed item messages, one per message row."""
    p = parse_payload(messages, schemas.ITEM_PAYLOAD)
    return p.select(
        "topic", "partition", "offset", "ingest_ts", "ingest_date", "parsed",
        F.col("p_order_items_id").try_cast("long").alias("order_items_id"),
        F.col("p_order_id").try_cast("long").alias("order_id"),
        F.col("p_product_id").try_cast("long").alias("product_id"),
        F.col("p_quantity").try_cast("int").alias("quantity"),
        F.col("p_unit_price").alias("unit_price_text"),
        F.col("p_unit_cost").alias("unit_cost_text"),
        string_to_decimal("p_unit_price", 10).alias("unit_price"),
        string_to_decimal("p_unit_cost", 10).alias("unit_cost"),
        epoch_micros_to_timestamp("p_created_at").alias("created_at"),
        *_meta_columns(),
    )


def change_event_schema(row_fields: list[str]) -> T.StructType:
    row = schemas.text_struct(row_fields)
    return T.StructType([
        T.StructField("before", row),
        T.StructField("after", row),
        T.StructField("source", SOURCE_BLOCK),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.StringType()),
    ])


def parse_change_events(events: DataFrame, row_fields: list[str]) -> DataFrame:
    """Parse raw before/after change events; ``_e`` is null for a tombstone or
    a value that is not a JSON object."""
    return events.withColumn("_e", F.from_json("value", change_event_schema(row_fields)))


def unwrap_change_events(events: DataFrame, row_fields: list[str], ops=("c", "u", "r")) -> DataFrame:
    """Flatten change events to the new row image plus operation, table,
    database and timing fields. Deletes, tombstones and malformed values give
    no row; unknown fields are ignored."""
    e = parse_change_events(events, row_fields)
    return e.where(F.col("_e").isNotNull() & F.col("_e.op").isin(list(ops))).select(
        "partition", "offset",
        *[F.col("_e.after").getField(f).alias(f) for f in row_fields],
        F.col("_e.op").alias("__op"),
        F.col("_e.source.table").alias("__table"),
        F.col("_e.source.db").alias("__db"),
        F.col("_e.ts_ms").try_cast("long").alias("__ts_ms"),
        F.col("_e.source.ts_ms").try_cast("long").alias("__source_ts_ms"),
    )


def rewrite_deletes(events: DataFrame, row_fields: list[str]) -> DataFrame:
    """A delete becomes its last row image (``before``) flagged ``__deleted =
    'true'``; every other event carries its ``after`` image with ``'false'``.
    Tombstones (null value) and malformed values are dropped."""
    e = parse_change_events(events.where(F.col("value").isNotNull()), row_fields)
    is_delete = F.col("_e.op") == "d"
    image = F.when(is_delete, F.col("_e.before")).otherwise(F.col("_e.after"))
    return e.where(F.col("_e").isNotNull()).select(
        "partition", "offset",
        *[image.getField(f).alias(f) for f in row_fields],
        F.col("_e.op").alias("__op"),
        F.when(is_delete, F.lit("true")).otherwise(F.lit("false")).alias("__deleted"),
    )


def route_change_events(events: DataFrame, tables: list[str], prefix: str) -> DataFrame:
    """Keep events of the listed ``schema.table`` names (exact match) and label
    each with its destination topic ``prefix.schema.table``."""
    e = events.withColumn(
        "_e",
        F.from_json("value", T.StructType([
            T.StructField("source", SOURCE_BLOCK), T.StructField("op", T.StringType()),
        ])),
    )
    qualified = F.concat_ws(".", F.col("_e.source.schema"), F.col("_e.source.table"))
    return e.where(
        F.col("_e").isNotNull()
        & F.col("_e.source.schema").isNotNull()
        & F.col("_e.source.table").isNotNull()
        & qualified.isin(list(tables))
    ).select(
        "partition", "offset",
        F.col("_e.op").alias("op"),
        F.concat_ws(".", F.lit(prefix), qualified).alias("route"),
    )
