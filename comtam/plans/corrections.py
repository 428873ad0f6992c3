"""Bring stored orders, order lines and the fact in line with the source.

The daily jobs insert an order once and never touch it again. What the source
corrects, cancels or deletes later reaches the lakehouse here. Only event days
with a difference are written.

Run it after the daily jobs: running one of those again for an old day inserts
orders that were deleted since, until the next run of this job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comtam import schemas
from comtam.operators.cdc import decode_item_messages, decode_order_messages
from comtam.operators.cleaning import terminal_status_filter
from comtam.plans import silver
from comtam.plans.refresh import note_stale_fact_days, replace_stale_fact_days
from comtam.plans.source_orders import DELETE, last_states, place_of_change
from comtam.session import new_run_dir
from comtam.sources.stored_ids import StoredIds
from comtam.sources.tables import Lakehouse


def _existing(states: DataFrame, key: str, schema: T.StructType) -> DataFrame:
    return last_states(states, key).where(F.col("change") != DELETE).select(*schema.fieldNames())


def finished_source_orders(messages: DataFrame) -> DataFrame:
    """Orders as the source has them now, of those that are finished, shaped like
    the silver table. Ingest columns are those of the last change."""
    decoded = decode_order_messages(messages).where("parsed and order_id is not null")
    states = decoded.select(*(F.col(source).alias(name) for name, source in silver.ORDER_COLUMNS.items()), *place_of_change())
    return terminal_status_filter(_existing(states, "order_id", schemas.SILVER_ORDERS), "status_name", schemas.TERMINAL_STATUSES)


def source_order_lines(messages: DataFrame) -> DataFrame:
    """Order lines as the source has them now, shaped like the silver table."""
    decoded = decode_item_messages(messages).where("parsed and order_items_id is not null")
    return _existing(decoded.select(*schemas.SILVER_ORDER_ITEMS.fieldNames(), *place_of_change()), "order_items_id", schemas.SILVER_ORDER_ITEMS)


def differences(stored: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Ids whose row is missing on one side or has other values, with both rows
    (``old``, ``new``). When a row landed makes no difference."""
    stamps = {f.name for f in schemas.INGEST_FIELDS}
    values = [c for c in stored.columns if c not in stamps]
    pack = lambda df, name: df.select(key, F.struct(*df.columns).alias(name), F.struct(*values).alias(f"{name}_values"))
    both = pack(stored, "old").join(pack(source, "new"), key, "full")
    return both.where(~F.col("old_values").eqNullSafe(F.col("new_values"))).select(key, "old", "new")


class _Correction:
    """The differences of one stored table, written down before it changes."""

    def __init__(self, lake: Lakehouse, table: str, schema: T.StructType, key: str, source: DataFrame):
        self.lake, self.table, self.schema, self.key = lake, table, schema, key
        found, place = differences(lake.read_by_day(table, schema), source.select(*schema.fieldNames()), key), new_run_dir(lake.spark, "corrections")
        found.write.parquet(place)
        self.rows = lake.spark.read.schema(found.schema).parquet(place)

    def days(self) -> set[dt.date | None]:
        """Event days that lose, gain or change a row."""
        sides = F.explode(F.filter(F.array("old", "new"), lambda row: row.isNotNull())).alias("row")
        return {r[0] for r in self.rows.select(sides).select(F.to_date("row.created_at")).distinct().collect()}

    def apply(self, days: set[dt.date | None]) -> None:
        if not days:
            return
        kept = self.lake.read_by_day(self.table, self.schema, days).join(self.rows.select(self.key), self.key, "left_anti")
        new = self.rows.where("new is not null").select("new.*")
        StoredIds(self.lake, self.table, self.key).add(new)
        self.lake.replace_days(kept.select(*new.columns).unionByName(new), self.table, "created_at", days)


def apply_source_corrections(lake: Lakehouse, source_orders: DataFrame, source_lines: DataFrame) -> list[dt.date]:
    """Make silver orders and lines hold exactly ``source_orders`` and
    ``source_lines`` (one row for each id), and the fact what follows from them.
    Returns the event days whose fact was built anew; a second run has none."""
    orders = _Correction(lake, silver.SILVER_ORDERS_TABLE, schemas.SILVER_ORDERS, "order_id", source_orders)
    lines = _Correction(lake, silver.SILVER_ITEMS_TABLE, schemas.SILVER_ORDER_ITEMS, "order_items_id", source_lines)
    order_days, line_days = orders.days(), lines.days()
    note_stale_fact_days(lake, order_days | line_days)
    orders.apply(order_days)
    lines.apply(line_days)
    return replace_stale_fact_days(lake)
