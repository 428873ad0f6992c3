"""Silver jobs: clean master-data snapshots into type 2 history, and parse
change messages into immutable order and order-line tables.

Each job exists in two forms with the same result:

* a daily job (``*_day``) that reads one ingest day and merges it into the
  stored table — what the scheduler runs, and what :mod:`comtam.plans.refresh`
  calls in day order;
* a replay (``replay_*`` / ``final_*``) that computes, in one distributed
  pass, the table that running the daily job for every landed day in order
  would leave. Reports built on silver use it, so they never loop over days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comtam import schemas
from comtam.functions.columns import mask_phone, normalize_phone
from comtam.operators.cdc import decode_item_messages, decode_order_messages
from comtam.operators.cleaning import (
    dedup_by_key,
    dedup_by_natural_key,
    drop_null_keys,
    fill_defaults,
    ingest_day_filter,
    ingest_days_filter,
    keep_best,
    latest_first,
    message_rank,
    terminal_status_filter,
)
from comtam.operators.joins import left_lookup_join
from comtam.operators.merges import merge_insert_only, scd2_merge, scd2_replay, snapshot_days
from comtam.sources.landed import read_item_log, read_order_log, read_snapshots
from comtam.sources.stored_ids import StoredIds
from comtam.sources.tables import Lakehouse

INGEST = ["ingest_ts", "ingest_date"]


class EmptySnapshotError(RuntimeError):
    """A dimension job was given a day with no snapshot rows."""


# ---------------------------------------------------------------- dimensions


def _snapshot_rows(snap: DataFrame, source: T.StructType) -> DataFrame:
    return snap.select(*[F.col(f.name).cast(f.dataType) for f in source.fields], *INGEST)


def _one_per_key_day(df: DataFrame, key: str) -> DataFrame:
    """One row per id and day: the latest update, remaining columns breaking ties."""
    return dedup_by_key(drop_null_keys(df, [key]), [key, "ingest_date"], latest_first())


def clean_customers(snap: DataFrame) -> DataFrame:
    """Normalise then mask phones, default a missing segment, one row per id and day."""
    df = _snapshot_rows(snap, schemas.CUSTOMERS)
    df = df.withColumn("phone", mask_phone(normalize_phone("phone")))
    df = fill_defaults(df, {"customer_segment": "no_segment"})
    return _one_per_key_day(df, "customer_id")


def clean_branches(snap: DataFrame) -> DataFrame:
    """Normalise phones (no masking), one row per id and day."""
    df = _snapshot_rows(snap, schemas.BRANCHES).withColumn("phone", normalize_phone("phone"))
    return _one_per_key_day(df, "branch_id")


def clean_payments(snap: DataFrame) -> DataFrame:
    """Keep the lowest id per (type, bank) each day; ids removed count as absent."""
    df = drop_null_keys(_snapshot_rows(snap, schemas.PAYMENTS), ["payment_id"])
    df = dedup_by_natural_key(df, ["payment_type", "bank_name", "ingest_date"], "payment_id")
    return _one_per_key_day(df, "payment_id")


def clean_products(snap: DataFrame, categories: DataFrame) -> DataFrame:
    """Replace the category id with the same day's category name (null when
    unknown), one row per id and day."""
    df = _snapshot_rows(snap, schemas.PRODUCTS)
    names = dedup_by_key(
        drop_null_keys(categories.select("category_id", "name", "updated_at", "ingest_date"), ["category_id"]),
        ["category_id", "ingest_date"],
        latest_first(),
    )
    df = left_lookup_join(df, names, ["category_id", "ingest_date"], {"name": "category_name"})
    df = df.select(
        "product_id", "product_name", "price", "cost", "category_name", "created_at", "updated_at", *INGEST
    )
    return _one_per_key_day(df, "product_id")


@dataclass(frozen=True)
class DimensionSpec:
    job: str  # job name, also used in reports
    entity: str  # master table
    key: str
    table: str  # lakehouse table of the history
    schema: T.StructType

    def clean(self, spark: SparkSession, snapshots: DataFrame, categories: DataFrame | None = None) -> DataFrame:
        if self.entity == "products":
            if categories is None:
                raise ValueError("products need the category snapshots")
            return clean_products(snapshots, categories)
        return CLEANERS[self.entity](snapshots)


CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "customers": clean_customers,
    "branches": clean_branches,
    "payments": clean_payments,
}

DIMENSIONS = {
    "customers": DimensionSpec("silver_customers", "customers", "customer_id", "silver.customers_cleaned", schemas.SILVER_CUSTOMERS),
    "branches": DimensionSpec("silver_branches", "branches", "branch_id", "silver.branches_cleaned", schemas.SILVER_BRANCHES),
    "products": DimensionSpec("silver_products", "products", "product_id", "silver.products_cleaned", schemas.SILVER_PRODUCTS),
    "payments": DimensionSpec("silver_payments", "payments", "payment_id", "silver.payments_cleaned", schemas.SILVER_PAYMENTS),
}


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def dimension_day(
    spec: DimensionSpec,
    history: DataFrame,
    snapshot_day: DataFrame,
    run_ts,
    categories_day: DataFrame | None = None,
    allow_empty: bool = False,
    cleaned: DataFrame | None = None,
) -> DataFrame:
    """One day of a silver dimension job: clean the day's snapshot and merge it
    into the history. Refuses an empty snapshot, which would otherwise retire
    every key. ``cleaned`` is the day's already-cleaned rows, when the caller
    cleans many days with one plan."""
    if not allow_empty and snapshot_day.limit(1).count() == 0:
        raise EmptySnapshotError(f"{spec.job}: no snapshot rows for this day; history left untouched")
    if cleaned is None:
        cleaned = spec.clean(history.sparkSession, snapshot_day, categories_day)
    merged = scd2_merge(_conform(history, spec.schema), cleaned, spec.key, run_ts)
    return _conform(merged, spec.schema)


def replay_dimension(spec: DimensionSpec, snapshots: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """The history after running the daily job for every snapshot day in order."""
    cleaned = spec.clean(snapshots.sparkSession, snapshots, categories)
    return _conform(scd2_replay(cleaned, snapshot_days(snapshots), spec.key), spec.schema)


def replay_dimension_from(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    spec = DIMENSIONS[entity]
    categories = read_snapshots(spark, data_dir, "categories") if entity == "products" else None
    return replay_dimension(spec, read_snapshots(spark, data_dir, entity), categories)


def run_dimension_job(
    lake: Lakehouse,
    spec: DimensionSpec,
    snapshots: DataFrame,
    day,
    run_ts=None,
    categories: DataFrame | None = None,
    cleaned_all: DataFrame | None = None,
) -> None:
    """Run one day of a dimension job against the stored history table.
    ``cleaned_all`` is ``spec.clean`` over every day, built once by callers
    that run many days; the day filter on it reaches the scan."""
    snap_day = ingest_day_filter(snapshots, day)
    if run_ts is None:
        first = snap_day.agg(_utc_text(F.min("ingest_ts"))).first()[0]
        if first is None:
            raise EmptySnapshotError(f"{spec.job}: no snapshot rows for {day}; history left untouched")
        run_ts = first
    cat_day = ingest_day_filter(categories, day) if categories is not None else None
    history = lake.read(spec.table, spec.schema)
    cleaned = ingest_day_filter(cleaned_all, day) if cleaned_all is not None else None
    lake.overwrite(dimension_day(spec, history, snap_day, run_ts, cat_day, cleaned=cleaned), spec.table)


def _utc_text(c: F.Column) -> F.Column:
    """A timestamp as UTC text, so it crosses to Python without zone shifts."""
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def snapshot_day_list(snapshots: DataFrame) -> list[tuple[dt.date, str]]:
    """Ingest days and their run times, ascending (one small row per day)."""
    rows = (
        snapshots.groupBy("ingest_date")
        .agg(_utc_text(F.min("ingest_ts")).alias("run_ts"))
        .orderBy("ingest_date")
        .collect()
    )
    return [(r.ingest_date, r.run_ts) for r in rows]


def run_dimension_history(spark: SparkSession, data_dir: str, entity: str, lake: Lakehouse) -> DataFrame:
    """Run a dimension job for every landed snapshot day, in day order, and
    return the stored history."""
    spec = DIMENSIONS[entity]
    snapshots = read_snapshots(spark, data_dir, entity)
    categories = read_snapshots(spark, data_dir, "categories") if entity == "products" else None
    cleaned_all = spec.clean(spark, snapshots, categories)
    for day, run_ts in snapshot_day_list(snapshots):
        run_dimension_job(lake, spec, snapshots, day, run_ts, categories, cleaned_all)
    return lake.read(spec.table, spec.schema)


# -------------------------------------------------------------- transactions

ORDER_COLUMNS = {
    "order_id": "order_id",
    "customer_id": "customer_id",
    "branch_id": "branch_id",
    "payment_id": "payment_id",
    "total_amount": "total_amount",
    "created_at": "created_at",
    "completed_at": "completed_at",
    "canceled_at": "canceled_at",
    "status_name": "status",
    "ingest_ts": "ingest_ts",
    "ingest_date": "ingest_date",
}


def not_deleted() -> F.Column:
    return F.coalesce(F.col("__op") != "d", F.lit(True))


def order_candidates(messages: DataFrame) -> DataFrame:
    """Decoded order messages a silver row can come from: an id, not a
    delete, and a terminal status (exact case)."""
    d = decode_order_messages(messages)
    d = d.where(F.col("order_id").isNotNull() & not_deleted())
    return terminal_status_filter(d, "status", schemas.TERMINAL_STATUSES)


def item_candidates(messages: DataFrame) -> DataFrame:
    """Decoded item messages a silver row can come from: an id and not a delete."""
    d = decode_item_messages(messages)
    return d.where(F.col("order_items_id").isNotNull() & not_deleted())


def _order_rows(cands: DataFrame) -> DataFrame:
    return cands.select(*[F.col(src).alias(dst) for dst, src in ORDER_COLUMNS.items()], "__source_ts_ms", "offset", "partition")


def _item_rows(cands: DataFrame) -> DataFrame:
    return cands.select(
        *schemas.SILVER_ORDER_ITEMS.fieldNames(), "__source_ts_ms", "offset", "partition"
    )


def _pick(rows: DataFrame, key: str, schema: T.StructType, earliest_day_first: bool) -> DataFrame:
    rank = message_rank()
    if earliest_day_first:
        rank = [-F.unix_date(F.col("ingest_date"))] + rank
    return _conform(keep_best(rows, [key], rank), schema)


def orders_day(messages_day: DataFrame, target: DataFrame) -> DataFrame:
    """Rows one ingest day adds to silver orders: per order the message with
    the highest (source time, offset), then the earliest landing, if the
    order is not stored yet. Stored rows never change."""
    best = _pick(_order_rows(order_candidates(messages_day)), "order_id", schemas.SILVER_ORDERS, False)
    return merge_insert_only(target, best, ["order_id"])



def final_silver_orders(messages: DataFrame) -> DataFrame:
    """Silver orders after every landed day ran in order: each order comes
    from its earliest ingest day with a usable message, best message first."""
    return _pick(_order_rows(order_candidates(messages)), "order_id", schemas.SILVER_ORDERS, True)


def final_silver_order_items(messages: DataFrame) -> DataFrame:
    """Silver order items after every landed day ran in order."""
    return _pick(_item_rows(item_candidates(messages)), "order_items_id", schemas.SILVER_ORDER_ITEMS, True)


SILVER_ORDERS_TABLE = "silver.orders_cleaned"
SILVER_ITEMS_TABLE = "silver.order_items_cleaned"


def insert_new(lake: Lakehouse, best: DataFrame, table: str, schema: T.StructType, key: str) -> None:
    """Append the rows of ``best`` whose id isn't stored on any event day: a
    message sent again can carry another event time. Of the stored table only
    the ids of days that may hold one are read."""
    best = best.persist()
    ids, new = StoredIds(lake, table, key), best
    if lake.exists(table):
        days = ids.days_with(best, lake.read_by_day(table, schema))
        new = merge_insert_only(lake.read_by_day(table, schema, days), best, [key]) if days else best
    ids.add(best)
    lake.write_by_day(new, table, "created_at")
    best.unpersist()


def order_rows(bronze_orders: DataFrame) -> DataFrame:
    """Usable order messages of a bronze log as silver-shaped rows. Built once,
    it serves every day: a day filter on top reaches the Parquet scan."""
    return _order_rows(order_candidates(bronze_orders))


def item_rows(bronze_items: DataFrame) -> DataFrame:
    """Usable order-line messages of a bronze log as silver-shaped rows."""
    return _item_rows(item_candidates(bronze_items))


def run_orders_days(lake: Lakehouse, bronze_orders: DataFrame, days: Iterable, rows: DataFrame | None = None) -> None:
    """Append the new orders of some ingest days to the day-partitioned silver
    table, as one run for each day in order would: the first day's message
    counts. Running a day again adds nothing. ``rows`` is :func:`order_rows` of
    the log when the caller runs many days."""
    rows = rows if rows is not None else order_rows(bronze_orders)
    best = _pick(ingest_days_filter(rows, days), "order_id", schemas.SILVER_ORDERS, True)
    insert_new(lake, best, SILVER_ORDERS_TABLE, schemas.SILVER_ORDERS, "order_id")


def run_items_days(lake: Lakehouse, bronze_items: DataFrame, days: Iterable, rows: DataFrame | None = None) -> None:
    """Append the new order lines of some ingest days to the day-partitioned
    silver table."""
    rows = rows if rows is not None else item_rows(bronze_items)
    best = _pick(ingest_days_filter(rows, days), "order_items_id", schemas.SILVER_ORDER_ITEMS, True)
    insert_new(lake, best, SILVER_ITEMS_TABLE, schemas.SILVER_ORDER_ITEMS, "order_items_id")


CATCH_UP_DAYS = 7


def runs_of_days(days: Iterable[dt.date], starts: Iterable[dt.date] = ()) -> list[list[dt.date]]:
    """Days in order, cut into runs of at most a week that one job catches up
    on. Each of ``starts`` begins a run."""
    starts, out = set(starts), []
    for day in sorted(days):
        if not out or day in starts or len(out[-1]) == CATCH_UP_DAYS:
            out.append([])
        out[-1].append(day)
    return out


def ingest_day_list(df: DataFrame) -> list[dt.date]:
    return [r.ingest_date for r in df.select("ingest_date").distinct().orderBy("ingest_date").collect()]


# ------------------------------------------------------------------ queries


def silver_orders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_silver_orders(read_order_log(spark, data_dir))


def silver_order_items_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_silver_order_items(read_item_log(spark, data_dir))
