"""Load master-data snapshots that arrive after later ones.

The daily dimension jobs append to histories in day order. A snapshot for an
earlier day can open, shorten or end versions in the middle, which changes the
surrogate keys that fact rows carry. Histories are therefore replayed from all
stored snapshots, and the fact is built anew for the event days on which an order or line now finds another
version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comtam import schemas
from comtam.plans import gold, silver
from comtam.plans.bronze import read_bronze
from comtam.plans.refresh import note_stale_fact_days, read_versions, replace_stale_fact_days, stale_fact_days
from comtam.session import new_run_dir
from comtam.sources.tables import Lakehouse

FACT_KEYS = ["customer_key", "branch_key", "product_key", "payment_key"]


def changed_periods(before: DataFrame, after: DataFrame) -> DataFrame:
    """When an id has another version, or none, in one of two histories without
    overlaps. Of a version that only ends at another time, that is the time
    between both ends."""
    version = [c for c in before.columns if c not in ("effective_to", "ingest_date")]
    both = before.select(*version, F.col("effective_to").alias("old_to")).join(after.select(*version, F.col("effective_to").alias("new_to")), version, "full")
    shared = F.col("old_to").isNotNull() & F.col("new_to").isNotNull()
    return both.where(~F.col("old_to").eqNullSafe(F.col("new_to"))).withColumns({
        "effective_from": F.when(shared, F.least("old_to", "new_to")).otherwise(F.col("effective_from")),
        "effective_to": F.greatest("old_to", "new_to"),
    }).drop("old_to", "new_to")


def days_in_periods(rows: DataFrame, periods: DataFrame, key: str) -> set[dt.date]:
    """Event days of the rows whose time is in one of the ``periods`` of their id."""
    at = rows.select(F.col(key).alias("_id"), F.col("created_at").alias("_at"))
    valid = (F.col("_id") == F.col(key)) & (F.col("_at") >= F.col("effective_from")) & (F.col("_at") < F.col("effective_to"))
    return {r[0] for r in at.join(periods, valid, "left_semi").select(F.to_date("_at")).distinct().collect()}


def fact_key_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines that were added to the fact, removed from it, or carry another
    dimension key; with the keys they have now."""
    keys = lambda df, name: df.select("order_items_id", F.struct(*FACT_KEYS).alias(name))
    both = keys(before, "old").join(keys(after, "new"), "order_items_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("rekeyed")
    return both.select("order_items_id", change.alias("change"), *(F.col("new")[k].alias(k) for k in FACT_KEYS))


def correct_histories(lake: Lakehouse) -> DataFrame:
    """Bring the four histories, their gold dimensions and the fact in line with
    every snapshot stored in bronze; returns :func:`fact_key_changes`. Without a
    new snapshot nothing changes."""
    for entity, spec in silver.DIMENSIONS.items():
        categories = read_bronze(lake, "categories") if entity == "products" else None
        place = new_run_dir(lake.spark, f"{entity}_history")
        silver.replay_dimension(spec, read_bronze(lake, entity), categories).write.parquet(place)
        history = lake.spark.read.schema(spec.schema).parquet(place)
        changed = changed_periods(read_versions(lake, entity), gold.fact_versions(entity, history)).persist()
        table, schema = (silver.SILVER_ITEMS_TABLE, schemas.SILVER_ORDER_ITEMS) if entity == "products" else (silver.SILVER_ORDERS_TABLE, schemas.SILVER_ORDERS)
        note_stale_fact_days(lake, days_in_periods(lake.read_by_day(table, schema), changed, spec.key))
        changed.unpersist()
        lake.overwrite(history, spec.table, staged=False)
        gold.publish_dimension(lake, entity, history)
    days, place = stale_fact_days(lake), new_run_dir(lake.spark, "fact_before")
    lake.read_by_day(gold.FACT_TABLE, schemas.FACT_ORDER_LINE, days).select("order_items_id", *FACT_KEYS).write.parquet(place)
    replace_stale_fact_days(lake)
    after = lake.read_by_day(gold.FACT_TABLE, schemas.FACT_ORDER_LINE, days)
    return fact_key_changes(lake.spark.read.parquet(place), after)
