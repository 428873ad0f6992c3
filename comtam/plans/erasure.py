"""Erasing the personal data of customers from every layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comtam import schemas
from comtam.plans import gold, refresh, silver
from comtam.plans.bronze import read_bronze
from comtam.sources.tables import Lakehouse

PERSONAL = ("name", "birthday", "phone")


def departed_customers(snapshots: DataFrame, keep: tuple[int, ...] = (0,)) -> DataFrame:
    """customer_id of everyone who isn't in the latest snapshot, without those
    in ``keep``, by default the walk-in guest."""
    ids = snapshots.where(F.col("customer_id").isNotNull() & ~F.col("customer_id").isin(list(keep)))
    last = ids.groupBy("customer_id").agg(F.max("ingest_date").alias("last"))
    return last.join(snapshots.agg(F.max("ingest_date").alias("latest")), F.col("last") < F.col("latest"), "left_semi").select("customer_id")


def _holds_data(df: DataFrame) -> Column:
    return F.coalesce(*(F.col(c).cast("string") for c in PERSONAL if c in df.columns)).isNotNull()


def _erased(table: DataFrame, ids: DataFrame) -> DataFrame:
    """``table`` with nulls for the personal data of ``ids``; rows, their number
    and all other columns stay."""
    marked = table.join(ids.select("customer_id", F.lit(True).alias("_erase")), "customer_id", "left")
    hidden = {c: F.when(F.col("_erase").isNull(), F.col(c)).cast(table.schema[c].dataType) for c in PERSONAL if c in table.columns}
    return marked.withColumns(hidden).select(table.columns)


def erase_customers(lake: Lakehouse, ids: DataFrame) -> None:
    """Null name, birthday and phone of the customers in ``ids`` (customer_id)
    in bronze, silver and gold, on all days and in all versions.

    Files that hold none of their data aren't rewritten: in bronze only days
    with some of it, and silver and gold only if there is any. Surrogate keys
    come from ids and times, so sales keep pointing to the same versions. Run
    again, it changes nothing; and as bronze is erased too, a rebuild of the
    later layers brings nothing back.
    """
    ids = ids.where("customer_id is not null").select("customer_id").distinct().persist()
    bronze = read_bronze(lake, "customers")
    held = lambda table: table.where(_holds_data(table)).join(ids, "customer_id", "left_semi")
    days = [r[0] for r in held(bronze).select("ingest_date").distinct().collect()]
    if days:
        lake.overwrite_partitions(_erased(bronze.where(F.col("ingest_date").isin(days)), ids), "bronze.customers", ["ingest_date"])
    tables = {silver.DIMENSIONS["customers"].table: schemas.SILVER_CUSTOMERS, gold.DIM_TABLES["customers"]: refresh.dimension_schema(lake.spark, "customers")}
    for name, schema in tables.items():
        table = lake.read(name, schema)
        if held(table).limit(1).count():
            lake.overwrite(_erased(table, ids), name)
    ids.unpersist()
