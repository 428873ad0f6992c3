"""A stored sales summary by day, week and month for dashboards.

Distinct customers can't be added up over days or branches. So the days are
kept as partial results with one row for each branch and customer, from which
any period is exact. A refresh aggregates only the fact days whose files changed
since the last one, then the periods that contain them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comtam import schemas
from comtam.plans import gold, refresh
from comtam.sources.tables import Lakehouse

PARTS_TABLE = "gold.sales_by_customer_day"
SUMMARY_TABLE = "gold.sales_summary"
SEEN_TABLE = "gold.sales_summary_days"
MONEY = T.DecimalType(38, 0)


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


_PARTS = _struct(
    branch_id=T.LongType(), customer_id=T.LongType(), orders=T.LongType(), units=T.LongType(), revenue=MONEY, cost=MONEY, event_day=T.DateType())
_SUMMARY = _struct(
    branch_id=T.LongType(), orders=T.LongType(), customers=T.LongType(), units=T.LongType(), revenue=MONEY, profit=MONEY,
    period=T.StringType(), period_start=T.DateType())
_SEEN = _struct(event_day=T.DateType(), files=T.StringType())


def _fact_days(lake: Lakehouse) -> dict[dt.date, str]:
    """A fingerprint of the files of each day of the fact."""
    files = defaultdict(list)
    for f in lake.files(gold.FACT_TABLE):
        files[f.partition.removeprefix(f"{lake.EVENT_DAY}=")].append(f"{f.name} {f.size} {f.written}")
    return {dt.date.fromisoformat(day): hashlib.md5("\n".join(sorted(own)).encode()).hexdigest() for day, own in files.items() if day[:1].isdigit()}


def _sales_parts(lake: Lakehouse, days: list[dt.date]) -> DataFrame:
    """Completed sales of some days by branch and customer. Each day also has an
    empty row, so that a day which lost all its sales is replaced too."""
    lines = lake.read_by_day(gold.FACT_TABLE, schemas.FACT_ORDER_LINE, days).where("status_key = 2")
    for entity, key, own in (("branches", "branch_key", "branch_id"), ("customers", "customer_key", "customer_id")):
        ids = refresh.read_dimension(lake, entity).select(key, own).distinct()
        lines = lines.join(ids, key, "left")
    total = lambda price: F.coalesce(F.sum(F.col("quantity") * F.col(price)), F.lit(0)).cast(MONEY)
    day = F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd").alias("event_day")
    sales = lines.groupBy("branch_id", "customer_id", day).agg(
        F.countDistinct("order_id").alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        total("unit_price").alias("revenue"), total("unit_cost").alias("cost"))
    zero = Decimal(0)
    empty = lake.spark.createDataFrame([(None, None, 0, 0, zero, zero, d) for d in days], _PARTS)
    return sales.select(_PARTS.fieldNames()).unionByName(empty)


def _summarise(parts: DataFrame, starts: dict[str, list[dt.date]]) -> DataFrame:
    """The summary of the periods that begin on ``starts``, with an empty row for
    each of them. Without a branch, it is that of all branches."""
    period = F.explode(F.array(*(
        F.struct(F.lit(name).alias("period"), F.trunc("event_day", name).alias("period_start")) if name != "day" else F.struct(F.lit(name).alias("period"), F.col("event_day").alias("period_start"))
        for name in starts
    ))).alias("p")
    wanted = F.lit(False)
    for name, days in starts.items():
        wanted = wanted | ((F.col("period") == name) & F.col("period_start").isin(days))
    rows = parts.select("*", period).select("*", "p.*").where(wanted)
    groups = [["period", "period_start", "branch_id"], ["period", "period_start"]]
    registered = F.when(F.col("customer_id") != 0, F.col("customer_id"))
    return rows.groupingSets([[F.col(c) for c in g] for g in groups], *groups[0]).agg(
        F.sum("orders").alias("orders"), F.countDistinct(registered).alias("customers"), F.sum("units").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"), (F.sum("revenue") - F.sum("cost")).cast(MONEY).alias("profit"))


def read_sales_summary(lake: Lakehouse) -> DataFrame:
    """period ('day', 'week', 'month'), period_start, branch_id (null: all
    branches), orders, customers (without the guest), units, revenue, profit."""
    columns = ["period", "period_start", "branch_id", "orders", "customers", "units", "revenue", "profit"]
    return lake.read(SUMMARY_TABLE, _SUMMARY).where("orders > 0").select(columns)


def refresh_sales_summary(lake: Lakehouse) -> list[dt.date]:
    """Bring the summary in line with the fact; returns the days that changed.

    Days are noted as seen last, so a run that failed is simply repeated.
    """
    now = _fact_days(lake)
    seen = {r["event_day"]: r["files"] for r in lake.read(SEEN_TABLE, _SEEN).collect()}
    days = sorted(day for day, files in now.items() if seen.get(day) != files)
    if not days:
        return []
    lake.overwrite_partitions(_sales_parts(lake, days).repartition("event_day"), PARTS_TABLE, ["event_day"])
    starts = {
        "day": days, "week": sorted({d - dt.timedelta(d.weekday()) for d in days}), "month": sorted({d.replace(day=1) for d in days}),
    }
    # Days of all periods that are touched, found by the partitions' names.
    stored = [dt.date.fromisoformat(f.partition.removeprefix("event_day=")) for f in lake.files(PARTS_TABLE)]
    needed = sorted({d for d in stored if d - dt.timedelta(d.weekday()) in starts["week"] or d.replace(day=1) in starts["month"]})
    parts = lake.read(PARTS_TABLE, _PARTS).where(F.col("event_day").isin(needed))
    summary = _summarise(parts, starts).select(_SUMMARY.fieldNames())
    lake.overwrite_partitions(summary.repartition("period", "period_start"), SUMMARY_TABLE, ["period", "period_start"])
    lake.overwrite(lake.spark.createDataFrame(sorted(now.items()), _SEEN).coalesce(1), SEEN_TABLE, staged=False)
    return days
