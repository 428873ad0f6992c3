"""Order-level reports over silver orders and lines, and the fact's rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comtam.operators.aggregates import nearest_rank_percentiles
from comtam.operators.cdc import decode_order_messages
from comtam.plans import gold
from comtam.plans.reports import GUEST_ID, MONEY
from comtam.plans.star import Star, published_star


def order_totals(star: Star) -> DataFrame:
    """Each finished order's total as the sum of price × quantity over its
    stored lines (a line missing either adds 0), with its line count."""
    lines = star.items.groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("quantity") * F.col("unit_price"), F.lit(0))).alias("_total"),
        F.count(F.lit(1)).alias("_lines"),
    )
    return star.orders.select("order_id").join(lines, "order_id", "left").select(
        "order_id",
        F.coalesce(F.col("_total"), F.lit(0)).cast(MONEY).alias("items_total"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("line_count"),
    )


def order_total_reconciliation(star: Star) -> DataFrame:
    """Completed orders whose stored total is missing or differs from the
    sum of their stored lines."""
    totals = order_totals(star)
    o = star.completed_orders().select("order_id", "total_amount").join(totals, "order_id")
    return o.where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("items_total"))).select(
        "order_id", "total_amount", "items_total",
        (F.col("total_amount") - F.col("items_total")).cast(MONEY).alias("diff"), "line_count",
    )


def orphan_order_items(star: Star) -> DataFrame:
    """Stored lines whose order never finished or never appeared at all."""
    orphans = star.items.join(star.orders.select("order_id"), "order_id", "left_anti")
    seen = (
        decode_order_messages(star.order_log)
        .where(F.col("parsed") & F.col("order_id").isNotNull())
        .select("order_id")
        .distinct()
        .withColumn("_seen", F.lit(True))
    )
    return orphans.join(seen, "order_id", "left").select(
        "order_items_id", "order_id", "created_at",
        F.when(F.col("_seen"), "unfinished").otherwise("no_order_message").alias("reason"),
    )


def cancellation_rate_by_branch(star: Star) -> DataFrame:
    """Share of finished orders that were canceled, per branch."""
    agg = star.orders.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("finished"),
        F.count(F.when(F.col("status_name") == "CANCELED", 1)).alias("canceled"),
    )
    return agg.withColumn("cancel_rate", F.col("canceled") / F.col("finished"))


def guest_share_by_branch(star: Star) -> DataFrame:
    """Share of finished orders placed by the walk-in guest, per branch."""
    agg = star.orders.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("customer_id") == GUEST_ID, 1)).alias("guest_orders"),
    )
    return agg.withColumn("guest_share", F.col("guest_orders") / F.col("orders"))


def fulfilment_time_by_branch(star: Star) -> DataFrame:
    """Average, median and 90th percentile minutes from order to completion."""
    done = star.completed_orders().where(F.col("created_at").isNotNull() & F.col("completed_at").isNotNull())
    done = done.select(
        "branch_id",
        ((F.unix_micros("completed_at") - F.unix_micros("created_at")) / F.lit(60_000_000.0)).alias("minutes"),
    )
    stats = done.groupBy("branch_id").agg(F.count(F.lit(1)).alias("orders"), F.avg("minutes").alias("avg_minutes"))
    pct = nearest_rank_percentiles(done, ["branch_id"], "minutes", {"p50_minutes": 0.5, "p90_minutes": 0.9})
    pct = pct.withColumnRenamed("branch_id", "_pct_branch")
    cond = F.col("branch_id").eqNullSafe(F.col("_pct_branch"))
    return stats.join(pct, cond).select("branch_id", "orders", "avg_minutes", "p50_minutes", "p90_minutes")


def unresolved_checks() -> list[tuple[str, F.Column]]:
    """The fact's lookups in the order they are reported, each with the
    condition under which a line fails it."""
    return [
        ("no_order", ~F.col("_has_order")),
        ("day_mismatch", ~F.coalesce(F.col("_same_day"), F.lit(False))),
        ("no_customer_version", F.col("customer_key").isNull()),
        ("no_branch_version", F.col("branch_key").isNull()),
        ("no_payment_version", F.col("payment_key").isNull()),
        ("no_product_version", F.col("product_key").isNull()),
        ("unknown_status", F.col("status_key").isNull()),
    ]


def fact_unresolved_lines(star: Star) -> DataFrame:
    """Lines the fact drops, each with the first lookup it fails."""
    orders = star.orders.withColumn("_has_order", F.lit(True))
    wide = gold.build_fact(
        star.orders, star.items, star.versions("customers"), star.versions("branches"),
        star.versions("products"), star.versions("payments"), star.dim_order_status, how="left",
    )
    # build_fact(how="left") keeps every line; mark lines whose order exists.
    known = orders.select("order_id", "_has_order")
    wide = wide.join(known, "order_id", "left").withColumn("_has_order", F.coalesce(F.col("_has_order"), F.lit(False)))
    reason = None
    for name, failed in reversed(unresolved_checks()):
        reason = F.when(failed, F.lit(name)) if reason is None else F.when(failed, F.lit(name)).otherwise(reason)
    return wide.select(
        "order_items_id", "order_id", "product_id", F.col("i_created_at").alias("created_at"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def late_order_backfill(star: Star) -> DataFrame:
    """For each arrival day, the earlier (or other) event days whose fact must
    be rebuilt because order or line rows were inserted late."""
    def late(df: DataFrame, is_line: bool) -> DataFrame:
        return df.where(F.col("created_at").isNotNull()).select(
            "ingest_date", F.to_date("created_at").alias("event_date"), "order_id",
            F.lit(1 if is_line else 0).alias("_line"),
        ).where(F.col("event_date") != F.col("ingest_date"))

    rows = late(star.orders, False).unionByName(late(star.items, True))
    return rows.groupBy("ingest_date", "event_date").agg(
        F.countDistinct("order_id").alias("order_count"),
        F.sum("_line").cast("long").alias("line_count"),
    )


def open_order_peaks(orders: DataFrame) -> DataFrame:
    """branch_id, day, peak_open and peak_at: the most orders a branch had open at
    one instant of each day, and the first such instant.

    An order is open from its creation to its completion or cancellation, the end
    excluded; one without these times, or without a branch, isn't counted. It is
    cut at midnight, so each day of a branch is added up alone, and one that is
    carried over counts from 00:00.
    """
    end = F.when(F.col("status_name") == "COMPLETED", F.col("completed_at")).when(F.col("status_name") == "CANCELED", F.col("canceled_at"))
    spans = orders.select("branch_id", F.col("created_at").alias("start"), end.alias("end")).where("branch_id is not null and end > start")
    days = spans.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date(F.col("end") - F.expr("interval 1 microsecond")))))
    opens, closes = F.greatest("start", F.col("day").cast("timestamp")), F.least("end", F.date_add("day", 1).cast("timestamp"))
    change = F.explode(F.array(F.struct(opens.alias("at"), F.lit(1).alias("by")), F.struct(closes.alias("at"), F.lit(-1).alias("by")))).alias("c")
    # What opens and closes at one instant is added first.
    changes = days.select("branch_id", "day", change).groupBy("branch_id", "day", F.col("c.at").alias("at")).agg(F.sum("c.by").alias("by"))
    so_far = Window.partitionBy("branch_id", "day").orderBy("at")
    return changes.withColumn("open", F.sum("by").over(so_far)).groupBy("branch_id", "day").agg(
        F.max("open").alias("peak_open"), F.min_by("at", F.struct(-F.col("open"), "at")).alias("peak_at"))


def peak_open_orders(star: Star) -> DataFrame:
    """:func:`open_order_peaks` of all stored orders, to plan kitchen capacity."""
    return open_order_peaks(star.orders)


def _query(report):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(published_star(spark, data_dir))

    run.__name__ = report.__name__
    run.__doc__ = report.__doc__
    return run


order_totals_query = _query(order_totals)
order_total_reconciliation_query = _query(order_total_reconciliation)
orphan_order_items_query = _query(orphan_order_items)
cancellation_rate_by_branch_query = _query(cancellation_rate_by_branch)
guest_share_by_branch_query = _query(guest_share_by_branch)
fulfilment_time_by_branch_query = _query(fulfilment_time_by_branch)
fact_unresolved_lines_query = _query(fact_unresolved_lines)
late_order_backfill_query = _query(late_order_backfill)
peak_open_orders_query = _query(peak_open_orders)
