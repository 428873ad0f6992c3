"""Data-quality reports over landed messages, snapshots and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comtam import schemas
from comtam.functions.columns import epoch_micros_to_timestamp, normalize_phone
from comtam.operators.cdc import decode_item_messages, decode_order_messages, parse_payload
from comtam.operators.cleaning import keep_best
from comtam.operators.merges import snapshot_days
from comtam.plans import silver
from comtam.plans.star import published_star
from comtam.sources.landed import SNAPSHOT_TABLES, read_item_log, read_order_log, read_snapshots
from comtam.sources.tables import Lakehouse
from comtam.session import new_run_dir

# The payload fields the log checks need, present in both message shapes.
_AUDIT_PAYLOAD = schemas.text_struct(["order_id", "created_at", "__op"])


def both_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the order and item logs together; ``topic`` tells them apart."""
    return read_order_log(spark, data_dir).unionByName(read_item_log(spark, data_dir))


def message_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and arrival day: rows, null values, unparseable values,
    deletes and rows landed more than once."""
    p = parse_payload(both_logs(spark, data_dir), _AUDIT_PAYLOAD)
    return p.groupBy("topic", "ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.col("value").isNotNull() & ~F.col("parsed"), 1)).alias("unparseable"),
        F.count(F.when(F.col("parsed") & (F.col("p___op") == "d"), 1)).alias("deletes"),
        (F.count(F.lit(1)) - F.countDistinct("partition", "offset")).alias("repeated_rows"),
    )


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log positions landed more than once, with their copies and landing times."""
    return (
        both_logs(spark, data_dir)
        .groupBy("topic", "partition", "offset")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
        .where(F.col("copies") > 1)
    )


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent again under a new offset: identical value text at two or
    more log positions of one topic."""
    rows = both_logs(spark, data_dir).where(F.col("value").isNotNull())
    # One row per (topic, value, position) first, so repeated landings of one
    # position collapse before the value-level shuffle.
    positions = rows.groupBy("topic", "value", "partition", "offset").agg(F.min("key").alias("key"))
    grouped = positions.groupBy("topic", "value").agg(
        F.min("key").alias("key"),
        F.min(F.struct("partition", "offset")).alias("_first"),
        F.count(F.lit(1)).alias("offsets"),
    )
    return grouped.where(F.col("offsets") >= 2).select(
        "topic", "key",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "offsets",
    )


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between an event's local date and its landing day, per topic."""
    p = parse_payload(both_logs(spark, data_dir), _AUDIT_PAYLOAD)
    created = epoch_micros_to_timestamp("p_created_at")
    p = p.where(F.col("parsed") & created.isNotNull()).select(
        "topic",
        F.datediff(F.col("ingest_date"), F.to_date(created)).alias("lag_days"),
        F.col("p_order_id").try_cast("long").alias("order_id"),
    )
    return p.groupBy("topic", "lag_days").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("order_id").alias("orders")
    )


def _first_failure(checks: list[tuple[str, F.Column]]) -> F.Column:
    reason = None
    for name, failed in reversed(checks):
        cond = F.coalesce(failed, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else F.when(cond, F.lit(name)).otherwise(reason)
    return reason


def _bad_amount(text: str, converted: str) -> F.Column:
    return F.col(text).isNotNull() & F.col(converted).isNull()


def quarantine_rows(order_log: DataFrame, item_log: DataFrame) -> DataFrame:
    """Landed messages the silver jobs cannot use, with the first failing check."""
    out = ["topic", "partition", "offset", "ingest_ts", "ingest_date"]
    o = decode_order_messages(order_log)
    o = o.withColumn("reason", _first_failure([
        ("unparseable", ~F.col("parsed")),
        ("null_id", F.col("order_id").isNull()),
        ("bad_status", ~F.coalesce(F.col("status").isin("PENDING", "COMPLETED", "CANCELED"), F.lit(False))),
        ("bad_amount", _bad_amount("total_amount_text", "total_amount")),
        ("null_time", F.col("created_at").isNull()),
    ]))
    i = decode_item_messages(item_log)
    i = i.withColumn("reason", _first_failure([
        ("unparseable", ~F.col("parsed")),
        ("null_id", F.col("order_items_id").isNull()),
        ("bad_amount", _bad_amount("unit_price_text", "unit_price") | _bad_amount("unit_cost_text", "unit_cost")),
        ("null_time", F.col("created_at").isNull()),
    ]))
    return o.select(*out, "reason").unionByName(i.select(*out, "reason")).where(F.col("reason").isNotNull())


QUARANTINE_TABLE = "silver.message_quarantine"
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("ingest_date", T.DateType()), T.StructField("reason", T.StringType()),
])


def message_quarantine(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write the quarantined messages to their own table, partitioned by
    arrival day, and return it. Silver tables are not touched."""
    lake = Lakehouse(spark, lake_root or new_run_dir(spark, "quarantine"))
    rows = quarantine_rows(read_order_log(spark, data_dir), read_item_log(spark, data_dir))
    lake.overwrite_partitions(rows.hint("rebalance", "ingest_date"), QUARANTINE_TABLE, ["ingest_date"])
    return lake.read(QUARANTINE_TABLE, QUARANTINE_SCHEMA).select(*QUARANTINE_SCHEMA.fieldNames())


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, what its raw messages say: positions, latest status, deletion,
    landing times and whether it finished."""
    d = decode_order_messages(read_order_log(spark, data_dir)).where(F.col("parsed") & F.col("order_id").isNotNull())
    live = F.coalesce(F.col("__op") != "d", F.lit(True))
    return d.groupBy("order_id").agg(
        F.countDistinct("partition", "offset").alias("positions"),
        F.max(F.when(live, F.struct("__source_ts_ms", "offset", "status"))).getField("status").alias("latest_status"),
        F.max(F.coalesce(F.col("__op") == "d", F.lit(False))).alias("deleted"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
        F.max(live & F.coalesce(F.col("status").isin(*schemas.TERMINAL_STATUSES), F.lit(False))).alias("finished"),
    )


def _latest_per_day(snap: DataFrame, key: str) -> DataFrame:
    return keep_best(snap.where(F.col(key).isNotNull()), [key, "ingest_date"], [F.col("updated_at")])


SNAPSHOT_COMPARED = ["name", "birthday", "city", "phone", "customer_segment", "registration_date", "updated_at"]


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys added, removed, changed and unchanged between consecutive customer
    snapshots."""
    snap = read_snapshots(spark, data_dir, "customers")
    days = snapshot_days(snap)
    rows = _latest_per_day(snap.select("customer_id", *SNAPSHOT_COMPARED, "ingest_ts", "ingest_date"), "customer_id")
    rows = rows.join(F.broadcast(days.select("ingest_date", "k")), "ingest_date")
    cur = rows.select("customer_id", "k", F.struct(*SNAPSHOT_COMPARED).alias("_cur"))
    prev = rows.select("customer_id", (F.col("k") + 1).alias("k"), F.struct(*SNAPSHOT_COMPARED).alias("_prev"))
    both = cur.join(prev, ["customer_id", "k"], "full_outer")
    kind = (
        F.when(F.col("_prev").isNull(), "added")
        .when(F.col("_cur").isNull(), "removed")
        .when(~F.col("_cur").eqNullSafe(F.col("_prev")), "changed")
        .otherwise("unchanged")
    )
    counts = both.where(F.col("k") > 0).groupBy("k").agg(
        *[F.count(F.when(kind == c, 1)).alias(c) for c in ("added", "removed", "changed", "unchanged")]
    )
    return counts.join(F.broadcast(days.select("k", "ingest_date")), "k").select(
        "ingest_date", "added", "removed", "changed", "unchanged"
    )


STALE_TABLES = {"customers": "customer_id", "branches": "branch_id", "products": "product_id"}


def stale_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows whose update time went backwards against the key's
    previous snapshot."""
    out = None
    for entity, key in STALE_TABLES.items():
        snap = read_snapshots(spark, data_dir, entity).select(key, "updated_at", "ingest_ts", "ingest_date")
        rows = _latest_per_day(snap, key)
        w = Window.partitionBy(key).orderBy("ingest_date")
        rows = rows.withColumn("prev_updated_at", F.lag("updated_at").over(w))
        stale = rows.where(F.col("updated_at") < F.col("prev_updated_at")).select(
            F.lit(SNAPSHOT_TABLES[entity]).alias("table_name"),
            F.col(key).alias("id"), "ingest_date", "updated_at", "prev_updated_at",
        )
        out = stale if out is None else out.unionByName(stale)
    return out


def integrity_violations(history: DataFrame, key: str, table_name: str) -> DataFrame:
    """Overlapping, multiply-current, empty and open-but-not-current versions
    of one type 2 history, one row per (id, violation)."""
    h = history.select(F.col(key).alias("id"), "effective_from", "effective_to", "is_current")
    nonempty = F.col("effective_to") > F.col("effective_from")
    order = Window.partitionBy("id").orderBy("effective_from", "effective_to")
    h = h.withColumn(
        "_max_to_before",
        F.max(F.when(nonempty, F.col("effective_to"))).over(order.rowsBetween(Window.unboundedPreceding, -1)),
    ).withColumn(
        "_min_from_after",
        F.min(F.when(nonempty, F.col("effective_from"))).over(order.rowsBetween(1, Window.unboundedFollowing)),
    )
    overlaps = nonempty & (
        (F.col("effective_from") < F.col("_max_to_before")) | (F.col("_min_from_after") < F.col("effective_to"))
    )
    open_end = F.lit(schemas.OPEN_END).cast("timestamp")
    per_id = h.groupBy("id").agg(
        F.count(F.when(F.coalesce(overlaps, F.lit(False)), 1)).alias("overlap"),
        F.count(F.when(F.col("is_current"), 1)).alias("many_current"),
        F.count(F.when(~nonempty, 1)).alias("empty_interval"),
        F.count(F.when((F.col("effective_to") == open_end) & ~F.col("is_current"), 1)).alias("open_not_current"),
    )
    stacked = per_id.select(
        "id",
        F.explode(F.array(
            F.struct(F.lit("overlap").alias("violation"), F.col("overlap").alias("versions")),
            F.struct(F.lit("many_current").alias("violation"),
                     F.when(F.col("many_current") > 1, F.col("many_current")).otherwise(0).alias("versions")),
            F.struct(F.lit("empty_interval").alias("violation"), F.col("empty_interval").alias("versions")),
            F.struct(F.lit("open_not_current").alias("violation"), F.col("open_not_current").alias("versions")),
        )).alias("v"),
    )
    return stacked.where(F.col("v.versions") > 0).select(
        F.lit(table_name).alias("table_name"), "id", F.col("v.violation").alias("violation"),
        F.col("v.versions").cast("long").alias("versions"),
    )


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations in the four dimension histories; correct histories give none."""
    star = published_star(spark, data_dir)
    out = None
    for entity, spec in silver.DIMENSIONS.items():
        v = integrity_violations(star.history(entity), spec.key, spec.job)
        out = v if out is None else out.unionByName(v)
    return out


def shared_phone_customers(spark: SparkSession, data_dir: str, min_length: int = 9) -> DataFrame:
    """Normalised phones held by two or more customer ids (merge candidates)."""
    snap = read_snapshots(spark, data_dir, "customers").where(F.col("customer_id").isNotNull())
    latest = keep_best(
        snap.select("customer_id", "phone", "ingest_date", "updated_at"),
        ["customer_id"],
        [F.col("ingest_date"), F.col("updated_at")],
    )
    phones = latest.select("customer_id", normalize_phone("phone").alias("phone")).where(
        F.col("phone").isNotNull() & (F.length("phone") >= min_length)
    )
    grouped = phones.groupBy("phone").agg(
        F.countDistinct("customer_id").alias("customer_count"),
        F.sort_array(F.collect_set("customer_id")).alias("customer_ids"),
    )
    return grouped.where(F.col("customer_count") >= 2)
