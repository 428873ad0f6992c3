import datetime as dt

from pyspark.sql import functions as F

from comtam import schemas
from comtam.operators.joins import point_in_time_join, resolve_overlaps
from comtam.plans import  silver
from comtam.plans.star import Star
from comtam.session import new_run_dir
from comtam.sources.tables import Lakehouse
from tests.conftest import rows_of


def day(number, month=3):
    return dt.datetime(2024, month, number)


VERSIONS = "id long, name string, effective_from timestamp, effective_to timestamp, ingest_date date"


def test_the_version_opened_last_counts_where_versions_overlap(spark):
    versions = spark.createDataFrame([
        (1, "old", day(1), day(20), day(1).date()),
        (1, "returned", day(5), day(9), day(12).date()),
        (1, "empty", day(7), day(7), day(19).date()),
        (2, "only", day(1), day(9), day(1).date()),
        (None, "nobody", day(1), day(9), day(1).date()),
    ], VERSIONS)
    facts = spark.createDataFrame([(n, 1, day(n)) for n in (1, 4, 5, 8, 9, 19, 20)] + [(100, 2, day(3))], "line long, id long, at timestamp")
    found = point_in_time_join(facts, resolve_overlaps(versions, "id"), "id", "at", keep=["name"])
    assert rows_of(found.select("line", "name")) == sorted([
        (1, "old"), (4, "old"), (5, "returned"), (8, "returned"), (9, "old"), (19, "old"), (100, "only")], key=repr)


def test_fact_lines_are_unique_on_overlapping_histories(spark, data_root):
    from comtam.plans.orders import fact_unresolved_lines

    star = Star(spark, f"{data_root}/sf0.001")
    late = F.to_timestamp(F.lit("2024-05-31"))
    doubled = star.history("customers").withColumns({"ingest_date": F.date_add("ingest_date", 1), "effective_from": F.col("effective_from") - F.expr("interval 3 days"), "effective_to": late})
    history, star.history = star.history, lambda entity: history(entity).unionByName(doubled) if entity == "customers" else history(entity)
    lines = star.fact.select("order_items_id").unionByName(fact_unresolved_lines(star).select("order_items_id"))
    assert lines.count() == lines.distinct().count() == star.items.select("order_items_id").distinct().count()


def test_an_order_sent_again_with_another_time_is_stored_once(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "resent"))
    order = lambda at, landed: (7, 1, 1, 1, None, at, None, None, "COMPLETED", landed, landed.date())
    for at, landed in ((day(1), day(2)), (day(9), day(10))):
        rows = spark.createDataFrame([order(at, landed)], schemas.SILVER_ORDERS)
        silver.run_orders_days(lake, rows, [landed.date()], rows.selectExpr("*", "0L as __source_ts_ms", "0L as offset", "0 as partition"))
    stored = lake.read_by_day(silver.SILVER_ORDERS_TABLE, schemas.SILVER_ORDERS)
    assert [r.created_at for r in stored.collect()] == [day(1)]


def test_an_empty_partition_overwrite_changes_nothing(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "empty"))
    rows = spark.createDataFrame([(1, day(1).date())], "id long, d date")
    lake.overwrite_partitions(rows, "gold.t", ["d"])
    lake.overwrite_partitions(rows.where("false"), "gold.t", ["d"])
    assert rows_of(lake.read("gold.t")) == rows_of(rows)
