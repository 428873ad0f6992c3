"""Jobs that keep stored tables in order: compaction, erasure, declared keys and
the sales summary. Names and phone numbers are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comtam import schemas
from comtam.operators.compaction import compact_days, files_by_day
from comtam.plans import dashboard, gold, silver
from comtam.plans.constraints import FAILING, Checked, Reference, check_constraints
from comtam.plans.erasure import departed_customers, erase_customers
from comtam.plans.star import Star
from comtam.session import new_run_dir
from comtam.sources.tables import Lakehouse
from tests.conftest import rows_of

DAY = dt.date(2024, 3, 1)


def day(n):
    return DAY + dt.timedelta(n - 1)


@pytest.fixture
def lake(spark, request):
    return Lakehouse(spark, new_run_dir(spark, "upkeep"))


# ---------------------------------------------------------------- compaction


def test_compaction_keeps_all_rows_in_fewer_files(spark, lake):
    at = dt.datetime(2024, 3, 1, 12)
    message = lambda k, d: (f"key {k}", None if k % 7 == 0 else f" Tiếng Việt {k}\n" * 9, "orders", 0, k // 2, at, at, d)
    rows = [message(k, day(1 + k % 3)) for k in range(600)] + [message(1, day(2))] * 3
    for k in range(5):
        part = spark.createDataFrame([r for r in rows[k::5] if r[-1] != day(3) or k == 0], schemas.BRONZE_MESSAGE_SCHEMA)
        lake.append(part.coalesce(1), "bronze.orders", ["ingest_date"])
    before, files = rows_of(lake.read("bronze.orders", schemas.BRONZE_MESSAGE_SCHEMA)), files_by_day(lake, "bronze.orders")
    assert [files[day(n)][0] for n in (1, 2, 3)] == [5, 5, 1]
    kept = {f.name for f in lake.files("bronze.orders") if f.partition.endswith("03")}

    assert compact_days(lake, "bronze.orders", schemas.BRONZE_MESSAGE_SCHEMA) == [day(1), day(2)]
    assert rows_of(lake.read("bronze.orders", schemas.BRONZE_MESSAGE_SCHEMA)) == before
    assert {d: n for d, (n, _) in files_by_day(lake, "bronze.orders").items()} == {day(n): 1 for n in (1, 2, 3)}
    assert {f.name for f in lake.files("bronze.orders") if f.partition.endswith("03")} == kept
    assert compact_days(lake, "bronze.orders", schemas.BRONZE_MESSAGE_SCHEMA) == []

    lake.append(spark.createDataFrame(rows[:5], schemas.BRONZE_MESSAGE_SCHEMA), "bronze.orders", ["ingest_date"])
    assert lake.read("bronze.orders", schemas.BRONZE_MESSAGE_SCHEMA).count() == len(before) + 5


def test_a_large_day_keeps_several_files(spark, lake):
    at = dt.datetime(2024, 3, 1, 12)
    rows = spark.range(4000).select(
        F.col("id").cast("string").alias("key"), F.sha2(F.col("id").cast("string"), 512).alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.lit(at).alias("timestamp"), F.lit(at).alias("ingest_ts"), F.lit(day(1)).alias("ingest_date"))
    lake.append(rows.repartition(12), "bronze.orders", ["ingest_date"])
    size = files_by_day(lake, "bronze.orders")[day(1)][1]
    compact_days(lake, "bronze.orders", schemas.BRONZE_MESSAGE_SCHEMA, file_bytes=size // 3)
    assert 2 <= files_by_day(lake, "bronze.orders")[day(1)][0] <= 4
    assert lake.read("bronze.orders", schemas.BRONZE_MESSAGE_SCHEMA).select("value").distinct().count() == 4000


# ------------------------------------------------------------------- erasure


def test_erasure_reaches_every_layer_and_comes_back_from_none(spark, lake):
    at = dt.datetime(2024, 2, 1)
    customer = lambda k, n: (k, f"Name {k}", dt.date(1990, 1, 1), "Huế", "0912345678", "gold", at, at, dt.datetime(2024, 3, n), day(n))
    rows = [customer(0, 1), customer(0, 2), customer(1, 1), customer(1, 1), customer(2, 1), customer(2, 2), customer(None, 1)]
    bronze = lambda: lake.read("bronze.customers", spark.createDataFrame(rows, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schemas.CUSTOMERS)}, ingest_ts timestamp, ingest_date date").schema)
    schema = "customer_id long, name string, birthday date, city string, phone string, customer_segment string, registration_date timestamp, updated_at timestamp, ingest_ts timestamp, ingest_date date"
    lake.append(spark.createDataFrame(rows, schema), "bronze.customers", ["ingest_date"])
    spec = silver.DIMENSIONS["customers"]
    lake.overwrite(silver.replay_dimension(spec, bronze()), spec.table)
    gold.publish_dimension(lake, "customers", lake.read(spec.table, spec.schema))
    keys = rows_of(lake.read(gold.DIM_TABLES["customers"]).select("customer_key"))

    gone = departed_customers(bronze())
    assert [r[0] for r in gone.collect()] == [1]
    untouched = {f.name for f in lake.files("bronze.customers") if f.partition.endswith("02")}
    erase_customers(lake, spark.createDataFrame([(1,), (None,)], "customer_id long"))
    assert rows_of(bronze()) == sorted([(1, None, None, r[3], None, *r[5:]) if r[0] == 1 else r for r in rows], key=repr)
    assert {f.name for f in lake.files("bronze.customers") if f.partition.endswith("02")} == untouched
    for table in (spec.table, gold.DIM_TABLES["customers"]):
        names = {r["customer_id"]: r["name"] for r in lake.read(table).collect()}
        assert names == {0: "Name 0", 1: None, 2: "Name 2"}
    assert rows_of(lake.read(gold.DIM_TABLES["customers"]).select("customer_key")) == keys
    rebuilt = silver.replay_dimension(spec, bronze())
    assert rows_of(rebuilt) == rows_of(lake.read(spec.table, spec.schema))

    files = {n: lake.files(n) for n in ("bronze.customers", spec.table, gold.DIM_TABLES["customers"])}
    erase_customers(lake, spark.createDataFrame([(1,)], "customer_id long"))
    assert {n: lake.files(n) for n in files} == files


# --------------------------------------------------------------- constraints


def test_each_rule_counts_and_keeps_its_failing_rows(spark):
    snapshots = spark.createDataFrame(
        [(1, 5, None, day(1)), (1, 5, day(1), day(1)), (1, 6, day(1), day(2)), (None, None, day(1), day(2)), (2, 5, None, day(2))],
        "product_id long, category_id long, updated_at date, ingest_date date")
    categories = spark.createDataFrame([(5, day(1)), (5, day(1)), (6, day(2))], "category_id long, ingest_date date")
    orders = spark.createDataFrame([(1, 2), (2, None), (3, 9)], "order_id long, product_id long")
    path = f"{new_run_dir(spark, 'constraints')}/failing"
    found = check_constraints(
        [
            Checked("products", snapshots, "product_id", (Reference("category_id", categories),)),
            Checked("orders", orders, "order_id", (Reference("product_id", snapshots.select("product_id")),)),
        ],
        path,
    )
    assert rows_of(found) == sorted([
        ("products", "product_id", "primary_key", 5, 3), ("products", "category_id", "foreign_key", 5, 1), ("products", "updated_at", "not_null", 5, 2),
        ("orders", "order_id", "primary_key", 3, 0), ("orders", "product_id", "foreign_key", 3, 1),
    ], key=repr)
    failing = spark.read.schema(FAILING).parquet(path)
    assert failing.count() == 7
    assert failing.where("rule = 'foreign_key' and table_name = 'orders'").select(F.get_json_object("row", "$.order_id")).first()[0] == "3"


# ------------------------------------------------------------- sales summary


def summary_at_once(spark, lake):
    lines = lake.read_by_day(gold.FACT_TABLE, schemas.FACT_ORDER_LINE).where("status_key = 2")
    lines.createOrReplaceTempView("summary_lines")
    for entity in ("customers", "branches"):
        lake.read(gold.DIM_TABLES[entity]).createOrReplaceTempView(f"summary_{entity}")
    periods = []
    for period, start in (("day", "d"), ("week", "date_trunc('week', d)"), ("month", "date_trunc('month', d)")):
        for branch in ("branch_id", "cast(null as long)"):
            periods.append(f"""
                select '{period}', cast({start} as date), {branch}, count(distinct order_id), count(distinct nullif(customer_id, 0)), coalesce(sum(quantity), 0),
                  cast(coalesce(sum(quantity * unit_price), 0) as decimal(38, 0)), cast(coalesce(sum(quantity * unit_price), 0) - coalesce(sum(quantity * unit_cost), 0) as decimal(38, 0))
                from lines group by 1, 2, 3""")
    return rows_of(spark.sql(f"""
        with lines as (
          select *, to_date(cast(order_date_key as string), 'yyyyMMdd') as d from summary_lines
          join (select distinct customer_key, customer_id from summary_customers) using (customer_key)
          join (select distinct branch_key, branch_id from summary_branches) using (branch_key))
        {" union all ".join(periods)}"""))


def test_summary_follows_late_and_changed_rows(spark, lake, sf_small):
    star = Star(spark, sf_small)
    for entity in ("customers", "branches"):
        gold.publish_dimension(lake, entity, star.history(entity))
    fact = star.fact.where("created_at < '2024-03-20'").persist()
    late = F.pmod("order_id", F.lit(9)) == 0
    gold.upsert_fact(lake, fact.where(~late))
    first = dashboard.refresh_sales_summary(lake)
    assert rows_of(dashboard.read_sales_summary(lake)) == summary_at_once(spark, lake)

    # Late lines, and one day whose orders were all canceled since.
    gold.upsert_fact(lake, fact.where(late & F.col("created_at").between("2024-03-02", "2024-03-05")))
    gold.upsert_fact(lake, fact.where(F.to_date("created_at") == "2024-03-08").withColumn("status_key", F.lit(3).cast("long")))
    changed = dashboard.refresh_sales_summary(lake)
    assert changed and set(changed) < set(first)
    assert rows_of(dashboard.read_sales_summary(lake)) == summary_at_once(spark, lake)
    assert not dashboard.read_sales_summary(lake).where("period_start = '2024-03-08'").count()
    assert dashboard.refresh_sales_summary(lake) == []
