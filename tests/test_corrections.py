"""Corrections of stored tables: the source's later changes, and snapshots that
arrive late."""

import datetime as dt
import json

import pytest

from comtam import schemas
from comtam.plans import corrections, gold, late_snapshots, silver
from comtam.plans.star import published_star
from comtam.session import new_run_dir
from comtam.sources.tables import Lakehouse
from tests.conftest import rows_of

LATE = "2024-04-12"


def store(lake, star, histories):
    lake.write_by_day(star.orders, silver.SILVER_ORDERS_TABLE, "created_at")
    lake.write_by_day(star.items, silver.SILVER_ITEMS_TABLE, "created_at")
    for entity, history in histories.items():
        lake.overwrite(history, silver.DIMENSIONS[entity].table)
        gold.publish_dimension(lake, entity, history)


def fact(lake):
    return lake.read_by_day(gold.FACT_TABLE, schemas.FACT_ORDER_LINE)


def test_stored_tables_follow_the_source(spark, sf_small):
    lake, star = Lakehouse(spark, new_run_dir(spark, "corrections")), published_star(spark, sf_small)
    store(lake, star, {entity: star.history(entity) for entity in silver.DIMENSIONS})
    gold.upsert_fact(lake, star.fact)
    orders, lines = corrections.finished_source_orders(star.order_log), corrections.source_order_lines(star.item_log)
    assert corrections.apply_source_corrections(lake, orders, lines)
    values = lambda df: rows_of(df.drop("ingest_ts", "ingest_date"))
    assert values(lake.read_by_day(silver.SILVER_ORDERS_TABLE, schemas.SILVER_ORDERS)) == values(orders)
    assert values(lake.read_by_day(silver.SILVER_ITEMS_TABLE, schemas.SILVER_ORDER_ITEMS)) == values(lines)
    versions = [star.versions(entity) for entity in ("customers", "branches", "products", "payments")]
    assert rows_of(fact(lake)) == rows_of(gold.build_fact(orders, lines, *versions, star.dim_order_status))
    assert corrections.apply_source_corrections(lake, orders, lines) == []


def test_a_day_that_loses_all_its_orders_is_emptied(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "emptied"))
    at = [dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 2, 9), None]
    order = lambda number, when, status="COMPLETED": (number, 1, 1, 1, None, when, None, None, status, dt.datetime(2024, 3, 3), dt.date(2024, 3, 3))
    lake.write_by_day(spark.createDataFrame([order(n, when) for n, when in enumerate(at)], schemas.SILVER_ORDERS), silver.SILVER_ORDERS_TABLE, "created_at")
    source = spark.createDataFrame([order(1, at[1]), order(7, at[1], "CANCELED")], schemas.SILVER_ORDERS)
    corrections.apply_source_corrections(lake, source, spark.createDataFrame([], schemas.SILVER_ORDER_ITEMS))
    assert rows_of(lake.read_by_day(silver.SILVER_ORDERS_TABLE, schemas.SILVER_ORDERS)) == rows_of(source)


def test_only_finished_orders_of_the_source_count(spark):
    def message(order, status, at, op="u"):  # made up for the test
        value = json.dumps({"payload": {"order_id": order, "status": status, "__op": op, "__source_ts_ms": at}})
        landed = dt.datetime(2024, 3, 1)
        return ("k", value, "shop.orders", 0, at, landed, landed, landed.date())

    messages = [message(1, "COMPLETED", 1), message(1, "PENDING", 2), message(2, "COMPLETED", 1), message(2, "COMPLETED", 2, "d"),
                message(3, "completed", 1), message(4, "PENDING", 1), message(4, "CANCELED", 2), message(4, "PENDING", 1)]
    found = corrections.finished_source_orders(spark.createDataFrame(messages, schemas.BRONZE_MESSAGE_SCHEMA))
    assert rows_of(found.select("order_id", "status_name")) == [(4, "CANCELED")]


@pytest.mark.parametrize("after, expected", [
    ([("a", 1, 9)], []),
    ([("a", 1, 5), ("b", 5, 9)], [(5, 9), (5, 9)]),
    ([("b", 3, 9)], [(1, 9), (3, 9)]),
    ([], [(1, 9)]),
])
def test_periods_in_which_another_version_counts(spark, after, expected):
    row = lambda name, start, end: (1, name, dt.datetime(2024, 3, start), dt.datetime(2024, 3, end), dt.date(2024, 3, start))
    table = lambda rows: spark.createDataFrame([row(*r) for r in rows], "id long, version string, effective_from timestamp, effective_to timestamp, ingest_date date")
    found = late_snapshots.changed_periods(table([("a", 1, 9)]), table(after))
    assert sorted((r.effective_from.day, r.effective_to.day) for r in found.collect()) == expected
