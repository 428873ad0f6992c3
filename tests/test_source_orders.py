"""The mirror of the source's orders, from hand-written change messages."""

import datetime as dt
import itertools
import json

from comtam import schemas
from comtam.plans import source_orders
from comtam.session import new_run_dir
from comtam.sources.tables import Lakehouse
from tests.conftest import rows_of


def message(order, op, at, offset, status="PENDING", amount="10"):
    value = json.dumps({"payload": {"order_id": order, "status": status, "total_amount": amount, "__op": op, "__source_ts_ms": at}})
    landed = dt.datetime(2024, 3, 1)
    return ("k", value, "shop.orders", 0, offset, landed, landed, landed.date())


MESSAGES = [
    message(1, "c", 5, 9), message(1, "u", 5, 3, "COMPLETED"),  # the insert is delivered after its update
    message(2, "c", 1, 1), message(2, "d", 7, 2), message(2, "u", 7, 8, "COMPLETED"),  # a delete ends its moment
    message(3, "c", None, 20, "CANCELED"), message(3, "u", 1, 4, "COMPLETED", "70"),  # no time is the earliest
    message(4, "d", 1, 5), message(4, "c", 2, 6, None),  # created again
    message(5_000_000, "c", 1, 7), message(5_000_000, "c", 1, 7),
    message(None, "c", 9, 10), ("k", None, *message(1, "d", 99, 11)[2:]), ("k", "{", *message(1, "d", 99, 12)[2:]),
]
CURRENT = {1: "COMPLETED", 3: "COMPLETED", 4: None, 5_000_000: "PENDING"}


def test_the_mirror_is_the_same_whatever_the_batches(spark):
    expected = None
    for order, size in itertools.product((1, -1), (2, 5, len(MESSAGES))):
        lake = Lakehouse(spark, new_run_dir(spark, "mirror"))
        sink = source_orders.orders_mirror_sink(lake)
        rows = MESSAGES[::order]
        for number, start in enumerate(range(0, len(rows), size)):
            batch = spark.createDataFrame(rows[start : start + size], schemas.BRONZE_MESSAGE_SCHEMA)
            sink(batch, number)
        sink(batch, number)  # a batch that is delivered again
        found = source_orders.read_orders_mirror(lake)
        assert {r.order_id: r.status for r in found.collect()} == CURRENT
        expected = expected or rows_of(found)
        assert rows_of(found) == expected
    messages = spark.createDataFrame(MESSAGES, schemas.BRONZE_MESSAGE_SCHEMA)
    assert rows_of(source_orders.existing_orders(source_orders.order_states(messages))) == expected


def test_drift_names_the_first_difference(spark):
    stored = spark.createDataFrame(
        [(1, "COMPLETED", 10), (2, "COMPLETED", 10), (3, "COMPLETED", 10), (4, "CANCELED", None), (5, "COMPLETED", None)],
        "order_id long, status_name string, total_amount int")
    source = spark.createDataFrame(
        [(1, "COMPLETED", 10), (2, "CANCELED", 12), (3, "COMPLETED", 25), (5, "completed", 5)], "order_id long, status string, total_amount int")
    found = source_orders.order_drift(stored, source).select("order_id", "reason", "revenue_change").collect()
    assert sorted((r[0], r[1], int(r[2])) for r in found) == [(2, "status", -10), (3, "amount", 15), (4, "deleted", 0), (5, "status", 0)]
