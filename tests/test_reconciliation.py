"""Fields of change messages, and completed revenue from stage to stage."""

import datetime as dt
import json
from types import SimpleNamespace

from comtam import schemas
from comtam.plans.reconciliation import message_schema_drift, source_to_fact_reconciliation
from tests.conftest import rows_of

MORNING = dt.datetime(2024, 3, 1, 9)


def log(spark, values):
    landed = dt.datetime(2024, 3, 2)
    rows = [("k", value, "shop.orders", 0, n, landed, landed, landed.date()) for n, value in enumerate(values)]
    return spark.createDataFrame(rows, schemas.BRONZE_MESSAGE_SCHEMA)


def test_new_missing_and_retyped_fields_are_listed(spark):
    payloads = [{"order_id": 1, "status": "PENDING"}, {"order_id": "2", "Status": None}, {"order_id": 3.5, "tags": [1], "extra": {"a": 1}, "vip": True}]
    values = [json.dumps({"payload": p}) for p in payloads] + [None, "{", "[]", '{"payload": 5}', '{"payload": {}}', '{"Payload": {"x": 1}}']
    rows = message_schema_drift({"orders": log(spark, values)}).collect()
    found = {(r.field, r.json_type): (r.messages, r.declared) for r in rows if r.json_type != "missing"}
    assert found == {
        ("order_id", "number"): (2, True), ("order_id", "string"): (1, True), ("status", "string"): (1, True), ("Status", "null"): (1, False),
        ("tags", "array"): (1, False), ("extra", "object"): (1, False), ("vip", "boolean"): (1, False),
    }
    missing = {r.field for r in rows if r.json_type == "missing"}
    assert {"customer_id", "__op"} <= missing and not {"order_id", "status"} & missing


def test_revenue_is_followed_through_every_stage(spark):
    micros = lambda at: int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    source = lambda order, branch, amount, status="COMPLETED": json.dumps({"payload": {
        "order_id": order, "branch_id": branch, "total_amount": amount, "status": status, "created_at": micros(MORNING), "__op": "c"}})
    completed = spark.createDataFrame([(1, 7, 100, MORNING), (2, 7, None, MORNING), (3, None, 5, None)], "order_id long, branch_id long, total_amount int, created_at timestamp")
    star = SimpleNamespace(
        order_log=log(spark, [source(1, 7, "110"), source(4, 8, "9"), source(5, 9, "1", "PENDING")]),
        completed_orders=lambda: completed,
        items=spark.createDataFrame([(1, 2, 30), (1, 1, None), (2, 1, 40), (6, 1, 1000)], "order_id long, quantity int, unit_price int"),
        dim_branches=spark.createDataFrame([("b", 7), ("b", 7)], "branch_key string, branch_id long"),
        completed_fact=lambda: spark.createDataFrame([(1, "b", 2, 30, MORNING), (1, "b", 1, 3, MORNING)], "order_id long, branch_key string, quantity int, unit_price int, created_at timestamp"),
    )
    day = MORNING.date()
    found = [tuple(int(v) if n > 1 else v for n, v in enumerate(row)) for row in rows_of(source_to_fact_reconciliation(star))]
    assert sorted(found, key=repr) == sorted([
        (day, 7, 1, 2, 1, 110, 100, 100, 63), (day, 8, 1, 0, 0, 9, 0, 0, 0), (None, None, 0, 1, 0, 0, 5, 0, 0)], key=repr)
