"""Insert-only merges that read only days which may hold an incoming id."""

import datetime as dt

from comtam import schemas
from comtam.plans import silver
from comtam.session import new_run_dir
from comtam.sources.tables import Lakehouse
from tests.conftest import rows_of


def at(day):
    return dt.datetime(2024, 3, day, 10) if day else None


def test_rows_written_before_ids_were_noted_count(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "ids"))
    order = lambda k, day: (k, 1, 1, 1, None, at(day), None, None, "COMPLETED", at(day), at(day).date())
    frame = lambda *rows: spark.createDataFrame([order(*r) for r in rows], schemas.SILVER_ORDERS)
    lake.write_by_day(frame((1, 1), (2, 2)), "silver.o", "created_at")
    for _ in range(2):
        silver.insert_new(lake, frame((1, 5), (3, 5)), "silver.o", schemas.SILVER_ORDERS, "order_id")
    assert [(r[0], r[5].day) for r in rows_of(lake.read_by_day("silver.o", schemas.SILVER_ORDERS))] == [(1, 1), (2, 2), (3, 5)]


def test_runs_begin_on_snapshot_days_and_last_a_week_at_most():
    days = [at(n).date() for n in range(1, 20)]
    runs = silver.runs_of_days(reversed(days), [days[2], days[12]])
    assert [len(r) for r in runs] == [2, 7, 3, 7]
    assert sum(runs, []) == days
