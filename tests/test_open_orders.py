"""Orders that are open at the same time, against looking at every start."""

import datetime as dt
import random

from comtam.plans.orders import open_order_peaks
from tests.conftest import rows_of

DAY = dt.timedelta(days=1)


def looked_at(orders):
    spans = [(b, start, done if status == "COMPLETED" else gone) for b, start, done, gone, status in orders]
    spans = [(b, s, e) for b, s, e in spans if b is not None and s and e and e > s]
    out = {}
    for b, s, e in spans:
        midnight = dt.datetime.combine(s.date(), dt.time())
        while midnight < e:
            at = max(s, midnight)
            n = sum(x == b and start <= at < end for x, start, end in spans)
            out[b, midnight.date()] = min(out.get((b, midnight.date()), (0, at)), (-n, at))
            midnight += DAY
    return sorted(((b, day, -n, at) for (b, day), (n, at) in out.items()), key=repr)


def test_peaks_of_open_orders(spark):
    rnd, first = random.Random(8), dt.datetime(2024, 3, 1, 20)
    orders = []
    for _ in range(300):
        start = first + dt.timedelta(minutes=10 * rnd.randint(0, 300))
        end = start + dt.timedelta(minutes=10 * rnd.choice([-1, 0, 1, 2, 5, 9, 200]))
        status = rnd.choice(["COMPLETED", "CANCELED"])
        orders.append((rnd.choice([1, 1, 1, 2, None]), start, end if status == "COMPLETED" else None, end if status == "CANCELED" else None, status))
    orders += [(3, None, first, None, "COMPLETED"), (3, first, None, first + DAY, "COMPLETED"), (4, first, dt.datetime(2024, 3, 2), None, "COMPLETED")]
    df = spark.createDataFrame(orders, "branch_id long, created_at timestamp, completed_at timestamp, canceled_at timestamp, status_name string")
    found = rows_of(open_order_peaks(df))
    assert found == looked_at(orders)
    assert [r[1:3] for r in found if r[0] == 4] == [(dt.date(2024, 3, 1), 1)]
