import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comtam.operators.merges import (
    DuplicateKeyError,
    change_set_union,
    changed_rows_join,
    merge_insert_only,
    merge_upsert,
    scd2_merge,
    scd2_replay,
    snapshot_days,
)

from tests.conftest import rows_of

HIST = "id long, attr string, updated_at timestamp, ingest_ts timestamp, ingest_date date, effective_from timestamp, effective_to timestamp, is_current boolean"
SNAP = "id long, attr string, updated_at timestamp, ingest_ts timestamp, ingest_date date"
OPEN = dt.datetime(9999, 12, 31)


def ts(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


def run_ts(day):
    """Snapshot taken at 01:30 local (18:30 UTC the evening before)."""
    return dt.datetime(2024, 3, day, 1, 30) - dt.timedelta(hours=7)


def snap_rows(day, rows):
    return [(i, a, u, run_ts(day), dt.date(2024, 3, day)) for i, a, u in rows]


def apply_days(spark, days):
    """Apply snapshots one day at a time with scd2_merge. A day without rows
    is skipped, as the dimension jobs refuse an empty snapshot."""
    hist = spark.createDataFrame([], HIST)
    for day, rows in days:
        if not rows:
            continue
        snap = spark.createDataFrame(snap_rows(day, rows), SNAP)
        merged = scd2_merge(hist, snap, "id", run_ts(day)).collect()
        hist = spark.createDataFrame(merged, HIST)
    return hist


def replay(spark, days):
    allrows = [r for day, rows in days for r in snap_rows(day, rows)]
    snaps = spark.createDataFrame(allrows, SNAP)
    return scd2_replay(snaps, snapshot_days(snaps), "id")


def versions(df, key=1):
    return sorted(
        (r.attr, r.effective_from, r.effective_to, r.is_current) for r in df.where(F.col("id") == key).collect()
    )


def test_newer_update_versions_even_without_change(spark):
    h = apply_days(spark, [(1, [(1, "a", ts(1))]), (8, [(1, "a", ts(5))])])
    assert versions(h) == [("a", ts(1), ts(5), False), ("a", ts(5), OPEN, True)]


def test_equal_or_older_update_changes_nothing(spark):
    h = apply_days(spark, [(1, [(1, "a", ts(1))]), (8, [(1, "b", ts(1))]), (15, [(1, "c", dt.datetime(2024, 2, 1))])])
    assert versions(h) == [("a", ts(1), OPEN, True)]


def test_missing_key_is_closed_at_local_run_time(spark):
    h = apply_days(spark, [(1, [(1, "a", ts(1)), (2, "x", ts(1))]), (8, [(1, "a", ts(5)), (2, "x", ts(1))]), (15, [(2, "x", ts(1))])])
    assert versions(h) == [("a", ts(1), ts(5), False), ("a", ts(5), dt.datetime(2024, 3, 15, 1, 30), False)]


def test_returning_key_starts_where_it_ended(spark):
    days = [(1, [(1, "a", ts(1)), (2, "x", ts(1))]), (8, [(2, "x", ts(1))]), (15, [(1, "a", ts(1)), (2, "x", ts(1))])]
    h = apply_days(spark, days)
    end = dt.datetime(2024, 3, 8, 1, 30)
    assert versions(h) == [("a", ts(1), end, False), ("a", end, OPEN, True)]
    assert rows_of(h) == rows_of(replay(spark, days).select(*h.columns))


def test_replay_matches_daily_merges_on_a_mixed_history(spark):
    days = [
        (1, [(1, "a", ts(1)), (2, "b", ts(1)), (3, "c", ts(1))]),
        (8, [(1, "a2", ts(6)), (2, "b", ts(1)), (4, "d", ts(7))]),
        (15, [(1, "a2", ts(6)), (3, "c2", ts(14)), (4, "d", ts(2))]),
        (22, [(2, "b2", ts(20)), (3, "c3", ts(21)), (4, "d", ts(21))]),
    ]
    h = apply_days(spark, days)
    assert rows_of(h) == rows_of(replay(spark, days).select(*h.columns))


snapshot_sequences = st.lists(
    st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["p", "q"]), st.integers(0, 3)), max_size=5),
    min_size=1,
    max_size=4,
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(snapshot_sequences)
def test_replay_equals_daily_merges_property(spark, seq):
    days = []
    for n, rows in enumerate(seq):
        day = 1 + 7 * n
        one = {}
        for key, attr, hours in rows:
            one[key] = (key, attr, ts(1, hours * 5) + dt.timedelta(days=7 * n))
        days.append((day, list(one.values())))
    if not any(rows for _, rows in days):
        return
    h = apply_days(spark, days)
    r = replay(spark, days).select(*h.columns)
    assert rows_of(h) == rows_of(r)
    current = h.groupBy("id").agg(F.sum(F.col("is_current").cast("int")).alias("n")).collect()
    assert all(c.n <= 1 for c in current)


def test_insert_only_never_changes_stored_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old")], "id long, v string")
    source = spark.createDataFrame([(1, "new"), (2, "fresh")], "id long, v string")
    added = merge_insert_only(target, source, ["id"])
    assert rows_of(added) == [(2, "fresh")]
    stored = target.unionByName(added)
    assert merge_insert_only(stored, source, ["id"]).count() == 0


def test_upsert_replaces_adds_keeps_and_rejects_duplicates(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    source = spark.createDataFrame([(2, "B"), (3, "c")], "id long, v string")
    assert rows_of(merge_upsert(target, source, ["id"])) == [(1, "a"), (2, "B"), (3, "c")]
    dup = spark.createDataFrame([(3, "c"), (3, "d")], "id long, v string")
    with pytest.raises(DuplicateKeyError):
        merge_upsert(target, dup, ["id"])


def test_changed_rows_and_change_set(spark):
    hist = spark.createDataFrame([(1, "a", ts(1), run_ts(1), dt.date(2024, 3, 1), ts(1), OPEN, True)], HIST)
    snap = spark.createDataFrame(snap_rows(8, [(1, "a2", ts(5)), (2, "b", ts(5))]), SNAP)
    changed = changed_rows_join(snap, hist, "id")
    assert [r.id for r in changed.collect()] == [1]
    staged = change_set_union(snap, changed, "id")
    assert sorted(((r.id, r.merge_key) for r in staged.collect()), key=repr) == sorted([(1, 1), (2, 2), (1, None)], key=repr)


def test_many_random_keys_keep_one_current(spark):
    rnd = random.Random(3)
    days = []
    for n in range(3):
        rows = [(k, rnd.choice("xyz"), ts(1) + dt.timedelta(days=rnd.randint(0, 7 * n + 1))) for k in range(20) if rnd.random() < 0.8]
        days.append((1 + 7 * n, rows))
    r = replay(spark, days)
    per = r.groupBy("id").agg(F.sum(F.col("is_current").cast("int")).alias("c")).collect()
    assert all(p.c <= 1 for p in per)


def test_retire_missing_closes_only_absent_current_versions(spark):
    from comtam.operators.merges import scd2_retire_missing

    hist = spark.createDataFrame(
        [
            (1, "a", ts(1), run_ts(1), dt.date(2024, 3, 1), ts(1), OPEN, True),
            (2, "b", ts(1), run_ts(1), dt.date(2024, 3, 1), ts(1), OPEN, True),
        ],
        HIST,
    )
    snap = spark.createDataFrame(snap_rows(8, [(2, "b", ts(1))]), SNAP)
    out = {r.id: (r.effective_to, r.is_current) for r in scd2_retire_missing(hist, snap, "id", run_ts(8)).collect()}
    assert out == {1: (dt.datetime(2024, 3, 8, 1, 30), False), 2: (OPEN, True)}
