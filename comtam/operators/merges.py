"""Merges written as joins, for table formats without row-level MERGE.

Each function is pure: it returns the new table contents (or the rows to
append) and leaves writing to :mod:`comtam.sources.tables`.

Type 2 history (SCD2) comes in two forms that give identical results:

* :func:`scd2_merge` applies one day's snapshot to the stored history — the
  daily job;
* :func:`scd2_replay` computes the history that applying every snapshot day in
  order would leave, in one pass of window functions partitioned by id — the
  backfill, with no driver-side loop over days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comtam.functions.columns import local_wall_clock
from comtam.schemas import OPEN_END
from comtam.session import LOCAL_TZ


class DuplicateKeyError(ValueError):
    """A merge source holds more than one row for a key."""


def _open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp")


def reject_duplicate_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise if any key occurs twice in ``source`` (one aggregate job)."""
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source has duplicate keys, for example {dup[0].asDict()}")


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose key is not stored yet; stored rows never change.

    Only the key columns of the target are read (column pruning), and the
    result is what an append-only writer adds.
    """
    keys = list(keys)
    return source.join(target.select(*keys).distinct(), keys, "left_anti")


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``source`` unchanged, but the job that reads it fails if a key occurs
    twice — the check rides along with the write instead of costing a pass."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    checked = source.withColumn("_key_rows", n)
    return checked.where(
        F.assert_true(F.col("_key_rows") == 1, F.lit("merge source has duplicate keys")).isNull()
    ).drop("_key_rows")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], check_duplicates: str | bool = True) -> DataFrame:
    """Matched rows replaced, new rows added, the rest kept.

    Duplicate source keys are rejected: ``check_duplicates=True`` raises
    :class:`DuplicateKeyError` before returning; ``"inline"`` makes the job
    that evaluates the result fail instead.
    """
    keys = list(keys)
    if check_duplicates == "inline":
        source = assert_unique_keys(source, keys)
    elif check_duplicates:
        reject_duplicate_keys(source, keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def changed_rows_join(snapshot: DataFrame, history: DataFrame, key: str, version_col: str = "updated_at") -> DataFrame:
    """Snapshot rows strictly newer than their key's current version."""
    current = history.where(F.col("is_current")).select(key, F.col(version_col).alias("_cur_version"))
    return snapshot.join(current, key, "left").where(F.col(version_col) > F.col("_cur_version")).drop("_cur_version")


def change_set_union(snapshot: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """All snapshot rows keyed by ``merge_key``, plus a null-keyed copy of each
    changed row, so one change can both close a version and insert one."""
    keyed = snapshot.withColumn("merge_key", F.col(key))
    extra = changed.select(*snapshot.columns).withColumn("merge_key", F.lit(None).cast(snapshot.schema[key].dataType))
    return keyed.unionByName(extra)


def scd2_merge(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    run_ts,
    version_col: str = "updated_at",
    tz: str = LOCAL_TZ,
) -> DataFrame:
    """Apply one day's full snapshot (one row per key) to a type 2 history.

    * a key never seen, or returning after retirement, opens a version at its
      ``updated_at`` (on return, no earlier than where its last version ended);
    * a strictly later ``updated_at`` closes the current version at that time
      and opens a new one, even when no attribute changed;
    * an equal, older or null ``updated_at`` changes nothing;
    * a key missing from the snapshot has its current version closed at
      ``run_ts`` read as local wall-clock time.

    Opened versions carry the snapshot row's columns, including its ingest
    stamps, and run to ``9999-12-31``.
    """
    from comtam.operators.cleaning import timestamp_literal

    run_local = local_wall_clock(timestamp_literal(run_ts), tz)
    hist_cols = history.columns
    data_cols = [c for c in hist_cols if c not in ("effective_from", "effective_to", "is_current")]

    current = history.where(F.col("is_current"))
    past = history.where(~F.col("is_current"))
    snap_u = snapshot.select(key, F.col(version_col).alias("_s_u"))
    cur_u = current.select(key, F.col(version_col).alias("_t_u"), F.lit(True).alias("_has_cur"))

    # Current versions: kept, closed by a newer row, or closed by absence.
    marked = current.join(snap_u.withColumn("_present", F.lit(True)), key, "left").withColumn(
        "_present", F.coalesce(F.col("_present"), F.lit(False))
    )
    absent = ~F.col("_present")
    newer = F.col("_s_u") > F.col(version_col)
    closed = marked.select(
        *[F.col(c) for c in data_cols],
        F.col("effective_from"),
        F.when(absent, run_local).when(newer, F.col("_s_u")).otherwise(F.col("effective_to")).alias("effective_to"),
        F.when(absent | newer, F.lit(False)).otherwise(F.lit(True)).alias("is_current"),
    )

    # The end of each retired key's most recently opened version.
    last_end = past.groupBy(key).agg(F.max_by("effective_to", "ingest_date").alias("_last_end"))
    opened = (
        snapshot.join(cur_u, key, "left")
        .where(F.col("_has_cur").isNull() | (F.col(version_col) > F.col("_t_u")))
        .join(last_end, key, "left")
        .select(
            *[F.col(c) for c in data_cols],
            F.when(F.col("_has_cur").isNull(), F.greatest(F.col(version_col), F.col("_last_end")))
            .otherwise(F.col(version_col))
            .alias("effective_from"),
            _open_end().alias("effective_to"),
            F.lit(True).alias("is_current"),
        )
    )
    return past.select(*hist_cols).unionByName(closed.select(*hist_cols)).unionByName(opened.select(*hist_cols))


def scd2_retire_missing(history: DataFrame, snapshot: DataFrame, key: str, run_ts, tz: str = LOCAL_TZ) -> DataFrame:
    """Close the current version of every key missing from a full snapshot at
    ``run_ts`` read as local wall-clock time; other versions are unchanged.
    (:func:`scd2_merge` does this as part of applying a day.)"""
    from comtam.operators.cleaning import timestamp_literal

    run_local = local_wall_clock(timestamp_literal(run_ts), tz)
    present = snapshot.select(key).distinct().withColumn("_present", F.lit(True))
    marked = history.join(present, key, "left")
    retire = F.col("is_current") & F.col("_present").isNull()
    return marked.select(
        *[F.col(c) for c in history.columns if c not in ("effective_to", "is_current")],
        F.when(retire, run_local).otherwise(F.col("effective_to")).alias("effective_to"),
        F.when(retire, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    ).select(*history.columns)


def snapshot_days(snapshots: DataFrame) -> DataFrame:
    """Every snapshot day with its run time (earliest ingest stamp of the day)
    and its position ``k`` in day order. One row per day, so the result is
    bounded by the calendar, not by the data."""
    days = snapshots.groupBy("ingest_date").agg(F.min("ingest_ts").alias("run_ts"))
    return days.withColumn("k", F.row_number().over(Window.orderBy("ingest_date")) - 1)


def scd2_replay(
    daily: DataFrame,
    days: DataFrame,
    key: str,
    version_col: str = "updated_at",
    tz: str = LOCAL_TZ,
) -> DataFrame:
    """The history left by applying every day of ``daily`` in order with
    :func:`scd2_merge`, computed at once.

    ``daily`` holds one cleaned row per (key, ingest_date); ``days`` comes from
    :func:`snapshot_days` over the raw snapshots (a day whose rows were all
    dropped still retires keys). A key is current throughout each streak of
    consecutive snapshot days it appears in; a streak opens a version on its
    first day and on every day whose ``updated_at`` beats all earlier ones in
    the streak. Windows are partitioned by key and hold at most one row per
    snapshot day, so no partition grows with the data volume of one key.
    """
    days = days.withColumn("_last_k", F.max("k").over(Window.partitionBy()))
    day_index = F.broadcast(days.select("ingest_date", "k", "_last_k"))
    closes = days.select(F.col("k").alias("_close_k"), local_wall_clock(F.col("run_ts"), tz).alias("_close_at"))

    rows = daily.join(day_index, "ingest_date")
    by_key = Window.partitionBy(key).orderBy("k")
    rows = rows.withColumn("_prev_k", F.lag("k").over(by_key))
    rows = rows.withColumn("_starts", F.col("_prev_k").isNull() | (F.col("_prev_k") != F.col("k") - 1))
    rows = rows.withColumn(
        "_streak", F.sum(F.col("_starts").cast("int")).over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    )
    in_streak = Window.partitionBy(key, "_streak").orderBy("k")
    rows = rows.withColumn(
        "_prior_max", F.max(version_col).over(in_streak.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("_streak_last_k", F.max("k").over(Window.partitionBy(key, "_streak")))

    opened = rows.where(F.col("_starts") | (F.col(version_col) > F.col("_prior_max")))
    # A returning key's previous streak was retired on the day after it ended.
    opened = opened.withColumn("_gap_k", F.when(F.col("_starts"), F.col("_prev_k") + 1))
    opened = opened.join(
        F.broadcast(closes.select(F.col("_close_k").alias("_gap_k"), F.col("_close_at").alias("_last_end"))),
        "_gap_k",
        "left",
    ).join(
        F.broadcast(closes.select((F.col("_close_k") - 1).alias("_streak_last_k"), F.col("_close_at").alias("_retired_at"))),
        "_streak_last_k",
        "left",
    )

    opened = opened.withColumn(
        "effective_from",
        F.when(F.col("_starts"), F.greatest(F.col(version_col), F.col("_last_end"))).otherwise(F.col(version_col)),
    )
    next_from = F.lead("effective_from").over(Window.partitionBy(key, "_streak").orderBy("k"))
    ends_open = F.col("_streak_last_k") == F.col("_last_k")
    opened = opened.withColumn("_next_from", next_from)
    result = opened.withColumn(
        "effective_to",
        F.coalesce(F.col("_next_from"), F.when(~ends_open, F.col("_retired_at")), _open_end()),
    ).withColumn("is_current", F.col("_next_from").isNull() & ends_open)
    return result.select(*daily.columns, "effective_from", "effective_to", "is_current")
