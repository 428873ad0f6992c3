"""Row-level cleaning: stamps, day filters, defaults and deduplication."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comtam.functions.columns import business_date
from comtam.session import LOCAL_TZ


def _as_date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def timestamp_literal(value) -> Column:
    """A UTC instant as a timestamp literal (session zone UTC).

    Accepts a Column, an aware ``datetime`` (converted to UTC), a naive
    ``datetime`` taken as UTC, or ISO text.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp")


def ingest_stamp(df: DataFrame, run_ts, tz: str = LOCAL_TZ) -> DataFrame:
    """Add ``ingest_ts`` (a UTC instant) and ``ingest_date``, its calendar date in ``tz``.

    ``run_ts`` is a UTC ``datetime`` or a timestamp Column (for example a
    micro-batch's processing time).
    """
    ts = timestamp_literal(run_ts)
    return df.withColumns({"ingest_ts": ts}).withColumns({"ingest_date": business_date(F.col("ingest_ts"), tz)})


def ingest_day_filter(df: DataFrame, day) -> DataFrame:
    """Rows landed on one ingest day; prunes the ``ingest_date`` partition."""
    return df.where(F.col("ingest_date") == F.lit(_as_date(day)))


def ingest_days_filter(df: DataFrame, days: Iterable) -> DataFrame:
    """Rows landed on any of ``days``; prunes the ``ingest_date`` partition."""
    return df.where(F.col("ingest_date").isin([_as_date(day) for day in days]))


def terminal_status_filter(df: DataFrame, col: str = "status", values: Sequence[str] = ("COMPLETED", "CANCELED")) -> DataFrame:
    """Keep rows whose status is exactly one of ``values`` (case-sensitive)."""
    return df.where(F.col(col).isin(list(values)))


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls (not empty strings) with per-column defaults."""
    return df.fillna(defaults)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(keys))



def keep_best(df: DataFrame, keys: Sequence[str], rank: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``rank`` tuple.

    Remaining columns break ties, so the choice is deterministic. Written as a
    ``max`` over a struct, which Spark aggregates partially on the map side:
    a key holding a large share of all rows is combined before the shuffle
    instead of landing whole in one task, as a window would.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[r.alias(f"_rank{i}") for i, r in enumerate(rank)], *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col("_best").getField(c).alias(c) for c in others]).select(
        *df.columns
    )


def dedup_by_key(df: DataFrame, keys: Sequence[str], rank: Sequence[Column]) -> DataFrame:
    """Keep one row per id, the best by ``rank`` (higher wins)."""
    return keep_best(df, keys, rank)


def dedup_by_natural_key(df: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    """Keep the lowest id among rows equal in ``cols``; nulls group together."""
    return keep_best(df, cols, [-F.col(id_col)])


def latest_first(ts_col: str = "updated_at") -> list[Column]:
    """Rank for snapshot rows: latest update wins."""
    return [F.col(ts_col)]


def message_rank() -> list[Column]:
    """Rank for change messages: highest (source time, offset), then the
    earliest landing."""
    return [F.col("__source_ts_ms"), F.col("offset"), -F.unix_micros(F.col("ingest_ts"))]
