"""Joins of the star schema: lookups, header-to-line, point-in-time versions.

Adaptive execution decides on broadcasting by measured sizes: a small dimension
is shipped to every task, a larger one is joined by shuffle, where skewed keys
are split (the walk-in guest places about half of all orders).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def left_lookup_join(df: DataFrame, lookup: DataFrame, on: Sequence[str], cols: dict[str, str]) -> DataFrame:
    """Add columns from a lookup keyed by ``on``; no match gives nulls.

    ``cols`` maps lookup column to output name. The lookup must hold one row
    per key (deduplicate it first) so the join never multiplies rows.
    """
    on = list(on)
    right = lookup.select(*on, *[F.col(src).alias(dst) for src, dst in cols.items()])
    return df.join(right, on, "left")


def header_line_join(lines: DataFrame, headers: DataFrame, on: str = "order_id", how: str = "inner") -> DataFrame:
    """Pair each line with its header; with ``inner`` lines of unknown headers drop."""
    return lines.join(headers, on, how)


def point_in_time_join(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    ts_col: str,
    how: str = "inner",
    dim_key: str | None = None,
    keep: Sequence[str] = (),
    prefix: str = "",
) -> DataFrame:
    """Attach the dimension version valid at ``df[ts_col]``:
    ``dim[key] == df[key]`` and ``effective_from <= ts < effective_to``.

    The equality stays in the join condition so Spark plans a hash or
    sort-merge join on the id with the range as a residual filter, never a
    nested loop. ``keep`` lists dimension columns to carry (renamed with
    ``prefix``). With ``how="left"`` rows with no valid version keep nulls.
    Versions of one key must not overlap, or rows multiply (see
    :func:`resolve_overlaps`).
    """
    dim_key = dim_key or key
    right = dim.select(
        F.col(dim_key).alias("_pit_id"),
        F.col("effective_from").alias("_pit_from"),
        F.col("effective_to").alias("_pit_to"),
        *[F.col(c).alias(prefix + c) for c in keep],
    )
    cond = (
        (F.col(key) == F.col("_pit_id"))
        & (F.col("_pit_from") <= F.col(ts_col))
        & (F.col(ts_col) < F.col("_pit_to"))
    )
    return df.join(right, cond, how).drop("_pit_id", "_pit_from", "_pit_to")


def resolve_overlaps(versions: DataFrame, key: str, opened: str = "ingest_date") -> DataFrame:
    """``versions`` cut so that at every moment at most one version of a key is
    valid: of those that overlap, the one ``opened`` last (ties: by the later
    start, then the later end). A version may come back in several periods.

    Works on the dimension, where a key has few versions; facts aren't touched.
    """
    rest = [c for c in versions.columns if c not in (key, "effective_from", "effective_to")]
    versions = versions.where(F.col(key).isNotNull() & (F.col("effective_from") < F.col("effective_to")))
    moments = versions.select(key, F.explode(F.array("effective_from", "effective_to")).alias("_from")).distinct()
    periods = moments.withColumn("_to", F.lead("_from").over(Window.partitionBy(key).orderBy("_from"))).where("_to is not null")
    covered = periods.join(versions, key).where((F.col("effective_from") <= F.col("_from")) & (F.col("_from") < F.col("effective_to")))
    # Left partitioned by the key alone, the result would be joined to facts in
    # place, where Spark can't split a key that has a large share of them.
    covered = covered.repartition(key, "_from", "_to")
    best = covered.groupBy(key, "_from", "_to").agg(
        F.max(F.struct(F.col(opened).alias("_opened"), "effective_from", "effective_to", *(c for c in rest if c != opened))).alias("_v"))
    return best.select(
        key, F.col("_from").alias("effective_from"), F.col("_to").alias("effective_to"),
        *(F.col("_v._opened" if c == opened else f"_v.{c}").alias(c) for c in rest),
    ).select(*versions.columns)


def status_lookup_join(df: DataFrame, statuses: DataFrame, name_col: str = "status_name") -> DataFrame:
    """Map a status name to its key; unknown names drop out. The status table
    has a handful of rows, so it is always broadcast."""
    return df.join(F.broadcast(statuses.select(F.col("status_name").alias(name_col), "status_key")), name_col, "inner")
