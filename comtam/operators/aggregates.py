"""Aggregates Spark lacks in an exact, skew-safe form."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _target_rank(q: float):
    """ceil(n * q), at least 1, in exact decimal arithmetic."""
    exact = F.col("_n").cast("decimal(20,0)") * F.lit(Decimal(str(q)))
    return F.greatest(F.ceil(exact), F.lit(1)).cast("long")


def nearest_rank_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact nearest-rank percentiles per group: for each ``q`` the smallest
    value ``v`` with at least ``q`` of the group's values ``<= v``.

    Rows are range-partitioned on (group, value), so one large group is
    spread over many tasks instead of sorted in one. Each task numbers its
    rows; the per-task counts (one small row per task and group) give every
    row its rank within the group, and only the rows at the wanted ranks are
    kept. Null values are ignored.
    """
    group = list(group)
    vals = df.select(*group, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    n_parts = num_partitions or vals.sparkSession.sparkContext.defaultParallelism
    laid = vals.repartitionByRange(max(int(n_parts), 1), *group, "_v").withColumn("_pid", F.spark_partition_id())

    local = Window.partitionBy(*group, "_pid").orderBy("_v")
    ranked = laid.withColumn("_local_rank", F.row_number().over(local))
    counts = laid.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_c").over(before), F.lit(0))).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*group))
    )
    # Null-safe on the group columns: a null group is a group of its own.
    o = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in group], F.col("_pid").alias("_o_pid"), "_offset", "_n")
    cond = F.col("_pid") == F.col("_o_pid")
    for c in group:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    joined = ranked.join(o, cond)
    joined = joined.withColumn("_rank", F.col("_offset") + F.col("_local_rank"))
    picks = []
    for name, q in quantiles.items():
        target = _target_rank(q)
        picks.append(F.max(F.when(F.col("_rank") == target, F.col("_v"))).alias(name))
    wanted = None
    for q in quantiles.values():
        cond = F.col("_rank") == _target_rank(q)
        wanted = cond if wanted is None else wanted | cond
    return joined.where(wanted).groupBy(*group).agg(*picks)
