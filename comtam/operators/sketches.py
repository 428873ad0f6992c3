"""Bounded-memory summaries.

:func:`heavy_hitters` finds the keys that carry a large share of a total
weight with a weighted Misra–Gries summary: every task keeps at most
``counters`` keys however much data it reads (each Arrow batch is folded into
the summary, which is then cut back), and the per-task summaries are merged
by a small aggregation. Each estimate undercounts its key by at most
``total / (counters + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reduce(counts: pd.Series, counters: int) -> pd.Series:
    """Cut a summary back to ``counters`` keys: subtract the weight of the
    (counters+1)-th largest key from all and drop those left at zero or less."""
    if len(counts) <= counters:
        return counts
    cut = counts.nlargest(counters + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summarise(counters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="float64")
        for pdf in batches:
            if pdf.empty:
                continue
            batch = pdf.groupby("key")["weight"].sum()
            summary = _reduce(summary.add(batch, fill_value=0.0), counters)
        yield pd.DataFrame({"key": summary.index.astype("int64"), "weight": summary.values.astype("float64")})

    return run


def heavy_hitters(df: DataFrame, key: str, weight: str, counters: int = 1000) -> DataFrame:
    """Estimated total weight per key for the keys a Misra–Gries summary keeps
    (``key`` integral, ``weight`` non-negative). Keys absent from the result
    carry less than ``total / (counters + 1)``."""
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(weight).cast("double").alias("weight"))
    summaries = rows.mapInPandas(_summarise(counters), schema="key long, weight double")
    return summaries.groupBy("key").agg(F.sum("weight").alias("estimate")).withColumnRenamed("key", key)
