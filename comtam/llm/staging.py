"""Intermediate tables in the shared folder, and small facts about key sets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comtam.session import new_run_dir, remove_own_path


class Staging:
    """Tables written by one run of an operator to the cluster's shared folder.

    A written table cuts the lineage: a lost executor costs the tasks it ran,
    not the stages before. ``drop`` removes a table that this run wrote and no
    longer reads.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_run_dir(spark, label)
        self._paths: dict[str, str] = {}
        self._count = 0

    def table(self, df: DataFrame, name: str) -> DataFrame:
        self._count += 1
        path = f"{self.root}/{self._count:02d}-{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            remove_own_path(self.spark, self._paths.pop(name))


def key_bitmap(hashes: DataFrame, bits: int = 1 << 24) -> np.ndarray:
    """A bitmap of fixed size with one bit set for each value of the only
    column, a 64-bit hash. A clear bit proves that a value is absent; the size
    (2 MB) doesn't depend on the number of values."""
    place = F.pmod(F.col(hashes.columns[0]), F.lit(bits))
    words = (
        hashes.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(`{hashes.columns[0]}`, 64) as int))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bit"))
        .toArrow()
    )
    out = np.zeros(bits // 64, dtype=np.int64)
    out[words["word"].to_numpy()] = words["bit"].to_numpy()
    return out


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each 64-bit hash is set."""
    place = hashes.astype(np.int64) & np.int64(len(bitmap) * 64 - 1)
    return (bitmap[place >> 6] >> (place & 63)) & 1 == 1
