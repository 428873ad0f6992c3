"""Lakehouse tables as Parquet folders under one root: ``<root>/<layer>/<name>``.

Plain Parquet has no row-level MERGE and no atomic commit, so every update is
a merge computed with joins (:mod:`comtam.operators.merges`) and written by
one of the methods here:

* ``overwrite``: replace a whole table (stage, then overwrite from the copy);
* ``overwrite_partitions``: replace only the partitions present in the data
  (dynamic partition overwrite);
* ``append``: add rows.

Replacing a whole table in the job that reads it would empty it, so merges that
do this are staged first; replacing single partitions is safe. Updates assume one writer per table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comtam.session import configure, fs_path, path_exists, remove_own_path

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class StoredFile:
    """A data file of a table: the folder of its partition, relative to the
    table, its name, size in bytes and time of writing."""

    partition: str
    name: str
    size: int
    written: int


class Lakehouse:
    """Tables of the bronze, silver and gold layers under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """``name`` is ``layer.table``."""
        layer, table = name.split(".", 1)
        if layer not in LAYERS:
            raise ValueError(f"unknown layer in {name!r}")
        return f"{self.root}/{layer}/{table}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """A table, or an empty frame of ``schema`` if it was never written.

        Partition folders are read back as columns; the derived day column of
        day-partitioned tables is dropped (see :meth:`write_by_day`).
        """
        if not self.exists(name):
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return self.spark.createDataFrame([], schema)
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        # A declared schema also reads a table whose last write was empty.
        return self.spark.read.schema(schema).parquet(self.path(name))

    def files(self, name: str) -> list[StoredFile]:
        """The data files of a table, from a listing of its folder."""
        fs, root = fs_path(self.spark, self.path(name))
        if not fs.exists(root):
            return []
        top, out, listing = fs.makeQualified(root).toString(), [], fs.listFiles(root, True)
        while listing.hasNext():
            file = listing.next()
            folder, _, base = file.getPath().toString().removeprefix(top).strip("/").rpartition("/")
            if not base.startswith(("_", ".")):
                out.append(StoredFile(folder, base, file.getLen(), file.getModificationTime()))
        return out

    def _stage(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> str:
        staging = f"{self.path(name)}.__staging-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staging)
        return staging

    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] = (), staged: bool = True) -> None:
        """Replace a whole table. The new contents are written to a staging
        folder first, so ``df`` may read the table it replaces; Spark's
        overwrite then replaces the table from the staged copy, and the
        staging folder (made by this call) is removed. With ``staged=False``
        they are written once, for a ``df`` that doesn't read the table."""
        if not staged:
            df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(self.path(name))
            return
        staging = self._stage(df, name, partition_by)
        writer = self.spark.read.schema(df.schema).parquet(staging).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        remove_own_path(self.spark, staging)

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
        """Replace only the partitions present in ``df``; others stay. An empty
        ``df`` changes nothing. ``df`` may read the partitions it replaces: Spark
        moves new files in only after all of them are written."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    # Tables laid out by the day of an event timestamp keep the day as a
    # partition folder named EVENT_DAY; it is not part of the table's columns.
    EVENT_DAY = "event_day"

    def with_event_day(self, df: DataFrame, ts_col: str) -> DataFrame:
        return df.withColumn(self.EVENT_DAY, F.to_date(F.col(ts_col)))

    def write_by_day(self, df: DataFrame, name: str, ts_col: str, mode: str = "append") -> None:
        """Lay rows out by the day of ``ts_col`` (null days in their own folder).

        Rows are first clustered by day so each task writes few files.
        """
        # Rebalance lets adaptive execution split a large day over several
        # tasks and merge small ones, instead of one task per day.
        laid = self.with_event_day(df, ts_col).hint("rebalance", self.EVENT_DAY)
        if mode == "append":
            self.append(laid, name, [self.EVENT_DAY])
        elif mode == "partitions":
            self.overwrite_partitions(laid, name, [self.EVENT_DAY])
        else:
            raise ValueError(mode)

    def replace_days(self, df: DataFrame, name: str, ts_col: str, days: Iterable[dt.date | None]) -> None:
        """Replace what a day-partitioned table holds of ``days`` (``None``: rows
        without a day) by ``df``, which has rows of these days only. Unlike a
        partition overwrite it also empties a day that has no rows any more."""
        laid = self.with_event_day(df, ts_col).hint("rebalance", self.EVENT_DAY)
        staging = self._stage(laid, name, [self.EVENT_DAY])
        new = self.spark.read.schema(laid.schema).parquet(staging)
        filled = {r[0] for r in new.select(self.EVENT_DAY).distinct().collect()}
        self.overwrite_partitions(new, name, [self.EVENT_DAY])
        stored = {f.partition for f in self.files(name)}
        for day in set(days) - filled:
            partition = f"{self.EVENT_DAY}={day or '__HIVE_DEFAULT_PARTITION__'}"
            if partition in stored:
                new.drop(self.EVENT_DAY).limit(0).write.mode("overwrite").parquet(f"{self.path(name)}/{partition}")
        remove_own_path(self.spark, staging)

    def read_by_day(self, name: str, schema: T.StructType, days=None) -> DataFrame:
        """Read a day-partitioned table, optionally only some days (partition
        pruning; ``None`` stands for rows without a day), without the
        partition column."""
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        laid_out = T.StructType(schema.fields + [T.StructField(self.EVENT_DAY, T.DateType())])
        df = self.spark.read.schema(laid_out).parquet(self.path(name))
        if days is not None:
            days = list(days)
            wanted = F.col(self.EVENT_DAY).isin([d for d in days if d is not None])
            if any(d is None for d in days):
                wanted = wanted | F.col(self.EVENT_DAY).isNull()
            df = df.where(wanted)
        return df.select(*schema.fieldNames())
