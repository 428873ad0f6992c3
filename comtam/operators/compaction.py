"""Merging the many small files that continuous landing leaves."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comtam.session import remove_own_path
from comtam.sources.tables import Lakehouse

FILE_BYTES = 128 << 20


def files_by_day(lake: Lakehouse, table: str, column: str = "ingest_date") -> dict[dt.date, tuple[int, int]]:
    """For each day of a table laid out by ``column``: its files and their bytes."""
    out: dict[dt.date, tuple[int, int]] = defaultdict(lambda: (0, 0))
    for file in lake.files(table):
        day = dt.date.fromisoformat(file.partition.removeprefix(f"{column}="))
        out[day] = out[day][0] + 1, out[day][1] + file.size
    return dict(out)


def compact_days(lake: Lakehouse, table: str, schema: T.StructType, column: str = "ingest_date", file_bytes: int = FILE_BYTES) -> list[dt.date]:
    """Merge the files of each day that has more than its size needs, one file
    for every ``file_bytes``. Returns the days that were rewritten.

    Rows stay as they are, repeated ones too. They are copied whole before the
    day's files are replaced, so a run that fails leaves either the day or its
    copy. Days that are compact already aren't read. What lands later is
    appended as before; no landing may run at the same time.
    """
    found = files_by_day(lake, table, column)
    needed = {day: -(-size // file_bytes) or 1 for day, (_, size) in found.items()}
    days = sorted(day for day, (files, _) in found.items() if files > needed[day])
    if not days:
        return []

    def packed(rows: DataFrame) -> DataFrame:
        """Rows dealt so that each file of a day comes from one task."""
        parts = F.create_map(*(F.lit(x) for day in days for x in (day, needed[day])))[F.col(column)]
        place = F.pmod(F.xxhash64(*(f.name for f in schema.fields if f.name != column)), parts)
        return rows.repartition(sum(needed[day] for day in days), column, place)

    staged = lake._stage(lake.read(table, schema).where(F.col(column).isin(days)), table, [column])
    lake.overwrite_partitions(packed(lake.spark.read.schema(schema).parquet(staged)), table, [column])
    remove_own_path(lake.spark, staged)
    return days
