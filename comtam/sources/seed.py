"""Seed files: CSV master data whose header names the columns it provides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comtam.operators.cleaning import timestamp_literal
from comtam.session import configure


def csv_seed_load(spark: SparkSession, path: str, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Load a UTF-8 CSV with a header line into ``schema``.

    Columns are matched by header name, whatever their order in the file, and
    cast to the schema's types; columns the header omits take ``defaults``
    (or null). Text is kept exactly (no trimming); an empty unquoted field is
    null.
    """
    configure(spark)
    defaults = defaults or {}
    raw = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            value = defaults[f.name]
            lit = timestamp_literal(value) if isinstance(f.dataType, T.TimestampType) else F.lit(value)
            cols.append(lit.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)
