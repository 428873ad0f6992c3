"""Reports over the silver histories: customers as of a moment, segment
moves, product price changes and branch status periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comtam.operators.cleaning import timestamp_literal
from comtam.plans.star import published_star


def customers_as_of(spark: SparkSession, data_dir: str, as_of: str = "2024-04-15 12:00:00") -> DataFrame:
    """The customer dimension as it stood at ``as_of`` (local wall-clock):
    the version valid then, one per customer."""
    t = timestamp_literal(as_of)
    h = published_star(spark, data_dir).history("customers")
    return h.where((F.col("effective_from") <= t) & (t < F.col("effective_to"))).select(
        "customer_id", "name", "city", "phone", "customer_segment", "effective_from"
    )


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often customers moved between segments from one version to the next."""
    h = published_star(spark, data_dir).history("customers").select("customer_id", "effective_from", "customer_segment")
    w = Window.partitionBy("customer_id").orderBy("effective_from")
    pairs = h.select(
        "customer_id",
        F.lag("customer_segment").over(w).alias("from_segment"),
        F.col("customer_segment").alias("to_segment"),
        F.row_number().over(w).alias("_n"),
    ).where((F.col("_n") > 1) & ~F.col("from_segment").eqNullSafe(F.col("to_segment")))
    return pairs.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("customer_id").alias("customers")
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product version's price next to the previous version's price."""
    h = published_star(spark, data_dir).history("products").select("product_id", "effective_from", "price")
    w = Window.partitionBy("product_id").orderBy("effective_from")
    prev = F.lag("price").over(w)
    return h.select(
        "product_id", "effective_from", "price", prev.alias("prev_price"),
        (F.col("price") - prev).cast(T.DecimalType(11, 0)).alias("change"),
    )


def branch_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch, the periods it was active or inactive: consecutive
    versions with the same status merged into one interval (gaps and islands
    over each branch's versions, which number at most one per snapshot day)."""
    h = published_star(spark, data_dir).history("branches").select("branch_id", "status", "effective_from", "effective_to")
    w = Window.partitionBy("branch_id").orderBy("effective_from", "effective_to")
    first = F.row_number().over(w) == 1
    changed = ~F.lag("status").over(w).eqNullSafe(F.col("status"))
    gap = F.lag("effective_to").over(w) != F.col("effective_from")
    starts = first | changed | F.coalesce(gap, F.lit(False))
    islands = h.withColumn("_start", starts.cast("int")).withColumn(
        "_island", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return islands.groupBy("branch_id", "_island").agg(
        F.first("status").alias("status"),
        F.min("effective_from").alias("period_from"),
        F.max("effective_to").alias("period_to"),
        F.count(F.lit(1)).alias("versions"),
    ).drop("_island")
