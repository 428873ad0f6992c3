"""Market-basket analysis over completed orders: product pairs, frequent
product sets and association rules.

A basket is the set of distinct products of one completed order. Sets are
formed per order before anything else, so an order holding many lines
contributes at most one row per distinct product (bounded by the menu size,
not by its line count).
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comtam.plans.star import Star, published_star

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.1


def basket_products(star: Star) -> DataFrame:
    """Distinct (order_id, product_id) of completed orders' lines."""
    return star.completed_lines().select("order_id", "product_id").distinct()


def baskets(star: Star) -> DataFrame:
    """One row per completed order with at least one product: its product set."""
    return basket_products(star).groupBy("order_id").agg(F.collect_set("product_id").alias("items"))


def product_pair_counts(star: Star) -> DataFrame:
    """Orders holding both products, for every pair of different products
    bought together at least once (``product_a < product_b``)."""
    bp = basket_products(star)
    a = bp.select("order_id", F.col("product_id").alias("product_a"))
    b = bp.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))


def also_bought_top(star: Star, k: int = 5) -> DataFrame:
    """For each product, the ``k`` partners most often in the same order
    (ties by partner id)."""
    pairs = product_pair_counts(star)
    both = pairs.select(F.col("product_a").alias("product_id"), F.col("product_b").alias("partner_id"), "orders").unionByName(
        pairs.select(F.col("product_b").alias("product_id"), F.col("product_a").alias("partner_id"), "orders")
    )
    w = Window.partitionBy("product_id").orderBy(F.col("orders").desc(), F.col("partner_id").asc())
    ranked = both.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("product_id", "rank", "partner_id", "orders")


def _fp_model(star: Star, min_support: float, min_confidence: float):
    data = baskets(star)
    n = data.count()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(data)
    return model, n


def frequent_itemsets(star: Star, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Product sets in at least ``min_support`` of baskets (parallel FP-growth)."""
    model, n = _fp_model(star, min_support, MIN_CONFIDENCE)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").alias("baskets"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


def association_rules(star: Star, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules X → y from the frequent sets, with support, confidence and lift."""
    model, _ = _fp_model(star, min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "support", "confidence", "lift",
    )


def _query(report):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(published_star(spark, data_dir))

    run.__name__ = report.__name__
    run.__doc__ = report.__doc__
    return run


product_pair_counts_query = _query(product_pair_counts)
also_bought_top5_query = _query(also_bought_top)
frequent_itemsets_query = _query(frequent_itemsets)
association_rules_query = _query(association_rules)
