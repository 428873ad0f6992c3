"""Approximate reports: sketches where an exact answer would need memory or
shuffles that grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comtam.functions.columns import month_text
from comtam.operators.sketches import heavy_hitters
from comtam.plans.reports import GUEST_ID, line_revenue
from comtam.plans.star import Star, published_star


def approx_distinct_customers_by_branch_month(star: Star, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct registered customers per branch and month
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    o = star.orders.where(
        F.col("customer_id").isNotNull() & (F.col("customer_id") != GUEST_ID) & F.col("created_at").isNotNull()
    )
    return o.groupBy("branch_id", month_text("created_at").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers")
    )


def approx_order_value_quantiles(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order totals
    per branch (rank error at most 1/``accuracy``)."""
    o = star.completed_orders().where(F.col("total_amount").isNotNull())
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = o.groupBy("branch_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select(
        "branch_id", "orders",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_products(star: Star, report_share: float = 0.015, counters: int = 1000) -> DataFrame:
    """Products carrying a large share of units ordered, from a bounded-memory
    summary. With 1000 counters an estimate is at most 0.1% of all units
    under the truth, so reporting estimates of at least 1.5% keeps every
    product above 2% and none below 1%."""
    lines = star.items.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    est = heavy_hitters(lines, "product_id", "quantity", counters)
    total = lines.agg(F.sum("quantity").cast("double")).first()[0] or 0.0
    return est.where(F.col("estimate") >= F.lit(total * report_share)).select(
        "product_id", F.round("estimate").cast("long").alias("est_units")
    )


# Two-sided 95% quantiles of Student's t for 1 to 30 degrees of freedom;
# beyond 30 the normal quantile 1.96 is used.
T95 = [
    12.706, 4.303, 3.182, 2.776, 2.571, 2.447, 2.365, 2.306, 2.262, 2.228,
    2.201, 2.179, 2.160, 2.145, 2.131, 2.120, 2.110, 2.101, 2.093, 2.086,
    2.080, 2.074, 2.069, 2.064, 2.060, 2.056, 2.052, 2.048, 2.045, 2.042,
]
Z95 = 1.959963984540054


def _t95(df: F.Column) -> F.Column:
    table = F.array(*[F.lit(v) for v in T95])
    return F.when(df <= 0, F.lit(T95[0])).when(df <= len(T95), F.element_at(table, df.cast("int"))).otherwise(F.lit(Z95))


SHRINK_LINES = 30


def sampled_line_revenue(star: Star, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Daily completed revenue estimated from a reproducible Bernoulli sample
    of fact lines, with a 95% interval.

    A line is kept when a hash of its id and ``seed`` falls under
    ``fraction``, so reruns keep the same lines however the data is
    partitioned. The estimate is Horvitz–Thompson (sum / fraction). Its
    variance, (1 - fraction) / fraction · Σ y² over all the day's lines, is
    estimated from the sample's mean square times the day's known line count
    (one count per day, aggregated alongside), which keeps a day whose sample
    came out small from also getting a narrow interval. The per-day result
    has one row per day, so the pooled mean square is a window over a few
    hundred rows.
    """
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64(F.col("order_items_id"), F.lit(seed)), F.lit(buckets)) < F.lit(int(fraction * buckets))
    f = star.completed_fact().withColumn("_y", F.coalesce(line_revenue().cast("double"), F.lit(0.0)))
    f = f.withColumn("_kept", keep)
    agg = f.groupBy("order_date_key").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(F.col("_kept"), 1)).alias("sampled_lines"),
        F.sum(F.when(F.col("_kept"), F.col("_y"))).alias("_sum"),
        F.sum(F.when(F.col("_kept"), F.col("_y") * F.col("_y"))).alias("_sum_sq"),
    ).where(F.col("sampled_lines") > 0)
    est = F.col("_sum") / F.lit(fraction)
    # The day's mean square is shrunk towards the mean square of all sampled
    # lines (days share one price list), which steadies it on small samples.
    all_days = Window.partitionBy()
    pooled = F.sum("_sum_sq").over(all_days) / F.sum("sampled_lines").over(all_days)
    mean_sq = (F.col("_sum_sq") + F.lit(SHRINK_LINES) * pooled) / (F.col("sampled_lines") + F.lit(SHRINK_LINES))
    var = F.lit((1 - fraction) / fraction) * F.col("_lines") * mean_sq
    # Student's t with (sampled lines - 1) degrees of freedom widens the
    # interval on days with few sampled lines.
    half = _t95(F.col("sampled_lines") - 1) * F.sqrt(var)
    return agg.select(
        "order_date_key", "sampled_lines",
        est.alias("est_revenue"), (est - half).alias("ci_low"), (est + half).alias("ci_high"),
    )


def _query(report):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(published_star(spark, data_dir))

    run.__name__ = report.__name__
    run.__doc__ = report.__doc__
    return run


approx_distinct_customers_by_branch_month_query = _query(approx_distinct_customers_by_branch_month)
approx_order_value_quantiles_query = _query(approx_order_value_quantiles)
approx_top_products_query = _query(approx_top_products)
sampled_line_revenue_query = _query(sampled_line_revenue)
