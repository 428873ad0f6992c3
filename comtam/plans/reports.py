"""Reports over the published star schema (what the dashboards ask).

Each report reads the order-line fact and joins dimensions by surrogate key.
Dimensions are small next to the fact, so adaptive execution broadcasts them
once their measured size is under the threshold; aggregations combine on the
map side before any shuffle, so a hot key (the walk-in guest) never lands
whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comtam.functions.calendar import dim_date
from comtam.functions.columns import month_text
from comtam.plans.star import Star, published_star

MONEY = T.DecimalType(38, 0)
GUEST_ID = 0


def line_revenue() -> Column:
    """quantity × unit_price of a line; null when either is null."""
    return F.col("quantity") * F.col("unit_price")


def line_cost() -> Column:
    return F.col("quantity") * F.col("unit_cost")


def money_sum(c: Column) -> Column:
    """Sum of money terms (nulls add nothing) as decimal(38,0); a group with
    no term to add sums to 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _with_dim(fact: DataFrame, dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    return fact.join(dim.select(key, *cols), key, "inner")


def revenue_by_category(star: Star) -> DataFrame:
    """Units, revenue, cost, profit and orders of completed lines by the
    category of the product version valid when each line was sold."""
    f = _with_dim(star.completed_fact(), star.dim_products, "product_key", ["category_name"])
    agg = f.groupBy("category_name").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        money_sum(line_revenue()).alias("revenue"),
        money_sum(line_cost()).alias("cost"),
        F.countDistinct("order_id").alias("orders"),
    )
    return agg.select(
        "category_name", "units", "revenue", "cost",
        (F.col("revenue") - F.col("cost")).cast(MONEY).alias("profit"), "orders",
    )


def revenue_by_branch_day(star: Star) -> DataFrame:
    """Daily orders, units, revenue and average ticket per branch."""
    f = _with_dim(star.completed_fact(), star.dim_branches, "branch_key", ["branch_id"])
    agg = f.groupBy("branch_id", "order_date_key").agg(
        F.countDistinct("order_id").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        money_sum(line_revenue()).alias("revenue"),
    )
    return agg.withColumn("avg_ticket", (F.col("revenue").cast("double") / F.col("orders")))


def revenue_by_segment(star: Star) -> DataFrame:
    """Monthly orders, customers and revenue by the segment valid at order time."""
    f = _with_dim(star.completed_fact(), star.dim_customers, "customer_key", ["customer_id", "customer_segment"])
    return f.groupBy(month_text("created_at").alias("month"), "customer_segment").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        money_sum(line_revenue()).alias("revenue"),
    )


def revenue_by_payment_type(star: Star) -> DataFrame:
    """Revenue and orders by payment type and bank, with each one's share."""
    f = _with_dim(star.completed_fact(), star.dim_payments, "payment_key", ["payment_type", "bank_name"])
    agg = f.groupBy("payment_type", "bank_name").agg(
        F.countDistinct("order_id").alias("orders"),
        money_sum(line_revenue()).alias("revenue"),
    )
    # One row per payment method: the share window sees a handful of rows.
    total = F.sum(F.col("revenue")).over(Window.partitionBy())
    return agg.withColumn("share", F.col("revenue").cast("double") / total.cast("double"))


def revenue_by_weekday_hour(star: Star) -> DataFrame:
    """Orders and revenue by weekday name and local hour of ordering."""
    f = star.completed_fact()
    days = dim_date(star.spark).select(F.col("date_key").alias("order_date_key"), "day_name")
    f = f.join(F.broadcast(days), "order_date_key", "inner")
    return f.groupBy("day_name", F.hour("created_at").alias("hour")).agg(
        F.countDistinct("order_id").alias("orders"),
        money_sum(line_revenue()).alias("revenue"),
    )


def sales_by_product_version(star: Star) -> DataFrame:
    """Units, revenue and orders sold under each product version."""
    f = _with_dim(star.completed_fact(), star.dim_products, "product_key", ["product_id", "effective_from", "price"])
    return f.groupBy("product_key", "product_id", "effective_from", "price").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        money_sum(line_revenue()).alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
    )


def top_products_by_category(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest completed revenue in each category."""
    f = _with_dim(star.completed_fact(), star.dim_products, "product_key", ["category_name", "product_id"])
    per_product = f.groupBy("category_name", "product_id").agg(
        money_sum(line_revenue()).alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
    )
    w = Window.partitionBy("category_name").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("category_name", "rank", "product_id", "revenue", "units")


def basket_size_distribution(star: Star) -> DataFrame:
    """How many completed orders have each number of lines, and their share."""
    sizes = star.completed_fact().groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    dist = sizes.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return dist.select(F.col("lines").cast("long"), "orders", (F.col("orders") / total).alias("share"))


def price_drift_lines(star: Star) -> DataFrame:
    """Per product, lines sold at a price other than the valid version's."""
    f = star.fact.join(
        star.dim_products.select("product_key", "product_id", F.col("price").alias("version_price")),
        "product_key",
    )
    drift = F.col("unit_price").isNotNull() & ~F.col("unit_price").eqNullSafe(F.col("version_price"))
    agg = f.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(drift, 1)).alias("drift_lines"),
        F.max(F.when(drift, F.abs(F.col("unit_price") - F.col("version_price")))).alias("max_abs_diff"),
    )
    return agg.select(
        "product_id", "lines", "drift_lines",
        (F.col("drift_lines") / F.col("lines")).alias("drift_share"),
        F.col("max_abs_diff").cast(T.DecimalType(11, 0)),
    )


def _registered_completed(star: Star) -> DataFrame:
    f = _with_dim(star.completed_fact(), star.dim_customers, "customer_key", ["customer_id"])
    return f.where(F.col("customer_id") != GUEST_ID)


def customer_rfm(star: Star, as_of: str = "2024-06-01") -> DataFrame:
    """Recency, frequency and spend of each registered customer."""
    f = _registered_completed(star)
    agg = f.groupBy("customer_id").agg(
        F.max(F.to_date("created_at")).alias("last_order_date"),
        F.countDistinct("order_id").alias("frequency"),
        money_sum(line_revenue()).alias("monetary"),
    )
    as_of_date = F.lit(dt.date.fromisoformat(as_of))
    return agg.select(
        "customer_id", "last_order_date",
        F.datediff(as_of_date, F.col("last_order_date")).cast("int").alias("recency_days"),
        "frequency", "monetary",
    )


def cohort_retention(star: Star) -> DataFrame:
    """Share of each first-order-month cohort still ordering in later months."""
    months = _registered_completed(star).select(
        "customer_id", F.trunc(F.col("created_at"), "month").alias("month")
    ).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    m = months.join(first, "customer_id")
    m = m.withColumn(
        "month_offset",
        ((F.year("month") * 12 + F.month("month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))).cast("int"),
    )
    active = m.groupBy("cohort_month", "month_offset").agg(F.countDistinct("customer_id").alias("active"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        month_text("cohort_month").alias("cohort"), "month_offset", "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def new_vs_returning_daily(star: Star) -> DataFrame:
    """Per day, completed orders by first-time, returning and walk-in customers."""
    f = _with_dim(star.completed_fact(), star.dim_customers, "customer_key", ["customer_id"])
    orders = f.select("order_id", "customer_id", F.to_date("created_at").alias("order_date")).distinct()
    guests = orders.where(F.col("customer_id") == GUEST_ID).select("order_date", F.lit("guest").alias("kind"))
    registered = orders.where(F.col("customer_id") != GUEST_ID)
    first = registered.groupBy("customer_id").agg(F.min("order_date").alias("first_date"))
    reg = registered.join(first, "customer_id").select(
        "order_date", F.when(F.col("order_date") == F.col("first_date"), "new").otherwise("returning").alias("kind")
    )
    both = guests.unionByName(reg)
    return both.groupBy("order_date").agg(
        F.count(F.when(F.col("kind") == "new", 1)).alias("new_orders"),
        F.count(F.when(F.col("kind") == "returning", 1)).alias("returning_orders"),
        F.count(F.when(F.col("kind") == "guest", 1)).alias("guest_orders"),
    )


# Dimension: the fact's key, the dimension's own key, its name before attributes
# that others have too, and its table.
ROLLUP_DIMS = {
    "customers": ("customer_key", "customer_key", "customer", lambda star: star.dim_customers),
    "branches": ("branch_key", "branch_key", "branch", lambda star: star.dim_branches),
    "products": ("product_key", "product_key", "product", lambda star: star.dim_products),
    "payments": ("payment_key", "payment_key", "payment", lambda star: star.dim_payments),
    "statuses": ("status_key", "status_key", "status", lambda star: star.dim_order_status),
    "dates": ("order_date_key", "date_key", "date", lambda star: dim_date(star.spark)),
}


def star_rollup(star: Star, by: dict[str, list[str]], where: Column | None = None, completed_only: bool = True) -> DataFrame:
    """Roll the fact up by attributes of any dimensions, e.g.
    ``{"products": ["category_name"], "dates": ["year"]}``, with units,
    revenue, cost, profit and distinct orders. Each dimension is joined on its
    surrogate key, so every line sees the version valid when it was sold;
    fact columns (``order_date_key``, ``created_at``...) can be used in
    ``by`` under the key ``"fact"``.

    An attribute that another chosen dimension or the fact has too is named
    after its dimension: ``branch_city`` and ``customer_city``. ``where`` filters
    by the fact's columns and the chosen attributes, by these names. Canceled
    lines are left out unless ``completed_only`` is false.
    """
    f = star.completed_fact() if completed_only else star.fact
    cols: list[str] = list(by.get("fact", []))
    named = [*f.columns, *(attr for entity, attrs in by.items() if entity != "fact" for attr in attrs)]
    for entity, attrs in by.items():
        if entity == "fact":
            continue
        key, own_key, short, table = ROLLUP_DIMS[entity]
        names = {a: f"{short}_{a}" if named.count(a) > 1 else a for a in attrs}
        # Versions that opened at the same moment share a key; the line counts once.
        chosen = table(star).groupBy(F.col(own_key).alias(key)).agg(F.max(F.struct(*_opened(table(star)), *attrs)).alias("_v"))
        f = f.join(chosen.select(key, *(F.col("_v")[a].alias(n) for a, n in names.items())), key)
        cols.extend(names.values())
    if where is not None:
        f = f.where(where)
    agg = f.groupBy(*cols).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        money_sum(line_revenue()).alias("revenue"),
        money_sum(line_cost()).alias("cost"),
        F.countDistinct("order_id").alias("orders"),
    )
    return agg.withColumn("profit", (F.col("revenue") - F.col("cost")).cast(MONEY))


def _opened(dimension: DataFrame) -> list[Column]:
    """What tells which of several versions with one key is valid longest."""
    return [F.col("effective_to").alias("_to")] if "effective_to" in dimension.columns else []


def revenue_by_cities(star: Star) -> DataFrame:
    """Completed units, revenue, cost, profit and orders by the city of the
    branch and the city of the customer; the walk-in guest has none."""
    return star_rollup(star, {"branches": ["city"], "customers": ["city"]}).select(
        "branch_city", "customer_city", "units", "revenue", "cost", "profit", "orders"
    )


def revenue_by_city_category(star: Star) -> DataFrame:
    """Completed units, revenue, cost, profit and orders by branch city and
    product category, each from the version valid when the line was sold."""
    return star_rollup(star, {"branches": ["city"], "products": ["category_name"]}).select(
        "city", "category_name", "units", "revenue", "cost", "profit", "orders"
    )


def _query(report):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(published_star(spark, data_dir))

    run.__name__ = report.__name__
    run.__doc__ = report.__doc__
    return run


revenue_by_category_query = _query(revenue_by_category)
revenue_by_branch_day_query = _query(revenue_by_branch_day)
revenue_by_segment_query = _query(revenue_by_segment)
revenue_by_payment_type_query = _query(revenue_by_payment_type)
revenue_by_weekday_hour_query = _query(revenue_by_weekday_hour)
sales_by_product_version_query = _query(sales_by_product_version)
top_products_by_category_query = _query(top_products_by_category)
basket_size_distribution_query = _query(basket_size_distribution)
price_drift_lines_query = _query(price_drift_lines)
customer_rfm_query = _query(customer_rfm)
cohort_retention_query = _query(cohort_retention)
new_vs_returning_daily_query = _query(new_vs_returning_daily)
revenue_by_city_category_query = _query(revenue_by_city_category)
revenue_by_cities_query = _query(revenue_by_cities)
