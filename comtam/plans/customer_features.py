"""Customer behaviour as it was known on past days, to train models on, and a
model of who orders again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comtam.operators.cleaning import timestamp_literal
from comtam.plans.reports import GUEST_ID
from comtam.plans.star import published_star
from comtam.sources.landed import read_order_log, read_snapshots

DAYS = 28
MONEY = "decimal(38,0)"


def _registered(customer: str = "customer_id") -> Column:
    return F.col(customer).isNotNull() & (F.col(customer) != GUEST_ID)


def _steps(orders: DataFrame) -> DataFrame:
    """What each order changes in the running figures of its customer, and from
    which day on: its total count once it is known, the recent figures until it
    is 28 days old, and the orders ahead from 28 days before it to its own day."""
    known = F.greatest(F.date_add("ingest_date", 1), F.date_add("day", 1))
    old = F.date_add("day", DAYS + 1)
    recent = F.when(known < old, 1).otherwise(0)
    amount = F.coalesce(F.col("total_amount"), F.lit(0)).cast(MONEY)
    step = lambda day, total=0, recent=0, spend=0, ahead=0, last=None: F.struct(
        day.alias("as_of"), F.lit(total).alias("total"), F.lit(recent).alias("recent"), F.lit(spend).cast(MONEY).alias("spend"),
        F.lit(ahead).alias("ahead"), F.lit(last).cast("date").alias("last"))
    steps = F.array(
        step(known, total=1, recent=recent, spend=recent * amount, last=F.col("day")),
        step(old, recent=-recent, spend=-recent * amount),
        step(F.date_sub("day", DAYS - 1), ahead=1),
        step(F.date_add("day", 1), ahead=-1),
    )
    return orders.select("customer_id", F.explode(steps).alias("s")).select("customer_id", "s.*")


def customer_feature_history(orders: DataFrame, snapshots: DataFrame, last_day: dt.date | None) -> DataFrame:
    """For every snapshot day and customer on it: completed orders so far, orders
    and spend of the last 28 days, days since the last order, and whether the
    customer ordered in the 28 days that followed.

    Features use only what had landed before the day began. The label is null
    where those 28 days reach past ``last_day``, the last on which messages
    landed. Orders without a time count nowhere.

    Every order becomes four changes of running sums, added up for each customer
    and day before the window. So no order is copied for each day that sees it,
    and a customer has at most one row a day.
    """
    completed = orders.where((F.col("status_name") == "COMPLETED") & _registered() & F.col("created_at").isNotNull())
    steps = _steps(completed.select("customer_id", "total_amount", "ingest_date", F.to_date("created_at").alias("day")))
    wanted = snapshots.where(_registered()).select("customer_id", F.col("ingest_date").alias("as_of")).distinct()
    days = steps.withColumn("wanted", F.lit(False)).unionByName(wanted.withColumn("wanted", F.lit(True)), allowMissingColumns=True)
    per_day = days.groupBy("customer_id", "as_of").agg(
        *(F.sum(c).alias(c) for c in ("total", "recent", "spend", "ahead")), F.max("last").alias("last"), F.max("wanted").alias("wanted"))
    so_far = Window.partitionBy("customer_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    running = lambda c, kind: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(kind)
    known_label = F.date_add("as_of", DAYS) <= F.lit(last_day).cast("date")
    return per_day.select(
        "as_of", "customer_id", "wanted",
        running("total", "long").alias("orders_total"), running("recent", "long").alias(f"orders_{DAYS}d"), running("spend", MONEY).alias(f"spend_{DAYS}d"),
        F.datediff("as_of", F.max("last").over(so_far)).alias("days_since_last"),
        F.when(known_label, running("ahead", "long") > 0).alias(f"ordered_next_{DAYS}d"),
    ).where("wanted").drop("wanted")


def customer_feature_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and label of every customer on every snapshot day."""
    last_day = read_order_log(spark, data_dir).agg(F.max("ingest_date")).first()[0]
    return customer_feature_history(published_star(spark, data_dir).orders, read_snapshots(spark, data_dir, "customers"), last_day)


def behaviour_before(orders: DataFrame, cutoff: str, horizon_days: int = 30) -> DataFrame:
    """Per registered customer with an order before ``cutoff``: how often, how
    recently, how regularly and for how much they ordered until then, and whether
    they ordered within ``horizon_days`` from it (``label``)."""
    at = timestamp_literal(cutoff)
    before = F.col("created_at") < at
    ahead = ~before & (F.col("created_at") < at + F.expr(f"interval {horizon_days} days"))
    age = F.when(before, (F.unix_timestamp(at) - F.unix_timestamp("created_at")) / 86400)
    recent = lambda days: F.log1p(F.count(F.when(age <= days, 1)).cast("double"))
    per = orders.where(_registered() & F.col("created_at").isNotNull()).groupBy("customer_id").agg(
        F.count(F.when(before, 1)).cast("double").alias("orders"), F.max(ahead.cast("double")).alias("label"),
        F.min(age).alias("recency"), F.max(age).alias("tenure"),
        recent(7).alias("week"), recent(14).alias("fortnight"), recent(30).alias("month"),
        F.log1p(F.greatest(F.coalesce(F.sum(F.when(before, F.col("total_amount"))), F.lit(0)), F.lit(0)).cast("double")).alias("spend"),
    ).where("orders > 0")
    return per.withColumns({
        "rate": F.col("orders") / (F.col("tenure") + 7), "orders": F.log1p("orders"), "recency": F.log1p("recency"), "tenure": F.log1p("tenure"),
    })


def repeat_order_model(orders: DataFrame, cutoff: str = "2024-05-01 00:00:00") -> DataFrame:
    """Chance that each held-out customer orders again within 30 days of
    ``cutoff``, by a logistic regression on their behaviour before it. Every fifth
    customer is held out; the others train the model. If all of these did the
    same, everybody gets the share of them that ordered again."""
    data = behaviour_before(orders, cutoff)
    held_out = F.pmod("customer_id", F.lit(5)) == 0
    train, test = data.where(~held_out), data.where(held_out)
    share = train.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        return test.select("customer_id", F.lit(0.5 if share is None else share).alias("p_return"))
    features = [c for c in data.columns if c not in ("customer_id", "label")]
    stages = [VectorAssembler(inputCols=features, outputCol="features"), LogisticRegression(maxIter=100, regParam=0.01)]
    return Pipeline(stages=stages).fit(train).transform(test).select("customer_id", vector_to_array("probability")[1].alias("p_return"))


def repeat_order_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each held-out customer orders again in May 2024."""
    return repeat_order_model(published_star(spark, data_dir).orders)
