"""Quality laws of the predictive and sampled reports."""

import bisect
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from comtam.plans import approx, customer_features
from comtam.plans.reports import line_revenue
from comtam.plans.star import published_star


@pytest.fixture(scope="module")
def star(spark, data_root):
    return published_star(spark, os.path.join(data_root, "sf0.01"))


def test_sampled_revenue_intervals_cover(star):
    s = approx.sampled_line_revenue(star)
    exact = star.completed_fact().groupBy("order_date_key").agg(F.sum(line_revenue()).cast("double").alias("rev"))
    rows = s.join(exact, "order_date_key").collect()
    assert sum(r.ci_low <= r.rev <= r.ci_high for r in rows) >= 0.9 * len(rows)
    assert all(r.ci_low <= r.est_revenue <= r.ci_high for r in rows)


def test_customers_who_order_again_rank_higher(spark, data_root):
    orders = published_star(spark, os.path.join(data_root, "sf0.1")).orders
    labels = customer_features.behaviour_before(orders, "2024-05-01 00:00:00").select("customer_id", "label")
    scored = customer_features.repeat_order_model(orders).join(labels, "customer_id").toPandas()
    assert len(scored) >= 400
    ranks, again = scored.p_return.rank(), scored.label == 1
    auc = (ranks[again].mean() - (again.sum() + 1) / 2) / (~again).sum()
    assert auc >= 0.65
