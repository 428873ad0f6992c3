"""Reports compared with the reference SQL kept beside their code, run by
DuckDB over the same landed tables."""

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb
import pytest

from comtam.plans import approx, baskets, changes, customer_features, orders, quality, reconciliation, reference_sql
from comtam.plans.star import Star

QUERIES = {
    "order_totals": orders.order_totals_query,
    "order_total_reconciliation": orders.order_total_reconciliation_query,
    "orphan_order_items": orders.orphan_order_items_query,
    "cancellation_rate_by_branch": orders.cancellation_rate_by_branch_query,
    "guest_share_by_branch": orders.guest_share_by_branch_query,
    "fulfilment_time_by_branch": orders.fulfilment_time_by_branch_query,
    "late_order_backfill": orders.late_order_backfill_query,
    "product_pair_counts": baskets.product_pair_counts_query,
    "also_bought_top5": baskets.also_bought_top5_query,
    "message_quality_daily": quality.message_quality_daily,
    "duplicate_messages": quality.duplicate_messages,
    "resent_messages": quality.resent_messages,
    "arrival_lag_profile": quality.arrival_lag_profile,
    "order_lifecycle": quality.order_lifecycle,
    "snapshot_diff": quality.snapshot_diff,
    "stale_snapshot_rows": quality.stale_snapshot_rows,
    "shared_phone_customers": quality.shared_phone_customers,
    "customer_feature_history": customer_features.customer_feature_history_query,
    "message_schema_drift": reconciliation.message_schema_drift_query,
    "cdc_unwrap": changes.cdc_unwrap,
    "cdc_delete_rewrite": changes.cdc_delete_rewrite,
    "cdc_table_route": changes.cdc_table_route,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral() else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, folder, name):
    df = QUERIES[name](spark, folder)
    cols = ", ".join(f'"{c}"' for c in df.columns)
    expected = _duck(folder).execute(f"SELECT {cols} FROM ({reference_sql(name)})").fetchall()
    assert _bag(df.collect()) == _bag(expected)


def test_fact_and_unresolved_lines_cover_every_line_once(spark, sf_small):
    star = Star(spark, sf_small)
    fact_ids = [r[0] for r in star.fact.select("order_items_id").collect()]
    rejected = [r[0] for r in orders.fact_unresolved_lines(star).select("order_items_id").collect()]
    lines = [r[0] for r in star.items.select("order_items_id").collect()]
    assert len(fact_ids) == len(set(fact_ids))
    assert sorted(fact_ids + rejected) == sorted(lines)


def test_approx_top_products_law(spark, sf_small):
    from pyspark.sql import functions as F

    star = Star(spark, sf_small)
    lines = star.items.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    exact = {r[0]: r[1] for r in lines.groupBy("product_id").agg(F.sum("quantity")).collect()}
    total = sum(exact.values())
    got = {r.product_id: r.est_units for r in approx.approx_top_products(star).collect()}
    assert all(p in got for p, u in exact.items() if u >= 0.02 * total)
    assert all(exact[p] >= 0.01 * total for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.005 * total for p in got)
