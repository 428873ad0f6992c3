from pyspark.sql import functions as F

from comtam.plans import reports
from comtam.plans.star import Star, published_star

from tests.conftest import rows_of


def test_star_rollup_by_category_equals_the_category_report(spark, sf_small):
    star = Star(spark, sf_small)
    rolled = reports.star_rollup(star, {"products": ["category_name"]})
    cols = ["category_name", "units", "revenue", "cost", "profit", "orders"]
    assert rows_of(rolled.select(*cols)) == rows_of(reports.revenue_by_category(star).select(*cols))


def test_published_star_equals_lazy_star(spark, sf_small):
    lazy = Star(spark, sf_small)
    stored = published_star(spark, sf_small)
    assert rows_of(stored.fact) == rows_of(lazy.fact.select(*stored.fact.columns))
    assert rows_of(stored.history("customers")) == rows_of(lazy.history("customers"))


def test_revenue_shares_add_up_to_one(spark, sf_small):
    df = reports.revenue_by_payment_type(published_star(spark, sf_small))
    assert abs(df.agg(F.sum("share")).first()[0] - 1.0) < 1e-9


def test_cohort_offset_zero_has_full_retention(spark, sf_small):
    df = reports.cohort_retention(published_star(spark, sf_small))
    assert all(r.retention == 1.0 for r in df.where(F.col("month_offset") == 0).collect())


def test_branch_status_periods_cover_every_version_once(spark, sf_small):
    from comtam.plans.customers import branch_status_history

    periods = branch_status_history(spark, sf_small)
    history = published_star(spark, sf_small).history("branches")
    assert periods.agg(F.sum("versions")).first()[0] == history.count()
    rows = sorted((r.branch_id, r.period_from, r.period_to, r.status) for r in periods.collect())
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0]:
            assert a[2] <= b[1]
            assert a[2] < b[1] or a[3] != b[3]


def test_rollup_tells_equal_names_apart_and_keeps_every_line(spark, sf_small):
    star = published_star(spark, sf_small)
    total = star.completed_fact().agg(F.sum(F.col("quantity") * F.col("unit_price")), F.sum("quantity")).first()
    cities = reports.revenue_by_cities(star)
    assert cities.columns[:2] == ["branch_city", "customer_city"]
    assert tuple(cities.agg(F.sum("revenue"), F.sum("units")).first()) == tuple(total)
    months = reports.star_rollup(star, {"dates": ["month", "year"], "statuses": ["status_name"]}, F.col("month") == 3, completed_only=False)
    expected = star.fact.where("month(created_at) = 3").groupBy("status_key").count().count()
    assert months.count() == expected and {r.month for r in months.collect()} == {3}
