"""The keys and required columns that the source database declares, checked on
what the lakehouse holds of it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comtam.operators.cdc import decode_order_messages
from comtam.plans.star import published_star
from comtam.session import new_run_dir

FAILING = "table_name string, column_name string, rule string, row string"


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` needs a row of ``target`` (ids in its first
    column), in a snapshot of the same day if the target has a second one."""

    column: str
    target: DataFrame


@dataclass(frozen=True)
class Checked:
    """A table with its primary key. Snapshots hold each key once a day."""

    name: str
    rows: DataFrame
    key: str
    references: tuple[Reference, ...] = ()

    @property
    def daily(self) -> list[str]:
        return ["ingest_date"] if self.name not in ("orders", "order_items") else []

    @property
    def required(self) -> list[str]:
        return [c for c in ("created_at", "updated_at") if c in self.rows.columns]

    def rules(self) -> list[tuple[str, str]]:
        return [(self.key, "primary_key"), *((r.column, "foreign_key") for r in self.references), *((c, "not_null") for c in self.required)]

    def failing(self) -> DataFrame:
        """(table_name, column_name, rule, row) of each failed rule and row. The
        table is passed once; keys that repeat and ids that exist are joined to it."""
        df, columns = self.rows, self.rows.columns
        repeated = df.groupBy(self.key, *self.daily).count().where("count > 1").where(F.col(self.key).isNotNull())
        df = df.join(repeated.select(self.key, *self.daily, F.lit(True).alias("_repeated")), [self.key, *self.daily], "left")
        broken = lambda column, rule: F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))
        failed = [F.when(F.col("_repeated") | F.col(self.key).isNull(), broken(self.key, "primary_key"))]
        for k, reference in enumerate(self.references):
            target = reference.target.distinct()
            ids = target.toDF(reference.column, *target.columns[1:]).withColumn(f"_known_{k}", F.lit(True))
            df = df.join(ids, ids.columns[:-1], "left")
            failed.append(F.when(F.col(reference.column).isNotNull() & F.col(f"_known_{k}").isNull(), broken(reference.column, "foreign_key")))
        failed += [F.when(F.col(c).isNull(), broken(c, "not_null")) for c in self.required]
        rule = F.explode(F.array_compact(F.array(*failed))).alias("failed")
        return df.select(F.lit(self.name).alias("table_name"), F.to_json(F.struct(*columns)).alias("row"), rule).select("table_name", "failed.*", "row")


def check_constraints(tables: Iterable[Checked], path: str) -> DataFrame:
    """table_name, column_name, rule, rows_checked and violations of every rule.

    The failing rows are written to the new folder ``path`` as JSON, each with
    the rule that it fails; a row that fails two is there twice. The checked
    tables aren't changed. A null passes a foreign key.
    """
    tables = list(tables)
    spark = tables[0].rows.sparkSession
    for table in tables:
        table.failing().write.mode("append").partitionBy("table_name").parquet(path)
    failing = spark.read.schema(FAILING).parquet(path)
    rules = spark.createDataFrame([(t.name, *rule) for t in tables for rule in t.rules()], "table_name string, column_name string, rule string")
    counts = None
    for table in tables:
        own = table.rows.agg(F.count(F.lit(1)).alias("rows_checked")).select(F.lit(table.name).alias("table_name"), "rows_checked")
        counts = own if counts is None else counts.unionByName(own)
    violations = failing.groupBy("table_name", "column_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    return (
        rules.join(counts, "table_name").join(violations, ["table_name", "column_name", "rule"], "left")
        .select("table_name", "column_name", "rule", "rows_checked", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
    )


def source_constraint_check(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Check all snapshots and the silver orders and lines. Failing rows go to
    ``path`` or a new folder under the shared work dir."""
    star = published_star(spark, data_dir)
    snapshots = {name: star.snapshots(name) for name in ("customers", "branches", "payments", "categories", "products")}
    keys = {"customers": "customer_id", "branches": "branch_id", "payments": "payment_id", "categories": "category_id", "products": "product_id"}
    known = lambda name: Reference(keys[name], snapshots[name].select(keys[name]))
    of_day = Reference("category_id", snapshots["categories"].select("category_id", "ingest_date"))
    sent = decode_order_messages(star.order_log).where("order_id is not null").select("order_id")
    return check_constraints(
        [
            *(Checked(name, df, keys[name], (of_day,) if name == "products" else ()) for name, df in snapshots.items()),
            Checked("orders", star.orders, "order_id", (known("customers"), known("branches"), known("payments"))),
            Checked("order_items", star.items, "order_items_id", (known("products"), Reference("order_id", sent))),
        ],
        path or f"{new_run_dir(spark, 'constraints')}/failing",
    )
