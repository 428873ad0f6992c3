"""The star schema as it stands after every landed day has been processed.

:class:`Star` derives silver and gold from landed data with the one-pass
replays of :mod:`comtam.plans.silver`, as lazy DataFrames: a report that uses
only the orders never plans the dimensions, and Catalyst prunes columns
through the whole chain down to the Parquet scans.

:func:`published_star` is what reports read: the same tables written once
per set of landed files under the cluster's shared work dir (as the daily
jobs publish them in production), so a report is a scan of silver and gold
plus its own joins and aggregates, not a rerun of the pipeline.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comtam.plans import gold, silver
from comtam.sources.landed import ITEM_LOG, ORDER_LOG, SNAPSHOT_TABLES, landed_path, read_item_log, read_order_log, read_snapshots
from comtam.session import configure, fs_path, shared_work_dir


class Star:
    """Silver and gold tables derived from the landed tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = data_dir

    # landed
    @cached_property
    def order_log(self) -> DataFrame:
        return read_order_log(self.spark, self.data_dir)

    @cached_property
    def item_log(self) -> DataFrame:
        return read_item_log(self.spark, self.data_dir)

    def snapshots(self, entity: str) -> DataFrame:
        return read_snapshots(self.spark, self.data_dir, entity)

    # silver
    @cached_property
    def orders(self) -> DataFrame:
        return silver.final_silver_orders(self.order_log)

    @cached_property
    def items(self) -> DataFrame:
        return silver.final_silver_order_items(self.item_log)

    def history(self, entity: str) -> DataFrame:
        return silver.replay_dimension_from(self.spark, self.data_dir, entity)

    # gold
    def dim(self, entity: str) -> DataFrame:
        return gold.DIM_BUILDERS[entity](self.history(entity))

    def versions(self, entity: str) -> DataFrame:
        """The dimension as the fact joins it, without overlaps."""
        return gold.fact_versions(entity, self.history(entity))

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self.dim("customers")

    @cached_property
    def dim_branches(self) -> DataFrame:
        return self.dim("branches")

    @cached_property
    def dim_products(self) -> DataFrame:
        return self.dim("products")

    @cached_property
    def dim_payments(self) -> DataFrame:
        return self.dim("payments")

    @cached_property
    def dim_order_status(self) -> DataFrame:
        return gold.dim_order_status(self.spark)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.build_fact(
            self.orders, self.items, self.versions("customers"), self.versions("branches"),
            self.versions("products"), self.versions("payments"), self.dim_order_status,
        )

    def completed_fact(self) -> DataFrame:
        """Fact lines of completed orders (status key 2)."""
        return self.fact.where(F.col("status_key") == 2)

    def completed_orders(self) -> DataFrame:
        return self.orders.where(F.col("status_name") == "COMPLETED")

    def completed_lines(self) -> DataFrame:
        """Silver lines of completed silver orders, with a product id."""
        return self.items.where(F.col("product_id").isNotNull()).join(
            self.completed_orders().select("order_id"), "order_id", "left_semi"
        )


_COMPLETE = "_COMPLETE"
# Raise this when a rule of the published tables changes: older copies are then left alone.
STAR_VERSION = 2


def landed_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """A short hash of the landed files' names, sizes and modification times,
    so published tables are rebuilt whenever the landed data changes."""
    parts = [f"version:{STAR_VERSION}"]
    for name in [ORDER_LOG, ITEM_LOG, *SNAPSHOT_TABLES.values()]:
        fs, path = fs_path(spark, landed_path(data_dir, name))
        if not fs.exists(path):
            parts.append(f"{name}:missing")
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.md5("\n".join(sorted(parts)).encode()).hexdigest()[:16]


class PublishedStar(Star):
    """A :class:`Star` whose silver and gold tables are read from ``root``."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        super().__init__(spark, data_dir)
        self.root = root

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    @cached_property
    def orders(self) -> DataFrame:
        return self._table("orders")

    @cached_property
    def items(self) -> DataFrame:
        return self._table("items")

    def history(self, entity: str) -> DataFrame:
        return self._table(entity)

    @cached_property
    def fact(self) -> DataFrame:
        return self._table("fact")


def publish_star(spark: SparkSession, data_dir: str, root: str) -> None:
    """Write silver orders and lines, the four histories and the fact under
    ``root``. Each table is written once and read back by the next step, so
    the fact is built from stored tables rather than recomputed inputs."""
    lazy = Star(spark, data_dir)
    tables = {"orders": lazy.orders, "items": lazy.items}
    for entity in ("customers", "branches", "products", "payments"):
        tables[entity] = lazy.history(entity)
    # The six tables are independent: their jobs run side by side, so small
    # ones fill cores a single large one leaves idle.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        done = [pool.submit(df.write.parquet, f"{root}/{name}") for name, df in tables.items()]
        for f in done:
            f.result()
    stored = PublishedStar(spark, data_dir, root)
    gold.build_fact(
        stored.orders, stored.items, stored.versions("customers"), stored.versions("branches"),
        stored.versions("products"), stored.versions("payments"), stored.dim_order_status,
    ).write.parquet(f"{root}/fact")


def published_star(spark: SparkSession, data_dir: str) -> Star:
    """The star for reports, published once per set of landed files.

    A finished publication is marked by a ``_COMPLETE`` file in its folder;
    a run that finds none builds its own folder, so concurrent or crashed
    runs never read or delete each other's partial output.
    """
    configure(spark)
    prefix = f"{shared_work_dir(spark)}/star-{landed_fingerprint(spark, data_dir)}"
    fs, pattern = fs_path(spark, f"{prefix}-*/{_COMPLETE}")
    done = fs.globStatus(pattern)
    if done:
        return PublishedStar(spark, data_dir, done[0].getPath().getParent().toString())
    root = f"{prefix}-{uuid.uuid4().hex[:8]}"
    publish_star(spark, data_dir, root)
    _, marker = fs_path(spark, f"{root}/{_COMPLETE}")
    fs.create(marker, True).close()
    return PublishedStar(spark, data_dir, root)
