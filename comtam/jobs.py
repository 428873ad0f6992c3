"""Run one job of the lakehouse for one ingest day, for schedulers:

    spark-submit comtam/jobs.py refresh --root /lake/house --ingest-date 2024-03-08

``bootstrap`` creates the tables, ``snapshot`` copies the master tables of a
database into bronze, and the other jobs read what is stored in bronze and
silver. Every job can be run again for the same day.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from comtam.plans import gold, silver
from comtam.plans.bootstrap import lakehouse_bootstrap, table_schemas
from comtam.plans.bronze import bronze_dimensions, read_bronze
from comtam.plans.refresh import LandedSources, rebuild_fact_days, refresh_from_bronze, touched_event_days
from comtam.session import LOCAL_TZ
from comtam.sources.catalog import register_tables
from comtam.sources.jdbc import jdbc_snapshot_scan
from comtam.sources.tables import Lakehouse


def _silver_dimension(entity: str) -> Callable[[Lakehouse, dt.date], None]:
    def run(lake: Lakehouse, day: dt.date) -> None:
        categories = read_bronze(lake, "categories") if entity == "products" else None
        silver.run_dimension_job(lake, silver.DIMENSIONS[entity], read_bronze(lake, entity), day, categories=categories)

    return run


def _gold_dimension(entity: str) -> Callable[[Lakehouse, dt.date], None]:
    spec = silver.DIMENSIONS[entity]
    return lambda lake, day: gold.publish_dimension(lake, entity, lake.read(spec.table, spec.schema))


def fact_order_line(lake: Lakehouse, day: dt.date) -> None:
    """Rebuild the fact for the event days of what landed on ``day``."""
    landed = LandedSources.in_bronze(lake, [day])
    rebuild_fact_days(lake, touched_event_days(landed.event_dates, [day]))


DAY_JOBS: dict[str, Callable[[Lakehouse, dt.date], object]] = {
    **{f"silver_{entity}": _silver_dimension(entity) for entity in silver.DIMENSIONS},
    "silver_orders": lambda lake, day: silver.run_orders_days(lake, read_bronze(lake, "orders"), [day]),
    "silver_order_items": lambda lake, day: silver.run_items_days(lake, read_bronze(lake, "order_items"), [day]),
    **{f"dim_{entity}": _gold_dimension(entity) for entity in silver.DIMENSIONS},
    "fact_order_line": fact_order_line,
    "refresh": refresh_from_bronze,
}


def noon(day: dt.date) -> str:
    """Local noon of ``day`` as a UTC instant, the run time of a given day."""
    from zoneinfo import ZoneInfo

    at = dt.datetime.combine(day, dt.time(12), ZoneInfo(LOCAL_TZ))
    return at.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["bootstrap", "snapshot", *DAY_JOBS])
    parser.add_argument("--root", required=True, help="folder of the lakehouse")
    parser.add_argument("--ingest-date", type=dt.date.fromisoformat, help="day to run for (not for bootstrap)")
    parser.add_argument("--url", help="JDBC address of the source database, for snapshot")
    parser.add_argument("--driver", help="JDBC driver class, if it isn't found by the address")
    parser.add_argument("--name-prefix", default="", help="goes before the layer in the names of tables")
    given = parser.parse_args(arguments)
    if given.job != "bootstrap" and given.ingest_date is None:
        parser.error(f"{given.job} needs --ingest-date")
    if given.job == "snapshot" and not given.url:
        parser.error("snapshot needs --url")

    lake = Lakehouse(SparkSession.builder.appName(f"comtam {given.job}").getOrCreate(), given.root)
    if given.job == "bootstrap":
        lakehouse_bootstrap(lake, prefix=given.name_prefix)
        return
    if given.job == "snapshot":
        options = {"driver": given.driver} if given.driver else {}
        bronze_dimensions(lambda name: jdbc_snapshot_scan(lake.spark, given.url, name, options), lake, noon(given.ingest_date))
    else:
        DAY_JOBS[given.job](lake, given.ingest_date)
    register_tables(lake, table_schemas(lake), given.name_prefix)


if __name__ == "__main__":
    main()
