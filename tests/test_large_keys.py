"""Facts of which one id has a large share."""

from pyspark.sql import functions as F

from comtam.operators.joins import point_in_time_join, resolve_overlaps

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
    "spark.sql.shuffle.partitions": "16",
}


def test_a_large_key_is_split_over_tasks(spark):
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        ids = spark.range(40).select(F.col("id").alias("customer_id"))
        start, middle, end = (F.lit(f"2024-0{m}-01").cast("timestamp") for m in (1, 3, 5))
        version = lambda a, b, day: ids.select("customer_id", a.alias("effective_from"), b.alias("effective_to"), F.lit(day).cast("date").alias("ingest_date"))
        versions = version(start, end, "2024-01-01").unionByName(version(middle, end, "2024-03-01"))
        lines = spark.range(0, 40_000, 1, 8).select(
            "id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 40).alias("customer_id"), F.lit("2024-04-01").cast("timestamp").alias("at"))
        joined = point_in_time_join(lines, resolve_overlaps(versions, "customer_id"), "customer_id", "at", keep=["ingest_date"])
        rows = joined.collect()
        assert len(rows) == 40_000 and {str(r["ingest_date"]) for r in rows} == {"2024-03-01"}
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
