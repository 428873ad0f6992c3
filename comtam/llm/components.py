"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comtam.llm.staging import Staging


def connected_components(links: DataFrame, staging: Staging, name: str) -> DataFrame:
    """(id, component) for every id of ``links`` (a, b): the smallest id that
    can be reached.

    Each round points the larger neighbours of every id at its smallest
    neighbour, then the smaller ones, until nothing moves; the number of
    rounds grows with the logarithm of the longest chain. The smallest
    neighbour is a partial aggregate and the join back can be split, so an id
    with very many links isn't gathered anywhere.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, turn = None, 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        links = (
            both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct()
        )
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l")).select("l.*").where("a != b").distinct()
        links = staging.table(links, f"{name}-{turn}")
        now = links.agg(F.count("*"), F.sum(F.expr("cast(xxhash64(a, b) as decimal(38, 0))"))).first()
        if turn:
            staging.drop(f"{name}-{turn - 1}")
        if now == before:
            break
        before, turn = now, turn + 1
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
