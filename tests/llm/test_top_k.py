"""Vectors and queries that fill several blocks."""

import re

from comtam.llm import top_k


def test_blocks_meet_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_VECTORS", 8)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 4)
    vectors = {n: [n * 37 % 101 - 50, n * 53 % 89, 300 - n] for n in range(60)}
    rows = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")
    found = top_k.top_k(rows, rows.where("id % 5 = 0").select("id"), 3)

    expected = set()
    for query in range(0, 60, 5):
        scores = sorted((-sum(x * y for x, y in zip(vectors[query], v, strict=True)), n) for n, v in vectors.items() if n != query)
        expected |= {(query, rank, n, -score) for rank, (score, n) in enumerate(scores[:3], 1)}
    assert {tuple(r) for r in found.collect()} == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[v#", plan) and not re.search(r"BroadcastHashJoin \[v#", plan)
