"""Exact nearest vectors by inner product, with a three-phase uniform threshold.

A score is the sum of partial scores over groups of dimensions, and each group
is a score list of its own, spread over blocks of vectors.

1. Every list gives its best entries. Adding up what is known of each vector,
   the k-th best sum is a lower bound of the k-th best score.
2. A vector that reaches the bound has at least an equal share of it in one of
   the lists, so only entries above this uniform cutoff are looked at, and of
   these only those whose missing parts could still lift them to the bound.
3. Their missing parts are added, which makes the scores exact; each block
   passes on its k best.

Queries and vectors meet in blocks: no task holds all of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comtam.llm.staging import Staging

LISTS = 4
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024


def _blocks(vectors: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
    """Blocks of up to ``rows`` vectors (id, vector) of one length, and a bound
    of their numbers. Numbers come from the hash of the id, so a task that is
    run again makes the same blocks."""
    number = -(-vectors.count() // rows) or 1
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(number))).withColumn("width", F.size("vector"))

    def pack(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("id")
        data = table["vector"].combine_chunks().flatten().to_numpy()
        yield pa.record_batch({
            name: pa.array([key[0].as_py()]), "width": pa.array([key[1].as_py()], pa.int32()),
            f"{name}_ids": pa.array([table["id"].to_numpy().tobytes()], pa.binary()), f"{name}_data": pa.array([_narrow(data).tobytes()], pa.binary()),
        })

    return dealt.groupBy("block", "width").applyInArrow(pack, f"{name} long, width int, {name}_ids binary, {name}_data binary"), number


def _narrow(data: np.ndarray) -> np.ndarray:
    """Whole numbers in the smallest type that holds them all."""
    low, high = data.min(initial=0), data.max(initial=0)
    return data.astype(next(t for t in (np.int8, np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max))


def _matrix(data: bytes, rows: int, width: int) -> np.ndarray:
    """The ``rows`` vectors of a block, from numbers of any type of ``_narrow``."""
    return np.frombuffer(data, f"i{len(data) // (rows * width)}").reshape(rows, width).astype(np.int64)


def _pairs(v: DataFrame, q: DataFrame, v_number: int, q_number: int) -> DataFrame:
    """Every block of vectors beside every block of queries of the same width.

    Both sides are shuffled. A broadcast would take the blocks of one side,
    copied for each block of the other, through the driver.
    """
    each = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)).cast("array<long>"))
    return v.withColumn("q", each(q_number)).join(q.withColumn("v", each(v_number)).hint("merge"), ["v", "q", "width"])


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """The partial scores (queries x vectors) of each list, exact in their type."""
    most = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    cuts = np.linspace(0, queries.shape[1], min(LISTS, queries.shape[1]) + 1).astype(int)
    return [queries[:, a:b].astype(kind) @ vectors[:, a:b].astype(kind).T for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, the earlier of equal ones first."""
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        kept = np.arange(len(scores))
    return kept[np.argsort(-scores[kept], kind="stable")[:k]]


def _list_heads(pairs: DataFrame, k: int) -> DataFrame:
    """Phase 1: the k best entries of each list in each block, and its lowest score."""

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[x], np.int64) for x in ("q_ids", "v_ids"))
                for part, scores in enumerate(_partial_scores(_matrix(row["q_data"], len(query_ids), row["width"]), _matrix(row["v_data"], len(ids), row["width"]))):
                    own = query_ids[:, None] == ids[None, :] if len(np.intersect1d(query_ids, ids)) else None
                    lowest = scores.min(axis=1)
                    if own is not None:
                        scores = np.where(own, lowest[:, None], scores)
                    most = min(k, scores.shape[1])
                    at = np.argpartition(scores, scores.shape[1] - most, axis=1)[:, scores.shape[1] - most :]
                    query = np.repeat(query_ids, most)
                    yield pa.record_batch({
                        "query": pa.array(query), "width": pa.array(np.full(len(query), row["width"], np.int32)), "list": pa.array(np.full(len(query), part, np.int32)), "id": pa.array(ids[at].ravel()),
                        "score": pa.array(np.take_along_axis(scores, at, axis=1).ravel().astype(np.int64)), "lowest": pa.array(np.repeat(lowest, most).astype(np.int64)),
                    }).filter(pa.array(query != ids[at].ravel()))

    return pairs.mapInArrow(heads, "query long, width int, list int, id long, score long, lowest long")


def _bounds(heads: DataFrame, k: int) -> DataFrame:
    """(query, bound, lowest): a lower bound of the k-th best score, and the
    lowest score of each list."""
    lowest = heads.groupBy("query", "list").agg(F.min("lowest").alias("least"))
    known = (
        heads.join(lowest, ["query", "list"]).groupBy("query", "id").agg(F.sum(F.col("score") - F.col("least")).alias("known"))
        .withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("known"), "id")))
        .where(F.col("place") == k).select("query", "known")
    )
    lists = lowest.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("list", "least"))).alias("l"))
    return lists.join(known, "query", "left").select("query", F.coalesce("known", F.lit(0)).alias("bound"), F.col("l.least").alias("lowest"))


def _resolve(pairs: DataFrame, k: int) -> DataFrame:
    """Phases 2 and 3: (query_id, vec_id, score), the k best of each block among
    the vectors that can reach the bound."""

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[x], np.int64) for x in ("q_ids", "v_ids"))
                limits = {x["query"]: (x["bound"], x["lowest"]) for x in row["bounds"]}
                scores = _partial_scores(_matrix(row["q_data"], len(query_ids), row["width"]), _matrix(row["v_data"], len(ids), row["width"]))
                out: list[tuple[np.ndarray, ...]] = []
                for place, query in enumerate(query_ids.tolist()):
                    if query not in limits:
                        continue
                    bound, lowest = limits[query]
                    parts = np.stack([s[place] for s in scores]).astype(np.int64) - np.array(lowest)[:, None]
                    cutoff = -(-bound // len(scores))
                    reached = np.flatnonzero((parts >= cutoff).any(axis=0) & (ids != query))
                    could = np.where(parts[:, reached] >= cutoff, parts[:, reached], cutoff).sum(axis=0)
                    reached = reached[could >= bound]
                    total = parts[:, reached].sum(axis=0)
                    best = _first(total, k)
                    out.append((np.full(len(best), query), ids[reached[best]], total[best] + sum(lowest)))
                if out:
                    query, vec, score = (np.concatenate(x) for x in zip(*out, strict=True))
                    yield pa.record_batch({"query_id": pa.array(query), "vec_id": pa.array(vec), "score": pa.array(score)})

    return pairs.mapInArrow(resolve, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each id of ``queries`` the k vectors of ``vectors`` (id, vector of
    whole numbers) with the highest inner product: query_id, rank, vec_id, score.

    Equal scores go to the smaller id. A query isn't its own neighbour. Fewer
    than k rows come back if there are fewer other vectors; vectors of
    different lengths aren't compared. Vectors that are null or hold a null, and
    rows without id, take no part; of rows with equal id the least vector counts.
    """
    staging = Staging(vectors.sparkSession, "top-k")
    whole = vectors.where("id is not null and vector is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
    whole = staging.table(whole.groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    asked = whole.join(queries.select("id").distinct(), "id", "left_semi")
    (v, v_number), (q, q_number) = _blocks(whole, BLOCK_VECTORS, "v"), _blocks(asked, BLOCK_QUERIES, "q")
    v, q = staging.table(v, "blocks"), staging.table(q, "queries")
    bounds = staging.table(_bounds(staging.table(_list_heads(_pairs(v, q, v_number, q_number), k), "heads"), k), "bounds")
    own = asked.select("id", F.pmod(F.xxhash64("id"), F.lit(q_number)).alias("q"), F.size("vector").alias("width"))
    bounds = bounds.join(own, bounds["query"] == own["id"]).groupBy("q", "width").agg(F.collect_list(F.struct("query", "bound", "lowest")).alias("bounds"))
    found = _resolve(_pairs(v, q.join(bounds, ["q", "width"]), v_number, q_number), k)
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The k nearest of all other embeddings in ``folder`` for each whose vec_id
    is divisible by ``every``, on components in steps of 1/256."""
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(finite).select(
        F.col("vec_id").cast("long").alias("id"), F.expr("transform(embedding, x -> cast(floor(256 * cast(x as double)) as bigint))").alias("vector"))
    return top_k(vectors, vectors.where(F.col("id") % every == 0).select("id"), k)
