"""Benchmark items that turn up inside training documents.

A test item is a few sentences, a document may be a book: their similarity as
sets is close to nothing, so plain MinHash misses the item. Items are therefore
partitioned by size. For each size class every document is read in overlapping
windows about as long as the items of the class, and an item is a candidate
where one of its MinHash values is also a window's. Candidates are verified by
exact containment: the share of the item's 5-word shingles that the document has.

Letters and digits make the words here; case, punctuation and line breaks
don't hide a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comtam.llm.staging import in_bitmap, key_bitmap
from comtam.llm.words import mix, shingle_hashes, shingle_sets, utf8_pieces, word_hashes

CONTAINMENT = 0.75
HASHES = 40

_rng = np.random.default_rng(20240301)
_FACTORS = _rng.integers(1 << 31, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)


def size_class(shingles: np.ndarray | int) -> np.ndarray:
    """Items of class c have more than 2**(c-1) and at most 2**c shingles."""
    return np.ceil(np.log2(np.maximum(shingles, 1))).astype(np.int64)


def _keys(size: int | np.ndarray, hash_number: int, minimum: np.ndarray) -> np.ndarray:
    """One 64-bit key for a size class, a hash function and its minimum."""
    return mix(minimum.astype(np.uint64) | np.uint64(hash_number << 40) | np.asarray(size, np.uint64) << np.uint64(48)).view(np.int64)


def _values(shingles: np.ndarray, k: int) -> np.ndarray:
    return shingles * _FACTORS[k] + _SHIFTS[k]


def _item_index(items: DataFrame) -> DataFrame:
    """(item_id, size, shingles, keys) of the items that have words."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, at in shingle_sets(batch.column(1), bare=True):
                rows = np.flatnonzero(np.diff(at))
                sizes = np.diff(at)[rows]
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                keys = [_keys(size_class(sizes), k, np.minimum.reduceat(_values(short, k), at[rows])) for k in range(HASHES)] if len(rows) else []
                yield pa.record_batch({
                    "item_id": batch.column(0).take(pa.array(rows + first)), "size": pa.array(sizes),
                    "shingles": pa.array([shingles[at[r] : at[r + 1]].view(np.int64) for r in rows], pa.list_(pa.int64())),
                    "keys": pa.array(list(np.array(keys).T) if len(rows) else [], pa.list_(pa.int64())),
                })

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(of, "item_id long, size long, shingles array<long>, keys array<long>")


def _window_hits(documents: DataFrame, sizes: list[int], index_keys: np.ndarray) -> DataFrame:
    """(doc_id, key) where a window has a key of the index, and by chance a few more."""
    wanted = documents.sparkSession.sparkContext.broadcast(index_keys)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_pieces(batch.column(1)):
                shingles, at = shingle_hashes(*word_hashes(data, offsets, bare=True))
                if not len(shingles):
                    continue
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                lengths = np.diff(at)
                found_docs, found_keys = [], []
                steps = {}
                for size in sizes:
                    # A run of 2**size shingles lies within three half-length steps.
                    step = max(1, (1 << size) // 2)
                    each = -(-lengths // step)
                    doc = np.repeat(np.arange(len(lengths)), each)
                    begin = at[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(each) - each, each)) * step
                    steps[size] = doc, begin
                for k in range(HASHES):
                    value = _values(short, k)
                    for size, (doc, begin) in steps.items():
                        least = np.minimum.reduceat(value, begin)
                        window = least.copy()
                        for ahead in (1, 2):
                            same = doc[ahead:] == doc[:-ahead]
                            window[:-ahead][same] = np.minimum(window[:-ahead][same], least[ahead:][same])
                        keys = _keys(size, k, window)
                        hit = in_bitmap(wanted.value, keys)
                        found_docs.append(doc[hit])
                        found_keys.append(keys[hit])
                docs, keys = np.concatenate(found_docs), np.concatenate(found_keys)
                if len(docs):
                    docs, keys = np.unique(np.stack([docs, keys]), axis=1)
                    yield pa.record_batch({"doc_id": batch.column(0).take(pa.array(docs + first)), "key": pa.array(keys)})

    return documents.select("doc_id", "text").mapInArrow(hits, "doc_id long, key long").where("doc_id is not null").distinct()


def _shared_shingles(documents: DataFrame, candidates: DataFrame, shingles: DataFrame) -> DataFrame:
    """(doc_id, shingle): the distinct shingles of candidate documents that an item has."""
    context = documents.sparkSession.sparkContext
    ids = context.broadcast(key_bitmap(candidates.select(F.xxhash64("doc_id"))))
    known = context.broadcast(key_bitmap(shingles.select("shingle")))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_bitmap(ids.value, batch.column(2).to_numpy())))
            for first, own, at in shingle_sets(batch.column(1), bare=True):
                doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
                hit = in_bitmap(known.value, own.view(np.int64))
                yield pa.record_batch({"doc_id": batch.column(0).take(pa.array(doc[hit] + first)), "shingle": pa.array(own[hit].view(np.int64))})

    texts = documents.select("doc_id", "text", F.xxhash64("doc_id").alias("hash")).where("doc_id is not null")
    return texts.mapInArrow(of, "doc_id long, shingle long")


def find_items(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment) for every item of ``items`` (item_id,
    text) of whose 5-word shingles a document has at least ``containment``.

    An item of fewer than five words is looked for as a document's whole text
    only, as its words then form one shingle. Items or documents without words
    or without an id match nothing. Rows with the same id count as one item, or
    one document, with all the shingles of these rows.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    index = _item_index(items.where("item_id is not null")).persist()
    sizes = [int(size_class(r["size"])) for r in index.select(F.pow(F.lit(2), F.ceil(F.log2("size"))).cast("long").alias("size")).distinct().collect()]
    keys = index.select("item_id", F.explode("keys").alias("key"))
    candidates = (
        _window_hits(documents, sorted(set(sizes)), key_bitmap(keys.select("key")))
        .join(keys, "key").select("doc_id", "item_id").distinct().persist()
    )
    shingles = index.select("item_id", F.explode("shingles").alias("shingle")).distinct()
    total = shingles.groupBy("item_id").agg(F.count("*").alias("size"))
    # Only the shingles of candidates are looked up, so a phrase of many items costs nothing extra.
    found = _shared_shingles(documents, candidates, shingles).distinct()
    shared = (
        candidates.join(shingles, "item_id").join(found, ["doc_id", "shingle"])
        .groupBy("doc_id", "item_id").agg(F.count("*").alias("shared"))
    )
    return (
        shared.join(total, "item_id")
        .select("doc_id", "item_id", (F.col("shared") / F.col("size")).alias("containment"))
        .where(F.col("containment") >= containment)
    )


def without_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` without those that contain an item of ``items``."""
    leaks = find_items(documents, items).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(documents.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in each document of ``folder``."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
