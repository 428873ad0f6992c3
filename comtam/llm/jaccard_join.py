"""Near-duplicate documents by the exact Jaccard similarity of word shingles.

The join is a T-occurrence search: two sets as similar as asked for must meet
in a known number of inverted lists, so each document reads only the lists of
its rarest shingles and keeps those that occur in them often enough.

1. Documents with equal sets become one, and each set keeps its rarest
   shingles, as many as any partner must hit.
2. Shingles that only one set holds are dropped where they are first seen
   alone; what remains are the inverted lists, a small part of the text.
3. Each document is compared with one document it shares most lists with.
   This joins large groups of near copies at a cost in proportion to their
   size, not to their pairs.
4. Where a list still spans several groups, the documents outside its largest
   group search their lists (``search_lists``) for partners elsewhere, and
   every one found is compared exactly. As each of a pair may leave out lists
   that the other searches, a part of the overlap is enough to be found.

No link between different groups is lost by this, whatever the frequencies;
they only decide how much is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comtam.llm.components import connected_components
from comtam.llm.staging import Staging, in_bitmap, key_bitmap
from comtam.llm.words import shingle_sets

# Similarity of at least 3/4, in whole numbers.
PART, WHOLE = 3, 4
SKETCH_BITS = 20
LIST_PART = 8192
SEARCHED_ENTRIES = 1 << 19  # looked at together by one task, or those of one query
SIZE_LEVELS = 8  # of set sizes, for each doubling; a list is searched by level
_SETS = "doc_id long, n_shingles long, print binary, rare binary"


def needed_overlap(a: np.ndarray | int, b: np.ndarray | int):
    """How many elements sets of these sizes share at the least: the smallest
    s with s / (a + b - s) >= 3/4."""
    return -(-PART * (a + b) // (PART + WHOLE))


def rare_length(n: np.ndarray | int):
    """How many of a set's rarest elements are enough to meet every partner."""
    return n - -(-PART * n // WHOLE) + 1


def _frequency_sketch(documents: DataFrame) -> np.ndarray:
    """The logarithm of how many texts hold the shingles of each hash range:
    an array of 2**SKETCH_BITS bytes, whatever the size of the corpus."""
    slots, pieces = 1 << SKETCH_BITS, 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, dtype=np.int64)
        for batch in batches:
            for _, shingles, _ in shingle_sets(batch.column(0)):
                total += np.bincount((shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=slots)
        if total.any():
            yield pa.record_batch({"piece": pa.array(range(pieces)), "texts": pa.array([x.tobytes() for x in np.split(total, pieces)], pa.binary())})

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots // pieces, dtype=np.int64)
        for batch in batches:
            for part in batch.column(1):
                total += np.frombuffer(part.as_py(), np.int64)
        yield pa.record_batch({"piece": pa.array([key[0].as_py()]), "level": pa.array([np.log2(total + 1).astype(np.uint8).tobytes()], pa.binary())})

    counts = documents.select("text").mapInArrow(count, "piece long, texts binary")
    out = np.zeros((pieces, slots // pieces), dtype=np.uint8)
    for row in counts.groupBy("piece").applyInArrow(add, "piece long, level binary").collect():
        out[row["piece"]] = np.frombuffer(row["level"], np.uint8)
    return out.ravel()


def _sets(documents: DataFrame, sketch: np.ndarray) -> DataFrame:
    """Each document's set size, a fingerprint of the set, and its rarest shingles."""
    levels = documents.sparkSession.sparkContext.broadcast(sketch)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        level = levels.value
        for batch in batches:
            for first, shingles, at in shingle_sets(batch.column(1)):
                prints, rare = [], []
                for start, end in zip(at[:-1], at[1:], strict=True):
                    own = shingles[start:end]
                    prints.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    order = np.argsort(level[(own >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)], kind="stable")
                    rare.append(own[order[: rare_length(len(own))]].tobytes() if len(own) else b"")
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(first, len(at) - 1), "n_shingles": pa.array(np.diff(at)),
                    "print": pa.array(prints, pa.binary()), "rare": pa.array(rare, pa.binary()),
                })

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, _SETS)


def _inverted_lists(sets: DataFrame) -> DataFrame:
    """(shingle, id, n) of the rare shingles that more than one set holds.

    A task that sees a shingle several times knows it is shared: it passes all
    but one of these entries on at once, so the shuffle carries at most one
    entry of a shingle from each batch.
    """
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def rows(part, shingles, ids, sizes, shared):
        return {"part": pa.array(part, pa.int32()), "shingles": pa.array(shingles, pa.binary()), "ids": pa.array(ids, pa.binary()), "sizes": pa.array(sizes, pa.binary()), "shared": pa.array(shared, pa.binary())}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = [np.frombuffer(x, np.uint64) for x in batch.column(2).to_pylist()]
            if not rare:
                continue
            lengths = np.array([len(x) for x in rare])
            shingles = np.concatenate(rare)
            ids, sizes = (np.repeat(batch.column(k).to_numpy(), lengths) for k in (0, 1))
            order = np.argsort(shingles)
            shingles, ids, sizes = shingles[order], ids[order], sizes[order]
            again = np.zeros(len(shingles), dtype=bool)
            again[1:] = shingles[1:] == shingles[:-1]
            followed = np.append(again[1:], False)
            out = [(-1, again, np.ones(0, bool))]
            bounds = np.searchsorted(shingles, (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64))
            for part, (start, end) in enumerate(zip([0, *bounds], [*bounds, len(shingles)], strict=True)):
                own = np.zeros(len(shingles), dtype=bool)
                own[start:end] = ~again[start:end]
                out.append((part, own, followed[own]))
            yield pa.record_batch(rows(
                [x[0] for x in out], *([column[own].tobytes() for _, own, _ in out] for column in (shingles, ids, sizes)), [x[2].tobytes() for x in out],
            ))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            for row in batch.to_pylist():
                entry = [np.frombuffer(row["shingles"], np.uint64), np.frombuffer(row["ids"], np.int64), np.frombuffer(row["sizes"], np.int64)]
                if row["part"] < 0:
                    yield pa.record_batch({"shingle": pa.array(entry[0].view(np.int64)), "id": pa.array(entry[1]), "n": pa.array(entry[2])})
                else:
                    held.append([*entry, np.frombuffer(row["shared"], bool)])
        if held:
            shingles, ids, sizes, shared = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(shingles)
            shingles, shared = shingles[order], shared[order].copy()
            same = shingles[1:] == shingles[:-1]
            shared[1:] |= same
            shared[:-1] |= same
            yield pa.record_batch({"shingle": pa.array(shingles[shared].view(np.int64)), "id": pa.array(ids[order][shared]), "n": pa.array(sizes[order][shared])})

    dealt = sets.select("id", "n", "rare").mapInArrow(deal, "part int, shingles binary, ids binary, sizes binary, shared binary")
    spread = F.when(F.col("part") < 0, -1 - F.pmod(F.monotonically_increasing_id(), F.lit(parts))).otherwise(F.col("part"))
    return dealt.repartition(parts, spread).mapInArrow(gather, "shingle long, id long, n long")


def search_lists(lists: list[np.ndarray], needed: int) -> list[int]:
    """The ids that occur in at least ``needed`` of the ascending ``lists``.

    The longest lists, up to ``needed - 1`` of them, aren't read through: an id
    must also occur in the others. Those are merged by sorting, and what occurs
    in them often enough is looked up in the long ones by binary search.
    """
    lists = sorted(lists, key=len)
    long = 0
    # A list is worth a look-up rather than a merge once it is much longer.
    while long < needed - 1 and len(lists[-1 - long]) > 8 * (1 + len(lists[0])):
        long += 1
    short, long_lists = lists[: len(lists) - long], lists[len(lists) - long :]
    found, count = np.unique(np.concatenate(short), return_counts=True)
    for k, entries in enumerate([*long_lists, None]):
        likely = count + len(long_lists) - k >= needed
        found, count = found[likely], count[likely]
        if entries is None or not len(found):
            break
        count = count + (entries[np.minimum(np.searchsorted(entries, found), len(entries) - 1)] == found)
    return found.tolist()


def _search(queries: DataFrame) -> DataFrame:
    """(a, b): the partners that each query finds in its lists.

    The rows of a query stand together: its size, its group, how many lists it
    leaves out, and for each other list one row or more with the ids, sizes and
    groups in it. Every list that a pair shares is searched by at least one of the two,
    so one of them meets the other in half of these lists or more.
    """

    def partners(rows: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
        """The partners of whole queries, of which one begins at each of ``starts``."""
        query, n, own, skipped = (rows.column(c).to_numpy() for c in ("query", "size", "own", "skipped"))
        ids, size, group = (rows.column(c).flatten().to_numpy() for c in ("ids", "sizes", "groups"))
        lists = np.diff(np.append(starts, rows.num_rows))
        row = np.repeat(np.arange(rows.num_rows), rows.column("ids").value_lengths().to_numpy())
        # What can't be a partner goes before anything is counted.
        n = n[row]
        fits = (group != own[row]) & (ids != query[row]) & (WHOLE * np.minimum(n, size) >= PART * np.maximum(n, size))
        ids, size, n, row = ids[fits], size[fits], n[fits], row[fits]
        shared = needed_overlap(n, size)
        # Beyond the rare elements of one of the two, the rest of that one can meet.
        least = np.maximum(1, np.minimum(shared - n + rare_length(n), shared - size + rare_length(size)))
        least = np.maximum(-(-least // 2), least - skipped[row])
        fits = least <= np.repeat(lists, lists)[row]
        ids, least, row = ids[fits], least[fits], row[fits]

        a, b = [], []
        bounds = np.searchsorted(row, np.append(starts, rows.num_rows))
        for first, start, end in zip(starts, bounds[:-1], bounds[1:], strict=True):
            if start == end:
                continue
            own_ids, own_least = ids[start:end], least[start:end]
            kept = [np.sort(x) for x in np.split(own_ids, np.flatnonzero(np.diff(row[start:end])) + 1)]
            lowest = int(own_least.min())
            if lowest > len(kept):
                continue
            found = np.array(search_lists(kept, lowest), np.int64)
            if len(found) and own_least.max() > lowest:
                order = np.lexsort((own_least, own_ids))
                own_ids, own_least = own_ids[order], own_least[order]
                at = np.searchsorted(own_ids, found)
                found = found[np.searchsorted(own_ids, found, "right") - at >= own_least[at]]
            a.append(np.full(len(found), query[first]))
            b.append(found)
        none = [np.zeros(0, np.int64)]
        return pa.record_batch({"a": pa.array(np.concatenate(a or none)), "b": pa.array(np.concatenate(b or none))})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            rows = held if batch is None else batch if held is None else pa.concat_batches([held, batch])
            if rows is None or not rows.num_rows:
                continue
            new = np.ones(rows.num_rows, dtype=bool)
            new[1:] = np.any([np.diff(rows.column(c).to_numpy()) != 0 for c in ("query", "size", "part")], axis=0)
            starts = np.append(np.flatnonzero(new), rows.num_rows)
            if batch is not None:  # the last query may go on in the next batch
                held, starts = rows.slice(starts[-2]), starts[:-1]
            entries = np.append(0, np.cumsum(rows.column("ids").value_lengths().to_numpy()))[starts]
            first = 0
            while first < len(starts) - 1:
                last = max(first + 1, int(np.searchsorted(entries, entries[first] + SEARCHED_ENTRIES, "right")) - 1)
                yield partners(rows.slice(starts[first], starts[last] - starts[first]), starts[first:last] - starts[first])
                first = last

    return queries.repartition("query", "part").sortWithinPartitions("query", "size", "part").mapInArrow(search, "a long, b long")


def _may_meet() -> Column:
    """Whether a query of ``size``, which has ``searched`` lists to search, can find
    a partner of a size from ``low`` to ``high``. Asked before lists are copied.

    The overlap that is needed rises with the partner's size up to the query's
    own and falls from there, so it is lowest at one of the ends.
    """
    size = F.col("size")
    rounded = lambda x: F.ceil(x).cast("long")
    rare = lambda n: n - rounded(n * PART / WHOLE) + 1

    def needed(other: Column) -> Column:
        shared = rounded((size + other) * PART / (PART + WHOLE))
        least = F.least(shared - size + rare(size), shared - other + rare(other))
        return F.greatest(rounded(least / 2), least - F.col("skipped")) - 2  # for what rounding adds in between

    smallest, largest = F.greatest("low", rounded(size * PART / WHOLE)), F.least("high", F.floor(size * WHOLE / PART))
    return (smallest <= largest) & (F.least(needed(smallest), needed(largest)) <= F.col("searched"))


_KEPT_BYTES = 5


def _texts_as_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, elements) of the documents in ``ids``, and of few others."""
    wanted = documents.sparkSession.sparkContext.broadcast(key_bitmap(ids.select(F.xxhash64("id"))))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_bitmap(wanted.value, batch.column(2).to_numpy())))
            for first, shingles, at in shingle_sets(batch.column(1)):
                packed = shingles.view(np.uint8).reshape(-1, 8)[:, 8 - _KEPT_BYTES :]
                yield pa.record_batch({
                    "id": batch.column(0).slice(first, len(at) - 1),
                    "elements": pa.array([packed[s:e].tobytes() for s, e in zip(at[:-1], at[1:], strict=True)], pa.binary()),
                })

    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    return texts.withColumn("hash", F.xxhash64("id")).mapInArrow(of, "id long, elements binary")


def _unpack(elements: bytes) -> np.ndarray:
    out = np.zeros((len(elements) // _KEPT_BYTES, 8), dtype=np.uint8)
    out[:, :_KEPT_BYTES] = np.frombuffer(elements, np.uint8).reshape(-1, _KEPT_BYTES)
    return out.view(np.uint64).ravel()


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are as similar as asked for."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            last, left = None, None
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                one, other = one.as_py(), other.as_py()
                if one != last:
                    last, left = one, _unpack(one)
                right = _unpack(other)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(WHOLE * shared >= PART * (len(left) + len(right) - shared) and shared > 0)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    both = (
        pairs.join(sets.select(F.col("id").alias("b"), F.col("elements").alias("right")), "b")
        .join(sets.select(F.col("id").alias("a"), F.col("elements").alias("left")), "a")
    )
    return both.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id for every row of ``documents``.

    Two documents link when their sets of distinct 5-word shingles have a
    Jaccard similarity of at least 0.75; ``component_id`` is the smallest
    doc_id that links lead to, itself included. A text of fewer than five
    words has its whole sequence as one shingle. A text that is null or has no
    words has an empty set and links with nothing. Rows with the same doc_id
    are one document with several texts: a link of one is a link of all. A row
    without doc_id links with nothing and has no component. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    staging = Staging(spark, "near-duplicates")
    sets = staging.table(_sets(documents, _frequency_sketch(documents)), "sets")
    classes = (
        sets.where("doc_id is not null and n_shingles > 0")
        .groupBy("print").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("rare").alias("rare"))
    )
    lists = staging.table(_inverted_lists(classes), "lists")

    elements = staging.table(_texts_as_sets(documents, lists.select("id").distinct()), "elements")
    first = lists.groupBy("shingle").agg(F.min("id").alias("a"))
    closest = (
        lists.select("shingle", F.col("id").alias("b")).join(first, "shingle").where("a != b")
        .groupBy("a", "b").agg(F.count("*").alias("shared"))
        .groupBy("b").agg(F.max_by("a", F.struct("shared", -F.col("a"))).alias("a"))
    )
    near = staging.table(_links(closest.select("a", "b"), elements), "near")
    groups = connected_components(near, staging, "groups")

    lists = staging.table(
        lists.join(groups, "id", "left").select("shingle", "id", "n", F.coalesce("component", "id").alias("own")), "grouped")
    counts = lists.groupBy("shingle", "own").agg(F.count("*").alias("entries"))
    open_lists = counts.groupBy("shingle").agg(
        F.max_by("own", F.struct("entries", "own")).alias("largest"), F.count("*").alias("groups"), F.sum("entries").alias("entries"),
    ).where("groups > 1")
    open_lists = staging.table(open_lists, "open")
    longest = open_lists.agg(F.max("entries")).first()[0] or 0
    part = F.pmod(F.xxhash64("id"), F.lit(-(-longest // LIST_PART) or 1)).alias("part")
    entries = lists.join(open_lists, "shingle")
    level = F.floor(F.log2("n") * SIZE_LEVELS)
    packed = entries.groupBy("shingle", part, level).agg(F.collect_list(F.struct("id", "n", "own")).alias("l"), F.min("n").alias("low"), F.max("n").alias("high"))
    in_largest = F.col("own") == F.col("largest")
    lists_of = entries.groupBy(F.col("id").alias("query")).agg(F.count_if(in_largest).alias("skipped"), F.count_if(~in_largest).alias("searched"))
    queries = (
        entries.where(~in_largest).select("shingle", F.col("id").alias("query"), F.col("n").alias("size"), "own")
        .join(lists_of, "query").join(packed, "shingle").where(_may_meet())
        .select("query", "size", "own", "skipped", "part", F.col("l.id").alias("ids"), F.col("l.n").alias("sizes"), F.col("l.own").alias("groups"))
    )
    found = _search(queries).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = near.unionByName(_links(staging.table(found, "found"), elements))

    equal = sets.where("doc_id is not null and n_shingles > 0").select("print", "doc_id").join(classes.select("print", "id"), "print").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    components = connected_components(staging.table(links.unionByName(equal), "links"), staging, "components")
    return sets.join(components, sets["doc_id"] == components["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` without near copies: of each group the smallest doc_id
    stays, with all its columns. Rows without doc_id stay."""
    copies = near_duplicates(documents).where("component_id != doc_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``near_duplicates`` of the documents table in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
