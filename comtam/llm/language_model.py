"""Log-probabilities of whole texts under an n-gram model of their letters.

A text counts as its lower-case words with one space between them and an end
mark. The model gives each byte's probability after up to ORDER - 1 bytes before it,
so it also knows words that it hasn't seen. Every n-gram counts, however rare.

N-grams of up to three bytes are few in any corpus. The longer ones lie in tries,
each for a share of the three-byte contexts, which Spark tasks build and write to
the shared folder. In a trie, a context's node is a number; longer contexts and
the bytes that follow it have the keys ``number * 256 + byte``, which ascend.
They are kept in Elias-Fano form, and a look-up searches only among the
successors of one context. Smoothed probabilities and back-off weights take two
bytes each. All levels are flat arrays that are read where they lie in the file's
bytes.

Texts are packed into chunks. Each chunk asks for its different n-grams once; the
tries answer them one chunk at a time.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comtam.llm.byte_bpe import join_slices
from comtam.llm.chunks import answer_chunks, chunk_keys, pack, unpack
from comtam.llm.staging import Staging
from comtam.llm.words import _LOWER, utf8_pieces, word_hashes, word_spans

ORDER = 6
SPACE, END = 32, 10
# Bytes of a chunk, bytes learned from for each trie, and chunks that one copy of a trie answers.
CHUNK_BYTES = 3 << 20
TRIE_BYTES = 1 << 25
CHUNKS_PER_COPY = 1 << 13
_HELD_GRAMS = 1 << 21
_STEP = 1 / 3000  # of stored base-10 logarithms; 65535 of them reach down to -21.8


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The model's bytes of consecutive texts, and where each text's start.

    Each text begins with ORDER - 1 bytes of context: zeros and an end mark.
    """
    starts, ends = word_spans(data, offsets)
    first = np.searchsorted(starts, offsets)
    words = np.diff(first)
    size = np.where(words > 0, 0, 1) + np.add.reduceat(np.append(ends - starts + 1, 0), first[:-1]) * (words > 0)
    at = np.concatenate([[0], np.cumsum(size + ORDER - 1)])
    out = np.zeros(at[-1], dtype=np.uint8)
    out[at[:-1] + ORDER - 2] = END
    length = ends - starts
    text = np.repeat(np.arange(len(words)), words)
    before = np.cumsum(length + 1) - length - 1
    place = before - before[np.minimum(first[text], len(before) - 1)] + at[text] + ORDER - 1 if len(starts) else before
    index = np.arange(length.sum()) + np.repeat(place - np.cumsum(length) + length, length)
    spans = np.stack([starts, ends], axis=1).ravel()
    own = _LOWER[join_slices(data, np.append(spans, spans[-1:]), 2 * np.arange(len(starts)))]
    out[index] = np.maximum(own, 1)
    out[place + length] = SPACE
    out[at[1:] - 1] = END
    return out, at


def _grams(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The ORDER bytes up to each predicted byte, the last one lowest."""
    code = text.astype(np.uint64)
    for k in range(1, ORDER):
        code[k:] |= text[:-k].astype(np.uint64) << np.uint64(8 * k)
    predicted = np.ones(len(text), dtype=bool)
    predicted[(at[:-1, None] + np.arange(ORDER - 1)).ravel()] = False
    return code[predicted]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _stored(logs: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-logs / _STEP), 0, 65535).astype(np.uint16)


def _low_bytes(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & np.uint64((1 << 8 * length) - 1)


class ShortGrams:
    """Smoothed probabilities after contexts of up to two bytes, from the counts
    of three-byte sequences. At most 2**24 of these exist."""

    def __init__(self, triples: np.ndarray, counts: np.ndarray):
        single = np.bincount((triples & 255).astype(np.int64), counts, minlength=256)
        pairs = np.bincount((triples & 65535).astype(np.int64), counts, minlength=1 << 16).reshape(256, 256)
        seen, kinds = pairs.sum(axis=1, keepdims=True), (pairs > 0).sum(axis=1, keepdims=True)
        single = (single + 1) / (single.sum() + 256)
        self.pairs = np.where(seen > 0, (pairs + kinds * single) / np.maximum(seen + kinds, 1), single).ravel()
        # A context that reaches back before the text is no longer than the one before it.
        whole = triples >> 16 > 0
        self.triples, counts = triples[whole], counts[whole]
        context = (self.triples >> 8).astype(np.int64)
        seen, kinds = np.bincount(context, counts, minlength=1 << 16), np.bincount(context, minlength=1 << 16)
        self.weights = np.where(seen > 0, kinds / np.maximum(seen + kinds, 1), 1.0)
        self.chances = counts / (seen + kinds)[context] + self.weights[context] * self.pairs[(self.triples & 65535).astype(np.int64)]

    def chance(self, triples: np.ndarray) -> np.ndarray:
        out = self.weights[(triples >> 8).astype(np.int64)] * self.pairs[(triples & 65535).astype(np.int64)]
        if len(self.triples):
            at = np.minimum(np.searchsorted(self.triples, triples), len(self.triples) - 1)
            out = np.where(self.triples[at] == triples, self.chances[at], out)
        return out


class AscendingKeys:
    """Elias-Fano form of ascending numbers: the low bits of each as they are,
    and the high bits in unary, as one bit for each number and one for each step."""

    def __init__(self, low: int, lows: np.ndarray, highs: np.ndarray):
        self.low, self.lows, self.highs = low, lows, highs
        steps = np.flatnonzero(np.unpackbits(highs, bitorder="little") == 0)
        self.begins = np.append(0, steps - np.arange(len(steps)))

    @staticmethod
    def pack(keys: np.ndarray, limit: int) -> list[np.ndarray]:
        low = max(0, int(limit // max(1, len(keys))).bit_length() - 1)
        high = (keys >> low).astype(np.int64)
        bits = np.zeros(len(keys) + (limit >> low) + 1, dtype=np.uint8)
        bits[high + np.arange(len(keys))] = 1
        lows = (keys & ((1 << low) - 1)).astype(np.uint8 if low <= 8 else np.uint32)
        # Padding counts as numbers, which no key reaches.
        return [np.array([low]), lows, np.packbits(np.append(bits, np.ones(-len(bits) % 8, np.uint8)), bitorder="little")]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        high, low = keys >> self.low, keys & ((1 << self.low) - 1)
        at, end = self.begins[high], self.begins[high + 1]
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.flatnonzero(at < end)
        at, end, low = at[left], end[left], low[left]
        while len(left):
            stored = self.lows[at]
            hit = stored == low
            found[left[hit]] = at[hit]
            at = at + 1
            more = (stored < low) & (at < end)
            left, at, end, low = left[more], at[more], end[more], low[more]
        return found


def _pack_arrays(arrays: list[np.ndarray]) -> bytes:
    out = [struct.pack("<q", len(arrays))]
    for x in arrays:
        raw = x.tobytes()
        out += [struct.pack("<8sq", x.dtype.str.encode(), len(raw)), raw, b"\0" * (-len(raw) % 8)]
    return b"".join(out)


def _arrays_in(data: bytes) -> list[np.ndarray]:
    """The arrays as views of ``data``."""
    (count,), at, out = struct.unpack_from("<q", data), 8, []
    for _ in range(count):
        kind, size = struct.unpack_from("<8sq", data, at)
        kind = np.dtype(kind.rstrip(b"\0").decode())
        out.append(np.frombuffer(data, kind, size // kind.itemsize, at + 16))
        at += 16 + size + -size % 8
    return out


@dataclass
class _Level:
    """Contexts of one length and what follows them."""

    contexts: AscendingKeys
    weights: np.ndarray
    followers: AscendingKeys
    logs: np.ndarray


class ContextTrie:
    """N-grams of four bytes and more, for some of the three-byte contexts."""

    def __init__(self, data: bytes):
        arrays = iter(_arrays_in(data))
        keys = lambda: AscendingKeys(int(next(arrays)[0]), next(arrays), next(arrays))
        self.levels = [_Level(keys(), next(arrays), keys(), next(arrays)) for _ in range(3, ORDER)]

    @staticmethod
    def pack(grams: np.ndarray, counts: np.ndarray, short: ShortGrams) -> bytes:
        """Witten-Bell smoothing: a context falls back as often as it has shown a
        new byte. All n-grams with one of the trie's contexts must be given."""
        out, contexts, limit = [], None, 1 << 24
        shorter, chance = _summed(_low_bytes(grams, 3), counts)[0], None
        chance = short.chance(shorter)
        for length in range(3, ORDER):
            own, seen = _summed(_low_bytes(grams, length + 1), counts)
            fallen = chance[np.searchsorted(shorter, _low_bytes(own, length))]
            there = own >> np.uint64(8 * length) > 0
            context = own >> np.uint64(8)
            every, place = np.unique(context[there], return_inverse=True)
            total, kinds = np.bincount(place, seen[there], minlength=len(every)), np.bincount(place, minlength=len(every))
            chance = fallen.copy()
            chance[there] = (seen[there] + kinds[place] * fallen[there]) / (total + kinds)[place]
            # Number the contexts by the one that is a byte shorter, then by that byte.
            if contexts is None:
                key = every.astype(np.int64)
            else:
                parents, numbers = contexts
                key = numbers[np.searchsorted(parents, _low_bytes(every, length - 1))] << 8 | (every >> np.uint64(8 * length - 8)).astype(np.int64)
            order = np.argsort(key)
            number = np.empty(len(every), np.int64)
            number[order] = np.arange(len(every))
            follower = number[place] << 8 | (own[there] & np.uint64(255)).astype(np.int64)
            by = np.argsort(follower)
            out += [
                *AscendingKeys.pack(key[order], limit), _stored(np.log10(kinds / (total + kinds)))[order],
                *AscendingKeys.pack(follower[by], len(every) << 8), _stored(np.log10(chance[there]))[by],
            ]
            contexts, limit, shorter = (every, number), len(every) << 8, own
        return _pack_arrays(out)

    def logs(self, grams: np.ndarray, short: ShortGrams) -> np.ndarray:
        """The stored logarithm of the probability of each n-gram's last byte."""
        log = _stored(np.log10(short.chance(_low_bytes(grams, 3)))).astype(np.int32)
        rest, node = np.arange(len(grams)), (grams >> np.uint64(8) & np.uint64(0xFFFFFF)).astype(np.int64)
        last = (grams & np.uint64(255)).astype(np.int64)
        for length, level in enumerate(self.levels, 3):
            if length > 3:
                node = node << 8 | (grams[rest] >> np.uint64(8 * length) & np.uint64(255)).astype(np.int64)
            node = level.contexts.find(node)
            rest, node = rest[node >= 0], node[node >= 0]
            if not len(rest):
                break
            at = level.followers.find(node << 8 | last[rest])
            log[rest] = np.where(at >= 0, level.logs[at], log[rest] + level.weights[node])
        return np.minimum(log, 65535).astype(np.uint16)


def _chunks(texts: DataFrame) -> DataFrame:
    """Some megabytes of texts in each row, with the hashes of their different
    words as keys, which add how often they occur in texts that are learned from."""

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
        for batch in batches:
            for first, data, offsets in utf8_pieces(batch.column(1), CHUNK_BYTES):
                words, at = word_hashes(data, offsets)
                rows = batch.slice(first, len(at) - 1)
                learned = ~rows.column(2).to_numpy(zero_copy_only=False)
                keys, amounts = _summed(words.view(np.int64), np.repeat(learned.astype(np.int64), np.diff(at)))
                yield pa.record_batch({
                    "doc_id": whole(rows.column(0)), "held_out": whole(rows.column(2)),
                    **{name: pa.array([pack(x)], pa.binary()) for name, x in (("data", data), ("offsets", offsets.astype(np.int64)), ("keys", keys), ("amounts", amounts))},
                    "learned_bytes": pa.array([int(np.diff(offsets)[learned].sum())]),
                })

    fields = "doc_id array<long>, held_out array<boolean>, data binary, offsets binary, keys binary, amounts binary, learned_bytes long"
    return texts.mapInArrow(pack_texts, fields).withColumn("chunk", F.monotonically_increasing_id())


def _chunk_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram of each predicted byte, and the place of its text in the chunk."""
    text, at = letters(data, offsets)
    return _grams(text, at), np.repeat(np.arange(len(at) - 1), np.diff(at) - ORDER + 1)


def _by_trie(grams: np.ndarray, tries: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the n-grams by trie, and where each trie's start in it."""
    mixed = (grams >> np.uint64(8) & np.uint64(0xFFFFFF)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    trie = (mixed % np.uint64(tries)).astype(np.uint16 if tries < 65536 else np.uint32)
    order = np.argsort(trie, kind="stable")
    return order, np.searchsorted(trie[order], np.arange(tries + 1))


def _learned_grams(chunks: DataFrame, tries: int) -> DataFrame:
    """(trie, grams, counts): n-grams of the texts that are learned from, added up
    within each task as far as they fit in memory."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def dealt() -> pa.RecordBatch:
            order, at = _by_trie(keys, tries)
            used = np.flatnonzero(np.diff(at))
            own, n = keys[order], counts[order]
            return pa.record_batch({
                "trie": pa.array(used, pa.int32()), "grams": pa.array([pack(own[at[k] : at[k + 1]]) for k in used], pa.binary()),
                "counts": pa.array([pack(n[at[k] : at[k + 1]]) for k in used], pa.binary()),
            })

        for batch in batches:
            for data, offsets, held_out in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                grams, of = _chunk_grams(unpack(data, np.uint8), unpack(offsets, np.int64))
                grams = np.sort(grams[~np.array(held_out, bool)[of]])
                first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
                keys, counts = _summed(np.concatenate([keys, grams[first]]), np.concatenate([counts, np.diff(np.append(first, len(grams)))]))
                if len(keys) > _HELD_GRAMS:
                    yield dealt()
                    keys, counts = keys[:0], counts[:0]
        yield dealt()

    return chunks.select("data", "offsets", "held_out").mapInArrow(count, "trie int, grams binary, counts binary")


def _short_grams(learned: DataFrame) -> ShortGrams:
    """The counts of three-byte sequences, of which a corpus has at most 2**24."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                triples, n = _summed(_low_bytes(unpack(grams, np.uint64), 3), unpack(counts, np.int64))
                yield pa.record_batch({"triple": pa.array(triples.astype(np.int64)), "n": pa.array(n)})

    found = learned.select("grams", "counts").mapInArrow(shorten, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    triples, counts = (found[c].to_numpy() for c in ("triple", "n"))
    order = np.argsort(triples)
    return ShortGrams(triples[order].astype(np.uint64), counts[order])


def _letter_answers(chunks: DataFrame, staging: Staging) -> tuple[DataFrame, int]:
    """(chunk, logs): for each chunk the logarithms of its n-grams by trie, and
    how many tries there are."""
    spark = chunks.sparkSession
    learned_bytes, n_chunks = chunks.agg(F.sum("learned_bytes"), F.count("*")).first()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tries, copies = max(parts, (learned_bytes or 0) // TRIE_BYTES), n_chunks // CHUNKS_PER_COPY + 1
    learned = staging.table(_learned_grams(chunks, tries), "grams")
    short = spark.sparkContext.broadcast(_short_grams(learned))

    def build(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts, new = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

        def settle() -> None:
            nonlocal grams, counts
            grams, counts = _summed(np.concatenate([grams, *(x[0] for x in new)]), np.concatenate([counts, *(x[1] for x in new)]))
            new.clear()

        for batch in batches:
            for k in range(len(batch)):
                new.append(tuple(unpack(batch.column(c)[k].as_py(), kind) for c, kind in (("grams", np.uint64), ("counts", np.int64))))
                if sum(len(x[0]) for x in new) > _HELD_GRAMS:
                    settle()
        settle()
        yield pa.record_batch({"trie": pa.array([key[0].as_py()], pa.int32()), "data": pa.array([ContextTrie.pack(grams, counts, short.value)], pa.binary())})

    built = staging.table(learned.groupBy("trie").applyInArrow(build, "trie int, data binary"), "tries")
    staging.drop("grams")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, text, offsets in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                grams = np.unique(_chunk_grams(unpack(text, np.uint8), unpack(offsets, np.int64))[0])
                order, at = _by_trie(grams, tries)
                grams, used = grams[order], np.flatnonzero(np.diff(at))
                yield pa.record_batch({
                    "trie": pa.array(used, pa.int32()), "copy": pa.array(np.full(len(used), chunk % copies), pa.int32()), "chunk": pa.array(np.full(len(used), chunk)),
                    "data": pa.array([pack(grams[at[k] : at[k + 1]]) for k in used], pa.binary()),
                })

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, trie = None, None
        for batch in batches:
            for number, _, chunk, data in (tuple(c[k].as_py() for c in batch.columns) for k in range(len(batch))):
                if chunk < 0:
                    own, trie = number, ContextTrie(data)
                    continue
                known = trie if own == number else _EMPTY
                yield pa.record_batch({"chunk": pa.array([chunk]), "trie": pa.array([number], pa.int32()), "logs": pa.array([pack(known.logs(unpack(data, np.uint64), short.value))], pa.binary())})

    asked = chunks.select("chunk", "data", "offsets").mapInArrow(ask, "trie int, copy int, chunk long, data binary")
    copied = built.select("trie", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"), F.lit(-1).cast("long").alias("chunk"), "data")
    # Each copy of a trie comes before the chunks that ask it.
    both = copied.unionByName(asked).repartition("trie", "copy").sortWithinPartitions("trie", "copy", "chunk")
    answers = both.mapInArrow(answer, "chunk long, trie int, logs binary")
    return answers.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("trie", "logs")))["logs"].alias("logs")), tries


_EMPTY = ContextTrie(ContextTrie.pack(np.zeros(0, np.uint64), np.zeros(0, np.int64), ShortGrams(np.zeros(0, np.uint64), np.zeros(0, np.int64))))


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score
    of every text; the rows that aren't ``held_out`` are learned from.

    Tokens are words and one end for each text. ``base_score`` is the text's
    log10 probability by word counts plus one, ``score`` that of the letter
    model. A null text is empty and has only its end. Every row is a text of its
    own, and repeated ones are learned from each time. If nothing is learned,
    ``score`` is that of bytes which are all equally likely.
    """
    staging = Staging(documents.sparkSession, "text-scores")
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    chunks = staging.table(_chunks(texts), "chunks")
    words = chunk_keys(chunks)
    counts = staging.table(words.groupBy("key").agg(F.sum("n").alias("n")), "words")
    train_words, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    ends = texts.where(~F.col("held_out")).count()
    total, vocabulary = train_words + ends, different + (ends > 0)
    scale = np.log10(total + vocabulary + 1)
    logs, tries = _letter_answers(chunks, staging)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                one = batch.slice(k, 1)
                data, offsets = unpack(one.column("data")[0].as_py(), np.uint8), unpack(one.column("offsets")[0].as_py(), np.int64)
                grams, text = _chunk_grams(data, offsets)
                order = np.argsort(grams)
                grams = grams[order]
                new = np.append(True, grams[1:] != grams[:-1])
                log = np.zeros(int(new.sum()), dtype=np.uint16)
                log[_by_trie(grams[new], tries)[0]] = np.concatenate([unpack(x, np.uint16) for x in one.column("logs")[0].as_py()])
                words, at = word_hashes(data, offsets)
                n_words = np.diff(at)
                answers = one.column("answers").flatten()
                if len(answers):
                    keys, n = (answers.field(c).to_numpy() for c in ("key", "n"))
                    order_of_keys = np.argsort(keys)
                    words = n[order_of_keys[np.searchsorted(keys, words.view(np.int64), sorter=order_of_keys)]]
                doc = np.repeat(np.arange(len(n_words)), n_words)
                add = lambda values: np.bincount(doc, values, minlength=len(n_words))
                yield pa.record_batch({
                    "doc_id": one.column("doc_id").flatten(), "held_out": one.column("held_out").flatten(), "n_tokens": pa.array(n_words + 1),
                    "n_known": pa.array(add(words > 0).astype(np.int64) + int(ends > 0)), "train_tokens": pa.array(np.full(len(n_words), total)),
                    "base_score": pa.array(add(np.log10(words + 1.0)) + np.log10(ends + 1) - (n_words + 1) * scale),
                    "score": pa.array(-np.bincount(text[order], log[np.cumsum(new) - 1], minlength=len(n_words)) * _STEP),
                })

    asked = chunks.drop("keys", "amounts", "learned_bytes").join(logs, "chunk").join(answer_chunks(words, counts), "chunk", "left")
    return asked.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``score_texts`` for the documents in ``folder``; a seventh of them, by a
    checksum of doc_id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), held_out)
