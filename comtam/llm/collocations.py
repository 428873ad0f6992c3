"""Phrases whose words occur together more often than apart.

A suffix array of all texts would count every phrase, but it is never built
whole. The corpus is partitioned by how its suffixes begin:

1. Words and pairs of neighbours are counted. A suffix matters only as far as
   its pairs are frequent, so it is cut off at the first rare pair, at the end of
   its piece of text, or after ``WORDS`` words.
2. Suffixes that begin with the same pair go to one group. Groups are packed to
   a number of suffixes that fits in memory; a pair with more than that is
   divided by the words that follow it.
3. Each group sorts its suffixes into a tree of its own. The count of a phrase
   is the sum of the leaves below its node.

Groups don't depend on each other, and the trees of all of them hold every
phrase that is frequent enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comtam.llm.byte_bpe import join_slices
from comtam.llm.staging import Staging, in_bitmap, key_bitmap
from comtam.llm.words import _LOWER, mix, runs_within, span_hashes, utf8_pieces

WORDS = 5
GROUP_SUFFIXES = 2_000_000
NO_LANGUAGE = "und"
_SLOT_BITS = 16

_BREAKS = np.zeros(256, dtype=np.int64)
_BREAKS[[*b".,;:!?", *range(10, 14)]] = 1
_IN_WORD = np.ones(256, dtype=np.int8)
_IN_WORD[[9, 32, *np.flatnonzero(_BREAKS)]] = 0
_NEXT = np.uint64(0xA0761D6478BD642F)


class _Words:
    """The words of some texts: hashes, whether the next word follows in the
    same piece, and which of ``langs`` each word's text has."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lang: pa.DictionaryArray):
        self.data = _LOWER[data]
        self.starts, self.ends = runs_within(data, offsets, _IN_WORD)
        self.hashes = span_hashes(data, self.starts, self.ends)
        text = np.searchsorted(offsets, self.starts, side="right") - 1
        self.langs = lang.dictionary
        self.lang = lang.indices.to_numpy()[text]
        breaks = np.append(0, np.cumsum(_BREAKS[data]))
        self.joined = (text[1:] == text[:-1]) & (breaks[self.starts[1:]] == breaks[self.ends[:-1]])
        seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.langs.to_pylist()], np.uint64)
        self.seeds = seeds[self.lang]

    def pairs(self) -> np.ndarray:
        """A hash of each word, the next one and the language."""
        return mix(mix(self.hashes[:-1] + self.seeds[:-1]) * _NEXT + self.hashes[1:])

    def texts(self, picks: np.ndarray) -> pa.Array:
        """The words with these numbers as strings."""
        spans = np.stack([self.starts, self.ends], axis=1).ravel()
        raw = join_slices(self.data, np.append(spans, spans[-1:]), 2 * picks)
        offsets = np.append(0, np.cumsum((self.ends - self.starts)[picks])).astype(np.int32)
        return pa.StringArray.from_buffers(len(picks), pa.py_buffer(offsets), pa.py_buffer(raw))


def _words_of(batch: pa.RecordBatch) -> Iterator[_Words]:
    lang = batch.column(1).fill_null(NO_LANGUAGE).dictionary_encode()
    for first, data, offsets in utf8_pieces(batch.column(0)):
        words = _Words(data, offsets, lang.slice(first, len(offsets) - 1))
        if len(words.starts):
            yield words


def _starts_of_runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the sorted ``keys`` begins."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _count_beginnings(texts: DataFrame) -> DataFrame:
    """(lang, word, hash, n): how often each word occurs in each language. Rows
    without a word count pairs; those with an empty one count all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _words_of(batch):
                order = np.lexsort((words.hashes, words.lang))
                first = _starts_of_runs(words.hashes[order], words.lang[order])
                picks = order[first]
                yield pa.record_batch({
                    "lang": words.langs.take(pa.array(words.lang[picks])), "word": words.texts(picks),
                    "hash": pa.array(words.hashes[picks].view(np.int64)), "n": pa.array(np.diff(np.append(first, len(order)))),
                })
                langs, each = np.unique(words.lang, return_counts=True)
                yield pa.record_batch({"lang": words.langs.take(pa.array(langs)), "word": pa.array([""] * len(langs)), "hash": pa.array([0] * len(langs)), "n": pa.array(each)})
                pairs = np.sort(words.pairs()[words.joined])
                first = _starts_of_runs(pairs)
                yield pa.record_batch({
                    "lang": pa.nulls(len(first), pa.string()), "word": pa.nulls(len(first), pa.string()),
                    "hash": pa.array(pairs[first].view(np.int64)), "n": pa.array(np.diff(np.append(first, len(pairs)))),
                })

    counted = texts.mapInArrow(count, "lang string, word string, hash long, n long")
    return counted.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


def _pack_groups(pairs: DataFrame, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For each range of pair hashes, its group and over how many groups it is
    divided. A group gets about ``room`` suffixes; those of a divided range have
    negative numbers, as they hold only a part of their phrases."""
    slot = F.shiftrightunsigned("hash", 64 - _SLOT_BITS).alias("slot")
    sizes = np.zeros(1 << _SLOT_BITS, dtype=np.int64)
    for row in pairs.groupBy(slot).agg(F.sum("n").alias("n")).collect():
        sizes[row["slot"]] = row["n"]
    room = max(1, min(room, int(sizes.sum()) // int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    group, parts = np.zeros(len(sizes), dtype=np.int32), np.ones(len(sizes), dtype=np.int32)
    last, filled = 0, 0
    for slot in np.flatnonzero(sizes).tolist():
        if filled and filled + sizes[slot] > room:
            last, filled = last + 1, 0
        group[slot], parts[slot] = last, -(-sizes[slot] // room)
        if parts[slot] > 1:
            group[slot] = -last - int(parts[slot])
        last, filled = last + int(parts[slot]) - 1, filled + int(sizes[slot])
    return group, parts


_SUFFIX = [f"w{k}" for k in range(1, WORDS + 1)]


def _suffixes(texts: DataFrame, frequent_pairs: DataFrame, room: int) -> DataFrame:
    """(group, lang, w1.., n): the different suffixes of two frequent words or
    more, as hashes of their words; zeros stand where a suffix is cut off."""
    shared = texts.sparkSession.sparkContext.broadcast((key_bitmap(frequent_pairs.select("hash")), *_pack_groups(frequent_pairs, room)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, group_of, parts_of = shared.value
        for batch in batches:
            for words in _words_of(batch):
                pairs = words.pairs()
                goes_on = np.append(words.joined & in_bitmap(bitmap, pairs.view(np.int64)), np.zeros(WORDS, bool))
                at = np.flatnonzero(goes_on[: len(pairs)])
                suffix, whole, there = np.zeros((WORDS, len(at)), np.uint64), words.seeds[at], np.ones(len(at), bool)
                for k in range(WORDS):
                    suffix[k][there] = words.hashes[at[there] + k]
                    whole = mix(whole * _NEXT + suffix[k])
                    there &= goes_on[at + k]
                order = np.argsort(whole)
                first = _starts_of_runs(whole[order])
                picks = order[first]
                slot = (pairs[at[picks]] >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
                yield pa.record_batch({
                    "group": pa.array(group_of[slot] + (whole[picks] % parts_of[slot].astype(np.uint64)).astype(np.int32)),
                    "lang": words.langs.take(pa.array(words.lang[at[picks]])),
                    **{name: pa.array(suffix[k][picks].view(np.int64)) for k, name in enumerate(_SUFFIX)},
                    "n": pa.array(np.diff(np.append(first, len(order)))),
                })

    return texts.mapInArrow(cut, f"group int, lang string, {', '.join(f'{x} long' for x in _SUFFIX)}, n long")


def _read_trees(suffixes: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, n) of the nodes of two words or more in the trees of all
    groups; a phrase is an array of the hashes of its words. Of groups that hold
    whole phrases, those that occur less than ``least`` times are left out."""

    def grow(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs: dict[str, int] = {}
        held: list[np.ndarray] = []

        def leaves() -> np.ndarray:
            """The different suffixes in order, one in each column, with their counts last."""
            every = np.concatenate(held, axis=1)
            every = every[:, np.lexsort(every[WORDS::-1])]
            first = _starts_of_runs(*every[: WORDS + 1])
            return np.vstack([every[: WORDS + 1, first], np.add.reduceat(every[WORDS + 1], first)])

        for batch in batches:
            lang = batch.column("lang").dictionary_encode()
            codes = np.array([langs.setdefault(x, len(langs)) for x in lang.dictionary.to_pylist()], np.int64)
            held.append(np.vstack([codes[lang.indices.to_numpy()], *(batch.column(x).to_numpy() for x in (*_SUFFIX, "n"))]))
            if sum(x.shape[1] for x in held[1:]) > GROUP_SUFFIXES:
                held[:] = [leaves()]
        tree, names = leaves(), pa.array(list(langs))
        for depth in range(2, WORDS + 1):
            tree = tree[:, tree[depth] != 0]
            if not tree.shape[1]:
                break
            first = _starts_of_runs(*tree[: depth + 1])
            n = np.add.reduceat(tree[WORDS + 1], first)
            often = n >= (least if key[0].as_py() >= 0 else 1)
            first, n = first[often], n[often]
            phrases = np.ascontiguousarray(tree[1 : depth + 1, first].T).ravel()
            yield pa.record_batch({
                "lang": names.take(pa.array(tree[0, first])),
                "phrase": pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * depth), pa.array(phrases)),
                "n": pa.array(n),
            })

    return suffixes.groupBy("group").applyInArrow(grow, "lang string, phrase array<long>, n long")


def _largest_extension(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, longer): the highest count of a phrase with one word more.
    Longer ones can't count more, as they contain one of these."""
    size = F.size("phrase")
    shorter = F.explode(F.array(F.slice("phrase", 1, size - 1), F.slice("phrase", 2, size - 1)))
    return phrases.where(size > 2).select("lang", shorter.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def collocations(documents: DataFrame, least: int = 100, top: int = 2000, room: int = GROUP_SUFFIXES) -> DataFrame:
    """For each language the ``top`` phrases of 2 to 5 words that cohere most.

    A-Z count as a-z. Punctuation and line ends divide a text into pieces, space
    and tab those into words; a phrase lies within a piece. ``a`` is how often
    it occurs, overlaps included, and must be at least ``least``. Cut after any
    word, it has a first part that occurs ``l`` times and a rest that occurs
    ``r`` times; of ``n`` words in all, 1000 * a * n / (l * r), rounded down, is
    the cut's score. The lowest counts, of equal ones the first. A phrase that
    never occurs outside a longer one is left out.

    Rows: lang, rank, phrase, a, l, r, n, score, by descending score, then
    descending ``a``, then phrase in byte order. A null language is ``und``; a
    null text is empty; a repeated row counts each time. Other columns are ignored.
    ``room`` is how many suffixes one tree takes in memory.
    """
    staging = Staging(documents.sparkSession, "collocations")
    texts = documents.select("text", F.col("lang").cast("string"))
    counts = staging.table(_count_beginnings(texts).where((F.col("n") >= least) | (F.col("word") == "")), "beginnings")
    totals = counts.where("word = ''").select("lang", F.col("n").alias("total"))
    words = counts.where("word != ''").select("lang", F.array("hash").alias("phrase"), "n", "word")
    trees = _read_trees(_suffixes(texts, counts.where("word is null"), room), least)
    phrases = staging.table(trees.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")

    part = phrases.unionByName(words.drop("word"))
    whole = phrases.join(_largest_extension(phrases), ["lang", "phrase"], "left").where("longer is null or longer < n").join(totals, "lang")
    cuts = (
        whole.select("lang", "phrase", F.col("n").alias("a"), "total", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
        .withColumns({"left": F.slice("phrase", 1, F.col("k")), "right": F.slice("phrase", F.col("k") + 1, WORDS)})
        .join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    )
    score = F.expr("1000BD * cast(a as decimal(18, 0)) * total div (cast(l as decimal(18, 0)) * r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    scored = staging.table(scored, "scored")

    by_score = [F.col("score").desc(), F.col("a").desc()]
    ahead = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*by_score))).where(F.col("rank") <= top)
    spelled = (
        ahead.select("lang", "phrase", F.posexplode("phrase").alias("place", "hash"))
        .join(words.select("lang", F.col("phrase")[0].alias("hash"), "word"), ["lang", "hash"])
        .groupBy("lang", "phrase").agg(F.array_join(F.array_sort(F.collect_list(F.struct("place", "word")))["word"], " ").alias("spelled"))
    )
    order = Window.partitionBy("lang").orderBy(*by_score, "spelled")
    found = ahead.drop("rank").join(spelled, ["lang", "phrase"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return found.select("lang", "rank", F.col("spelled").alias("phrase"), "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """``collocations`` of the documents table in ``folder``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
