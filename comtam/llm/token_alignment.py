"""How the tokens of two tokenizers lie on the same text.

Both see the same bytes, so a token of one overlaps tokens of the other. For
each batch of texts, an as-of merge by document finds for every token start the
token of the other side that covers it. Of two tokens that overlap, one starts
within the other, so the merges in both directions find every overlap. Where
tokens of both sides end together, a group of tokens ends.

How many documents hold a pair of overlapping tokens is counted over the whole
corpus. Texts are packed into chunks of some megabytes; each chunk asks once for
each of its pairs, which keeps the exchange far smaller than the overlaps.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comtam.llm.byte_bpe import PATTERN, join_slices
from comtam.llm.chunks import KEYS_SCHEMA, answer_chunks, answers_by_entry, chunk_keys, pack_keys
from comtam.llm.staging import Staging
from comtam.llm.words import utf8_pieces

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
_B_BITS = 24


def _visible_bytes() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters are themselves, the others follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class _Table:
    """The bytes of each token and its id as decimal digits with one more byte."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.starts = np.append(0, np.cumsum([len(t) for t in tokens]))
        digits = [b"%d," % k for k in range(len(tokens))]
        self.digits = np.frombuffer(b"".join(digits), np.uint8)
        self.digit_starts = np.append(0, np.cumsum([len(d) for d in digits]))


def _byte_level_encoding(definition: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoder of a byte-level tokenizer's JSON without special tokens, and
    the bytes of each id. Merges must have the order of their results' ids."""
    model, byte_of = json.loads(definition)["model"], _visible_bytes()
    spell = lambda token: bytes(byte_of[c] for c in token)
    made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if any(later <= sooner for sooner, later in zip(made, made[1:])):
        raise ValueError("merges aren't in the order of ids")
    merged = set(made)
    ranks = {spell(t): k for t, k in model["vocab"].items() if k in merged or len(t) == 1}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, k in ranks.items():
        tokens[k] = token
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), tokens


class TokenizerPair:
    """A byte-level tokenizer and a piece tokenizer, side by side."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a, tokens = _byte_level_encoding(byte_level)
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.a_table = _Table(tokens)
        self.b_table = _Table([
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
            for k in range(self.b.get_piece_size()) for piece in [self.b.id_to_piece(k)]
        ])

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids on both sides. Both are empty for an empty text, and where one
        of them doesn't spell a space and the text, byte for byte."""
        a = [self.a.encode_to_numpy(f" {t}", disallowed_special=()).astype(np.int64) for t in texts]
        b = [np.array(x, np.int64) for x in self.b.encode(texts, num_threads=1)]
        raw = [b" " + t.encode() for t in texts]
        right = np.array([len(r) > 1 for r in raw]) & _spells(self.a_table, a, raw) & _spells(self.b_table, b, raw)
        for k in np.flatnonzero(~right):
            a[k] = b[k] = np.zeros(0, np.int64)
        return a, b


def _spells(table: _Table, ids: list[np.ndarray], raw: list[bytes]) -> np.ndarray:
    """Whether the bytes of each document's tokens are those given."""
    made = join_slices(table.bytes, table.starts, np.concatenate([*ids, np.zeros(0, np.int64)]))
    length = table.starts[1:] - table.starts[:-1]
    at = np.append(0, np.cumsum([int(length[x].sum()) for x in ids]))
    return np.array([made[s:e].tobytes() == r for s, e, r in zip(at[:-1], at[1:], raw, strict=True)], dtype=bool)


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    """The tokenizers of this process, which later tasks find warm."""
    return TokenizerPair(byte_level, pieces)


def _placed(table: _Table, ids: list[np.ndarray]) -> pd.DataFrame:
    """One row for each token, in order: document, id, start and end. Documents
    lie one after the other."""
    token = np.concatenate([*ids, np.zeros(0, np.int64)])
    length = (table.starts[1:] - table.starts[:-1])[token]
    end = np.cumsum(length)
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(x) for x in ids]), "id": token, "start": end - length, "end": end, "at": np.arange(len(token))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and ``b`` of every two tokens that share a byte."""
    columns = ["doc", "start", "at"]
    of_a = pd.merge_asof(a[columns], b[columns], on="start", by="doc", suffixes=("_a", "_b"))
    of_b = pd.merge_asof(b[columns], a[columns], on="start", by="doc", suffixes=("_b", "_a"))
    # Two tokens that start together were found from the first side.
    later = of_b[a["start"].to_numpy()[of_b["at_a"]] != of_b["start"]]
    return tuple(np.concatenate([of_a[c].to_numpy(), later[c].to_numpy()]) for c in ("at_a", "at_b"))


def group_ends(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Where tokens of both sides end."""
    return np.intersect1d(a["end"].to_numpy(), b["end"].to_numpy(), assume_unique=True)


def _written_groups(pair: TokenizerPair, a: pd.DataFrame, b: pd.DataFrame, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text, ids of both sides in decimals, and where the text of
    each token starts, in the order in which they are written."""
    group_a, group_b = np.searchsorted(ends, a["end"]), np.searchsorted(ends, b["end"])
    count_a, count_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))
    before_a, before_b = np.cumsum(count_a), np.cumsum(count_b) - count_b
    order_a, order_b = np.arange(len(a)) + before_b[group_a], np.arange(len(b)) + before_a[group_b]
    shift = len(pair.a_table.digit_starts) - 1
    digits = np.concatenate([pair.a_table.digits, pair.b_table.digits])
    starts = np.concatenate([pair.a_table.digit_starts, pair.b_table.digit_starts[1:] + pair.a_table.digit_starts[-1]])
    token = np.empty(len(a) + len(b), np.int64)
    token[order_a], token[order_b] = a["id"], b["id"].to_numpy() + shift
    text = join_slices(digits, starts, token)
    at = np.append(0, np.cumsum((starts[1:] - starts[:-1])[token]))
    text[at[before_a + before_b] - 1] = ord("|")
    text[at[before_a + before_b + count_b] - 1] = ord(";")
    return text, at


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _align(pair: TokenizerPair, texts: list[str]) -> tuple[dict[str, pa.Array], dict[str, pa.Array]]:
    """What is known of each text alone, and as keys of the chunk the pairs of ids
    that overlap."""
    ids_a, ids_b = pair.encode(texts)
    a, b = _placed(pair.a_table, ids_a), _placed(pair.b_table, ids_b)
    ends = group_ends(a, b)
    text, at = _written_groups(pair, a, b, ends)
    n_a, n_b = np.array([len(x) for x in ids_a]), np.array([len(x) for x in ids_b])
    until = at[np.append(0, np.cumsum(n_a + n_b))]
    digests = [hashlib.sha256(text[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(until[:-1], until[1:], strict=True)]
    last = np.cumsum(np.bincount(a["doc"], a["end"] - a["start"], minlength=len(texts))).astype(np.int64)
    n_groups = np.diff(np.append(0, np.searchsorted(ends, last, side="right")))

    of_a, of_b = overlaps(a, b)
    doc = a["doc"].to_numpy()[of_a]
    keys = a["id"].to_numpy()[of_a] << _B_BITS | b["id"].to_numpy()[of_b]
    counts = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": np.bincount(doc, minlength=len(texts))}
    return {c: pa.array(x, pa.int64()) for c, x in counts.items()} | {"groups_sha256": pa.array(digests, pa.string())}, pack_keys(keys, doc)


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """How the tokens of two tokenizers overlap on each text, and how usual that is.

    ``byte_level`` is the JSON of a byte-level tokenizer (A), which gets a space
    and the text; ``pieces`` a piece model (B), which adds that space itself.
    A link is a pair of token occurrences whose byte ranges overlap; its count is
    how many documents hold a link of the same two ids.

    Rows: doc_id, n_a, n_b (tokens), n_groups (runs of text that end in both),
    n_links, n_best (links whose count is the highest of their A id), count_sum
    (over all links), groups_sha256 (of the ids by group, ``a1,a2|b1;a3|b2``).
    A text that is null or empty, or that one side can't spell, has zeros and no
    digest. Every row is a document of its own, also where doc_id repeats or is
    null. Other columns are ignored.
    """
    spark = documents.sparkSession
    staging = Staging(spark, "token-alignment")
    shared = spark.sparkContext.broadcast((byte_level, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*shared.value)
        whole = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
        for batch in batches:
            for first, _, offsets in utf8_pieces(batch.column(1)):
                rows = batch.slice(first, len(offsets) - 1)
                own, keys = _align(pair, [t or "" for t in rows.column(1).to_pylist()])
                yield pa.record_batch({"doc_id": whole(rows.column(0)), **{c: whole(x) for c, x in own.items()}, **keys})

    fields = ", ".join(["doc_id array<long>", *(f"{c} array<long>" for c in _COUNTS), "groups_sha256 array<string>", KEYS_SCHEMA])
    chunks = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, fields)
    chunks = staging.table(chunks.withColumn("chunk", F.monotonically_increasing_id()), "chunks")

    asked = chunk_keys(chunks)
    counts = staging.table(asked.groupBy("key").agg(F.sum("n").alias("n")), "counts")
    of_a = F.shiftright("key", _B_BITS).alias("a")
    highest = counts.groupBy(of_a).agg(F.max("n").alias("highest"))
    counts = counts.withColumn("a", of_a).join(highest, "a").select("key", "n", (F.col("n") == F.col("highest")).alias("best"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                one = batch.slice(k, 1)
                own = {c: one.column(c).flatten() for c in ("doc_id", *_COUNTS, "groups_sha256")}
                docs, times, n, best = answers_by_entry(one, "n", "best")
                sums = {name: np.zeros(len(own["doc_id"]), np.int64) for name in ("n_best", "count_sum")}
                np.add.at(sums["n_best"], docs, times * best)
                np.add.at(sums["count_sum"], docs, times * n)
                yield pa.record_batch({"doc_id": own["doc_id"], **{c: own[c] for c in _COUNTS}, **{c: pa.array(x) for c, x in sums.items()}, "groups_sha256": own["groups_sha256"]})

    found = chunks.drop("keys", "amounts").join(answer_chunks(asked, counts), "chunk", "left")
    return found.mapInArrow(add_up, "doc_id long, " + ", ".join(f"{c} long" for c in [*_COUNTS, "n_best", "count_sum"]) + ", groups_sha256 string")


def document_alignment(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """``align_tokenizers`` for the documents in ``folder``, with the files in the
    folder ``vocabularies``, by default that in TOKENIZER_DIR."""
    vocabularies = vocabularies or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(vocabularies, BYTE_VOCABULARY), encoding="utf-8") as a, open(os.path.join(vocabularies, PIECE_VOCABULARY), "rb") as b:
        return align_tokenizers(spark.read.parquet(f"{folder}/documents.parquet"), a.read(), b.read())
