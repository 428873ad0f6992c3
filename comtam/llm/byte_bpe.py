"""Byte-level byte-pair encoding of whole texts, and decoding.

Each piece that the split pattern finds is merged on its own. A segment tree
over its byte positions keeps, in the root, the leftmost pair of the lowest
rank. A merge joins two live neighbours and updates the three positions that
it touches, each in logarithmic time, so a piece of n bytes takes n log n
steps even if it is very long. Many pieces are merged side by side, one tree
in each row of an array.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from comtam.llm.words import utf8_pieces

# The split pattern that belongs to the .tiktoken rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CACHED_UNITS = 400_000
_NONE = np.int64(1) << 62


def read_ranks(file: bytes) -> dict[bytes, int]:
    """The tokens and ranks in the content of a .tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file.splitlines() if line.strip())}


def join_slices(data: np.ndarray, starts: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The slices number ``picks`` of ``data``, one after the other."""
    length = (starts[1:] - starts[:-1])[picks]
    ends = np.cumsum(length)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[picks] - ends + length, length)]


class BytePairs:
    """Encoding and decoding by a table of token ranks, which are also the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.top = max(ranks.values()) + 1
        tokens = [b""] * self.top
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_starts = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.single = np.array([ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int64)
        # Every way to make a token of two others, by (left, right).
        pairs = {
            ranks[token[:k]] << 32 | ranks[token[k:]]: rank
            for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
        }
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], _NONE)
        self.pair_ranks = np.append(np.fromiter(pairs.values(), np.int64, len(pairs))[order], 0)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of joining two tokens, _NONE where they don't join."""
        key = left.astype(np.int64) << 32 | right  # negative, and not a key, beyond the last token
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NONE)

    def _merge(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces of 2 to ``width`` bytes, one piece after the other,
        and how many each has; ``width`` is a power of 2."""
        kind, none = (np.int32, np.int32(2**31 - 1)) if self.top * width < 2**31 else (np.int64, _NONE)
        count, rows = len(pieces), np.arange(len(pieces))
        length = np.array([len(p) for p in pieces])
        ids = np.full((count, width + 1), -1, dtype=kind)
        live = np.arange(width) < length[:, None]
        ids[:, :width][live] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2, dtype=kind), (count, 1))
        before = np.tile(np.arange(-1, width, dtype=kind), (count, 1))

        def entry(left, right, place):
            rank = self._rank(left, right)
            return np.where(rank == _NONE, none, rank * width + place).astype(kind)

        tree = np.full((count, 2 * width), none, dtype=kind)
        paired = ids[:, 1:] >= 0
        tree[:, width:][paired] = entry(ids[:, :-1][paired], ids[:, 1:][paired], np.nonzero(paired)[1])
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half

        def update(row, place, value):
            node = place + width
            tree[row, node] = value
            while node[0] > 1:
                value = np.minimum(value, tree[row, node ^ 1])
                node = node >> 1
                tree[row, node] = value

        row = rows
        while True:
            least = tree[row, 1]
            row, least = row[least != none], least[least != none]
            if not len(row):
                break
            place = least % width
            gone = after[row, place]
            follow = after[row, gone]
            ids[row, place] = least // width
            ids[row, gone] = -1
            after[row, place] = follow
            before[row, np.minimum(follow, width)] = place
            update(row, gone, np.full(len(row), none))
            update(row, place, entry(ids[row, place], ids[row, np.minimum(follow, width)], place))
            has = before[row, place] >= 0
            if has.any():
                own, left = row[has], before[row, place][has]
                update(own, left, entry(ids[own, left], ids[own, place[has]], left))
        kept = ids[:, :width] >= 0
        return ids[:, :width][kept], kept.sum(axis=1)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and where each piece's start."""
        whole = np.array([self.ranks.get(piece, -1) for piece in pieces], dtype=np.int64)
        width = np.array([1 << (len(piece) - 1).bit_length() for piece in pieces])
        width[whole >= 0] = 0
        own = np.flatnonzero(whole >= 0)
        order, ids, counts = [own], [whole[own]], [np.ones(len(own), np.int64)]
        for size in np.unique(width[width > 0]).tolist():
            same = np.flatnonzero(width == size)
            for own in np.split(same, range((1 << 20) // size or 1, len(same), (1 << 20) // size or 1)):
                merged, count = self._merge([pieces[k] for k in own], size)
                order.append(own)
                ids.append(merged)
                counts.append(count)
        order, counts = np.concatenate(order), np.concatenate(counts)
        back = np.argsort(order)
        flat = join_slices(np.concatenate(ids), np.concatenate([[0], np.cumsum(counts)]), back)
        return flat, np.concatenate([[0], np.cumsum(counts[back])])

    def decode(self, ids: np.ndarray) -> bytes:
        return join_slices(self.token_bytes, self.token_starts, ids).tobytes()


class _Numbers(dict):
    """Numbers strings in the order in which they are first looked up."""

    def __missing__(self, unit: str) -> int:
        self[unit] = number = len(self)
        return number


class TextEncoder:
    """Encodes texts, remembering the units between spaces that recur."""

    _split = regex.compile(PATTERN)
    _wide_space = regex.compile(r"\s \s")

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.known = _Numbers(), 0
        self.ids, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _units(self, text: str) -> list[str]:
        """Parts of a text that the pattern splits alike alone and in the text.

        No match goes on past a space that has a visible character on either
        side, as a space can only begin one there.
        """
        if self._wide_space.search(text):
            return self._split.findall(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)] if first else [*map(" ".__add__, rest)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.numbers) > CACHED_UNITS:
            self._forget()
        found = [np.fromiter(map(self.numbers.__getitem__, self._units(text)), np.int64) for text in texts]
        new = list(self.numbers)[self.known :] if len(self.numbers) > self.known else []
        if new:
            pieces, counts = _Numbers(), []
            order: list[int] = []
            for unit in new:
                own = self._split.findall(unit)
                counts.append(len(own))
                order.extend(map(pieces.__getitem__, own))
            encoded, starts = self.pairs.encode_pieces([p.encode() for p in pieces])
            order = np.array(order, dtype=np.int64)
            lengths = np.concatenate([[0], np.cumsum((starts[1:] - starts[:-1])[order])])[np.concatenate([[0], np.cumsum(counts)])]
            self.ids = np.concatenate([self.ids, join_slices(encoded, starts, order)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + lengths[1:]])
            self.known = len(self.numbers)
        return [join_slices(self.ids, self.starts, units) for units in found]


def text_encoder(ranks: bytes) -> TextEncoder:
    return TextEncoder(BytePairs(read_ranks(ranks)))


class SharedRanks:
    """A .tiktoken file to broadcast, with the encoder of each process that reads it.

    Later tasks of a job find the encoder warm. It goes with the broadcast value,
    which a Python worker drops at its first task of another job, so the units
    that it remembers take no memory from other work.
    """

    def __init__(self, ranks: bytes):
        self.ranks = ranks

    @cached_property
    def encoder(self) -> TextEncoder:
        return text_encoder(self.ranks)


def encode_texts(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``documents`` with their texts' ``ids`` (array of int) in place of a
    column of that name, by the ranks in the .tiktoken file ``ranks``. A null
    text is empty and has no ids."""
    documents = documents.drop("ids")
    return _with_ids(documents, ranks, "ids array<int>", lambda ids, _: [pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))])


def _with_ids(documents: DataFrame, ranks: bytes, fields: str, columns) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(SharedRanks(ranks))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema) + ", " + fields
    at = documents.columns.index("text")
    names = [x.split()[0] for x in fields.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder
        for batch in batches:
            for first, _, offsets in utf8_pieces(batch.column(at)):
                part = batch.slice(first, len(offsets) - 1)
                made = columns(encoder.encode([t or "" for t in part.column(at).to_pylist()]), encoder.pairs)
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names=[*part.schema.names, *names])

    return documents.mapInArrow(encode, schema)


def token_digests(documents: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, the number of tokens of its text, a digest of the ids as decimals
    joined by commas, and one of the bytes that the ids decode to."""
    decimals = np.frombuffer(b"".join(b"%d," % k for k in range(max(read_ranks(ranks).values()) + 1)), np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(decimals == ord(",")) + 1])

    def digests(ids: list[np.ndarray], pairs: BytePairs) -> list[pa.Array]:
        return [
            pa.array([len(x) for x in ids], pa.int64()),
            pa.array([hashlib.sha256(join_slices(decimals, starts, x)[:-1]).hexdigest() for x in ids]),
            pa.array([hashlib.sha256(pairs.decode(x)).hexdigest() for x in ids]),
        ]

    made = _with_ids(documents.select("doc_id", "text"), ranks, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests)
    return made.drop("text")


def ranks_of(path: str | None = None) -> bytes:
    """A .tiktoken file, by default the multilingual one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``token_digests`` of the documents in ``folder``."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), ranks_of())
