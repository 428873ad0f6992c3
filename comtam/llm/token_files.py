"""Token ids of whole corpora in compressed files that can be searched.

A shard holds the ids of consecutive documents as a wavelet matrix: one plane
for each bit of the ids, highest first, where every plane lists the ids in the
order in which the plane above has sorted them. Counts of set bits at block
starts turn the planes into an index, so one file answers which id stands at a
place, how often an id occurs before a place, and where its k-th occurrence is.
Planes are stored in compressed blocks; a query unpacks only those it visits.

Shard layout (little-endian): magic, then lengths of documents, ids of
documents, and for each plane the number of zeros, the counts and the blocks.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comtam.llm.staging import Staging
from comtam.llm.words import utf8_pieces

VOCABULARY = "word_bpe_49k.json"
END = 1
SHARD_TOKENS = 1 << 21
FILE_SHARDS = 64  # some 200 MB; a file is read as one row
BLOCK_BITS = 1 << 15
TEXTS_TOGETHER = 8  # encoded at once: enough new words for one call, few enough for the processor's cache

_MAGIC = b"TOKWM1"
_HEAD = struct.Struct("<6sBQQQ")  # magic, planes, tokens, documents, length of the shard


class TokenShard:
    """A wavelet matrix over the ids of a run of documents."""

    def __init__(self, data: bytes, at: int = 0):
        magic, self.planes, self.tokens, self.documents, self.length = _HEAD.unpack_from(data, at)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        self._data, here = data, at + _HEAD.size
        self.doc_ids = np.frombuffer(data, np.int64, self.documents, here)
        self.doc_tokens = np.frombuffer(data, np.int64, self.documents, here + 8 * self.documents)
        here += 16 * self.documents
        blocks = -(-self.tokens // BLOCK_BITS)
        self._zeros, self._ones, self._blocks = [], [], []
        for _ in range(self.planes):
            self._zeros.append(int(np.frombuffer(data, np.int64, 1, here)[0]))
            self._ones.append(np.frombuffer(data, np.int64, blocks + 1, here + 8))
            ends = np.frombuffer(data, np.int64, blocks + 1, here + 8 * (blocks + 2))
            here += 8 * (2 * blocks + 3)
            self._blocks.append(here + ends)
            here += int(ends[-1])
        self._kept: dict[tuple[int, int], np.ndarray] = {}

    @staticmethod
    def pack(doc_ids: np.ndarray, doc_tokens: np.ndarray, ids: np.ndarray) -> bytes:
        planes = max(1, int(ids.max(initial=0)).bit_length())
        out, order = [], ids.astype(np.uint16 if planes <= 16 else np.uint32)
        for plane in range(planes - 1, -1, -1):
            bits = (order & order.dtype.type(1 << plane)) != 0
            data, blocks = np.packbits(bits, bitorder="little"), range(0, len(bits), BLOCK_BITS)
            packed = [zlib.compress(data[k // 8 : (k + BLOCK_BITS) // 8], 1) for k in blocks]
            ones = np.cumsum([0, *(np.count_nonzero(bits[k : k + BLOCK_BITS]) for k in blocks)], dtype=np.int64)
            ends = np.cumsum([0, *map(len, packed)], dtype=np.int64)
            out += [struct.pack("<q", len(bits) - int(ones[-1])), ones.tobytes(), ends.tobytes(), *packed]
            order = np.concatenate([order[np.flatnonzero(~bits)], order[np.flatnonzero(bits)]])
        body = b"".join([doc_ids.astype(np.int64).tobytes(), doc_tokens.astype(np.int64).tobytes(), *out])
        return _HEAD.pack(_MAGIC, planes, len(ids), len(doc_ids), _HEAD.size + len(body)) + body

    def _bits(self, plane: int, block: int) -> np.ndarray:
        if (plane, block) not in self._kept:
            ends = self._blocks[plane]
            packed = np.frombuffer(zlib.decompress(self._data[ends[block] : ends[block + 1]]), np.uint8)
            bits = np.unpackbits(packed, count=min(BLOCK_BITS, self.tokens - block * BLOCK_BITS), bitorder="little")
            self._kept[plane, block] = bits
        return self._kept[plane, block]

    def _rank(self, plane: int, place: int) -> int:
        """How many bits are set before ``place``."""
        block, rest = divmod(place, BLOCK_BITS)
        return int(self._ones[plane][block]) + (int(self._bits(plane, block)[:rest].sum()) if rest else 0)

    def _select(self, plane: int, bit: int, number: int) -> int:
        """The place of the bit ``bit`` that has ``number`` of its kind before it."""
        before = self._ones[plane] if bit else np.minimum(np.arange(len(self._ones[plane])) * BLOCK_BITS, self.tokens) - self._ones[plane]
        block = int(np.searchsorted(before, number, side="right")) - 1
        return block * BLOCK_BITS + int(np.flatnonzero(self._bits(plane, block) == bit)[number - int(before[block])])

    def _go(self, plane: int, bit: int, place: int) -> int:
        ones = self._rank(plane, place)
        return self._zeros[plane] + ones if bit else place - ones

    def token(self, place: int) -> int:
        """The id at a place of the shard."""
        value = 0
        for plane in range(self.planes):
            block, rest = divmod(place, BLOCK_BITS)
            bit = int(self._bits(plane, block)[rest])
            value, place = value << 1 | bit, self._go(plane, bit, place)
        return value

    def count(self, token: int, end: int | None = None) -> int:
        """How often an id occurs before ``end``."""
        if token >> self.planes:
            return 0
        first, last = 0, self.tokens if end is None else end
        for plane in range(self.planes):
            bit = token >> (self.planes - 1 - plane) & 1
            first, last = self._go(plane, bit, first), self._go(plane, bit, last)
        return last - first

    def find(self, token: int, number: int) -> int:
        """The place of the occurrence of an id that has ``number`` before it."""
        if not 0 <= number < self.count(token):
            raise IndexError(number)
        place = 0
        bits = [token >> (self.planes - 1 - plane) & 1 for plane in range(self.planes)]
        for plane, bit in enumerate(bits):
            place = self._go(plane, bit, place)
        place += number
        for plane in reversed(range(self.planes)):
            place = self._select(plane, bits[plane], place - self._zeros[plane] * bits[plane])
        return place

    def ids(self) -> np.ndarray:
        """All ids in order, by undoing the sorting plane by plane."""
        order = np.zeros(self.tokens, np.uint16 if self.planes <= 16 else np.uint32)
        for plane in reversed(range(self.planes)):
            ends = self._blocks[plane]
            data = b"".join(zlib.decompress(self._data[start:end]) for start, end in zip(ends[:-1], ends[1:], strict=True))
            bits = np.unpackbits(np.frombuffer(data, np.uint8), count=self.tokens, bitorder="little").view(bool)
            above = np.empty_like(order)
            above[np.flatnonzero(~bits)] = order[: self._zeros[plane]]
            above[np.flatnonzero(bits)] = order[self._zeros[plane] :] | order.dtype.type(1 << (self.planes - 1 - plane))
            order = above
        return order.astype(np.uint32)


def shards_in(data: bytes) -> Iterator[TokenShard]:
    """The shards of a file; each is followed by one zero byte."""
    at = 0
    while at < len(data):
        shard = TokenShard(data, at)
        yield shard
        at += shard.length + 1


_SIGNS = b".,;:!?#$%&*"


class WordEncoder:
    """A tokenizer of the tokenizers library that ignores case and white space,
    with its results for the words between white space kept for later texts."""

    def __init__(self, definition: str, kept: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.kept, self.known = kept, {}
        # Which ids end a word, where the vocabulary has such an id for every last byte.
        vocabulary, suffix = self.tokenizer.get_vocab(), json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        if suffix and all(byte + suffix in vocabulary for byte in ByteLevel.alphabet()):
            self.ends[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words. Those of letters are encoded as one text,
        and its ids dealt out at word ends; any others are encoded one by one."""
        texts = [w.decode() for w in words]
        letters, alone = [t for t in texts if t.isalpha()], [t for t in texts if not t.isalpha()]
        ids = np.array(self.tokenizer.encode(" ".join(letters), add_special_tokens=False).ids, dtype="<u4")
        ends = [0, *(4 * np.flatnonzero(self.ends[ids]) + 4).tolist()]
        if len(ends) == len(letters) + 1:
            raw = ids.tobytes()
            self.known.update((word.encode(), raw[start:end]) for word, start, end in zip(letters, ends[:-1], ends[1:], strict=True))
        else:
            alone = texts
        made = self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)
        self.known.update((word.encode(), np.array(x.ids, dtype="<u4").tobytes()) for word, x in zip(alone, made, strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > self.kept:
            self.known.clear()
        words = [text.encode().lower().split() for text in texts]  # ASCII letters and white space only
        new = set(filterfalse(self.known.__contains__, chain.from_iterable(words)))
        if new:
            # Signs after a letter or digit are a token of their own, so a word
            # is the same before any of them.
            bare = {w: w.rstrip(_SIGNS) for w in new}
            cut = {w: b for w, b in bare.items() if b != w and b[-1:].isalnum()}
            parts = {*(w for w in new if w not in cut), *cut.values(), *(w[len(b) :] for w, b in cut.items())}
            self._learn([*filterfalse(self.known.__contains__, parts)])
            self.known.update((w, self.known[b] + self.known[w[len(b) :]]) for w, b in cut.items())
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), "<u4") for own in words]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this process, which later tasks find warm."""
    return WordEncoder(definition)


def write_token_files(
    documents: DataFrame, definition: str, path: str, end: int = END, shard_tokens: int = SHARD_TOKENS, file_shards: int = FILE_SHARDS
) -> None:
    """Encode whole texts and write their ids, each document's followed by
    ``end``, as shards into the new folder ``path``, ascending by doc_id. A shard
    ends with the document that fills ``shard_tokens``, a file after ``file_shards``.

    ``definition`` is the JSON of a tokenizer that ignores case and white space. A null
    text is empty. Rows with equal doc_id stand in the order of their texts; a
    missing doc_id counts as the smallest number.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        held: list[np.ndarray] = []
        doc_ids: list[int] = []
        size = 0

        def shard() -> pa.RecordBatch:
            data = TokenShard.pack(np.array(doc_ids, np.int64), np.array([len(x) for x in held], np.int64), np.concatenate(held))
            held.clear()
            doc_ids.clear()
            return pa.record_batch({"shard": pa.array([data], pa.binary())})

        for batch in batches:
            for first, _, offsets in utf8_pieces(batch.column(1)):
                numbers, texts = (c.slice(first, len(offsets) - 1).to_pylist() for c in batch.columns)
                for k in range(0, len(texts), TEXTS_TOGETHER):
                    encoded = encoder.encode([text or "" for text in texts[k : k + TEXTS_TOGETHER]])
                    for doc_id, ids in zip(numbers[k : k + TEXTS_TOGETHER], encoded, strict=True):
                        held.append(np.append(ids, np.uint32(end)))
                        doc_ids.append(doc_id)
                        size += len(held[-1])
                        if size >= shard_tokens:
                            yield shard()
                            size = 0
        if held:
            yield shard()

    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    ordered = documents.select(key.alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, "shard binary").select(F.col("shard").cast("string")).write.options(lineSep="\0", maxRecordsPerFile=file_shards).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """For every document in the files under ``path``: shard (its first and
    last doc_id, file and place), its number in it, doc_id, n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for place, shard in enumerate(shards_in(data)):
                    raw = shard.ids().astype("<u4").tobytes()
                    ends = np.cumsum(shard.doc_tokens)
                    starts = ends - shard.doc_tokens
                    n = shard.documents
                    yield pa.record_batch({
                        "file": pa.array([file] * n), "place": pa.array([place] * n, pa.int32()), "first": pa.array([int(shard.doc_ids[0])] * n), "last": pa.array([int(shard.doc_ids[-1])] * n),
                        "before": pa.array(starts), "doc_id": pa.array(shard.doc_ids), "n_tokens": pa.array(shard.doc_tokens),
                        "ids_crc32": pa.array([zlib.crc32(raw[4 * s : 4 * e]) for s, e in zip(starts, ends, strict=True)], pa.int64()),
                    })

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return files.mapInArrow(read, "file string, place int, first long, last long, before long, doc_id long, n_tokens long, ids_crc32 long")


def with_starts(found: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and ids_crc32 of the
    documents that :func:`read_token_files` found, which are read twice."""
    # One row for each shard of millions of tokens, so their running total is cheap.
    shards = found.groupBy("file", "place", "first", "last").agg(F.sum("n_tokens").alias("tokens"))
    total = F.sum("tokens").over(Window.orderBy("first", "last", "file", "place").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("file", "place", F.coalesce(total, F.lit(0)).alias("offset"))
    return found.join(shards, ["file", "place"]).select(
        F.when(F.col("doc_id") > -(2**63), F.col("doc_id")).alias("doc_id"), (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents in ``folder`` to token files and list what these
    hold: doc_id, start (ids of all documents before), n_tokens, ids_crc32."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        definition = file.read()
    staging = Staging(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), definition, f"{staging.root}/files")
    return with_starts(staging.table(read_token_files(spark, f"{staging.root}/files"), "documents"))
