"""Keys of many documents, exchanged once for each chunk of texts.

To look up a fact about every word or token pair of a corpus, one row for each
occurrence would be far more than the texts. Instead some megabytes of texts
form a chunk, which holds its different keys once, and for each key the
documents that have it. Only the keys of chunks meet: they are added up over the
corpus, and the sums return to the chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["keys", "amounts", "holders", "docs", "times"]
KEYS_SCHEMA = ", ".join(f"{c} binary" for c in KEYS)


def pack(values: np.ndarray) -> bytes:
    """An array compressed byte by byte, the first of each value first, as high
    bytes hardly change."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    data, size = zstandard.decompress(data), np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T).view(kind).ravel()


def pack_keys(keys: np.ndarray, docs: np.ndarray, amounts: np.ndarray | None = None) -> dict[str, pa.Array]:
    """The columns KEYS of a chunk, whose document ``docs[i]`` has ``keys[i]``.

    Each of the ascending ``keys`` stands for ``holders`` entries of ``docs`` and
    ``times``. What it adds to the sum over the corpus is the number of its
    documents, or how often it occurs in documents whose ``amounts`` are 1.
    """
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new_key = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    entry = np.flatnonzero(new_key | np.append(True, docs[1:] != docs[:-1])[: len(keys)])
    times, first = np.diff(np.append(entry, len(keys))), np.flatnonzero(new_key[entry])
    holders = np.diff(np.append(first, len(entry)))
    if amounts is not None and len(first):
        amounts = np.add.reduceat(times * amounts[docs[entry]], first)
    out = keys[entry[first]], holders if amounts is None or not len(first) else amounts, holders.astype(np.uint32), docs[entry].astype(np.uint32), times.astype(np.uint32)
    return {name: pa.array([pack(x)], pa.binary()) for name, x in zip(KEYS, out, strict=True)}


def chunk_keys(chunks: DataFrame) -> DataFrame:
    """(chunk, key, n) of every key of every chunk."""

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, keys, amounts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                keys = unpack(keys, np.int64)
                yield pa.record_batch({"chunk": pa.array(np.full(len(keys), chunk)), "key": pa.array(keys), "n": pa.array(unpack(amounts, np.int64))})

    return chunks.select("chunk", "keys", "amounts").mapInArrow(list_keys, "chunk long, key long, n long")


def answer_chunks(asked: DataFrame, facts: DataFrame) -> DataFrame:
    """(chunk, answers): for each chunk its keys with the columns of ``facts``."""
    return asked.select("chunk", "key").join(facts, "key").groupBy("chunk").agg(F.collect_list(F.struct(*facts.columns)).alias("answers"))


def answers_by_entry(row: pa.RecordBatch, *names: str) -> tuple[np.ndarray, ...]:
    """Of one chunk, for each document and key: the document, how often it has
    the key, and the facts ``names`` of the key."""
    holders, docs, times = (unpack(row.column(c)[0].as_py(), np.uint32).astype(np.int64) for c in ("holders", "docs", "times"))
    answers = row.column("answers").flatten()
    if not len(answers):
        return docs, times, *(docs for _ in names)
    order = np.argsort(answers.field("key").to_numpy())
    return docs, times, *(np.repeat(answers.field(c).to_numpy(zero_copy_only=False)[order], holders) for c in names)
