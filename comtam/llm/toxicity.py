"""How likely whole texts are toxic, by a linear classifier of their letters.

A text is the set of letter sequences in it. Each sequence is weighed by its
naive Bayes log-count ratio: the logarithm of how much more often toxic texts
hold it than others. On these features a logistic regression is fitted. As a
sequence counts once, a few insults stand out in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comtam.llm.words import utf8_pieces

LENGTHS = (3, 4, 5)
SLOT_BITS = 18
SMOOTHING = 1.0

_LETTER = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256)], dtype=np.uint64)


def letter_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, slots, offsets): for each text the distinct hash slots of its
    sequences of 3 to 5 letters. Anything but letters counts as a space."""
    for first, data, offsets in utf8_pieces(column):
        letters = _LETTER[data]
        row = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
        code, found = letters.copy(), []
        for k in range(1, max(LENGTHS)):
            code[k:] |= letters[:-k] << np.uint64(8 * k)
            if k + 1 in LENGTHS:
                same = np.zeros(len(row), dtype=bool)
                same[k:] = row[k:] == row[:-k]
                slot = (code[same] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)) * np.uint64(0xD1342543DE82EF95) >> np.uint64(64 - SLOT_BITS)
                found.append(row[same] << np.uint64(SLOT_BITS) | slot)
        keys = np.concatenate(found)
        keys = np.sort(keys.astype(np.uint32) if len(offsets) <= 1 << (32 - SLOT_BITS) else keys)
        keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
        at = np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << np.uint64(SLOT_BITS))
        yield first, (keys & keys.dtype.type((1 << SLOT_BITS) - 1)).astype(np.int64), at


@dataclass
class ToxicityModel:
    """A weight for each slot, and where the scale starts."""

    weights: np.ndarray
    offset: float

    def predict(self, slots: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(self.weights[slots]))
        return 1 / (1 + np.exp(-np.clip(sums[at[1:]] - sums[at[:-1]] + self.offset, -50, 50)))


def _draw(labels: DataFrame, rows_per_label: int) -> DataFrame:
    """Up to so many documents of each label, by a hash of doc_id."""
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label) for k in (0, 1)]
    return drawn[0].unionByName(drawn[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows_per_label: int = 5000, features: int = 1024) -> ToxicityModel | None:
    """Learn from the texts that ``labels`` (doc_id, toxic 0 or 1) marks.

    At most ``rows_per_label`` documents of each label are used, so the fit costs
    the same for any corpus, and the ``features`` slots that tell most. A
    document that is marked both ways is toxic. None if a label is missing.
    """
    drawn = F.broadcast(_draw(labels, rows_per_label))
    examples = documents.where("text is not null").select("doc_id", "text").join(drawn, "doc_id").select("toxic", "text").persist()
    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        examples.unpersist()
        return None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << SLOT_BITS), dtype=np.int64)
        for batch in batches:
            toxic = batch.column(0).to_numpy()
            for first, slots, at in letter_sets(batch.column(1)):
                label = np.repeat(toxic[first : first + len(at) - 1], np.diff(at))
                for k in (0, 1):
                    seen[k] += np.bincount(slots[label == k], minlength=1 << SLOT_BITS)
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.record_batch({"slot": pa.array(used), "clean": pa.array(seen[0, used]), "toxic": pa.array(seen[1, used])})

    holders = np.zeros((2, 1 << SLOT_BITS))
    for row in examples.mapInArrow(count, "slot long, clean long, toxic long").groupBy("slot").agg(F.sum("clean"), F.sum("toxic")).collect():
        holders[:, row[0]] = row[1:]
    share = (holders + SMOOTHING) / (np.array([[sizes[0]], [sizes[1]]]) + 2 * SMOOTHING)
    ratio = np.log(share[1] / share[0])
    telling = np.argsort(-(share[1] - share[0]) * ratio, kind="stable")[:features]
    place = np.full(1 << SLOT_BITS, -1)
    place[telling] = np.arange(len(telling))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, slots, at in letter_sets(batch.column(1)):
                row, column = np.repeat(np.arange(len(at) - 1), np.diff(at)), place[slots]
                values = np.zeros((len(at) - 1, len(telling)))
                values[row[column >= 0], column[column >= 0]] = ratio[telling[column[column >= 0]]]
                yield pa.record_batch({
                    "label": batch.column(0).slice(first, len(at) - 1).cast(pa.float64()),
                    "features": pa.ListArray.from_arrays(pa.array(np.arange(len(at), dtype=np.int32) * len(telling)), pa.array(values.ravel())),
                })

    rows = examples.mapInArrow(vectors, "label double, features array<double>").select("label", array_to_vector("features").alias("features")).persist()
    fitted = LogisticRegression(maxIter=60, regParam=0.003, standardization=False).fit(rows)
    rows.unpersist()
    examples.unpersist()
    weights = np.zeros(1 << SLOT_BITS)
    weights[telling] = fitted.coefficients.toArray() * ratio[telling]
    return ToxicityModel(weights, fitted.intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``documents`` with ``score``, from 0 to 1, and ``predicted``, which is 1
    from 0.5 on, in place of columns of these names.

    Only the text is looked at, all of it. A null text is empty; every empty text
    has the score of a text without any telling sequence. Without a model all
    scores are 0.
    """
    documents = documents.drop("score", "predicted")
    known = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema
    at_text = documents.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(len(batch))
            for first, slots, at in letter_sets(batch.column(at_text)) if known.value else ():
                scores[first : first + len(at) - 1] = known.value.predict(slots, at)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=schema.names)

    return documents.mapInArrow(score, schema)


def is_held_out() -> Column:
    """A fifth of the documents, by a checksum of doc_id, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is; those held out aren't learned from."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out())
    scored = score_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
