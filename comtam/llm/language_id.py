"""The language of whole texts, told in two steps.

Linear support vector machines on letter trigrams first choose the language
family, then, one machine for each pair, the language within it. Close
relatives are so told apart by machines that saw nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comtam.llm.words import utf8_pieces
from comtam.session import side_by_side

UNKNOWN = "und"
SLOTS = 2048

# Languages (ISO 639-1) by family; any other value is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "turkic": ("tr", "az", "kk", "uz"),
    "uralic": ("fi", "et", "hu"),
    "indic": ("hi", "bn", "mr", "ur", "pa", "gu"),
}

_LETTER = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256)], dtype=np.uint32)


def family_of(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang in members), lang)


def trigram_shares(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, shares): for each text the share of its letter trigrams, with
    word ends as a letter, in each of SLOTS hash slots. Whole texts are read; a
    text without letters has only zeros."""
    for first, data, offsets in utf8_pieces(column):
        letters = _LETTER[data]
        trigram = letters.copy()
        trigram[1:] += letters[:-1] << np.uint32(8)
        trigram[2:] += letters[:-2] << np.uint32(16)
        slot = (trigram * np.uint32(2654435761)) >> np.uint32(32 - SLOTS.bit_length() + 1)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        within = np.arange(len(data)) - offsets[:-1][row] >= 2
        within[1:] &= (letters[1:] != 32) | (letters[:-1] != 32)
        counts = np.bincount(row[within] * SLOTS + slot[within], minlength=(len(offsets) - 1) * SLOTS).reshape(-1, SLOTS)
        yield first, counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    found = pc.match_substring_regex(column, "[A-Za-z]").fill_null(False).to_numpy(zero_copy_only=False).copy()
    for k in np.flatnonzero(~found):
        found[k] = any(c.isalpha() for c in column[int(k)].as_py() or "")
    return found


@dataclass
class Choice:
    """Pairwise machines between classes: weights (slots x pairs) and offsets."""

    classes: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    def decide(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the chosen class, how sure from 0 to 1) for each text."""
        support = np.zeros((len(shares), len(self.classes)))
        if len(self.classes) == 1:
            return np.zeros(len(shares), dtype=int), np.ones(len(shares))
        sure = 1 / (1 + np.exp(-np.clip(2 * (shares @ self.weights + self.offsets), -50, 50)))
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            support[:, b] += sure[:, k]
            support[:, a] += 1 - sure[:, k]
        best = support.argmax(axis=1)
        return best, support[np.arange(len(shares)), best] / (len(self.classes) - 1)


def _fit_choice(examples: DataFrame, column: str, classes: list[str]) -> Choice:
    def fit(pair: tuple[str, str]) -> tuple[np.ndarray, float]:
        rows = examples.where(F.col(column).isin(*pair)).withColumn("label", (F.col(column) == pair[1]).cast("double"))
        # A fit is hundreds of passes over a bounded sample, and each is a Spark job:
        # one partition makes it a single short task without a shuffle.
        model = LinearSVC(maxIter=30, regParam=1e-3).fit(rows.coalesce(1))
        return model.coefficients.toArray(), model.intercept

    with ThreadPoolExecutor(4) as pool:  # each fit is many small jobs
        fitted = list(pool.map(fit, combinations(classes, 2)))
    weights = np.array([w for w, _ in fitted]).T if fitted else np.zeros((SLOTS, 0))
    return Choice(classes, weights, np.array([offset for _, offset in fitted]))


@dataclass
class LanguageModel:
    families: Choice
    languages: list[Choice]

    def predict(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, sure = self.families.decide(shares)
        lang = np.empty(len(shares), dtype=object)
        for k, choice in enumerate(self.languages):
            own = np.flatnonzero(family == k)
            best, within = choice.decide(shares[own])
            lang[own] = np.array(choice.classes, dtype=object)[best]
            sure[own] *= within
        return lang, sure


def fit_languages(labelled: DataFrame, rows_per_language: int = 600) -> LanguageModel | None:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    About ``rows_per_language`` different texts of each language are used, chosen
    by a hash of the text, so the machines' cost doesn't grow with the table; a
    text that is repeated counts once. None if nothing is labelled.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    counts = {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()}
    if not counts:
        return None
    # A language with few different texts keeps them all.
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 1.1 * rows_per_language / n))))
    drawn = labelled.where(F.pmod("hash", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    drawn = drawn.groupBy("lang", "hash").agg(F.first("text").alias("text"))
    # The sample needs a partition for each language, not for each shuffle partition of the corpus.
    drawn = drawn.repartition(len(counts), "hash").select("text", "lang")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shares in trigram_shares(batch.column(0)):
                yield pa.record_batch({"lang": batch.column(1).slice(first, len(shares)), "shares": pa.array(list(shares), pa.list_(pa.float64()))})

    family = F.create_map(*(F.lit(x) for lang in counts for x in (lang, family_of(lang))))
    examples = (
        drawn.mapInArrow(vectors, "lang string, shares array<double>")
        .select("lang", family[F.col("lang")].alias("family"), array_to_vector("shares").alias("features")).persist()
    )
    families = sorted({family_of(lang) for lang in counts})
    members = [sorted(x for x in counts if family_of(x) == name) for name in families]
    chosen, *languages = side_by_side(
        partial(_fit_choice, examples, "family", families), *(partial(_fit_choice, examples, "lang", langs) for langs in members))
    examples.unpersist()
    return LanguageModel(chosen, languages)


def predict_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``documents`` with the predicted ``lang_pred`` and ``score`` (0 to 1)
    in place of columns of these names.

    Only the text is looked at. A text that is null or has no letter is
    ``und`` with score 0, and so is every text if there is no model.
    """
    documents = documents.drop("lang_pred", "score")
    known = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    at = documents.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(at)
            lang, score = np.full(len(text), UNKNOWN, dtype=object), np.zeros(len(text))
            for first, shares in trigram_shares(text) if known.value else ():
                rows = slice(first, first + len(shares))
                lang[rows], score[rows] = known.value.predict(shares)
                # Texts without an ASCII letter are few; of these, look at every character.
                for k in np.flatnonzero(~has_letter(text.slice(first, len(shares)))):
                    lang[first + k], score[first + k] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lang, pa.string()), pa.array(score)], names=schema.names)

    return documents.mapInArrow(predict, schema)


def identify(documents: DataFrame, learns_from: Column | str = "true") -> DataFrame:
    """``predict_languages`` with a model of the labelled rows that satisfy ``learns_from``."""
    return predict_languages(documents, fit_languages(documents.where(learns_from)))


def keep_identified(documents: DataFrame) -> DataFrame:
    """``documents`` whose language can be told, with it as their ``lang``."""
    found = identify(documents).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(documents.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document. A quarter of them, by a checksum of
    doc_id, is held out of learning, to measure accuracy on."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    found = identify(documents, F.col("doc_id").isNotNull() & ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
