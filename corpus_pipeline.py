"""From raw documents to token ids, in five steps.

Documents whose language can't be told go; of each group of near copies one
stays; documents that contain benchmark items go; personal data become
pseudonyms; the texts that are left are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comtam.llm import byte_bpe, decontamination, jaccard_join, language_id, pseudonyms
from comtam.llm.staging import Staging


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language that can be told, which replaces ``lang``."""
    return language_id.keep_identified(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id."""
    return jaccard_join.keep_one_of_each(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in their texts and n_chars counted again."""
    replaced = pseudonyms.pseudonymize(docs, pseudonyms.pseudonym_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the token ids of their texts in place of the texts."""
    return byte_bpe.encode_texts(docs, byte_bpe.ranks_of()).drop("text")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_items),
    ("pseudonyms", replace_personal_data),
    ("tokenization", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``; each reads what the one
    before wrote to the shared folder."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staging.table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
