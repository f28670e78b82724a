"""Turns raw documents into packed training sequences, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as Parquet and
read again as the ``docs`` of the next stage.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.llm import decontamination, language_id, packing, personal_data, simhash_dedup
from flowcast.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, byte_pair_file
from flowcast.session import configure, staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose language can't be told, such as those without a letter.

    The model is learned from the labels of documents with a letter; without any, all documents stay.
    """
    model = language_id.train(docs)
    return docs if not model.labels else docs.where(~language_id.identify(F.col("text"), model)["rejected"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash_dedup.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.where(F.size(decontamination.benchmark_matches(F.col("text"), benchmark)) == 0)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind; ``n_chars`` follows the new text."""
    redacted = personal_data.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the remaining documents into training sequences."""
    return packing.pack_documents(docs, byte_pair_file(), END_OF_DOCUMENT, SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the packed pieces."""
    docs = configure(spark).read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
