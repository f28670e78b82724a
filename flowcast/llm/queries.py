"""One function per corpus job, ``(spark, data_dir) -> DataFrame``, over the tables in ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.llm import (
    decontamination,
    host_rules,
    language_id,
    masked_lm,
    packing,
    personal_data,
    repeated_passages,
    simhash_dedup,
    source_mixing,
    token_counts,
)
from flowcast.session import configure

BYTE_PAIR_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
REPEATED_BYTES = 400
SOURCE_WEIGHTS = (5, 2, 1)


def byte_pair_file() -> str:
    """The byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_PAIR_FILE)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/documents.parquet")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts per kind and all spans."""
    return personal_data.summarize(personal_data.find_personal_data(documents(spark, data_dir)))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it is kept, given how its source fares."""
    return host_rules.judge_documents(documents(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of tokens of every document, and whether it exceeds the context length."""
    docs = documents(spark, data_dir)
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count(F.col("text"), byte_pair_file()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each document's words are predicted from their neighbours, learned from all documents."""
    return masked_lm.score_documents(documents(spark, data_dir))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the long passages that occur more than once."""
    return repeated_passages.remove_repeats(documents(spark, data_dir), REPEATED_BYTES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into training sequences."""
    return packing.pack_documents(documents(spark, data_dir), byte_pair_file(), END_OF_DOCUMENT, SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the place of its best match."""
    benchmark = configure(spark).read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.benchmark_matches(F.col("text"), benchmark)
    return documents(spark, data_dir).select("doc_id", F.explode(found).alias("m")).select("doc_id", "m.*")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    return simhash_dedup.near_duplicates(documents(spark, data_dir), shingle_words=3, max_bits=2)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a training mix in which sources have fixed weights."""
    return source_mixing.taken_words(documents(spark, data_dir), SOURCE_WEIGHTS)
