"""The text operators over whole tables, with their production settings.

Each function takes the session and the folder with the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_folder
from . import (
    decontamination,
    language_id,
    line_dedup,
    lm_scoring,
    packing,
    paragraph_sketch,
    simhash,
    token_counts,
    token_shards,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(parts: int):
    """A document's part in a split that depends on its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of a benchmark text in the documents, with its place and edits."""
    return decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them."""
    scored = lm_scoring.score_documents(_table(spark, data_dir, "documents"), _fold(7) != 2)
    return scored.select(
        "doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def edited_text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraph sketches of every document and of its edited version, compared with each other."""
    return paragraph_sketch.compare_with_edits(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the packed training sequences."""
    docs = _table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), keep_words=True)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE token count of every document."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that is repeated, up to two edits, within or between documents."""
    return line_dedup.repeated_lines(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", (_fold(5) == 0).alias("held_out"))
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the shards written for them."""
    folder = fresh_folder(spark, "token-shards")
    shards = token_shards.write_shards(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return token_shards.read_documents(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
