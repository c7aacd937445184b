"""Corpus cleaning for language-model training: from raw documents to packed sequences.

``run(spark, data_dir)`` applies ``STAGES`` in order to the ``documents`` table. Each stage
takes the session, the documents that the stage before kept, and the folder with the
tables; its result is written as Parquet and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import decontamination, language_id, line_dedup, packing, simhash
from reelrank.llm.queries import tokenizer_file
from reelrank.llm.tables import saved


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; the model learns from the labelled ones."""
    # The documents' own columns may be called like those of the verdict.
    rows = docs.select("text", F.struct("*").alias("row"))
    return language_id.identify(rows, language_id.train(docs)).where("accepted").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep only the first of equal or nearly equal lines; documents left without a line go."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    groups = simhash.near_duplicate_groups(docs)
    first = groups.where("doc_id = component_id or doc_id is null").select("doc_id").distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]), "left_semi")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark text."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    copies = decontamination.find_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language ID", identify_language),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
