"""Helpers that the text operators share: input columns and intermediate tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_folder


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text read as empty; other columns cannot clash."""
    return docs.select("doc_id", F.coalesce(docs["text"], F.lit("")).alias("text"))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage with files that outlive a lost executor, and computes the
    plan a single time however often the result is used.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def parts_for(spark: SparkSession, amount: float, per_part: float) -> int:
    """How many parts hold ``amount`` at ``per_part`` each: at least one for each shuffle partition."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(amount / per_part))


def small_side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df``, a stored table with short rows, for broadcast if counting proves it small; else as it is."""
    return F.broadcast(df) if df.count() <= most_rows else df


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
