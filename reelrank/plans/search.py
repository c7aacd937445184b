"""Keyword search jobs over the items table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import search as search_ops
from ..session import shared_root
from .inputs import Inputs


def search_titles(spark: SparkSession, data_dir: str, query: str = "garden", k: int = 3) -> DataFrame:
    """Top item titles by BM25 relevance to ``query``."""
    return search_ops.search_titles(Inputs(spark, data_dir).items, query, k)


def search_all_fields(
    spark: SparkSession, data_dir: str, query: str = "golden river drama 2012", k: int = 1
) -> DataFrame:
    """Top items by BM25 relevance of ``query`` over title, genres, year and external id."""
    return search_ops.search_all_fields(Inputs(spark, data_dir).items, query, k)


def answer_title_searches(spark: SparkSession, data_dir: str, searches: DataFrame, k: int = 3) -> DataFrame:
    """Answer a whole log of title searches (``request_id, text``) at once: ``request_id, rank, movie_id, title, score``."""
    shared_root(spark)
    items = Inputs(spark, data_dir).items.where("title is not null").select("movie_id", "title")
    return search_ops.search_log(items, searches, k).join(items, "movie_id").select("request_id", "rank", "movie_id", "title", "score")
