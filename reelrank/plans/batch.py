"""Precomputation jobs over every entity with a current vector.

These fill page tables ahead of traffic: neighbours of every movie, similar
users, recommendations for every user, and rating histories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import items as item_ops
from ..operators import recommend as rec_ops
from ..operators.topk import top_k
from .inputs import Inputs, open_store

BOTH = ("movie", "user")
# Candidates of a query's first chunk that the approximate jobs score exactly.
SHORTLIST = 16


def similar_movies_all(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every item with a vector, its ``k`` most cosine-similar other items."""
    inp = Inputs(spark, data_dir)
    return rec_ops.similar_movies_all(inp.items, inp.vectors("movie"), k)


def similar_users_all(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every user with a vector, the ``k`` most cosine-similar other users."""
    inp = Inputs(spark, data_dir)
    return rec_ops.similar_users_all(inp.vectors("user"), k)


def recommend_for_all_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every user with a vector, the ``k`` items with the highest predicted rating."""
    inp = Inputs(spark, data_dir)
    return rec_ops.recommend_for_all_users(inp.items, inp.vectors("movie", BOTH), inp.vectors("user", BOTH), k)


def user_top_rated_all(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every user in the ratings, the ``k`` best-rated movies with titles."""
    inp = Inputs(spark, data_dir)
    return rec_ops.user_top_rated_all(inp.ratings, inp.items, k)


def recommend_recent_releases(spark: SparkSession, data_dir: str, lo: int = 2012, k: int = 5) -> DataFrame:
    """For every user with a vector, the ``k`` best items released in ``lo`` or later."""
    inp = Inputs(spark, data_dir)
    recs = rec_ops.recommend_for_all_users(
        inp.items, inp.vectors("movie", BOTH), inp.vectors("user", BOTH), k,
        candidate_filter=item_ops.released_between(lo),
    )
    return recs.join(inp.items.select("movie_id", "title", "release_year"), "movie_id").select(
        "user_id", "rank", "movie_id", "title", "release_year", "score"
    )


def similar_movies_in_genre(spark: SparkSession, data_dir: str, genre: str = "children", k: int = 5) -> DataFrame:
    """For every item with a vector, the ``k`` most similar items holding ``genre``."""
    inp = Inputs(spark, data_dir)
    sims = rec_ops.similar_movies_all(inp.items, inp.vectors("movie"), k, candidate_filter=item_ops.genre_is(genre))
    return sims.join(inp.items.select("movie_id", "title"), "movie_id").select(
        "query_movie_id", "rank", "movie_id", "title", "score"
    )


def similar_excluding_title_term(spark: SparkSession, data_dir: str, term: str = "garden", k: int = 5) -> DataFrame:
    """For every item with a vector, the ``k`` most similar items whose title lacks ``term``."""
    inp = Inputs(spark, data_dir)
    sims = rec_ops.similar_movies_all(inp.items, inp.vectors("movie"), k, candidate_filter=item_ops.title_lacks(term))
    return sims.join(inp.items.select("movie_id", "title"), "movie_id").select(
        "query_movie_id", "rank", "movie_id", "title", "score"
    )


def similar_movies_report_all(
    spark: SparkSession, data_dir: str, k: int = 10, prefix: str = item_ops.POSTER_PREFIX,
    warehouse: str | None = None,
) -> DataFrame:
    """Write and return neighbour pages: every item's ``k`` nearest items with titles and posters.

    The pages table is written clustered by ``query_movie_id``, so a page
    lookup reads one small range of row groups.
    """
    pages = _similar_pages(spark, data_dir, k, prefix)
    store = open_store(spark, warehouse, "pages")
    store.publish({"similar_pages": pages.repartitionByRange("query_movie_id").sortWithinPartitions("query_movie_id", "rank")})
    return store.read("similar_pages")


def _similar_pages(spark: SparkSession, data_dir: str, k: int, prefix: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    sims = rec_ops.similar_movies_all(inp.items, inp.vectors("movie"), k)
    meta = inp.items.select("movie_id", "title", "external_id")
    rows = item_ops.with_poster_urls(sims.join(meta, "movie_id", "left"), inp.posters, prefix)
    query_titles = inp.items.select(F.col("movie_id").alias("query_movie_id"), F.col("title").alias("query_title"))
    return rows.join(query_titles, "query_movie_id", "left").select(
        "query_movie_id", "query_title", "rank", "movie_id", "title", "poster_url", "score"
    )


def user_recs_report_all(
    spark: SparkSession, data_dir: str, k: int = 10, prefix: str = item_ops.POSTER_PREFIX,
    warehouse: str | None = None,
) -> DataFrame:
    """Write and return user pages: ``k`` best-rated and ``k`` recommended items per user.

    The pages table is written clustered by ``user_id``.
    """
    pages = _user_pages(spark, data_dir, k, prefix)
    store = open_store(spark, warehouse, "pages")
    store.publish({"user_pages": pages.repartitionByRange("user_id").sortWithinPartitions("user_id", "section", "rank")})
    return store.read("user_pages")


def _user_pages(spark: SparkSession, data_dir: str, k: int, prefix: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    user_vecs = inp.vectors("user", BOTH)
    users = user_vecs.select(F.col("id").alias("user_id"))
    history = rec_ops.top_rated_per_user(inp.ratings.join(users, "user_id", "left_semi"), k).select(
        "user_id", F.lit("history").alias("section"), "rank", "movie_id", F.col("rating").alias("score")
    )
    recs = rec_ops.recommend_for_all_users(inp.items, inp.vectors("movie", BOTH), user_vecs, k).select(
        "user_id", F.lit("recommended").alias("section"), "rank", "movie_id", "score"
    )
    meta = inp.items.select("movie_id", "title", "external_id")
    rows = history.unionByName(recs).join(meta, "movie_id", "left")
    return item_ops.with_poster_urls(rows, inp.posters, prefix).select(
        "user_id", "section", "rank", "movie_id", "title", "poster_url", "score"
    )


def genre_charts(
    spark: SparkSession, data_dir: str, k: int = 10, least_users: int = 20, prefix: str = item_ops.POSTER_PREFIX,
    warehouse: str | None = None,
) -> DataFrame:
    """Write and return front-page charts: the ``k`` best-rated movies of every genre, with titles and posters."""
    inp = Inputs(spark, data_dir)
    charts = item_ops.with_poster_urls(rec_ops.genre_charts(inp.ratings, inp.items, k, least_users), inp.posters, prefix)
    columns = ("genre", "rank", "movie_id", "title", "poster_url", "mean_rating", "n_users")
    store = open_store(spark, warehouse, "charts")
    store.publish({"genre_charts": charts.select(*columns).repartitionByRange("genre").sortWithinPartitions("genre", "rank")})
    return store.read("genre_charts")


def approx_similar_movies_all(spark: SparkSession, data_dir: str, k: int = 10, shortlist: int = SHORTLIST) -> DataFrame:
    """Approximate ``k`` nearest items by cosine for every item with a vector.

    Scores are exact; what may be missed is an item far from the direction that the query shares with
    others, or one that single precision keeps off the ``shortlist`` (see :func:`reelrank.operators.topk.top_k`).
    """
    inp = Inputs(spark, data_dir)
    vecs = inp.items.select("movie_id").join(inp.vectors("movie").withColumnRenamed("id", "movie_id"), "movie_id")
    queries = vecs.select(F.col("movie_id").alias("qid"), F.col("movie_id").alias("subject"), F.col("factor").alias("vec"))
    cands = vecs.select(F.col("movie_id").alias("cid"), F.col("factor").alias("vec"))
    return top_k(queries, cands, k, "cosine", exclude_self=True, shortlist=shortlist).select(
        F.col("qid").alias("query_movie_id"), "rank", F.col("cid").alias("movie_id"), "score"
    )


def approx_recommend_for_all_users(
    spark: SparkSession, data_dir: str, k: int = 10, shortlist: int = SHORTLIST
) -> DataFrame:
    """Approximate ``k`` best items by predicted rating for every user with a vector."""
    inp = Inputs(spark, data_dir)
    movies = inp.items.select("movie_id").join(
        inp.vectors("movie", BOTH).withColumnRenamed("id", "movie_id"), "movie_id"
    )
    cands = movies.select(F.col("movie_id").alias("cid"), F.col("factor").alias("vec"))
    queries = inp.vectors("user", BOTH).select(F.col("id").alias("qid"), F.col("factor").alias("vec"))
    return top_k(queries, cands, k, "dot", shortlist=shortlist).select(
        F.col("qid").alias("user_id"), "rank", F.col("cid").alias("movie_id"), "score"
    )
