"""Request-serving jobs: similar movies and users, recommendations, reports.

A request log row asks either for movies like a movie (``similar``) or for
recommendations for a user (``user``), optionally restricted by a title word
to avoid, a genre and an earliest release year. These jobs answer a whole
log at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import items as item_ops
from ..operators import recommend as rec_ops
from ..session import fresh_folder
from ..sources.store import TableStore
from .inputs import Inputs

def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top movies by cosine to each similar-movie request, under its filters."""
    inp = Inputs(spark, data_dir)
    return rec_ops.similar_movies(inp.raw.rec_requests, inp.items, inp.vectors("movie"))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top users by cosine to each user request's user."""
    inp = Inputs(spark, data_dir)
    return rec_ops.similar_users(inp.raw.rec_requests, inp.vectors("user"))


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top movies by predicted rating for each user request, under its filters."""
    inp = Inputs(spark, data_dir)
    return _recommend(inp, inp.raw.rec_requests)


def _recommend(inp: Inputs, requests: DataFrame) -> DataFrame:
    both = ("movie", "user")
    return rec_ops.recommend_for_users(requests, inp.items, inp.vectors("movie", both), inp.vectors("user", both))


def user_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user request's best-rated movies with title and external id."""
    inp = Inputs(spark, data_dir)
    requests = inp.raw.rec_requests
    users = requests.where(F.col("kind") == "user").select("user_id")
    return rec_ops.user_top_rated(requests, inp.ratings_of(users), inp.items)


def _similar_report(inp: Inputs, requests: DataFrame, prefix: str) -> DataFrame:
    rows = rec_ops.similar_movies(requests, inp.items, inp.vectors("movie"))
    query_titles = inp.items.select(F.col("movie_id").alias("query_movie_id"), F.col("title").alias("query_title"))
    ext = inp.items.select("movie_id", "external_id")
    with_posters = item_ops.with_poster_urls(rows.join(ext, "movie_id", "left"), inp.posters, prefix)
    return with_posters.join(query_titles, "query_movie_id", "left").select(
        "request_id", "rank", "query_movie_id", "query_title", "movie_id", "title", "poster_url", "score"
    )


def similar_movies_report(spark: SparkSession, data_dir: str, prefix: str = item_ops.POSTER_PREFIX) -> DataFrame:
    """Similar-movie answers with the query title and each neighbour's poster URL."""
    inp = Inputs(spark, data_dir)
    return _similar_report(inp, inp.raw.rec_requests, prefix)


def _user_report(inp: Inputs, requests: DataFrame, prefix: str) -> DataFrame:
    both = ("movie", "user")
    user_vecs = inp.vectors("user", both)
    # Requests whose user has no current vector get no rows at all.
    served = requests.where(F.col("kind") == "user").join(
        user_vecs.select(F.col("id").alias("user_id")), "user_id", "left_semi"
    )
    history = rec_ops.user_top_rated(served, inp.ratings_of(served.select("user_id")), inp.items).select(
        "request_id", F.lit("history").alias("section"), "rank", "movie_id", F.col("rating").alias("score")
    )
    recs = rec_ops.recommend_for_users(served, inp.items, inp.vectors("movie", both), user_vecs).select(
        "request_id", F.lit("recommended").alias("section"), "rank", "movie_id", "score"
    )
    titled = history.unionByName(recs).join(inp.items.select("movie_id", "title", "external_id"), "movie_id", "left")
    return item_ops.with_poster_urls(titled, inp.posters, prefix).select(
        "request_id", "section", "rank", "movie_id", "title", "poster_url", "score"
    )


def user_recs_report(spark: SparkSession, data_dir: str, prefix: str = item_ops.POSTER_PREFIX) -> DataFrame:
    """For each user request: best-rated movies, then recommendations, with posters."""
    inp = Inputs(spark, data_dir)
    return _user_report(inp, inp.raw.rec_requests, prefix)


def answer_rows(inp: Inputs, requests: DataFrame, prefix: str) -> DataFrame:
    """Report rows for every distinct request: similar lists, histories and recommendations."""
    similar = _similar_report(inp, requests, prefix).select(
        "request_id", F.lit("similar").alias("kind"), F.lit("similar").alias("section"), "rank", "movie_id",
        "title", "poster_url", "score",
    )
    users = _user_report(inp, requests, prefix).select(
        "request_id", F.lit("user").alias("kind"), "section", "rank", "movie_id", "title", "poster_url", "score"
    )
    return similar.unionByName(users)


def answer_request_log(
    spark: SparkSession, data_dir: str, prefix: str = item_ops.POSTER_PREFIX, warehouse: str | None = None
) -> DataFrame:
    """Answer every distinct request in the log; write and return the results table.

    The results and the unanswered requests are written as one commit of a
    :class:`TableStore`; a rerun commits new snapshots that replace both, so
    no request's rows are ever present twice.
    """
    inp = Inputs(spark, data_dir)
    store = TableStore(spark, warehouse or fresh_folder(spark, "answers"))
    requests = inp.raw.rec_requests
    answered = answer_rows(inp, requests, prefix)
    clustered = answered.repartitionByRange("request_id").sortWithinPartitions("request_id", "section", "rank")
    answers_path = store.write_snapshot("answers", clustered)
    answers = spark.read.parquet(answers_path)
    unanswered_path = store.write_snapshot("unanswered_requests", unanswered_reasons(inp, requests, answers))
    store.commit({"answers": answers_path, "unanswered_requests": unanswered_path})
    return store.read("answers")


def unanswered_reasons(inp: Inputs, requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Distinct requests without answer rows, with why: unknown subject, no factor, empty."""
    both = ("movie", "user")
    reqs = requests.dropDuplicates(["request_id"]).select("request_id", "kind", "movie_id", "user_id")
    missing = reqs.join(answers.select("request_id").distinct(), "request_id", "left_anti")
    items = inp.items.select(F.col("movie_id"), F.lit(True).alias("_item"))
    movie_vecs = inp.vectors("movie").select(F.col("id").alias("movie_id"), F.lit(True).alias("_mvec"))
    known_users = inp.raw.user_factors.select("user_id").distinct().withColumn("_user", F.lit(True))
    user_vecs = inp.vectors("user", both).select(F.col("id").alias("user_id"), F.lit(True).alias("_uvec"))
    # Each kind joins on its own subject: the other one is null in all its rows.
    similar = missing.where(F.col("kind") == "similar").join(items, "movie_id", "left").join(movie_vecs, "movie_id", "left")
    users = missing.where(F.col("kind") != "similar").join(known_users, "user_id", "left").join(user_vecs, "user_id", "left")

    def why(rows: DataFrame, known: str, has_vec: str) -> DataFrame:
        reason = F.when(F.col(known).isNull(), "unknown_subject").when(F.col(has_vec).isNull(), "no_factor").otherwise("empty")
        return rows.select("request_id", "kind", reason.alias("reason"))

    return why(similar, "_item", "_mvec").unionByName(why(users, "_user", "_uvec"))


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests that get no answer rows, with the reason."""
    inp = Inputs(spark, data_dir)
    return unanswered_reasons(inp, inp.raw.rec_requests, answer_rows(inp, inp.raw.rec_requests, item_ops.POSTER_PREFIX))


def answer_with_popular_movies(
    spark: SparkSession, data_dir: str, prefix: str = item_ops.POSTER_PREFIX, warehouse: str | None = None
) -> DataFrame:
    """Answer every request that has no personal answer with the most widely rated movies that pass its filters.

    Returns and writes ``request_id, kind, rank, movie_id, title, poster_url, n_users`` as ``popular_answers``, one
    list for each distinct request. Requests that still have no row, because they ask for none or no movie passes, go to
    ``still_unanswered`` with the reason why they had no personal answer.
    """
    inp = Inputs(spark, data_dir)
    requests = inp.raw.rec_requests
    missing = unanswered_reasons(inp, requests, answer_rows(inp, requests, prefix)).checkpoint()
    asked = requests.join(missing.select("request_id"), "request_id", "left_semi")
    lists = rec_ops.popular_movies(asked, inp.items, rec_ops.movie_popularity(inp.ratings))
    titled = lists.join(inp.items.select("movie_id", "title", "external_id"), "movie_id")
    answers = item_ops.with_poster_urls(titled, inp.posters, prefix).select(
        "request_id", "kind", "rank", "movie_id", "title", "poster_url", "n_users"
    )
    store = TableStore(spark, warehouse or fresh_folder(spark, "popular-answers"))
    path = store.write_snapshot("popular_answers", answers.repartitionByRange("request_id").sortWithinPartitions("request_id", "rank"))
    left = missing.join(spark.read.parquet(path).select("request_id"), "request_id", "left_anti")
    store.commit({"popular_answers": path, "still_unanswered": store.write_snapshot("still_unanswered", left)})
    return store.read("popular_answers")


def demo_recommendations(
    spark: SparkSession,
    data_dir: str,
    movie_a: int | None = None,
    movie_b: int | None = None,
    user: int | None = None,
    term: str = "garden",
    genre: str = "children",
    year: int = 2012,
    prefix: str = item_ops.POSTER_PREFIX,
) -> DataFrame:
    """Five demonstration lists of five as one result.

    Call 1: movies like ``movie_a``; call 2: the same without titles holding
    ``term``; call 3: movies like ``movie_b``, in ``genre``; call 4: history and
    recommendations for ``user``; call 5: the same, released in ``year`` or later.
    Subjects that are not given are the most-rated movie with a vector, the smallest
    movie id with one, and the user with a vector and the most ratings.
    """
    inp = Inputs(spark, data_dir)
    both = ("movie", "user")
    counts_m = inp.ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    movies = inp.items.select("movie_id").join(
        inp.vectors("movie").select(F.col("id").alias("movie_id")), "movie_id", "left_semi"
    )
    rated_movies = movies.join(counts_m, "movie_id", "left").fillna(0, ["n"])
    pick = rated_movies.agg(
        F.coalesce(F.lit(movie_a), F.max_by("movie_id", F.struct(F.col("n"), -F.col("movie_id")))).alias("movie_a"),
        F.coalesce(F.lit(movie_b), F.min("movie_id")).alias("movie_b"),
    ).checkpoint()  # one row that every call below reads
    counts_u = inp.ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    users = inp.vectors("user", both).select(F.col("id").alias("user_id")).join(counts_u, "user_id", "left").fillna(0, ["n"])
    most_rating = F.max_by("user_id", F.struct(F.col("n"), -F.col("user_id")))
    pick_u = users.agg(F.coalesce(F.lit(user), most_rating).alias("user")).checkpoint()

    def request(call: int, kind: str, subject_col, *, term_=None, genre_=None, year_=None, source=None):
        return source.select(
            F.lit(call).cast("long").alias("request_id"),
            F.lit(kind).alias("kind"),
            (subject_col if kind == "similar" else F.lit(None)).cast("long").alias("movie_id"),
            (subject_col if kind == "user" else F.lit(None)).cast("long").alias("user_id"),
            F.lit(5).alias("num"),
            F.lit(5).alias("num_last"),
            F.lit(term_).cast("string").alias("title_exclude"),
            F.lit(genre_).cast("string").alias("genre"),
            F.lit(year_).cast("int").alias("min_year"),
        )

    reqs = (
        request(1, "similar", F.col("movie_a"), source=pick)
        .unionByName(request(2, "similar", F.col("movie_a"), term_=term, source=pick))
        .unionByName(request(3, "similar", F.col("movie_b"), genre_=genre, source=pick))
        .unionByName(request(4, "user", F.col("user"), source=pick_u))
        .unionByName(request(5, "user", F.col("user"), year_=year, source=pick_u))
    )
    answers = answer_rows(inp, reqs, prefix)
    return answers.select(
        F.col("request_id").cast("int").alias("call"), "section", "rank", "movie_id", "title", "poster_url", "score"
    )
