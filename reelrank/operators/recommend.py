"""Similar-movie, similar-user and recommendation jobs, per request or for all.

Inputs are DataFrames: ``items`` (see :func:`reelrank.operators.items.build_items`),
current movie and user vectors ``(id, factor)`` and a request log. All scoring
goes through :func:`reelrank.operators.topk.top_k`.

Requests are collapsed to *signatures* before scoring: all requests with the
same subject and filters share one scored list, computed for the largest
``k`` among them; each request then keeps its own prefix. A movie that is the
subject of a tenth of all requests is therefore scored once per filter set,
not once per request.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import word_tokens
from .topk import DEFAULT_BLOCK_ROWS, top_k

DEFAULT_K = 10
# Stands for the movie of requests that name none; ids have 32 bits.
NO_MOVIE = -(1 << 62)
SIGNATURE_FILTERS = ("f_term", "f_genre", "f_min_year")


def distinct_requests(rec_requests: DataFrame, kind: str) -> DataFrame:
    """Requests of one kind with redeliveries (same ``request_id``) collapsed."""
    return rec_requests.where(F.col("kind") == kind).dropDuplicates(["request_id"])


def movie_candidates(items: DataFrame, movie_vecs: DataFrame) -> DataFrame:
    """Items with a current vector, with the columns the request filters test."""
    return items.join(movie_vecs.select(F.col("id").alias("movie_id"), "factor"), "movie_id").select(
        F.col("movie_id").alias("cid"),
        F.col("factor").alias("vec"),
        word_tokens(F.col("title")).alias("tokens"),
        "genres",
        F.col("release_year").alias("year"),
    )


def _request_signatures(requests: DataFrame, subject: str, k: Column, filters: bool) -> DataFrame:
    """``request_id, subject, k`` plus the normalised filter columns."""
    cols = [F.col("request_id"), F.col(subject).alias("subject"), k.alias("k")]
    if filters:
        cols += [
            F.lower(F.col("title_exclude")).alias("f_term"),
            F.col("genre").alias("f_genre"),
            F.col("min_year").alias("f_min_year"),
        ]
    return requests.where(F.col(subject).isNotNull()).select(*cols)


def _score_requests(
    requests: DataFrame,
    query_vecs: DataFrame,
    candidates: DataFrame,
    metric: str,
    exclude_self: bool,
    filters: bool,
    block_rows: int,
) -> DataFrame:
    """``request_id, subject, rank, cid, score`` for signature-collapsed requests."""
    sig_cols = ["subject"] + (list(SIGNATURE_FILTERS) if filters else [])
    sigs = requests.groupBy(*sig_cols).agg(F.max("k").alias("k"), F.min("request_id").alias("qid"))
    queries = sigs.join(query_vecs.select(F.col("id").alias("subject"), F.col("factor").alias("vec")), "subject")
    scored = top_k(queries, candidates, "k", metric, exclude_self=exclude_self, block_rows=block_rows)
    # Each request takes the prefix of its signature's list.
    s = sigs.select(*[F.col(c).alias(f"s_{c}") for c in sig_cols], "qid")
    match = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"s_{c}")) for c in sig_cols])
    mapping = requests.join(s, match).select("request_id", "subject", F.col("k").alias("req_k"), "qid")
    return (
        mapping.join(scored, "qid")
        .where(F.col("rank") <= F.col("req_k"))
        .select("request_id", "subject", "rank", "cid", "score")
    )


def similar_movies(
    rec_requests: DataFrame,
    items: DataFrame,
    movie_vecs: DataFrame,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Top movies by cosine to each 'similar' request's movie, under its filters.

    Returns ``request_id, rank, query_movie_id, movie_id, title, score``. The
    query movie must be an item with a current vector; it is excluded by id.
    """
    reqs = _request_signatures(
        distinct_requests(rec_requests, "similar"), "movie_id", F.coalesce(F.col("num"), F.lit(DEFAULT_K)), True
    )
    cands = movie_candidates(items, movie_vecs)
    query_vecs = movie_vecs.join(items.select(F.col("movie_id").alias("id")), "id", "left_semi")
    scored = _score_requests(reqs, query_vecs, cands, "cosine", True, True, block_rows)
    return scored.join(items.select(F.col("movie_id").alias("cid"), "title"), "cid", "left").select(
        "request_id", "rank", F.col("subject").alias("query_movie_id"), F.col("cid").alias("movie_id"), "title", "score"
    )


def similar_users(rec_requests: DataFrame, user_vecs: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Top users by cosine to each 'user' request's user (filters do not apply).

    Returns ``request_id, rank, query_user_id, user_id, score``.
    """
    reqs = _request_signatures(
        distinct_requests(rec_requests, "user"), "user_id", F.coalesce(F.col("num"), F.lit(DEFAULT_K)), False
    )
    cands = user_vecs.select(F.col("id").alias("cid"), F.col("factor").alias("vec"))
    scored = _score_requests(reqs, user_vecs, cands, "cosine", True, False, block_rows)
    return scored.select(
        "request_id", "rank", F.col("subject").alias("query_user_id"), F.col("cid").alias("user_id"), "score"
    )


def recommend_for_users(
    rec_requests: DataFrame,
    items: DataFrame,
    movie_vecs: DataFrame,
    user_vecs: DataFrame,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Top movies by predicted rating (dot product) for each 'user' request.

    Returns ``request_id, rank, user_id, movie_id, title, external_id, score``.
    Movies the user has rated stay candidates.
    """
    reqs = _request_signatures(
        distinct_requests(rec_requests, "user"), "user_id", F.coalesce(F.col("num"), F.lit(DEFAULT_K)), True
    )
    cands = movie_candidates(items, movie_vecs)
    scored = _score_requests(reqs, user_vecs, cands, "dot", False, True, block_rows)
    return scored.join(items.select(F.col("movie_id").alias("cid"), "title", "external_id"), "cid", "left").select(
        "request_id", "rank", F.col("subject").alias("user_id"), F.col("cid").alias("movie_id"),
        "title", "external_id", "score",
    )


def movie_popularity(ratings: DataFrame) -> DataFrame:
    """``movie_id, n_users``: distinct users who rated each movie; ratings without a number do not count.

    Spark first reduces the ratings to distinct pairs within each task, so the most rated movie is no hot key.
    """
    usable = ratings.where("user_id is not null and movie_id is not null and rating is not null")
    return usable.select("movie_id", "user_id").distinct().groupBy("movie_id").agg(F.count("*").alias("n_users"))


def genre_charts(ratings: DataFrame, items: DataFrame, k: int = DEFAULT_K, least_users: int = 20) -> DataFrame:
    """The ``k`` best-rated movies of every genre: ``genre, rank, movie_id, title, external_id, mean_rating, n_users``.

    Movies rated by fewer than ``least_users`` distinct users are left out. Order: mean rating, then
    users, then the smaller id. A genre is any label of an item, also an empty one; items without genres are in no chart.
    """
    usable = ratings.where("user_id is not null and movie_id is not null and rating is not null")
    # Both aggregates are planned by movie and user first, so the most rated movie is reduced before the shuffle.
    rated = usable.groupBy("movie_id").agg(F.avg("rating").alias("mean_rating"), F.countDistinct("user_id").alias("n_users"))
    movies = items.join(rated.where(F.col("n_users") >= least_users), "movie_id")
    labelled = movies.withColumn("genre", F.explode(F.array_distinct("genres")))
    order = Window.partitionBy("genre").orderBy(F.desc("mean_rating"), F.desc("n_users"), "movie_id")
    ranked = labelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("genre", "rank", "movie_id", "title", "external_id", "mean_rating", "n_users")


def popular_movies(
    rec_requests: DataFrame, items: DataFrame, popularity: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """The most widely rated movies that pass each request's filters, without any model.

    Returns ``request_id, kind, rank, movie_id, n_users``. The query movie of a 'similar' request is left out.
    Requests that agree in movie and filters share one list; the user does not matter.
    """
    # Popularity is a vector of length one: the scorer ranks and filters it like any other.
    cands = movie_candidates(
        items, popularity.select(F.col("movie_id").alias("id"), F.array(F.col("n_users").cast("double")).alias("factor"))
    )
    asked = rec_requests.dropDuplicates(["request_id"]).withColumn(
        "_left_out", F.coalesce(F.when(F.col("kind") == "similar", F.col("movie_id")), F.lit(NO_MOVIE))
    )
    reqs = _request_signatures(asked, "_left_out", F.coalesce(F.col("num"), F.lit(DEFAULT_K)), True)
    one = reqs.select(F.col("subject").alias("id"), F.array(F.lit(1.0)).alias("factor")).distinct()
    scored = _score_requests(reqs, one, cands, "dot", True, True, block_rows)
    return scored.join(asked.select("request_id", "kind"), "request_id").select(
        "request_id", "kind", "rank", F.col("cid").alias("movie_id"), F.col("score").cast("bigint").alias("n_users")
    )


def _history_order() -> list[Column]:
    return [F.col("rating").desc(), F.col("movie_id").asc(), F.col("rated_at").desc()]


def top_rated_per_user(ratings: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` best ratings: ``user_id, rank, movie_id, rating, rated_at``.

    Order: rating descending, movie id ascending, time descending; repeated
    ratings of one movie take their own ranks. The limit is a literal, so
    Spark plans a partial per-group limit before the shuffle and a user with
    a third of all ratings is cut to ``k`` rows per map task first.
    """
    w = Window.partitionBy("user_id").orderBy(*_history_order())
    return (
        ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .select("user_id", "movie_id", "rating", "rated_at")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )


def user_top_rated(rec_requests: DataFrame, ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Each 'user' request's best-rated movies with title and external id.

    Returns ``request_id, rank, user_id, movie_id, title, external_id, rating``.
    ``k`` is ``num_last`` (10 when null). The per-user lists are computed
    once for the largest ``k`` requested, over requested users only.
    """
    reqs = distinct_requests(rec_requests, "user").where(F.col("user_id").isNotNull()).select(
        "request_id", "user_id", F.coalesce(F.col("num_last"), F.lit(DEFAULT_K)).alias("k")
    )
    k_max = reqs.agg(F.max("k")).first()[0]
    if k_max is None or k_max <= 0:
        return _empty_history(reqs.sparkSession)
    wanted = reqs.select("user_id").distinct()
    per_user = top_rated_per_user(ratings.join(wanted, "user_id", "left_semi"), int(k_max))
    return (
        reqs.join(per_user, "user_id")
        .where(F.col("rank") <= F.col("k"))
        .join(items.select("movie_id", "title", "external_id"), "movie_id", "left")
        .select("request_id", "rank", "user_id", "movie_id", "title", "external_id", "rating")
    )


def _empty_history(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "request_id long, rank int, user_id long, movie_id long, title string, external_id string, rating double"
    )


# Jobs over every entity with a current vector.


def similar_movies_all(
    items: DataFrame,
    movie_vecs: DataFrame,
    k: int = DEFAULT_K,
    candidate_filter: Column | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """For every item with a vector, its ``k`` most cosine-similar other items.

    ``candidate_filter`` is an items predicate that restricts the neighbours
    (the query movie itself need not pass it). Returns
    ``query_movie_id, rank, movie_id, score``.
    """
    with_vec = items.join(movie_vecs.select(F.col("id").alias("movie_id"), "factor"), "movie_id")
    queries = with_vec.select(F.col("movie_id").alias("qid"), F.col("movie_id").alias("subject"), F.col("factor").alias("vec"))
    cand_rows = with_vec if candidate_filter is None else with_vec.where(candidate_filter)
    cands = cand_rows.select(F.col("movie_id").alias("cid"), F.col("factor").alias("vec"))
    return top_k(queries, cands, k, "cosine", exclude_self=True, block_rows=block_rows).select(
        F.col("qid").alias("query_movie_id"), "rank", F.col("cid").alias("movie_id"), "score"
    )


def similar_users_all(user_vecs: DataFrame, k: int = DEFAULT_K, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """For every user with a vector, the ``k`` most cosine-similar other users."""
    queries = user_vecs.select(F.col("id").alias("qid"), F.col("id").alias("subject"), F.col("factor").alias("vec"))
    cands = user_vecs.select(F.col("id").alias("cid"), F.col("factor").alias("vec"))
    return top_k(queries, cands, k, "cosine", exclude_self=True, block_rows=block_rows).select(
        F.col("qid").alias("query_user_id"), "rank", F.col("cid").alias("user_id"), "score"
    )


def recommend_for_all_users(
    items: DataFrame,
    movie_vecs: DataFrame,
    user_vecs: DataFrame,
    k: int = DEFAULT_K,
    candidate_filter: Column | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """For every user with a vector, the ``k`` items with the highest dot product.

    Returns ``user_id, rank, movie_id, score``.
    """
    with_vec = items.join(movie_vecs.select(F.col("id").alias("movie_id"), "factor"), "movie_id")
    cand_rows = with_vec if candidate_filter is None else with_vec.where(candidate_filter)
    cands = cand_rows.select(F.col("movie_id").alias("cid"), F.col("factor").alias("vec"))
    queries = user_vecs.select(F.col("id").alias("qid"), F.col("factor").alias("vec"))
    return top_k(queries, cands, k, "dot", block_rows=block_rows).select(
        F.col("qid").alias("user_id"), "rank", F.col("cid").alias("movie_id"), "score"
    )


def compare_lists(users: DataFrame, current: DataFrame, previous: DataFrame) -> DataFrame:
    """Per user of ``users``, how two lists of movies (``user_id, rank, movie_id``) differ as sets.

    Returns ``user_id, n_kept, n_new, n_dropped, same_first``; a user may lack either list.
    """
    now = current.select("user_id", "movie_id", F.col("rank").alias("now"))
    then = previous.select("user_id", "movie_id", F.col("rank").alias("then"))
    both = now.join(then, ["user_id", "movie_id"], "full")
    counts = both.groupBy("user_id").agg(
        F.count_if(F.col("now").isNotNull() & F.col("then").isNotNull()).alias("n_kept"),
        F.count_if(F.col("then").isNull()).alias("n_new"),
        F.count_if(F.col("now").isNull()).alias("n_dropped"),
        F.coalesce(F.bool_or((F.col("now") == 1) & (F.col("then") == 1)), F.lit(False)).alias("same_first"),
    )
    none = {"n_kept": 0, "n_new": 0, "n_dropped": 0, "same_first": False}
    return users.join(counts, "user_id", "left").fillna(none)


def user_top_rated_all(ratings: DataFrame, items: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """For every user in the ratings, the ``k`` best-rated movies with titles."""
    return (
        top_rated_per_user(ratings, k)
        .join(items.select("movie_id", "title"), "movie_id", "left")
        .select("user_id", "rank", "movie_id", "title", "rating")
    )
