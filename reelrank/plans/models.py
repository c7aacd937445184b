"""Jobs over the published factor snapshots.

Factor tables hold one row per entity and model run. These jobs decode them,
choose the current run, and merge runs into the items and users tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import dot
from ..operators import fold_in
from ..operators import models as model_ops
from ..operators import recommend as rec_ops
from ..operators.training import AlsParams, training_rows
from .inputs import Inputs, open_store

DEFAULT_RUN_VERSION = "run-2025-01"
DEFAULT_RUN_TIME = dt.datetime(2025, 1, 15)


def import_factors(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every movie and user factor row decoded, marked valid or not.

    Rows whose text does not decode to a full vector are also written, with
    their raw text and the reason, to an ``invalid_factors`` quarantine.
    """
    inp = Inputs(spark, data_dir)
    decoded = inp.decoded()
    store = open_store(spark, warehouse, "factors")
    store.publish({"invalid_factors": model_ops.invalid_factor_rows(inp.raw.movie_factors, inp.raw.user_factors)})
    return decoded


def export_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid vectors rendered back to index text."""
    return model_ops.export_factors(Inputs(spark, data_dir).current())


def stamp_models(
    spark: SparkSession,
    data_dir: str,
    run_version: str = DEFAULT_RUN_VERSION,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Current vectors wrapped with one run's version and time."""
    return model_ops.stamp_models(Inputs(spark, data_dir).current(), run_version, run_time)


def latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's most recent valid model over all runs."""
    return model_ops.latest_models(Inputs(spark, data_dir).decoded())


def factor_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model run and kind: coverage, usable rows and whether it is current."""
    return model_ops.factor_run_summary(Inputs(spark, data_dir).decoded())


def entities_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and users that have a usable current vector."""
    inp = Inputs(spark, data_dir)
    cur = inp.current()
    movies = cur.where(F.col("kind") == "movie").join(
        inp.items.select(F.col("movie_id").alias("id")), "id", "left_semi"
    )
    users = cur.where(F.col("kind") == "user")
    return movies.select("kind", "id").unionByName(users.select("kind", "id"))


def orphan_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie factor rows whose movie has no items row, with the reason."""
    inp = Inputs(spark, data_dir)
    return model_ops.orphan_factors(inp.raw.movie_factors, inp.items, inp.raw.movie_catalog)


def _old_and_new(inp: Inputs, kind: str) -> tuple[DataFrame, DataFrame]:
    decoded = inp.decoded((kind,))
    return model_ops.run_factors(decoded, 2), model_ops.run_factors(decoded, 1)


def update_item_models(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Items with the older run's models, then the newer run applied by key.

    The items table is first written with the older run's models; the newer
    run is then applied as a partial update into a new snapshot, committed
    together with the report of new factors that have no items row.
    """
    inp = Inputs(spark, data_dir)
    old, new = _old_and_new(inp, "movie")
    store = open_store(spark, warehouse, "items")
    start, _ = model_ops.update_models(
        inp.items.withColumn("model", F.lit(None).cast(model_ops.MODEL_TYPE)),
        model_ops.models_by_key(old, "movie_id"),
    )
    store.publish({"items": start})
    updated, orphans = model_ops.update_models(store.read("items"), model_ops.models_by_key(new, "movie_id"))
    store.publish({"items": updated, "orphan_models": orphans})
    return store.read("items")


def upsert_user_models(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """User rows of the older run, inserted or replaced by the newer run.

    The users table is written with the older run, then the upsert is
    written as a new snapshot; readers switch when it is committed.
    """
    inp = Inputs(spark, data_dir)
    old, new = _old_and_new(inp, "user")
    store = open_store(spark, warehouse, "users")
    store.publish({"users": model_ops.models_by_key(old, "user_id")})
    store.publish({"users": model_ops.upsert_rows(store.read("users"), model_ops.models_by_key(new, "user_id"), "user_id")})
    return store.read("users")


def predict_known_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclipped predicted rating for every typed rating with both current vectors.

    Two equi-joins on the rating keys; adaptive execution splits a hot movie's
    partition and broadcasts a vector table only when its measured size allows.
    """
    inp = Inputs(spark, data_dir)
    cur = inp.current()
    users = cur.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("factor").alias("u"))
    movies = cur.where(F.col("kind") == "movie").select(F.col("id").alias("movie_id"), F.col("factor").alias("m"))
    return (
        inp.ratings.join(users, "user_id")
        .join(movies, "movie_id")
        .select("user_id", "movie_id", "rating", "rated_at", dot(F.col("u"), F.col("m")).alias("prediction"))
    )


def recommend_for_new_users(
    spark: SparkSession, data_dir: str, k: int = 10, reg: float = AlsParams.reg_param, warehouse: str | None = None
) -> DataFrame:
    """Serve the users that the current model run lacks: ``k`` movies each, from vectors made of their ratings.

    New users have ratings but no usable vector in the current run. Their vectors are published into the
    ``users`` table under the run's version and time; all other rows of it stay as they are. Where the
    warehouse has no users yet, those of the current run are stored first. New users none of whose rated movies has a vector
    get no rows and are written to ``unserved_users``. Returns ``user_id, rank, movie_id, title, score``.
    """
    inp = Inputs(spark, data_dir)
    both = ("movie", "user")
    movies = fold_in.finite_vectors(inp.vectors("movie", both))
    known = fold_in.finite_vectors(inp.vectors("user", both)).select(F.col("id").alias("user_id"))
    ratings = training_rows(inp.ratings).join(known, "user_id", "left_anti").checkpoint()
    vectors = fold_in.fold_in_users(ratings, movies, reg).checkpoint()

    store = open_store(spark, warehouse, "new-users")
    run = inp.current().agg(F.max(F.struct("trained_at", "version")).alias("run")).select("run.*")
    models = model_ops.models_by_key(vectors.crossJoin(F.broadcast(run)), "user_id")
    current = inp.current().where(F.col("kind") == "user")
    stored = store.read("users") if store.has("users") else model_ops.models_by_key(current, "user_id")
    unserved = ratings.select("user_id").distinct().join(vectors.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    store.publish({"users": model_ops.upsert_rows(stored, models, "user_id"), "unserved_users": unserved})

    lists = rec_ops.recommend_for_all_users(inp.items, movies, vectors, k)
    return lists.join(inp.items.select("movie_id", "title"), "movie_id").select("user_id", "rank", "movie_id", "title", "score")


def compare_model_runs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How far each user's ``k`` recommendations change from the previous model run to the current one.

    Users with a usable vector in both runs get a row: how many movies both lists hold (``n_kept``), only the
    current one (``n_new``) and only the previous one (``n_dropped``), and whether the first movie is the
    same. Each list is scored within its own run. With a single run there are no rows.
    """
    inp = Inputs(spark, data_dir)
    decoded = inp.decoded()
    runs = [model_ops.run_factors(decoded, number).checkpoint() for number in (1, 2)]
    users = [run.where("kind = 'user'").select("id") for run in runs]
    shared = users[0].join(users[1], "id")
    lists = []
    for run in runs:
        wanted = run.where("kind = 'user'").join(shared, "id", "left_semi")
        lists.append(rec_ops.recommend_for_all_users(inp.items, run.where("kind = 'movie'"), wanted, k))
    return rec_ops.compare_lists(shared.select(F.col("id").alias("user_id")), *lists)
