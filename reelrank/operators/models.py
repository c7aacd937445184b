"""Published factor models: decode, pick the current run, stamp, merge.

Factor snapshots arrive as text, one row per entity and model run. Scoring
uses only the *current* run ``V``, the version whose rows carry the latest
``trained_at``. ``V`` is computed as a one-row aggregate and joined back,
so no value travels through the Spark driver and the plan stays lazy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import ntz_text
from ..functions.vectors import RANK, decode_factor_text, encode_factor_text
from .ratings import ntz_literal

MODEL_TYPE = T.StructType(
    [
        T.StructField("factor", T.ArrayType(T.DoubleType())),
        T.StructField("version", T.StringType()),
        T.StructField("trained_at", T.TimestampNTZType()),
    ]
)

def parse_run_time(text: Column) -> Column:
    """A run's 'yyyy-MM-dd HH:mm:ss' time as TIMESTAMP_NTZ; null if malformed."""
    return text.try_cast("timestamp_ntz")


def decode_factors(factors: DataFrame, kind: str, key: str, rank: int = RANK) -> DataFrame:
    """``kind, id, version, trained_at, factor, valid`` for one factor table."""
    valid, factor = decode_factor_text(F.col("factor"), rank)
    return factors.select(
        F.lit(kind).alias("kind"),
        F.col(key).alias("id"),
        "version",
        parse_run_time(F.col("trained_at")).alias("trained_at"),
        factor.alias("factor"),
        valid.alias("valid"),
    )


def invalid_factor_rows(movie_factors: DataFrame, user_factors: DataFrame, rank: int = RANK) -> DataFrame:
    """Factor rows that do not decode, with the raw text and why.

    ``reason`` is ``null_factor`` for a missing text, ``wrong_length`` when
    the values parse but are not ``rank`` of them, else ``unreadable_value``.
    """
    def tag(df: DataFrame, kind: str, key: str) -> DataFrame:
        valid, _ = decode_factor_text(F.col("factor"), rank)
        tokens = F.split(F.col("factor"), " ", -1)
        reason = (
            F.when(F.col("factor").isNull(), "null_factor")
            .when(F.size(tokens) != rank, "wrong_length")
            .otherwise("unreadable_value")
        )
        return df.where(~valid).select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "version", "factor",
                                       reason.alias("reason"))

    return tag(movie_factors, "movie", "movie_id").unionByName(tag(user_factors, "user", "user_id"))


def import_factors(movie_factors: DataFrame, user_factors: DataFrame, rank: int = RANK) -> DataFrame:
    """Decoded movie and user factor rows, each marked valid or not."""
    return decode_factors(movie_factors, "movie", "movie_id", rank).unionByName(
        decode_factors(user_factors, "user", "user_id", rank)
    )


def run_order_key() -> Column:
    """Order of model runs: later ``trained_at`` first, then greater version."""
    return F.struct(F.col("trained_at"), F.col("version"))


def ranked_versions(decoded: DataFrame) -> DataFrame:
    """Distinct runs ``version, trained_at, run_rank`` (1 = current run).

    The number of model runs is tiny, so the global window here sorts a
    handful of rows after a partial distinct.
    """
    from pyspark.sql import Window

    runs = decoded.groupBy("version").agg(F.max("trained_at").alias("trained_at"))
    w = Window.orderBy(F.col("trained_at").desc(), F.col("version").desc())
    return runs.withColumn("run_rank", F.row_number().over(w))


def current_version(decoded: DataFrame) -> DataFrame:
    """One row: the ``version`` of the latest run (ties to the greater version)."""
    return decoded.agg(F.max_by(F.col("version"), run_order_key()).alias("version"))


def run_factors(decoded: DataFrame, run_rank: int = 1) -> DataFrame:
    """Valid rows of the run with the given recency rank (1 = current run)."""
    runs = ranked_versions(decoded).where(F.col("run_rank") == run_rank).select("version")
    return decoded.where(F.col("valid")).join(F.broadcast(runs), "version", "left_semi")


def current_factors(decoded: DataFrame) -> DataFrame:
    """Valid rows of the current run ``V``: ``kind, id, version, trained_at, factor``.

    ``V`` is one row, so broadcasting it is bounded by construction.
    """
    v = current_version(decoded)
    return (
        decoded.where(F.col("valid"))
        .join(F.broadcast(v), "version", "left_semi")
        .select("kind", "id", "version", "trained_at", "factor")
    )


def export_factors(current: DataFrame) -> DataFrame:
    """Current vectors as index text: ``kind, id, version, trained_at, factor_text``."""
    return current.select(
        "kind", "id", "version", ntz_text(F.col("trained_at")).alias("trained_at"),
        encode_factor_text(F.col("factor")).alias("factor_text"),
    )


def model_struct(factor: Column, version: Column, trained_at: Column) -> Column:
    """The ``model`` record: ``struct(factor, version, trained_at)``."""
    return F.struct(
        factor.cast("array<double>").alias("factor"),
        version.alias("version"),
        trained_at.cast("timestamp_ntz").alias("trained_at"),
    )


def stamp_models(current: DataFrame, run_version: str, run_time: dt.datetime, rank: int = RANK) -> DataFrame:
    """Wrap each ``rank``-long current vector with one run's version and time."""
    return current.where(F.size("factor") == rank).select(
        "kind", "id", model_struct(F.col("factor"), F.lit(run_version), ntz_literal(run_time)).alias("model")
    )


def flatten_models(items: DataFrame, users: DataFrame) -> DataFrame:
    """Project the nested model of items and users rows to flat columns."""
    cols = [F.col("model.factor").alias("factor"), F.col("model.version").alias("version"),
            F.col("model.trained_at").alias("trained_at")]
    return items.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), *cols).unionByName(
        users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), *cols)
    )


def latest_models(decoded: DataFrame) -> DataFrame:
    """Per entity, the latest valid model over all runs.

    ``max_by`` is a partial aggregate, so an entity with many runs is reduced
    before the shuffle.
    """
    best = F.max_by(F.struct("version", "trained_at", "factor"), run_order_key())
    return (
        decoded.where(F.col("valid"))
        .groupBy("kind", "id")
        .agg(best.alias("m"))
        .select("kind", "id", "m.version", "m.trained_at", "m.factor")
    )


def models_by_key(factors: DataFrame, key: str) -> DataFrame:
    """``key, model`` from decoded factor rows (one per entity)."""
    return factors.select(
        F.col("id").alias(key), model_struct(F.col("factor"), F.col("version"), F.col("trained_at")).alias("model")
    )


def update_models(items: DataFrame, new_models: DataFrame, key: str = "movie_id") -> tuple[DataFrame, DataFrame]:
    """Partial update by key: set ``model`` where a new one exists.

    Returns ``(updated, orphans)``. Metadata never changes and no row is
    added; new models whose key has no row come back as ``orphans``.
    Applying the same update twice gives the same rows.
    """
    new = new_models.select(F.col(key), F.col("model").alias("_new_model"))
    updated = (
        items.join(new, key, "left")
        .withColumn("model", F.coalesce(F.col("_new_model"), F.col("model")))
        .drop("_new_model")
    )
    orphans = new_models.join(items.select(key), key, "left_anti")
    return updated, orphans


def upsert_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Insert or replace whole rows by key: every new row, plus old rows without one."""
    return new.unionByName(old.join(new.select(key), key, "left_anti"))


def orphan_factors(movie_factors: DataFrame, items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Movie factor rows with no items row, with the reason it is missing."""
    in_catalog = catalog.select("movie_id").distinct().withColumn("_in_cat", F.lit(True))
    return (
        movie_factors.select("movie_id", "version")
        .join(items.select("movie_id"), "movie_id", "left_anti")
        .join(in_catalog, "movie_id", "left")
        .select(
            "movie_id", "version",
            F.when(F.col("_in_cat"), F.lit("no_link")).otherwise(F.lit("not_in_catalog")).alias("reason"),
        )
    )


def factor_run_summary(decoded: DataFrame) -> DataFrame:
    """Per ``(kind, version)``: run time, row counts and whether it is current."""
    v = current_version(decoded).select(F.col("version").alias("_current"))
    per_run = decoded.groupBy("kind", "version").agg(
        F.max("trained_at").alias("trained_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_invalid"),
    )
    return per_run.join(F.broadcast(v), F.col("version") == F.col("_current"), "left").select(
        "kind", "version", "trained_at", "n_rows", "n_valid", "n_invalid",
        F.col("_current").isNotNull().alias("current"),
    )
