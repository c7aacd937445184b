"""Jobs over the rating log and the catalogue: typing, cleaning, filters.

Each function takes ``(spark, data_dir, **params)`` and returns a lazy
DataFrame over the raw tables in ``data_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import items as item_ops
from ..operators import ratings as rating_ops
from ..sources.store import TableStore
from ..sources.tables import TABLE_NAMES
from .inputs import Inputs, open_store


def conform_ratings(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Type the rating log; write the typed table and its quarantine; return the typed rows.

    The log is read with its declared all-text schema. The two tables follow
    one rule, so together they hold every log row once, and they are committed
    together, so readers never see a typed table without its quarantine. Each
    write scans the log once; caching the parsed log between them would cost
    more than the scan on a large log.
    """
    inp = Inputs(spark, data_dir)
    store = open_store(spark, warehouse, "ratings")
    store.publish(
        {
            "ratings": rating_ops.conform_ratings(inp.raw.rating_log),
            "rejected_ratings": rating_ops.rejected_ratings(inp.raw.rating_log),
        }
    )
    return store.read("ratings")


def rejected_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating log rows that fail typing, with the first failing field."""
    return rating_ops.rejected_ratings(Inputs(spark, data_dir).raw.rating_log)


def ratings_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch-second text with its zone-free date-time and text form."""
    return rating_ops.ratings_event_time(Inputs(spark, data_dir).raw.rating_log)


def count_ratings_in_range(
    spark: SparkSession,
    data_dir: str,
    lo: dt.datetime = dt.datetime(2016, 1, 1),
    hi: dt.datetime = dt.datetime(2016, 2, 1),
    warehouse: str | None = None,
) -> DataFrame:
    """Typed ratings with ``lo <= rated_at < hi``, as one count.

    With a ``warehouse`` the ratings that a load stored there are counted, reading only the months asked for.
    """
    ratings = TableStore(spark, warehouse).read("ratings") if warehouse else Inputs(spark, data_dir).ratings
    return rating_ops.count_in_range(ratings, lo, hi)


def ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings per calendar month: count, distinct users and mean rating."""
    return rating_ops.ratings_by_month(Inputs(spark, data_dir).ratings)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A few typed ratings, in no stated order."""
    return rating_ops.preview(Inputs(spark, data_dir).ratings, n)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored row count of every input table."""
    raw = Inputs(spark, data_dir).raw
    frames = [raw.read(name).select(F.lit(name).alias("table_name")) for name in TABLE_NAMES]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def parse_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue title split into a clean title and a release year."""
    return item_ops.parse_titles(Inputs(spark, data_dir).raw.movie_catalog)


def split_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue genre string as a lower-case list of labels."""
    return item_ops.split_genres(Inputs(spark, data_dir).raw.movie_catalog)


def join_item_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalogue rows inner-joined to their external ids."""
    inp = Inputs(spark, data_dir)
    return item_ops.join_item_links(inp.raw.movie_catalog, inp.raw.movie_links)


def build_items(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write and return the items table: one cleaned, linked row per movie id.

    For a repeated movie id the last catalogue row in storage order wins. A
    rerun writes a new snapshot with the same rows and replaces the old one.
    """
    store = open_store(spark, warehouse, "items")
    store.publish({"items": Inputs(spark, data_dir, materialize=False).items})
    return store.read("items")


def repeated_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue ids with more than one row, with row and version counts."""
    return item_ops.repeated_movie_ids(Inputs(spark, data_dir).raw.movie_catalog)


def poster_urls(spark: SparkSession, data_dir: str, prefix: str = item_ops.POSTER_PREFIX) -> DataFrame:
    """Poster URL of every item ('' for no poster, 'NA' for a failed lookup)."""
    inp = Inputs(spark, data_dir)
    return item_ops.poster_urls(inp.items, inp.posters, prefix)


def title_term_filter(spark: SparkSession, data_dir: str, term: str = "garden") -> DataFrame:
    """Items whose title holds ``term`` as a whole token, in any case."""
    return Inputs(spark, data_dir).items.where(item_ops.title_has(term)).select("movie_id", "title")


def title_exclude_filter(spark: SparkSession, data_dir: str, term: str = "garden") -> DataFrame:
    """Items whose title lacks ``term``; null titles pass."""
    return Inputs(spark, data_dir).items.where(item_ops.title_lacks(term)).select("movie_id", "title")


def genre_filter(spark: SparkSession, data_dir: str, genre: str = "children") -> DataFrame:
    """Items whose genre list holds ``genre`` exactly."""
    return Inputs(spark, data_dir).items.where(item_ops.genre_is(genre)).select("movie_id", "title", "genres")


def release_year_filter(spark: SparkSession, data_dir: str, lo: int = 2012, hi: int | None = None) -> DataFrame:
    """Items released in or after ``lo`` (and up to ``hi`` when given)."""
    items = Inputs(spark, data_dir).items
    return items.where(item_ops.released_between(lo, hi)).select("movie_id", "title", "release_year")


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items row of every movie named by a similar-movie request."""
    inp = Inputs(spark, data_dir)
    ids = (
        inp.raw.rec_requests.where((F.col("kind") == "similar") & F.col("movie_id").isNotNull())
        .select("movie_id")
        .distinct()
    )
    return inp.items.join(ids, "movie_id", "left_semi")


def user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All typed ratings of each user named by a user request."""
    inp = Inputs(spark, data_dir)
    users = inp.raw.rec_requests.where((F.col("kind") == "user") & F.col("user_id").isNotNull()).select("user_id")
    return inp.ratings_of(users)
