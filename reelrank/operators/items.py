"""Catalogue cleaning: titles, genres, links, the keyed items table, posters.

``items`` (the output of :func:`build_items`) has one row per linked movie
id and is the dimension every scoring and report job joins to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import DEFAULT_YEAR, genre_list, title_and_year, word_tokens

ITEM_COLUMNS = ("movie_id", "title", "release_year", "genres", "external_id")

# Default base of poster image URLs; a poster path is appended to it.
POSTER_PREFIX = "https://images.example/t/p/w500"

STORAGE_POS = "storage_pos"


def with_storage_order(scan: DataFrame, file_format: str = "parquet") -> DataFrame:
    """Tag each row of a file scan with its storage position.

    ``storage_pos`` orders files by name and rows as they stand in the file. It must
    be applied directly to a file scan, whose hidden ``_metadata`` column tells the
    file and, for Parquet, the row. Text files have no row numbers: there the
    part of the file that a task reads comes first, then the order in which it reads.
    """
    file = F.col("_metadata.file_path").alias("file")
    if file_format == "parquet":
        return scan.withColumn(STORAGE_POS, F.struct(file, F.col("_metadata.row_index").alias("row")))
    block = F.col("_metadata.file_block_start").alias("block")
    return scan.withColumn(STORAGE_POS, F.struct(file, block, F.monotonically_increasing_id().alias("row")))


def parse_titles(catalog: DataFrame, default_year: int = DEFAULT_YEAR) -> DataFrame:
    """``movie_id, raw_title, title, release_year`` for every catalogue row."""
    clean, year = title_and_year(F.col("title"), default_year)
    return catalog.select("movie_id", F.col("title").alias("raw_title"), clean.alias("title"), year.alias("release_year"))


def split_genres(catalog: DataFrame) -> DataFrame:
    """``movie_id, raw_genres, genres`` for every catalogue row."""
    return catalog.select("movie_id", F.col("genres").alias("raw_genres"), genre_list(F.col("genres")).alias("genres"))


def clean_catalog(catalog: DataFrame, default_year: int = DEFAULT_YEAR, keep: tuple[str, ...] = ()) -> DataFrame:
    """Catalogue rows with clean title, release year and genre list."""
    clean, year = title_and_year(F.col("title"), default_year)
    return catalog.select(
        "movie_id",
        clean.alias("title"),
        year.alias("release_year"),
        genre_list(F.col("genres")).alias("genres"),
        *keep,
    )


def _external_id(links: DataFrame) -> DataFrame:
    return links.select("movie_id", "imdb_id", F.col("tmdb_id").cast("string").alias("external_id"))


def join_item_links(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """Inner join of every cleaned catalogue row to its link row.

    Catalogue rows without a link are dropped, a repeated catalogue row stays
    repeated, and a null tmdb id gives a null ``external_id``.
    """
    return clean_catalog(catalog).join(_external_id(links), "movie_id", "inner").select(
        "movie_id", "title", "release_year", "genres", "imdb_id", "external_id"
    )


def latest_catalog_rows(catalog: DataFrame) -> DataFrame:
    """One catalogue row per movie id: the last one in storage order.

    ``catalog`` needs a ``storage_pos`` column (see :func:`with_storage_order`).
    ``max_by`` aggregates partially before the shuffle, so a movie id with
    many rows never gathers them into one task.
    """
    latest = F.max_by(F.struct("title", "genres"), F.col(STORAGE_POS))
    return catalog.groupBy("movie_id").agg(latest.alias("row")).select("movie_id", "row.title", "row.genres")


def build_items(catalog: DataFrame, links: DataFrame, default_year: int = DEFAULT_YEAR) -> DataFrame:
    """The items table: one row per linked movie id.

    Collapsing repeated ids before the join gives the same rows as collapsing
    after it, because link rows are unique per movie id, and it shrinks the
    join input.
    """
    latest = clean_catalog(latest_catalog_rows(catalog), default_year)
    return latest.join(_external_id(links).drop("imdb_id"), "movie_id", "inner").select(*ITEM_COLUMNS)


def repeated_movie_ids(catalog: DataFrame) -> DataFrame:
    """Catalogue ids with two or more rows: ``movie_id, n_rows, distinct_rows``.

    ``distinct_rows`` counts distinct ``(title, genres)`` pairs with nulls
    treated as equal, which ``count(DISTINCT ...)`` would not do.
    """
    pairs = catalog.groupBy("movie_id", "title", "genres").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("movie_id")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("n_rows") >= 2)
    )


def poster_url(prefix: str, tmdb_id: Column, poster_path: Column) -> Column:
    """Poster URL from a left-joined lookup row.

    ``prefix`` + path when the row exists with a path, '' when the row has
    no path, 'NA' when there is no row (the lookup failed).
    """
    return (
        F.when(tmdb_id.isNull(), F.lit("NA"))
        .when(poster_path.isNull(), F.lit(""))
        .otherwise(F.concat(F.lit(prefix), poster_path))
    )


def with_poster_urls(df: DataFrame, posters: DataFrame, prefix: str = POSTER_PREFIX, external_id: str = "external_id") -> DataFrame:
    """Add ``poster_url`` to rows carrying a text ``external_id``.

    The lookup is a left join on the tmdb id; a null or non-numeric external
    id never matches and gives 'NA'.
    """
    lookup = posters.select(F.col("tmdb_id").alias("_p_id"), F.col("poster_path").alias("_p_path"))
    joined = df.join(lookup, F.col(external_id).try_cast("bigint") == F.col("_p_id"), "left")
    return joined.withColumn("poster_url", poster_url(prefix, F.col("_p_id"), F.col("_p_path"))).drop("_p_id", "_p_path")


def poster_urls(items: DataFrame, posters: DataFrame, prefix: str = POSTER_PREFIX) -> DataFrame:
    """``movie_id, external_id, poster_url`` for every items row."""
    return with_poster_urls(items.select("movie_id", "external_id"), posters, prefix)


# Item predicates. Each is a Column that callers combine with & and |.


def match_all() -> Column:
    """Admits every row: the default filter (Catalyst removes it)."""
    return F.lit(True)


def title_has(term: str) -> Column:
    """Title holds ``term`` as a whole token, in any case; null titles never match."""
    return F.coalesce(F.array_contains(word_tokens(F.col("title")), term.lower()), F.lit(False))


def title_lacks(term: str) -> Column:
    """Title lacks ``term`` as a token; null titles pass."""
    return ~title_has(term)


def genre_is(genre: str) -> Column:
    """Genre list holds ``genre`` exactly (case and spaces count)."""
    return F.coalesce(F.array_contains(F.col("genres"), genre), F.lit(False))


def released_between(lo: int, hi: int | None = None) -> Column:
    """``release_year >= lo`` and, when given, ``<= hi``."""
    cond = F.col("release_year") >= lo
    if hi is not None:
        cond = cond & (F.col("release_year") <= hi)
    return cond
