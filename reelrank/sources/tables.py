"""Declared schemas and readers for the raw input tables.

Every raw table is read with an explicit schema, so that no inference pass
runs and a drifted file fails loudly instead of silently changing types.
The rating log is read with every column as text: typing it is the job of
:func:`reelrank.operators.ratings.conform_ratings`, which quarantines rows
that do not parse instead of failing the load.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATING_LOG = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

MOVIE_CATALOG = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

MOVIE_LINKS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("imdb_id", T.StringType()),
        T.StructField("tmdb_id", T.LongType()),
    ]
)

POSTERS = T.StructType(
    [
        T.StructField("tmdb_id", T.LongType()),
        T.StructField("poster_path", T.StringType()),
    ]
)

MOVIE_FACTORS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("factor", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("trained_at", T.StringType()),
    ]
)

USER_FACTORS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("factor", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("trained_at", T.StringType()),
    ]
)

REC_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("num", T.IntegerType()),
        T.StructField("num_last", T.IntegerType()),
        T.StructField("title_exclude", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("min_year", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "rating_log": RATING_LOG,
    "movie_catalog": MOVIE_CATALOG,
    "movie_links": MOVIE_LINKS,
    "posters": POSTERS,
    "movie_factors": MOVIE_FACTORS,
    "user_factors": USER_FACTORS,
    "rec_requests": REC_REQUESTS,
}

TABLE_NAMES = tuple(SCHEMAS)

# What an empty CSV field reads as before it becomes null: a sign that no text holds.
NO_VALUE = "\ufdd0"

# Scans of fewer partitions (about 1 GB at Spark's default size) may be rebalanced.
FEW_PARTITIONS = 8


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Location of table ``name`` under ``data_dir`` (a file or folder named for its format)."""
    return os.path.join(data_dir, f"{name}.{file_format}")


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a frame that has fewer partitions than the cluster has cores.

    A log written as one Parquet row group reads as a single task, which
    leaves every core but one idle while the text is parsed. ``df`` must be a plain
    scan. When it has fewer partitions than the cluster has cores, and so few that
    moving them is cheap, its rows are rebalanced across the cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, FEW_PARTITIONS):
        return df.repartition(cores)
    return df


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of the CSV files at ``path`` runs over several lines.

    Quotes come in pairs within a line unless a field goes on in the next one.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def _csv_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """A reader that gives the text of header CSV files back as it was written.

    Fields with commas, quotes or line breaks are quoted and their own quotes doubled. An empty
    field is null and ``""`` is empty text; spaces stay. Spark can split a large file among tasks unless
    quoted fields run over several lines, which one scan of the raw lines finds out first.
    """
    return spark.read.options(
        header=True, inferSchema=False, mode="PERMISSIVE", escape='"', nullValue=NO_VALUE, emptyValue="",
        multiLine=has_line_breaks(spark, path),
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV with every column as text (no inference pass)."""
    return _csv_reader(spark, path).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV with a declared schema.

    Declaring the schema saves the extra pass that type inference makes over
    the whole file; a field that does not fit its type reads as null.
    """
    return _csv_reader(spark, path).schema(schema).csv(path)


def read_table(
    spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet", path: str | None = None
) -> DataFrame:
    """Read one raw table, stored as ``parquet`` or header ``csv``, with its declared schema.

    The table lies at ``path``, or under its name in ``data_dir``. The columns of a CSV file are
    taken in the schema's order, whatever its header calls them.
    """
    path = path or table_path(data_dir, name, file_format)
    if file_format == "csv":
        return read_csv_typed(spark, path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class RawTables:
    """Lazy accessors for the raw tables of one data folder.

    Each property returns a scan; no row is read until an action
    runs, and Catalyst prunes every scan to the columns a job uses. ``paths`` names
    tables that lie elsewhere.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, file_format: str = "parquet", paths: dict[str, str] | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.file_format = file_format
        self.paths = paths or {}
        self._scans: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._scans:
            path = self.paths.get(name)
            self._scans[name] = read_table(self.spark, self.data_dir, name, self.file_format, path)
        return self._scans[name]

    @property
    def rating_log(self) -> DataFrame:
        return spread_small_scan(self.read("rating_log"))

    @property
    def movie_catalog(self) -> DataFrame:
        return self.read("movie_catalog")

    @property
    def movie_links(self) -> DataFrame:
        return self.read("movie_links")

    @property
    def posters(self) -> DataFrame:
        return self.read("posters")

    @property
    def movie_factors(self) -> DataFrame:
        return self.read("movie_factors")

    @property
    def user_factors(self) -> DataFrame:
        return self.read("user_factors")

    @property
    def rec_requests(self) -> DataFrame:
        return self.read("rec_requests")
