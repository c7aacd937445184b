"""Derived inputs shared by the jobs: typed ratings, items, current vectors.

Properties build lazy DataFrames from the raw tables of one data folder.
The small, much-reused serving inputs (the items table and the current
vectors) are materialised once per job with a reliable ``checkpoint()`` in
the shared checkpoint folder: later stages and the block-size counts read
the written rows instead of re-deriving them, the lineage is cut, and a lost
executor does not force a recomputation from the raw tables.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_int32
from ..operators import items as item_ops
from ..operators import models as model_ops
from ..operators import ratings as rating_ops
from ..session import fresh_folder, shared_root
from ..sources.store import TableStore
from ..sources.tables import RawTables


# Factor table and id column of each kind of entity.
FACTOR_TABLES = {"movie": ("movie_factors", "movie_id"), "user": ("user_factors", "user_id")}


def open_store(spark: SparkSession, warehouse: str | None, purpose: str) -> TableStore:
    """The table store at ``warehouse``, or a fresh one under the shared root."""
    return TableStore(spark, warehouse or fresh_folder(spark, purpose))


class Inputs:
    """The raw tables of ``data_dir`` and the standard frames derived from them."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        materialize: bool = True,
        file_format: str = "parquet",
        paths: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = RawTables(spark, data_dir, file_format, paths)
        self.materialize = materialize
        self._frames: dict[object, DataFrame] = {}
        self._by_user: DataFrame | None = None

    def _once(self, key: object, build) -> DataFrame:
        """Build a frame once per instance, checkpointed when materialising."""
        if key not in self._frames:
            df = build()
            if self.materialize:
                shared_root(self.spark)
                df = df.checkpoint(eager=True)
            self._frames[key] = df
        return self._frames[key]

    @property
    def ratings(self) -> DataFrame:
        """Typed ratings (rows of the log that parse)."""
        return rating_ops.conform_ratings(self.raw.rating_log)

    def ratings_of(self, users: DataFrame) -> DataFrame:
        """Typed ratings of the given users only (``users`` has ``user_id``).

        The log is first cut to rows whose user id parses to one of the users,
        a semi-join on that one parsed field, so the other fields are parsed
        only for those rows. The rows kept are exactly the typed ratings of
        those users.
        """
        wanted = users.select(F.col("user_id").alias("_wanted")).distinct()
        if self._by_user is not None:
            return self._by_user.join(wanted, F.col("user_id") == F.col("_wanted"), "left_semi")
        raw = self.raw.rating_log
        cut = raw.join(wanted, parse_int32(F.col("user_id")) == F.col("_wanted"), "left_semi")
        return rating_ops.conform_ratings(cut)

    def store_by_user(self) -> None:
        """Write the typed ratings once, sorted by user, for many calls of :meth:`ratings_of`.

        Later calls read the row groups that hold their users instead of parsing the log again.
        """
        folder = fresh_folder(self.spark, "ratings-by-user")
        # Movie and time divide a user with a large share of all ratings.
        by = ["user_id", "movie_id", "rated_at"]
        self.ratings.repartitionByRange(*by).sortWithinPartitions(*by).write.parquet(folder)
        self._by_user = self.spark.read.parquet(folder)

    @property
    def catalog(self) -> DataFrame:
        """The catalogue scan tagged with each row's storage position."""
        return item_ops.with_storage_order(self.raw.movie_catalog, self.raw.file_format)

    @property
    def items(self) -> DataFrame:
        """One cleaned, linked row per movie id (materialised once)."""
        return self._once("items", lambda: item_ops.build_items(self.catalog, self.raw.movie_links))

    def decoded(self, kinds: tuple[str, ...] = ("movie", "user")) -> DataFrame:
        """Decoded factor rows of the given kinds.

        Each factor table is decoded at most once per job and only when a job
        asks for it, so a movie-only job never parses the user factors.
        """
        frames = []
        for kind in ("movie", "user"):
            if kind in kinds:
                table, key = FACTOR_TABLES[kind]
                frames.append(self._once(
                    ("decoded", kind), lambda t=table, k=kind, c=key: model_ops.decode_factors(self.raw.read(t), k, c)
                ))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def _current_of(self, kind: str, kinds: tuple[str, ...]) -> DataFrame:
        """Valid factors of one kind; only the current run's rows are decoded and kept."""
        runs = reduce(DataFrame.unionByName, [
            self.raw.read(FACTOR_TABLES[k][0]).select(
                "version", model_ops.parse_run_time(F.col("trained_at")).alias("trained_at")
            )
            for k in kinds
        ])
        table, key = FACTOR_TABLES[kind]

        def build() -> DataFrame:
            rows = self.raw.read(table).join(F.broadcast(model_ops.current_version(runs)), "version", "left_semi")
            return model_ops.decode_factors(rows, kind, key).where("valid").drop("valid")

        return self._once(("current", kind, kinds), build)

    def current(self, kinds: tuple[str, ...] = ("movie", "user")) -> DataFrame:
        """Valid factors of the current run, the run chosen over the given kinds."""
        return reduce(DataFrame.unionByName, [self._current_of(kind, kinds) for kind in kinds])

    def vectors(self, kind: str, kinds: tuple[str, ...] | None = None) -> DataFrame:
        """``id, factor`` of current valid vectors of one kind.

        The current run is chosen over the factor tables ``kinds`` (default:
        ``kind`` only).
        """
        return self._current_of(kind, kinds or (kind,)).select("id", "factor")

    @cached_property
    def posters(self) -> DataFrame:
        return self.raw.posters
