"""Snapshot tables on Parquet with an atomic, multi-table commit.

Parquet has no keyed update and no overwrite of a table that is being read,
so every write goes to a fresh snapshot folder ``<root>/<table>/snap-<id>``
(save mode ``errorifexists``: a snapshot is written once). Readers never list
snapshot folders; they read the commit log ``<root>/_log/commit=<n>``, where
each commit is a one-row JSON record naming the current snapshot of every
table. A commit becomes visible only when Spark's job commit moves its file
out of the hidden ``_temporary`` folder, so readers see all tables of one
commit or none of them. Reruns write new snapshots and a new commit; the
tables' rows stay the same when the inputs do.

One writer per root is assumed; concurrent writers need an external lock.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

LOG = "_log"


class TableStore:
    """Versioned tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # (commit number, table paths) of the last commit this writer saw or made.
        self._state: tuple[int, dict[str, str]] | None = None

    def _log_path(self) -> str:
        return f"{self.root}/{LOG}"

    def _latest(self) -> tuple[int, dict[str, str]]:
        """Number and table paths of the latest visible commit (-1 and {} before any)."""
        if self._state is None:
            try:
                log = self.spark.read.schema("tables array<struct<name:string,path:string>>, commit long").json(
                    self._log_path()
                )
            except AnalysisException:
                self._state = (-1, {})
                return self._state
            latest = log.orderBy(F.col("commit").desc()).limit(1).collect()
            if latest:
                self._state = (int(latest[0]["commit"]), {t["name"]: t["path"] for t in latest[0]["tables"]})
            else:
                self._state = (-1, {})
        return self._state

    def current(self) -> dict[str, str]:
        """Snapshot path of every table in the latest commit (empty before any)."""
        return dict(self._latest()[1])

    def write_snapshot(self, name: str, df: DataFrame, by: str | None = None) -> str:
        """Write ``df`` as a new snapshot of table ``name``, in folders by column ``by`` if given; returns its path."""
        path = f"{self.root}/{name}/snap-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path, partitionBy=by)
        return path

    def commit(self, tables: dict[str, str]) -> int:
        """Make the given snapshots current together; other tables stay as they are."""
        last, state = self._latest()
        state = {**state, **tables}
        seq = last + 1
        record = self.spark.createDataFrame(
            [(sorted(state.items()),)], "tables array<struct<name:string,path:string>>"
        )
        while True:
            try:
                record.coalesce(1).write.mode("errorifexists").json(f"{self._log_path()}/commit={seq}")
                break
            except AnalysisException as e:
                # A writer that died within a commit left the folder without a record.
                if e.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
                seq += 1
        self._state = (seq, state)
        return seq

    def publish(self, frames: dict[str, DataFrame], by: dict[str, str] | None = None) -> dict[str, str]:
        """Write each frame as a snapshot, then commit them all at once; ``by`` names tables' folder columns.

        The snapshots are independent, so they are written as concurrent
        Spark jobs; the commit waits for all of them, and a failed write
        leaves the previous commit current.
        """
        by = by or {}
        if len(frames) == 1:
            paths = {name: self.write_snapshot(name, df, by.get(name)) for name, df in frames.items()}
        else:
            with ThreadPoolExecutor(max_workers=len(frames)) as pool:
                futures = {name: pool.submit(self.write_snapshot, name, df, by.get(name)) for name, df in frames.items()}
                paths = {name: future.result() for name, future in futures.items()}
        self.commit(paths)
        return paths

    def ensure_tables(self, schemas: dict[str, T.StructType]) -> None:
        """Create each named table as an empty snapshot unless it already exists."""
        missing = {name: schema for name, schema in schemas.items() if not self.has(name)}
        if missing:
            self.publish({name: self.spark.createDataFrame([], schema) for name, schema in missing.items()})

    def has(self, name: str) -> bool:
        return name in self.current()

    def read(self, name: str) -> DataFrame:
        """The current snapshot of table ``name``."""
        paths = self.current()
        if name not in paths:
            raise KeyError(f"table {name!r} has no committed snapshot under {self.root}")
        return self.spark.read.parquet(paths[name])
