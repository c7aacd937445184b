"""Vectors for users that a published model run lacks, from their own ratings.

With the movie vectors held fixed, a user's vector is the solution of one small linear system, the
user's step of the factorisation: ``(sum v v^T + reg * n * I) u = sum r v`` over the ``n`` ratings
``r`` of movies with vectors ``v``. New users are served at once, without a new training run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import RANK
from ..session import ensure_package_on_workers


def finite_vectors(vectors: DataFrame, rank: int = RANK) -> DataFrame:
    """``vectors`` (with ``factor``) whose factors are ``rank`` finite numbers."""
    finite = F.forall("factor", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size("factor") == rank) & finite)


def equation_terms(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Each user's ``sum n v v^T`` beside ``sum r v`` and ``sum n``, for rows that are sorted by user.

    Returns the distinct users and an array (users, rank, rank + 2); the last column repeats ``sum n``.
    """
    vectors = np.stack(rows["factor"].to_numpy())
    n, total = rows["n"].to_numpy(np.float64), rows["total"].to_numpy(np.float64)
    terms = np.concatenate(
        [
            vectors[:, :, None] * (n[:, None] * vectors)[:, None, :],
            (total[:, None] * vectors)[:, :, None],
            np.repeat(n[:, None, None], vectors.shape[1], axis=1),
        ],
        axis=2,
    )
    users, first = np.unique(rows["user_id"].to_numpy(np.int64), return_index=True)
    return users, np.add.reduceat(terms, first, axis=0)


def solved(terms: np.ndarray, reg: float) -> np.ndarray:
    """The users' vectors from their summed terms."""
    rank = terms.shape[1]
    ridge = reg * terms[:, 0, -1]
    return np.linalg.solve(terms[:, :, :rank] + ridge[:, None, None] * np.eye(rank), terms[:, :, rank : rank + 1])[:, :, 0]


def fold_in_users(ratings: DataFrame, movie_vectors: DataFrame, reg: float, rank: int = RANK) -> DataFrame:
    """``id, factor`` for every user of ``ratings`` with a rating of a movie in ``movie_vectors``.

    ``ratings`` has non-null ``user_id, movie_id, rating``; repeats count each. ``movie_vectors`` has ``id``
    and ``factor``. A user's ratings of one movie are added up before any shuffle by user, so the heaviest user
    sends at most one row for each movie. Rows then stream by in user order and are added to that user's
    equation; no task holds a user's ratings together.
    """
    ensure_package_on_workers(ratings.sparkSession)
    summed = ratings.groupBy("user_id", "movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    vectors = movie_vectors.select(F.col("id").alias("movie_id"), "factor")
    rows = summed.join(vectors, "movie_id").select(F.col("user_id").cast("bigint"), "n", "total", "factor")

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_user, open_terms = None, np.zeros((rank, rank + 2))
        for batch in batches:
            if not len(batch):
                continue
            users, terms = equation_terms(batch)
            if users[0] == open_user:
                terms[0] += open_terms
            elif open_user is not None:
                users, terms = np.concatenate([[open_user], users]), np.concatenate([open_terms[None], terms])
            # The batch's last user may go on in the next one.
            open_user, open_terms = users[-1], terms[-1]
            if len(users) > 1:
                yield pd.DataFrame({"id": users[:-1], "factor": list(solved(terms[:-1], reg))})
        if open_user is not None:
            yield pd.DataFrame({"id": [open_user], "factor": list(solved(open_terms[None], reg))})

    return rows.repartition("user_id").sortWithinPartitions("user_id").mapInPandas(solve, "id bigint, factor array<double>")
