"""Vectors and lists for users that the model run lacks, and the parameter search."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from reelrank.operators import fold_in

BOTH = ("movie", "user")


def solve(rows, vectors, reg):
    """The user's equation, summed rating by rating."""
    used = [(np.array(vectors[m]), r) for m, r in rows if m in vectors]
    left = sum(np.outer(v, v) for v, _ in used) + reg * len(used) * np.eye(len(used[0][0]))
    return np.linalg.solve(left, sum(r * v for v, r in used))


def test_each_vector_solves_its_equation(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = {m: rng.normal(size=4).tolist() for m in range(30)}
    vectors[7] = [0.0] * 4
    # User 1 has most of the ratings, many of them repeated; user 3 rated only a movie without a vector.
    rows = [(1, int(m), float(r)) for m, r in zip(rng.integers(0, 40, 4000), rng.integers(1, 11, 4000) / 2)]
    rows += [(2, 5, 4.0), (3, 99, 5.0), (4, 7, 3.0)] + [(u, u % 30, 2.5) for u in range(10, 60)]
    ratings = spark.createDataFrame(rows, "user_id int, movie_id int, rating double")
    movies = spark.createDataFrame(list(vectors.items()), "id long, factor array<double>")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # users go on from batch to batch
    try:
        got = {r.id: r.factor for r in fold_in.fold_in_users(ratings, movies, 0.01, rank=4).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert set(got) == {u for u, m, _ in rows if m in vectors}
    for user, factor in got.items():
        want = solve([(m, r) for u, m, r in rows if u == user], vectors, 0.01)
        assert np.allclose(factor, want, rtol=1e-8, atol=1e-10)


def test_only_finite_vectors_of_full_length_count(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, math.nan]), (3, [math.inf, 1.0]), (4, [1.0]), (5, [1.0, None]), (6, None)]
    vectors = spark.createDataFrame(rows, "id long, factor array<double>")
    assert [r.id for r in fold_in.finite_vectors(vectors, 2).collect()] == [1]
