"""Exact top-k vector scoring by blocked matrix products.

Scoring every query vector against every candidate vector is the core of
similar-item, similar-user and recommendation jobs. A row-level cross join
would materialise queries x candidates rows and shuffle them; instead the
candidates are hashed into wide stripes and the queries into blocks, and every
(query block, stripe) pair meets in one task (``cogroup().applyInPandas``).
The task walks the stripe in chunks. One single-precision matrix product per chunk tells
which candidates can still enter a query's running top ``k``; only those are scored
exactly, so nearly all pairs cost a few machine instructions. For dot products the longest candidates come
first, and a query leaves the walk once no shorter one can serve it better.
A window then merges the stripes' winners into the global top ``k``.

A query is copied once per stripe and a candidate once per query block. Stripes
and blocks have bounded sizes, so memory per task does not grow with the data; small inputs are
dealt to as many blocks as the cluster has cores. Scores do not depend on how
rows are dealt.

Ordering is total and deterministic: score descending, then candidate id
ascending. Null and NaN scores (zero or broken vectors) are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from ..session import ensure_package_on_workers, shared_root

# Rows of one score matrix, on either side.
DEFAULT_BLOCK_ROWS = 512
# Candidate vectors that one task holds, and queries that it answers.
STRIPE_ROWS = 131072
QUERY_ROWS = 65536

RESULT_SCHEMA = "qid long, cid long, score double, k int"

# Pairs that wait to be scored exactly, for each place in a block's lists.
WAITING = 16

# Approximate lists: share of a stripe that is compared with a group of similar queries, candidates that are at
# least, the fewest groups where there are as many queries, and how often the groups' centres are moved.
NEAR_SHARE = 0.2
NEAR_LEAST = 4096
GROUPS_LEAST = 128
CENTRE_ROUNDS = 4

# Optional query columns that restrict candidates per query.
QUERY_FILTERS = ("f_term", "f_genre", "f_min_year")

# Squared lengths between these bounds neither overflow nor vanish in a product.
_SQUARES = (1e-200, 1e200)
# Positions of queries and candidates, and their scores.
_NO_PAIRS = (np.array([], np.int64), np.array([], np.int64), np.array([], np.float64))


def _as_matrix(values: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in values.to_numpy()])


def pairwise_dot(qv: np.ndarray, cv: np.ndarray) -> np.ndarray:
    """All dot products, summed term by term in index order.

    A BLAS matrix product would be faster but chooses its summation order by
    matrix shape, so a score could change in its last bit with the block it
    was computed in, and a tie between two candidates could flip. Summing in
    index order gives every pair the same score in any block, equal to the
    unrolled dot product of :func:`reelrank.functions.vectors.dot`.
    """
    s = qv[:, 0, None] * cv[None, :, 0]
    for d in range(1, qv.shape[1]):
        s += qv[:, d, None] * cv[None, :, d]
    return s


def norms(v: np.ndarray) -> np.ndarray:
    """Euclidean lengths, with squares summed in index order."""
    acc = v[:, 0] * v[:, 0]
    for d in range(1, v.shape[1]):
        acc = acc + v[:, d] * v[:, d]
    return np.sqrt(acc)


class _Vectors(NamedTuple):
    """One side of a task: exact vectors, their lengths, and single-precision copies no longer than 1."""

    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    rough: np.ndarray
    plain: np.ndarray


def _vectors(ids: pd.Series, vectors: pd.Series, unit: bool) -> _Vectors:
    """``rough`` holds each vector at length 1 if ``unit``, else all divided by the greatest length.

    Rows that are not ``plain`` hold values for which single precision tells nothing.
    """
    exact = _as_matrix(vectors)
    with np.errstate(all="ignore"):
        lengths = norms(exact)
        squares = lengths * lengths
        plain = (lengths == 0) & ~exact.any(axis=1) | (squares > _SQUARES[0]) & (squares < _SQUARES[1])
        scale = np.where(lengths > 0, lengths, 1.0) if unit else max(lengths[plain].max(initial=0.0), _SQUARES[0])
        rough = (exact / (scale[:, None] if unit else scale)).astype(np.float32)
    return _Vectors(ids.to_numpy(dtype=np.int64), exact, lengths, rough, plain)


def _pair_scores(q: _Vectors, rows: np.ndarray, c: _Vectors, cols: np.ndarray, metric: str) -> np.ndarray:
    """Scores of single pairs, equal to those of :func:`pairwise_dot` to the last bit."""
    with np.errstate(all="ignore"):
        terms = q.exact[rows] * c.exact[cols]
        s = terms[:, 0].copy()
        for d in range(1, terms.shape[1]):
            s += terms[:, d]
        return s / (q.lengths[rows] * c.lengths[cols]) if metric == "cosine" else s


def _holders(lists: pd.Series) -> dict:
    """For every value, the positions of the lists that hold it."""
    values = lists.reset_index(drop=True).explode().dropna()
    at = values.index.to_numpy()
    return {value: at[places] for value, places in values.groupby(values.to_numpy(), sort=False).indices.items()}


def _filter_groups(q: pd.DataFrame, c: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the queries that share all filters, with those of the candidates that pass them."""
    filters = [f for f in QUERY_FILTERS if f in q.columns]
    if not filters:
        yield np.arange(len(q)), np.arange(len(c))
        return
    year = pd.to_numeric(c["year"]).to_numpy(dtype=np.float64, na_value=np.nan) if "f_min_year" in filters else None
    holders = {f: _holders(c[own]) for f, own in (("f_genre", "genres"), ("f_term", "tokens")) if f in filters}
    nobody = np.array([], dtype=np.int64)
    codes = np.stack([pd.factorize(q[f])[0] for f in filters], axis=1)
    _, first, group = np.unique(codes, axis=0, return_index=True, return_inverse=True)
    order = np.argsort(group.ravel(), kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(group.ravel()[order])) + 1):
        wanted = {f: q[f].iloc[own[0]] for f in filters}
        passing = np.ones(len(c), dtype=bool)
        for f, value in wanted.items():
            if pd.isna(value):
                continue
            if f == "f_min_year":
                passing &= ~(year < value)
                continue
            member = np.zeros(len(c), dtype=bool)
            member[holders[f].get(value, nobody)] = True
            passing &= member if f == "f_genre" else ~member
        yield own, np.flatnonzero(passing)


class _Room(NamedTuple):
    """Memory that a task uses again for every score matrix: scores, and flags for them and for each eight flags."""

    scores: np.ndarray
    flags: np.ndarray
    eights: np.ndarray


def _room(pairs: int) -> _Room:
    size = -(-pairs // 64) * 64
    return _Room(np.empty(size, np.float32), np.zeros(size, dtype=bool), np.zeros(size // 8, dtype=bool))


def _block_top_k(
    q: np.ndarray, c: np.ndarray, floor: np.ndarray, most: int, slack: float, room: _Room
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (rows of ``q``, rows of ``c``) whose rough score, uncertain by ``slack``, may reach the query's ``floor``.

    The rough scores come third.

    Queries without a floor yet get the ``most``-th best score of this block. The last column of ``q`` is overwritten.
    """
    without = np.flatnonzero(np.isneginf(floor))
    least = floor - slack
    least[without] = 0.0
    # A last column of ones in c takes the floors off within the matrix product.
    q[:, -1] = -least
    size = len(q) * len(c)
    above = np.matmul(q, c.T, out=room.scores[:size].reshape(len(q), len(c)))
    if len(without):
        at = len(c) - most
        least[without] = np.partition(above[without], at, axis=1)[:, at] - np.float32(2 * slack) if at > 0 else above[without].min(axis=1)
        above[without] -= least[without, None].astype(np.float32)
    padded = -(-size // 64) * 64
    flags, eights = room.flags[:padded], room.eights[:padded // 8]
    np.greater_equal(above, np.float32(0), out=flags[:size].reshape(above.shape))
    flags[size:] = False
    # Hits are few: they are looked for among 64 flags at a time, then among eight.
    np.not_equal(flags.view(np.uint64), 0, out=eights)
    near = np.flatnonzero(eights.view(np.uint64) != 0)
    for marks in (eights, flags):
        near = (8 * near[:, None] + np.arange(8)).ravel()
        near = near[marks[near]]
    rows, cols = np.divmod(near, len(c))
    return rows, cols, room.scores[near] + least[rows]


def _raised(top: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The greatest scores of each row of ``top`` and the new ones for its ``rows``, as many as before, the least first."""
    order = np.argsort(rows, kind="stable")
    counts = np.bincount(rows, minlength=len(top))
    rows, most = rows[order], top.shape[1]
    wide = np.full((len(top), most + counts.max()), -np.inf, np.float32)
    wide[:, :most] = top
    wide[rows, most + np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]] = scores[order]
    return np.partition(wide, -most, axis=1)[:, -most:]


def _merged(
    q: _Vectors, k: np.ndarray, subject: np.ndarray | None, c: _Vectors, metric: str, best: tuple[np.ndarray, ...],
    pairs: tuple[np.ndarray, np.ndarray], last: np.ndarray, last_id: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """The best ``k`` for each query among ``best`` and the new ``pairs``, which are scored here.

    In order of query, score descending and candidate id. ``last`` and ``last_id`` tell the last place of full lists.
    """
    rows, cols = pairs
    scores = _pair_scores(q, rows, c, cols, metric)
    better = (scores > last[rows]) | ((scores == last[rows]) & (c.ids[cols] < last_id[rows]))
    if subject is not None:
        better &= subject[rows] != c.ids[cols]
    new = (rows[better], cols[better], scores[better])
    rows, cols, scores = (np.concatenate(x) for x in zip(best, new, strict=True))
    order = np.lexsort((c.ids[cols], -scores, rows))
    rows = rows[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k[rows]
    return rows[kept], cols[order][kept], scores[order][kept]


def _hopeful(
    pending: list[tuple[np.ndarray, ...]], own: np.ndarray, top: np.ndarray, slack: float
) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pending pairs (places in ``own``, candidates, rough scores) that ``top`` does not rule out."""
    places, cols, scores = (np.concatenate(x) for x in zip(*pending, strict=True))
    hopeful = scores >= top[places, 0].astype(np.float64) - 3 * slack
    return own[places[hopeful]], cols[hopeful]


def _walk(
    q: _Vectors, k: np.ndarray, subject: np.ndarray | None, own: np.ndarray, c: _Vectors, passing: np.ndarray,
    metric: str, block_rows: int, shortlist: int | None, room: _Room,
) -> tuple[np.ndarray, ...]:
    """The best ``k`` of the candidates ``passing`` for each query of ``own``: positions of both, and scores."""
    precision = 0.0 if shortlist is not None else (q.exact.shape[1] + 8) * 2.0**-22
    most = max(shortlist or 0, int(k[own].max(initial=0))) + (subject is not None)
    last, last_id = np.full(len(k), -np.inf), np.full(len(k), np.iinfo(np.int64).max)
    best, pending, waiting = _NO_PAIRS, [], 0
    certain = q.plain[own].all() and c.plain[passing].all()
    greatest = max(c.lengths[c.plain].max(initial=0.0), _SQUARES[0]) if metric == "dot" else 1.0
    scale = np.where(q.lengths > 0, q.lengths, 1.0) * greatest if metric == "dot" else np.ones(len(k))
    # Few queries take wider chunks, so that a score matrix is always worth its overhead.
    width = max(block_rows, block_rows * block_rows // max(len(own), 1))
    rough = q.rough[own]
    # Rough scores raise the floors at once; exact ones are only formed for what is left in the end, or when much is waiting.
    everyone, place = own, np.arange(len(own))
    top, fresh, n_fresh = np.full((len(own), most), -np.inf, np.float32), [], 0
    slack = precision + 1e-30
    for at in range(0, len(passing), width):
        chunk = passing[at:at + width]
        if certain:
            floor, longest = np.maximum(last[own] / scale[own], top[place, 0] - slack), 1.0
            if metric == "dot":
                # A product is at most that of both lengths; at equality a smaller id could still come in.
                longest = c.lengths[chunk[0]] / greatest
                going = floor <= longest * (1 + 1e-9)
                if not going.all():
                    own, place, floor, rough = own[going], place[going], floor[going], rough[going]
                if not len(own):
                    break
            # Candidates that stand side by side are read in place.
            together = chunk[-1] - chunk[0] == len(chunk) - 1
            near = c.rough[chunk[0]:chunk[-1] + 1] if together else c.rough[chunk]
            rows, cols, scores = _block_top_k(rough, near, floor, most, precision * longest + 1e-30, room)
            fresh.append((place[rows], scores))
            n_fresh += len(rows)
            if 2 * n_fresh > len(own):
                top, fresh, n_fresh = _raised(top, *(np.concatenate(x) for x in zip(*fresh, strict=True))), [], 0
        else:
            rows, cols = np.divmod(np.arange(len(own) * len(chunk)), len(chunk))
            scores = np.full(len(rows), np.inf)
        pending.append((place[rows], chunk[cols], scores))
        waiting += len(rows)
        if waiting > WAITING * most * len(everyone):
            best, pending, waiting = _merged(q, k, subject, c, metric, best, _hopeful(pending, everyone, top, slack), last, last_id), [], 0
            end = np.flatnonzero(np.diff(best[0], append=-1))
            end = end[end - np.searchsorted(best[0], best[0][end]) + 1 == k[best[0][end]]]
            last[best[0][end]], last_id[best[0][end]] = best[2][end], c.ids[best[1][end]]
    return _merged(q, k, subject, c, metric, best, _hopeful(pending, everyone, top, slack), last, last_id) if pending else best


def _similar_queries(q: _Vectors, own: np.ndarray, block_rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of at most ``block_rows`` queries of ``own`` that point in similar directions, each with its direction."""
    rough = q.rough[own, :-1]
    centres = rough[::max(1, min(block_rows // 2, len(own) // GROUPS_LEAST))]
    for _ in range(CENTRE_ROUNDS):
        parts = np.array_split(rough, -(-len(rough) // 4096))
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in parts])
        order = np.argsort(nearest, kind="stable")
        starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        centres = np.add.reduceat(rough[order], starts, axis=0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1), np.float32(1e-9))[:, None]
    for group, centre in zip(np.split(own[order], starts[1:]), centres, strict=True):
        for at in range(0, len(group), block_rows):
            yield group[at:at + block_rows], centre


def _likely(c: _Vectors, passing: np.ndarray, centre: np.ndarray, least: int) -> np.ndarray:
    """Those of ``passing`` that reach farthest in the direction ``centre``, in the same order."""
    count = max(least, NEAR_LEAST, math.ceil(NEAR_SHARE * len(passing)))
    if count >= len(passing):
        return passing
    along = (c.rough @ np.append(centre, np.float32(0)))[passing]
    return passing[along >= np.partition(along, len(along) - count)[len(along) - count]]


def _stripe_top_k(
    q: pd.DataFrame, c: pd.DataFrame, metric: str, exclude_self: bool, block_rows: int, shortlist: int | None
) -> pd.DataFrame:
    """Top ``k`` of one stripe for each query of one block: ``qid, cid, score, k``."""
    found = [_NO_PAIRS]
    # Queries of similar k are walked together.
    q = q[q["k"] > 0].sort_values("k", kind="stable").reset_index(drop=True)
    c = c.sort_values("cid", kind="stable").reset_index(drop=True)
    if q.empty or c.empty:
        return pd.DataFrame({"qid": _NO_PAIRS[0], "cid": _NO_PAIRS[1], "score": _NO_PAIRS[2], "k": _NO_PAIRS[0].astype(np.int32)})
    qs, cs = _vectors(q["qid"], q["vec"], True), _vectors(c["cid"], c["vec"], metric == "cosine")
    if metric == "dot":
        longest_first = np.argsort(-cs.lengths, kind="stable")
        c, cs = c.iloc[longest_first], _Vectors(*(x[longest_first] for x in cs))
    # Both sides have a column more, for the floors.
    qs, cs = (v._replace(rough=np.column_stack([v.rough, np.ones(len(v.ids), np.float32)])) for v in (qs, cs))
    room = _room(block_rows * block_rows)
    k = q["k"].to_numpy(dtype=np.int64)
    subject = q["subject"].to_numpy(dtype=np.float64 if q["subject"].isna().any() else np.int64) if exclude_self else None
    # Products with a NaN, and cosines of zero vectors, are never numbers.
    q_scored, c_scored = (~np.isnan(v.exact).any(axis=1) & ((metric == "dot") | v.exact.any(axis=1)) for v in (qs, cs))
    for own, passing in _filter_groups(q, c):
        own, passing = own[q_scored[own]], passing[c_scored[passing]]
        plain, other = passing[cs.plain[passing]], passing[~cs.plain[passing]]
        blocks = []
        for some in (own[qs.plain[own]], own[~qs.plain[own]]):
            if shortlist is not None and len(some) and len(plain) > NEAR_LEAST and qs.plain[some[0]]:
                most = int(k[some].max()) + exclude_self
                blocks += [(block, _likely(cs, plain, centre, most)) for block, centre in _similar_queries(qs, some, block_rows)]
            else:
                blocks += [(some[at:at + block_rows], plain) for at in range(0, len(some), block_rows)]
        for block, likely in blocks:
            for among in (likely, other):
                if len(among):
                    found.append(_walk(qs, k, subject, block, cs, among, metric, block_rows, shortlist, room))
    rows, cols, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    return pd.DataFrame({"qid": qs.ids[rows], "cid": cs.ids[cols], "score": scores, "k": k[rows].astype(np.int32)})


def _numbers(n: int) -> Column:
    """Array of block numbers ``0 .. n-1`` (long)."""
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def meet(queries: DataFrame, candidates: DataFrame, stripe_rows: int) -> PandasCogroupedOps:
    """Every block of ``queries`` (``qid``) beside every stripe of ``candidates`` (``cid``), one pair for each task.

    Both tables are counted and read again, so they should be stored.
    """
    n_q = queries.count()
    cores = queries.sparkSession.sparkContext.defaultParallelism
    stripes = max(1, math.ceil(candidates.count() / stripe_rows))
    blocks = max(1, math.ceil(n_q / QUERY_ROWS), min(cores, math.ceil(n_q / 64)))
    q_blocks = queries.withColumn("qb", F.pmod(F.xxhash64("qid"), F.lit(blocks).cast("long"))).withColumn(
        "cb", F.explode(_numbers(stripes))
    )
    c_blocks = candidates.withColumn("cb", F.pmod(F.xxhash64("cid"), F.lit(stripes).cast("long"))).withColumn(
        "qb", F.explode(_numbers(blocks))
    )
    # Pairs take long and are few: with partitions to spare, hardly two of them share a task.
    q_blocks, c_blocks = (x.repartition(2 * blocks * stripes, "qb", "cb") for x in (q_blocks, c_blocks))
    return q_blocks.groupBy("qb", "cb").cogroup(c_blocks.groupBy("qb", "cb"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int | str,
    metric: str = "cosine",
    exclude_self: bool = False,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    stripe_rows: int = STRIPE_ROWS,
    shortlist: int | None = None,
) -> DataFrame:
    """Top ``k`` candidates per query: ``qid, rank, cid, score``.

    ``queries`` has ``qid`` (unique long) and ``vec`` (array<double>), plus
    ``subject`` when ``exclude_self`` (a candidate with ``cid == subject`` is
    skipped) and any of ``f_term`` (title token the candidate must lack),
    ``f_genre`` (genre the candidate must hold) and ``f_min_year``.
    ``candidates`` has ``cid`` (unique long) and ``vec``, plus ``tokens``,
    ``genres`` and ``year`` when those filters are used. ``k`` is a number
    for all queries or the name of an int query column. ``metric`` is
    ``"cosine"`` or ``"dot"``.

    The result is exact unless ``shortlist`` is given: then queries of similar direction are compared only with the
    fifth of the candidates that reach farthest in that direction, and single precision alone decides which of these
    are scored, the ``shortlist`` likeliest (at least ``k``) of a query's first chunk of ``block_rows`` and later
    those that seem better than its list. Returned scores are exact either way. Filters need the exact form.
    """
    if metric not in ("cosine", "dot"):
        raise ValueError(f"unknown metric {metric!r}")
    spark = queries.sparkSession
    ensure_package_on_workers(spark)
    k_col: Column = F.lit(int(k)) if isinstance(k, int) else F.col(k)
    filters = [c for c in QUERY_FILTERS if c in queries.columns]
    if filters and shortlist is not None:
        raise ValueError("a shortlist is chosen without regard to filters")
    q_cols = ["qid", "vec"] + (["subject"] if exclude_self else []) + filters
    c_cols = ["cid", "vec"] + [c for c in ("tokens", "genres", "year") if filters and c in candidates.columns]
    shared_root(spark)
    # Both sides are counted and then read: stored, what they derive from runs once.
    q = queries.select(*[F.col(c).alias(c) for c in q_cols], k_col.cast("int").alias("k")).checkpoint()
    c = candidates.select(*[F.col(c).alias(c) for c in c_cols]).checkpoint()

    def score(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        return _stripe_top_k(qpdf, cpdf, metric, exclude_self, block_rows, shortlist)

    partial = meet(q, c, stripe_rows).applyInPandas(score, RESULT_SCHEMA)
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("cid").asc())
    ranked = partial.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= F.col("k")).select("qid", "rank", "cid", "score")
