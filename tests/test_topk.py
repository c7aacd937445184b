"""The blocked top-k scorer against a brute-force ranking in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from reelrank.operators import topk
from reelrank.operators.topk import top_k


def _brute(queries, cands, metric, exclude_self):
    out = {}
    for q in queries:
        scored = []
        for c in cands:
            if exclude_self and c["cid"] == q["subject"]:
                continue
            if q.get("f_min_year") is not None and c["year"] < q["f_min_year"]:
                continue
            if q.get("f_genre") is not None and (c["genres"] is None or q["f_genre"] not in c["genres"]):
                continue
            if q.get("f_term") is not None and c["tokens"] is not None and q["f_term"] in c["tokens"]:
                continue
            dotp = sum(a * b for a, b in zip(q["vec"], c["vec"]))
            if metric == "cosine":
                nq = math.sqrt(sum(a * a for a in q["vec"]))
                nc = math.sqrt(sum(a * a for a in c["vec"]))
                if nq == 0 or nc == 0:
                    continue
                dotp = dotp / (nq * nc)
            if math.isnan(dotp):
                continue
            scored.append((-dotp, c["cid"], dotp))
        scored.sort()
        out[q["qid"]] = [(cid, s) for _, cid, s in scored[: max(q["k"], 0)]]
    return out


def _random_vectors(rng, n, dim, start):
    rows = []
    for i in range(n):
        kind = rng.random()
        if kind < 0.05:
            vec = [0.0] * dim
        elif kind < 0.08:
            vec = [float("nan")] + [1.0] * (dim - 1)
        elif kind < 0.2 and rows:
            vec = list(rows[rng.randrange(len(rows))]["vec"])  # an exact copy: ties on score
        else:
            vec = [rng.randint(-8, 8) / 4 for _ in range(dim)]  # exact in binary, so ties are exact
        rows.append({"id": start + i, "vec": vec})
    return rows


@pytest.mark.parametrize("metric,exclude_self", [("cosine", True), ("dot", False)])
@pytest.mark.parametrize("block_rows", [7, 1000])
@pytest.mark.parametrize("stripe_rows", [11, 10**6])
def test_matches_brute_force(spark, metric, exclude_self, block_rows, stripe_rows):
    rng = random.Random(7)
    cand_rows = _random_vectors(rng, 60, 4, 1)
    genres = [None, ["a"], ["b"], ["a", "b"], [""]]
    words = [None, ["x"], ["y", "x"], ["z"]]
    cands = [
        {"cid": r["id"], "vec": r["vec"], "year": rng.choice([1970, 2000, 2012, 2020]),
         "genres": rng.choice(genres), "tokens": rng.choice(words)}
        for r in cand_rows
    ]
    queries = []
    for i in range(25):
        subject = rng.choice(cands)
        queries.append({
            "qid": 1000 + i, "subject": subject["cid"], "vec": subject["vec"],
            "k": rng.choice([0, 1, 3, 10, 100]),
            "f_min_year": rng.choice([None, None, 2012]),
            "f_genre": rng.choice([None, None, "a", "A", ""]),
            "f_term": rng.choice([None, None, "x", "q"]),
        })
    qdf = spark.createDataFrame(
        [(q["qid"], q["subject"], q["vec"], q["k"], q["f_min_year"], q["f_genre"], q["f_term"]) for q in queries],
        "qid long, subject long, vec array<double>, k int, f_min_year int, f_genre string, f_term string",
    )
    cdf = spark.createDataFrame(
        [(c["cid"], c["vec"], c["year"], c["genres"], c["tokens"]) for c in cands],
        "cid long, vec array<double>, year int, genres array<string>, tokens array<string>",
    )
    got = {}
    scored = top_k(qdf, cdf, "k", metric, exclude_self=exclude_self, block_rows=block_rows,
                   stripe_rows=stripe_rows)
    for r in scored.collect():
        got.setdefault(r.qid, []).append((r.rank, r.cid, r.score))
    expected = _brute(queries, cands, metric, exclude_self)
    for qid, want in expected.items():
        have = sorted(got.get(qid, []))
        assert [r for r, _, _ in have] == list(range(1, len(have) + 1))
        assert [c for _, c, _ in have] == [c for c, _ in want], qid
        for (_, _, s), (_, w) in zip(have, want):
            assert s == pytest.approx(w, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("stripe_rows", [11, 10**6])
def test_prefix_law(spark, stripe_rows):
    rng = random.Random(3)
    rows = _random_vectors(rng, 40, 3, 1)
    df = spark.createDataFrame([(r["id"], r["id"], r["vec"]) for r in rows], "qid long, subject long, vec array<double>")
    cands = df.selectExpr("qid as cid", "vec")

    def ranks(k):
        scored = top_k(df, cands, k, "cosine", exclude_self=True, block_rows=9, stripe_rows=stripe_rows)
        return {(r.qid, r.rank): r.cid for r in scored.collect()}

    k3, k4 = ranks(3), ranks(4)
    assert all(k4[key] == cid for key, cid in k3.items())


def test_cosine_ignores_positive_scaling(spark):
    rng = random.Random(5)
    rows = [r for r in _random_vectors(rng, 30, 3, 1) if not any(math.isnan(x) for x in r["vec"])]
    base = spark.createDataFrame([(r["id"], r["vec"]) for r in rows], "cid long, vec array<double>")
    scaled = spark.createDataFrame([(r["id"], [x * (1 + r["id"] % 4) for x in r["vec"]]) for r in rows],
                                   "cid long, vec array<double>")
    q = spark.createDataFrame([(1, 1, rows[0]["vec"])], "qid long, subject long, vec array<double>")
    a = [(r.cid, round(r.score, 9)) for r in top_k(q, base, 10, "cosine", exclude_self=True).orderBy("rank").collect()]
    b = [(r.cid, round(r.score, 9)) for r in top_k(q, scaled, 10, "cosine", exclude_self=True).orderBy("rank").collect()]
    assert a == b


def test_infinite_scores_rank_first_and_last(spark):
    q = spark.createDataFrame([(1, [1e200, 1.0])], "qid long, vec array<double>")
    c = spark.createDataFrame(
        [(1, [1e200, 0.0]), (2, [-1e200, 0.0]), (3, [0.0, 5.0]), (4, [float("nan"), 0.0]), (5, [0.0, 0.0])], "cid long, vec array<double>"
    )
    got = top_k(q, c, 10, "dot").orderBy("rank").collect()
    assert [(r.cid, r.score) for r in got] == [(1, math.inf), (3, 5.0), (5, 0.0), (2, -math.inf)]


@pytest.mark.parametrize("metric", ["cosine", "dot"])
def test_shortlist_of_few_candidates_and_zero_vectors(spark, metric):
    c = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0])], "cid long, vec array<double>")
    q = c.select("cid", "vec").toDF("qid", "vec")
    for cands in (c, c.where("cid = 2"), c.where("cid = 1"), c.where("cid = 0")):
        exact = top_k(q, cands, 10, metric).collect()
        assert sorted(top_k(q, cands, 10, metric, shortlist=1).collect()) == sorted(exact)


def test_long_candidates_end_the_walk_early(monkeypatch):
    """Lists stay exact while most products are never formed."""
    rng = np.random.default_rng(3)
    lengths = np.exp(rng.normal(0, 1.5, 4000))
    vectors = rng.normal(size=(4000, 8))
    vectors *= (lengths / np.linalg.norm(vectors, axis=1))[:, None]
    queries = pd.DataFrame({"qid": range(50), "vec": list(rng.normal(size=(50, 8))), "k": 5})
    cands = pd.DataFrame({"cid": range(4000), "vec": list(vectors)})
    formed, score_block = 0, topk._block_top_k

    def counted(q, c, *rest):
        nonlocal formed
        formed += len(q) * len(c)
        return score_block(q, c, *rest)

    monkeypatch.setattr(topk, "_block_top_k", counted)
    got = topk._stripe_top_k(queries, cands, "dot", False, 100, None)
    scores = topk.pairwise_dot(np.stack(queries["vec"]), vectors)
    for qid, own in got.groupby("qid"):
        assert own.sort_values("score", ascending=False)["cid"].tolist() == np.argsort(-scores[qid])[:5].tolist()
    assert formed < 0.3 * 50 * 4000


@pytest.mark.parametrize("metric", ["cosine", "dot"])
def test_few_pairs_are_scored_exactly(monkeypatch, metric):
    """Lists stay exact, also among candidates that single precision cannot tell apart."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(6000, 20))
    vectors[3000:] = vectors[:3000] * (1 + 1e-10 * rng.normal(size=(3000, 20)))
    queries = pd.DataFrame({"qid": range(200), "vec": list(rng.normal(size=(200, 20))), "k": 5})
    cands = pd.DataFrame({"cid": range(6000), "vec": list(vectors)})
    scored, pair_scores = 0, topk._pair_scores

    def counted(q, rows, *rest):
        nonlocal scored
        scored += len(rows)
        return pair_scores(q, rows, *rest)

    monkeypatch.setattr(topk, "_pair_scores", counted)
    got = topk._stripe_top_k(queries, cands, metric, False, 512, None)
    scores = topk.pairwise_dot(np.stack(queries["vec"]), vectors)
    if metric == "cosine":
        scores = scores / (topk.norms(np.stack(queries["vec"]))[:, None] * topk.norms(vectors)[None, :])
    for qid, own in got.groupby("qid"):
        assert own["cid"].tolist() == np.argsort(-scores[qid], kind="stable")[:5].tolist()
        assert own["score"].tolist() == np.sort(scores[qid])[::-1][:5].tolist()
    assert got["qid"].nunique() == 200 and scored < 0.02 * 200 * 6000


@pytest.mark.parametrize("metric", ["cosine", "dot"])
def test_only_the_last_few_pairs_are_scored_exactly(monkeypatch, metric):
    """Pairs that a later candidate outdoes by far need no exact score."""
    rng = np.random.default_rng(6)
    queries = pd.DataFrame({"qid": range(100), "vec": list(rng.normal(size=(100, 20))), "k": 5})
    cands = pd.DataFrame({"cid": range(50000), "vec": list(rng.normal(size=(50000, 20)))})
    scored, pair_scores = [], topk._pair_scores
    monkeypatch.setattr(topk, "_pair_scores", lambda q, rows, *rest: scored.append(len(rows)) or pair_scores(q, rows, *rest))
    assert len(topk._stripe_top_k(queries, cands, metric, False, 64, None)) == 500
    assert sum(scored) < 1000


def test_a_lone_query_forms_few_matrices(monkeypatch):
    """A query whose filters nobody shares does not walk the stripe in small chunks."""
    vectors = np.random.default_rng(2).normal(size=(5000, 8))
    queries = pd.DataFrame({"qid": [1], "vec": [vectors[7]], "k": 5})
    cands = pd.DataFrame({"cid": range(5000), "vec": list(vectors)})
    sizes, score_block = [], topk._block_top_k
    monkeypatch.setattr(topk, "_block_top_k", lambda q, c, *rest: sizes.append(len(c)) or score_block(q, c, *rest))
    got = topk._stripe_top_k(queries, cands, "cosine", False, 100, None)
    scores = vectors @ vectors[7] / np.linalg.norm(vectors, axis=1)
    assert got["cid"].tolist() == np.argsort(-scores)[:5].tolist()
    assert len(sizes) == 1


@pytest.mark.parametrize("metric", ["cosine", "dot"])
def test_approximate_lists_need_few_products(monkeypatch, metric):
    """Nearly all of the best candidates are found while most products are never formed."""
    rng = np.random.default_rng(11)
    vectors, asked = rng.normal(size=(30000, 20)), rng.normal(size=(4000, 20))
    queries = pd.DataFrame({"qid": range(4000), "vec": list(asked), "k": 10})
    cands = pd.DataFrame({"cid": range(30000), "vec": list(vectors)})
    formed, score_block = 0, topk._block_top_k

    def counted(q, c, *rest):
        nonlocal formed
        formed += len(q) * len(c)
        return score_block(q, c, *rest)

    monkeypatch.setattr(topk, "_block_top_k", counted)
    got = topk._stripe_top_k(queries, cands, metric, False, 512, 16)
    assert (got.groupby("qid").size() == 10).all() and got["qid"].nunique() == 4000
    scores = asked @ vectors.T
    if metric == "cosine":
        scores /= np.linalg.norm(vectors, axis=1)
    tenth = np.partition(scores, -10, axis=1)[:, -10]
    found = scores[got["qid"], got["cid"]] >= tenth[got["qid"]]
    assert found.mean() >= 0.9
    assert formed < 0.3 * 4000 * 30000


def test_the_longest_candidates_are_read_in_place(monkeypatch):
    """Lists without filters walk the candidates by length without copying them for every block of queries."""
    rng = np.random.default_rng(4)
    queries = pd.DataFrame({"qid": range(200), "vec": list(rng.normal(size=(200, 8))), "k": 5})
    cands = pd.DataFrame({"cid": range(3000), "vec": list(rng.normal(size=(3000, 8)))})
    copied, score_block = [], topk._block_top_k
    monkeypatch.setattr(topk, "_block_top_k", lambda q, c, *rest: copied.append(c.base is None) or score_block(q, c, *rest))
    got = topk._stripe_top_k(queries, cands, "dot", False, 100, None)
    scores = topk.pairwise_dot(np.stack(queries["vec"]), np.stack(cands["vec"]))
    for qid, own in got.groupby("qid"):
        assert own.sort_values("score", ascending=False)["cid"].tolist() == np.argsort(-scores[qid])[:5].tolist()
    assert copied and not any(copied)
