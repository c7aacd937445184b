"""The approximate neighbour jobs against the exact ones: exact scores, full lists, recall."""

from __future__ import annotations

from collections import Counter

import pytest

from reelrank.plans import batch

CASES = [
    (batch.approx_similar_movies_all, batch.similar_movies_all, "query_movie_id"),
    (batch.approx_recommend_for_all_users, batch.recommend_for_all_users, "user_id"),
]


@pytest.mark.parametrize("approx,exact,key", CASES)
def test_approx_against_exact(spark, sf001, approx, exact, key):
    got = approx(spark, sf001).collect()
    want = exact(spark, sf001).collect()
    tenth = {}
    for r in want:
        tenth[r[key]] = min(tenth.get(r[key], float("inf")), r.score)
    exact_pairs = {(r[key], r.movie_id): r.score for r in want}
    assert Counter(r[key] for r in got) == Counter(r[key] for r in want)
    per_query: dict = {}
    for r in got:
        per_query.setdefault(r[key], []).append(r)
        if (r[key], r.movie_id) in exact_pairs:
            assert r.score == pytest.approx(exact_pairs[(r[key], r.movie_id)], rel=1e-9)
    for rows in per_query.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len({r.movie_id for r in rows}) == len(rows)
        assert all((a.score, -a.movie_id) >= (b.score, -b.movie_id) for a, b in zip(rows, rows[1:]))
    hits = sum(1 for r in got if (r[key], r.movie_id) in exact_pairs or r.score >= tenth[r[key]])
    assert hits / len(exact_pairs) >= 0.9
