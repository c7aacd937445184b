"""Hot keys: a user with a third of the ratings, a movie in most requests."""

from __future__ import annotations

import datetime as dt
import random

from reelrank.operators import recommend as rec_ops

T0 = dt.datetime(2020, 1, 1)


def test_hot_user_history_is_whole_and_ordered(spark):
    rng = random.Random(1)
    # Ratings made up for the test; user 1 holds a third of them, with repeats.
    rows = []
    for i in range(3000):
        user = 1 if i % 3 == 0 else rng.randint(2, 60)
        rows.append((user, rng.randint(1, 40), rng.choice([0.5, 3.0, 4.5, 5.0]), T0 + dt.timedelta(seconds=rng.randint(0, 10**6))))
    rows += [rows[0]] * 5
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp_ntz")
    items = spark.createDataFrame([(m, f"m{m}") for m in range(1, 41)], "movie_id long, title string")
    got = {}
    for r in rec_ops.user_top_rated_all(ratings, items, k=10).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.movie_id, r.rating))
    by_user = {}
    for u, m, rating, t in rows:
        by_user.setdefault(u, []).append((-rating, m, -t.timestamp()))
    for u, rated in by_user.items():
        want = [(m, -neg) for neg, m, _ in sorted(rated)[:10]]
        assert [(m, x) for _, m, x in sorted(got[u])] == want


def test_hot_movie_requests_share_one_scored_list(spark):
    rng = random.Random(2)
    vecs = [(m, [rng.randint(-4, 4) / 2 for _ in range(3)]) for m in range(1, 60)]
    items = spark.createDataFrame(
        [(m, f"title {m}", 1990 + m % 30, ["drama"] if m % 2 else ["comedy"], str(m)) for m, _ in vecs],
        "movie_id long, title string, release_year int, genres array<string>, external_id string",
    )
    movie_vecs = spark.createDataFrame(vecs, "id long, factor array<double>")
    requests = []
    for rid in range(300):
        hot = rid % 10 != 0
        requests.append((rid, T0, "similar", 7 if hot else rng.randint(1, 59), None, rng.choice([None, 1, 3, 10]),
                         None, None, rng.choice([None, "drama"]), rng.choice([None, 2005])))
    requests += requests[:20]
    req = spark.createDataFrame(
        requests,
        "request_id long, requested_at timestamp_ntz, kind string, movie_id long, user_id long, num int, "
        "num_last int, title_exclude string, genre string, min_year int",
    )
    got = {}
    for r in rec_ops.similar_movies(req, items, movie_vecs, block_rows=16).collect():
        got.setdefault(r.request_id, []).append((r["rank"], r.movie_id))
    vec = dict(vecs)
    seen = set()
    for rid, _, _, subject, _, num, _, _, genre, min_year in requests:
        if rid in seen:
            continue
        seen.add(rid)
        k = 10 if num is None else num
        q = vec[subject]
        scored = []
        for m, v in vecs:
            if m == subject or (genre and not ((["drama"] if m % 2 else ["comedy"])[0] == genre)):
                continue
            if min_year is not None and 1990 + m % 30 < min_year:
                continue
            d = sum(a * b for a, b in zip(q, v))
            nq = sum(a * a for a in q) ** 0.5
            nv = sum(a * a for a in v) ** 0.5
            if nq == 0 or nv == 0:
                continue
            scored.append((-(d / (nq * nv)), m))
        want = [m for _, m in sorted(scored)[:k]]
        assert [m for _, m in sorted(got.get(rid, []))] == want, rid
