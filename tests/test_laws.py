"""Laws across jobs: filters never change scores, restricted lists agree with full ones."""

from __future__ import annotations

from reelrank.plans import batch


def test_filters_never_change_scores(spark, sf001):
    full = {(r.query_movie_id, r.movie_id): r.score for r in batch.similar_movies_all(spark, sf001, k=50).collect()}
    genre = batch.similar_movies_in_genre(spark, sf001, genre="drama", k=5).collect()
    assert genre
    shared = [(r.query_movie_id, r.movie_id, r.score) for r in genre if (r.query_movie_id, r.movie_id) in full]
    assert shared and all(full[(q, m)] == s for q, m, s in shared)

    recs = {(r.user_id, r.movie_id): r.score for r in batch.recommend_for_all_users(spark, sf001, k=50).collect()}
    recent = batch.recommend_recent_releases(spark, sf001, lo=2012, k=5).collect()
    shared = [(r.user_id, r.movie_id, r.score) for r in recent if (r.user_id, r.movie_id) in recs]
    assert shared and all(recs[(u, m)] == s for u, m, s in shared)
    assert all(r.release_year >= 2012 for r in recent)
