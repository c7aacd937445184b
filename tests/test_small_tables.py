"""Jobs over seven small tables made up for the test, against rows worked out by hand.

Among them are a repeated movie, movies without link, title or poster, a factor text that does
not decode, a repeated request, and ratings that tie.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from reelrank.operators.items import POSTER_PREFIX
from reelrank.plans import catalog, models, search, serving
from reelrank.sources.tables import SCHEMAS

OLD, NEW = ("v1", "2024-01-01 00:00:00"), ("v2", "2024-02-01 00:00:00")


def _vector(first):
    return " ".join(f"{i}|{first if i == 0 else 0.0}" for i in range(20))


def _request(request_id, kind, subject, num=2):
    movie, user = (subject, None) if kind == "similar" else (None, subject)
    return (request_id, None, kind, movie, user, num, 2, None, None, None)


TABLES = {
    "rating_log": [("5", "2", "4.0", "1451606400"), ("5", "1", "4.0", "1451606400"), ("5", "9", "3.0", "1"), ("5", "1", "bad", "1")],
    "movie_catalog": [
        (1, "Old Garden (1990)", "Drama"),
        (1, "Garden Party (1995)", "Comedy|Drama"),
        (2, "River (2012)", "Drama"),
        (3, "Unlinked (2000)", "Drama"),
        (4, None, None),
    ],
    "movie_links": [(1, "0001", 100), (2, "0002", None), (4, "0004", 101), (9, "0009", 102)],
    "posters": [(100, "/a.jpg"), (101, None)],
    "movie_factors": [
        (1, _vector(1.0), *OLD),
        (2, _vector(1.0), *OLD),
        (1, _vector(2.0), *NEW),
        (2, "0|broken", *NEW),
        (3, _vector(1.0), *NEW),
        (7, None, *NEW),
    ],
    "user_factors": [(6, _vector(1.0), *OLD), (5, _vector(3.0), *NEW)],
    "rec_requests": [
        _request(1, "user", 5),
        _request(1, "user", 5),
        _request(2, "user", 6),
        _request(3, "similar", 3),
        _request(4, "similar", 2),
        _request(5, "similar", 1),
        _request(6, "user", 8),
    ],
}


@pytest.fixture(scope="module")
def data(spark):
    folder = tempfile.mkdtemp(prefix="reelrank-small-")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_the_last_row_of_a_repeated_movie_is_its_item(spark, data):
    items = catalog.build_items(spark, data)
    assert _rows(items, "movie_id", "title", "external_id") == [(1, "Garden Party", "100"), (2, "River", None), (4, None, "101")]
    assert _rows(items.where("movie_id < 4"), "release_year", "genres") == [(1995, ["comedy", "drama"]), (2012, ["drama"])]
    joined = catalog.join_item_links(spark, data)
    assert _rows(joined, "movie_id", "imdb_id") == [(1, "0001"), (1, "0001"), (2, "0002"), (4, "0004")]


def test_poster_urls_of_a_path_no_path_and_no_lookup(spark, data):
    assert _rows(catalog.poster_urls(spark, data), "movie_id", "poster_url") == [(1, f"{POSTER_PREFIX}/a.jpg"), (2, "NA"), (4, "")]


def test_models_over_two_runs(spark, data):
    latest = models.latest_models(spark, data).selectExpr("kind", "id", "version", "factor[0] as first")
    assert _rows(latest, "*") == [
        ("movie", 1, "v2", 2.0), ("movie", 2, "v1", 1.0), ("movie", 3, "v2", 1.0), ("user", 5, "v2", 3.0), ("user", 6, "v1", 1.0)
    ]
    assert _rows(models.orphan_factors(spark, data), "movie_id", "version", "reason") == [(3, "v2", "no_link"), (7, "v2", "not_in_catalog")]
    summary = models.factor_run_summary(spark, data)
    assert _rows(summary, "kind", "version", "n_rows", "n_valid", "n_invalid", "current") == [
        ("movie", "v1", 2, 2, 0, False), ("movie", "v2", 4, 2, 2, True), ("user", "v1", 1, 1, 0, False), ("user", "v2", 1, 1, 0, True)
    ]


def test_search_ignores_case(spark, data):
    # Two titles of two words and one: the word is in one of them, once.
    score = round(math.log(2) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / 1.5)), 6)
    assert _rows(search.search_titles(spark, data, "GARDEN"), "rank", "movie_id", "title", "score") == [(1, 1, "Garden Party", score)]


def test_user_report_and_requests_without_an_answer(spark, data):
    poster = f"{POSTER_PREFIX}/a.jpg"
    report = serving.user_recs_report(spark, data)
    assert _rows(report, "request_id", "section", "rank", "movie_id", "title", "poster_url", "score") == [
        (1, "history", 1, 1, "Garden Party", poster, 4.0),
        (1, "history", 2, 2, "River", "NA", 4.0),
        (1, "recommended", 1, 1, "Garden Party", poster, 6.0),
    ]
    assert _rows(serving.unanswered_requests(spark, data), "request_id", "reason") == [
        (2, "no_factor"), (3, "unknown_subject"), (4, "no_factor"), (5, "empty"), (6, "unknown_subject")
    ]
