"""Hand-written cases for the column functions and small operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelrank.functions.text import genre_list, title_and_year, word_tokens
from reelrank.functions.vectors import decode_factor_text, encode_factor_text
from reelrank.operators import items as item_ops
from reelrank.operators import ratings as rating_ops
from reelrank.operators.topk import top_k

TITLES = [
    ("Alpha (1995)", "Alpha", 1995),
    ("No Year", "No Year", 1970),
    ("2001: Eta (1968)", "2001: Eta", 1968),
    ("Zeta (Alias, The) (1960)", "Zeta (Alias, The)", 1960),
    ("Delta (1999) (2005)", "Delta", 1999),
    ("Eps (2007-)", "Eps (2007-)", 1970),
    ("Beta(2001)", "Beta", 2001),
    ("(1984) Gamma", "Gamma", 1984),
    ("", "", 1970),
    ("  Spaced (2010)  ", "  Spaced", 2010),
    ("Мост (2003)", "Мост", 2003),
    (None, None, 1970),
]


def test_title_and_year(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TITLES], "title string")
    clean, year = title_and_year(F.col("title"))
    got = [(r[0], r[1]) for r in df.select(clean, year).collect()]
    assert got == [(t, y) for _, t, y in TITLES]


def test_genre_list(spark):
    cases = [
        ("Action|Sci-Fi", ["action", "sci-fi"]),
        ("A|", ["a", ""]),
        ("", [""]),
        ("Drama| Comedy", ["drama", " comedy"]),
        ("Drama|Drama", ["drama", "drama"]),
        ("(no genres listed)", ["(no genres listed)"]),
        (None, None),
    ]
    df = spark.createDataFrame([(g,) for g, _ in cases], "g string")
    assert [r[0] for r in df.select(genre_list(F.col("g"))).collect()] == [e for _, e in cases]


def test_word_tokens_and_title_filters(spark):
    df = spark.createDataFrame([(1, "Garden-Glass"), (2, "Gardens"), (3, "the GARDEN"), (4, None)], "movie_id long, title string")
    assert [r[0] for r in df.select(word_tokens(F.col("title"))).collect()][0] == ["garden", "glass"]
    has = {r.movie_id for r in df.where(item_ops.title_has("Garden")).collect()}
    lacks = {r.movie_id for r in df.where(item_ops.title_lacks("garden")).collect()}
    assert has == {1, 3}
    assert lacks == {2, 4}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_event_time_is_zone_free(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        raw = spark.createDataFrame(
            [("1451606400",), ("1454284800",), (" 1457852400 ",), ("1732885549000",), ("x",), (None,)],
            "timestamp string",
        )
        rows = rating_ops.ratings_event_time(raw).select(F.col("rated_at").cast("string"), "rated_at_text").collect()
        assert rows[0] == ("2016-01-01 00:00:00", "2016-01-01 00:00:00")
        assert rows[1] == ("2016-02-01 00:00:00", "2016-02-01 00:00:00")
        assert rows[2] == ("2016-03-13 07:00:00", "2016-03-13 07:00:00")
        assert rows[3][0].startswith("+56882") and rows[3][1] is None
        assert rows[4] == (None, None) and rows[5] == (None, None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_half_open_range(spark):
    typed = spark.createDataFrame([("1", "2", "4.0", "1451606400"), ("1", "2", "4.0", "1454284800")],
                                  "user_id string, movie_id string, rating string, timestamp string")
    ratings = rating_ops.conform_ratings(typed)
    n = rating_ops.count_in_range(ratings, dt.datetime(2016, 1, 1), dt.datetime(2016, 2, 1)).first()["n"]
    assert n == 1


def test_conform_and_reject_account_for_every_row(spark):
    rows = [
        (" 12", "7 ", " 3.5", "820520697"),
        ("1", "2", "4", "1"),
        ("1", "2", "4.0 ", None),
        ("x1", "2", "4", "1"),
        ("1", "2147483648", "4", "1"),
        ("1", "2", "NaN", "1"),
        ("1", "2", "four", "1"),
        ("1", "2", "5.5", "1"),
        ("1", "2", "1e400", "1"),
        ("1", "2", "0x1p3", "1"),
        ("1", "2", "4", "1.5"),
        (None, None, None, None),
        ("1", "2", "4", "1"),
    ]
    raw = spark.createDataFrame(rows, "user_id string, movie_id string, rating string, timestamp string")
    typed = rating_ops.conform_ratings(raw).collect()
    rejected = rating_ops.rejected_ratings(raw).collect()
    assert len(typed) + len(rejected) == len(rows)
    assert [r.reason for r in rejected] == ["user_id", "movie_id", "rating", "rating", "rating", "rating", "timestamp"]
    assert typed[0].user_id == 12 and typed[0].movie_id == 7 and typed[0].rating == 3.5
    assert sum(1 for r in typed if r.rating == 5.5) == 1
    assert sum(1 for r in typed if (r.user_id, r.movie_id, r.rating) == (1, 2, 4.0)) == 3


def test_factor_text_codec(spark):
    df = spark.createDataFrame(
        [("0|0.5 1|-2.0",), ("1|3.0 0|4.0",), ("0|1e-05 1|1.0E-5",), ("0|NaN 1|2",), ("0|1 1",), ("0|1  1|2",),
         ("0|1 1|0x1p3",), (None,)],
        "t string",
    )
    valid, factor = decode_factor_text(F.col("t"), rank=2)
    rows = df.select(valid, factor).collect()
    assert rows[0][0] and rows[0][1] == [0.5, -2.0]
    assert rows[1][1] == [3.0, 4.0]
    assert rows[2][1] == [1e-05, 1e-05]
    assert rows[3][0] and rows[3][1][1] == 2.0
    assert [r[0] for r in rows[4:]] == [False, False, False, False]
    assert all(r[1] is None for r in rows[4:])
    vec = spark.createDataFrame([([0.5, -2.0],), ([float("nan"), 1e-05],)], "v array<double>")
    assert [r[0] for r in vec.select(encode_factor_text(F.col("v"))).collect()] == ["0|0.5 1|-2.0", "0|nan 1|1.0E-5"]


SCORING = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [3.0, 4.0]), (4, [0.0, 1.0]), (5, [-1.0, 0.0]), (6, [0.0, 0.0])]


def test_scoring_cases(spark):
    cands = spark.createDataFrame(SCORING, "cid long, vec array<double>")
    users = spark.createDataFrame([(100, [1.0, 0.0], 100)], "qid long, vec array<double>, subject long")
    recs = top_k(users, cands, 10, "dot", block_rows=2).orderBy("rank").collect()
    assert [r.cid for r in recs] == [3, 2, 1, 4, 6, 5]
    items = spark.createDataFrame([(1, [1.0, 0.0], 1)], "qid long, vec array<double>, subject long")
    sims = top_k(items, cands, 10, "cosine", exclude_self=True, block_rows=2).orderBy("rank").collect()
    assert [r.cid for r in sims] == [2, 3, 4, 5]
    filtered = cands.where(F.col("cid") != 1)
    again = top_k(items, filtered, 10, "cosine", exclude_self=True).orderBy("rank").collect()
    assert [r.cid for r in again] == [2, 3, 4, 5]


def test_preview_rows_are_rows_of_the_typed_table(spark, sf001):
    from collections import Counter

    from reelrank.plans import catalog

    rows = Counter(map(tuple, catalog.preview_rows(spark, sf001, n=7).select("user_id", "movie_id", "rating").collect()))
    typed = Counter(map(tuple, catalog.conform_ratings(spark, sf001).select("user_id", "movie_id", "rating").collect()))
    assert sum(rows.values()) == 7
    assert not rows - typed


def test_csv_readers(spark, scratch):
    import os

    from reelrank.operators import ratings as ops
    from reelrank.sources.tables import MOVIE_LINKS, read_csv_text, read_csv_typed

    ratings_csv = os.path.join(scratch, "ratings.csv")
    with open(ratings_csv, "w") as f:
        f.write("user_id,movie_id,rating,timestamp\n1,10,4.0,1451606400\n 2,11,four,1451606400\n,12,3.5,\n")
    raw = read_csv_text(spark, ratings_csv)
    assert [t for _, t in raw.dtypes] == ["string"] * 4
    assert ops.conform_ratings(raw).count() == 2
    assert [r.reason for r in ops.rejected_ratings(raw).collect()] == ["rating"]

    links_csv = os.path.join(scratch, "links.csv")
    with open(links_csv, "w") as f:
        f.write("movie_id,imdb_id,tmdb_id\n1,0000001,862\n2,0000002,\n")
    links = read_csv_typed(spark, links_csv, MOVIE_LINKS).collect()
    assert [(r.movie_id, r.tmdb_id) for r in links] == [(1, 862), (2, None)]


def test_a_final_newline_is_not_part_of_a_number_or_trimmed(spark):
    from reelrank.functions.parsing import parse_epoch_seconds, parse_finite_double, parse_float_text, parse_int32
    from reelrank.functions.text import title_and_year

    text = F.lit("1\n")
    parsed = [f(text) for f in (parse_int32, parse_finite_double, parse_epoch_seconds, parse_float_text)]
    assert list(spark.range(1).select(*parsed).first()) == [None] * 4
    assert spark.range(1).select(title_and_year(F.lit("Alpha \n(1995)"))[0]).first()[0] == "Alpha \n"
