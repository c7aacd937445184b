"""A table of searches gets the rows that each search gets alone."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reelrank.operators import search

TITLES = ["The River", "the garden of the river", "Garden", None, "", "River river RIVER", "Été 2001", "of the", "Old Garden, The", "Stone"]
TEXTS = {1: "the river", 2: "RIVER the, the", 3: "garden of stone", 4: "", 5: None, 6: "!?", 7: "unknown words", 8: "été", 9: "the"}


@pytest.mark.parametrize("word_docs", [10_000, 2])
def test_each_search_matches_the_single_one(spark, monkeypatch, word_docs):
    monkeypatch.setattr(search, "WORD_DOCS", word_docs)  # common words are dealt to several parts
    items = spark.createDataFrame(list(enumerate(TITLES)), "movie_id long, title string").where("title is not null")
    rows = list(TEXTS.items()) + [(1, TEXTS[1])]
    got = search.search_log(items, spark.createDataFrame(rows, "request_id long, text string"), k=3).collect()
    want = [
        (request, r["rank"], r.movie_id, r.score)
        for request, text in TEXTS.items()
        for r in search.search_titles(items, text or "", 3).collect()
    ]
    assert sorted(map(tuple, got)) == want
    assert {r.request_id for r in got} == {1, 2, 3, 8, 9}
    lists = {i: [(r["rank"], r.movie_id, r.score) for r in sorted(got) if r.request_id == i] for i in (1, 2)}
    assert lists[1] == lists[2]


def test_no_searches_and_no_titles(spark):
    items = spark.createDataFrame([(1, "River")], "movie_id long, title string")
    searches = spark.createDataFrame([(1, "river")], "request_id long, text string")
    assert not search.search_log(items, searches.where("false")).count()
    assert not search.search_log(items.where("false"), searches).count()


def test_a_common_word_leaves_only_the_best_documents():
    """A task returns ``k`` rows for each search, however many documents hold its words."""
    weights = np.random.default_rng(1).integers(1, 50, (3000, 2)) / 8
    docs = pd.DataFrame({"cid": range(3000), "words": [np.array(["of", "the"], dtype=object)] * 3000, "weights": list(weights)})
    searches = pd.DataFrame({"qid": [1, 2, 3], "words": [["the"], ["of", "rare", "the"], ["rare"]]})
    got = search.best_documents(searches, docs, 4)
    for qid, scores in ((1, weights[:, 1]), (2, weights.sum(axis=1))):
        best = np.argsort(-scores, kind="stable")[:4]
        own = got[got["qid"] == qid]
        assert own["cid"].tolist() == best.tolist() and own["score"].tolist() == scores[best].tolist()
    assert len(got) == 8
