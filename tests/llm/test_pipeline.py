"""All stages of the corpus pipeline and the whole-table queries on a small table made up for the tests."""

from __future__ import annotations

import random
import zlib

import pytest

import corpus_pipeline
from reelrank.llm import queries

LETTERS = {"xx": "abcdef", "yy": "ghijkl"}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, accepted boolean"
PASSAGE = "the ninth lantern burned above the harbour while seven quiet sailors counted their silver coins in the rain"


def _sentence(rng, letters, n=12):
    return " ".join("".join(rng.choices(letters, k=4)) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, rows = random.Random(8), []
    for i in range(240):
        lang = "xx" if i % 2 else "yy"
        rows.append((i, "\n".join(_sentence(rng, LETTERS[lang]) for _ in range(6)), lang))
    line = "Subscribe to our newsletter to receive new stories every week!"
    rows[20], rows[22] = ((i, rows[i][1] + "\n" + line, rows[i][2]) for i in (20, 22))
    rows += [(300, rows[4][1], "yy"), (301, rows[6][1].replace("\n", " "), "yy"), (302, rows[8][1] + "\n" + PASSAGE, "yy")]
    rows += [(303, None, None), (304, "", "xx"), (305, "12 + 3 ½", None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    # Columns of names that stages use inside come through as they are.
    full = [(doc_id, text, lang, "web", len(text or ""), 0.25, False) for doc_id, text, lang in rows]
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, folder, tokenizer_dir):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, folder).checkpoint()
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.columns == columns and {tuple(r) for r in docs.select("score", "accepted").collect()} == {(0.25, False)}
        if name == "line dedup":
            texts = {r.doc_id: r.text for r in docs.collect()}
    assert not left["language ID"] & {303, 304, 305} and len(left["language ID"]) >= 240
    assert 300 not in left["line dedup"]
    assert ("newsletter" in texts[20], "newsletter" in texts[22]) == (True, False)
    assert {6, 301} & left["near-duplicates"] == {6}
    assert left["near-duplicates"] - left["benchmark decontamination"] == {302}
    assert left["packing"] == left["benchmark decontamination"]


def test_held_out_documents_follow_the_checksum(spark, folder, tokenizer_dir):
    fold = lambda doc_id, parts: zlib.crc32(str(doc_id).encode()) % parts
    languages = queries.document_languages(spark, folder).collect()
    assert all(r.held_out == (fold(r.doc_id, 5) == 0) for r in languages) and len(languages) == 246
    assert {r.doc_id for r in languages if r.lang_pred == "und"} == {303, 304, 305}
    scores = queries.document_scores(spark, folder).collect()
    assert all(r.held_out == (fold(r.doc_id, 7) == 2) for r in scores) and len(scores) == 246
    assert sum(r.n_tokens for r in scores if not r.held_out) == scores[0].train_tokens


def test_queries_return_their_columns(spark, folder, tokenizer_dir):
    assert queries.near_duplicate_documents(spark, folder).columns == ["doc_id", "fingerprint", "component_id"]
    ids = queries.stored_token_ids(spark, folder)
    assert ids.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and ids.count() == 246
    counts = queries.document_token_counts(spark, folder)
    assert {"doc_id", "n_bytes", "n_tokens", "over_limit"} <= set(counts.columns)
    plain = {r.doc_id: r.n_tokens for r in counts.collect()}
    assert all(r.n_tokens == plain[r.doc_id] + 1 for r in ids.collect())
