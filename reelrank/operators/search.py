"""Keyword search over the catalogue with BM25 relevance.

Documents are token lists (lower-cased runs of letters and digits). For a
query with distinct tokens ``t``:

    score(d) = sum_t idf(t) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))
    idf(t)   = ln(1 + (N - df(t) + 0.5) / (df(t) + 0.5))

The query's tokens and the corpus statistics (``N``, ``avgdl`` and one
``df`` per query token) are a handful of numbers, gathered in one aggregate
pass; scoring is then a per-document expression with no shuffle, and the
top ``k`` is a ``TakeOrderedAndProject`` over the matching documents.

A whole table of queries is answered at once instead: blocks of queries meet stripes of a word index of
the documents (:func:`search_log`).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import word_tokens
from ..session import ensure_package_on_workers
from .topk import meet

K1 = 1.2
B = 0.75
# Documents whose words one task holds; those of a common word are dealt to several.
WORD_DOCS = 65_536


def query_terms(spark: SparkSession, text: str) -> list[str]:
    """Distinct tokens of a query, tokenised exactly as documents are."""
    row = spark.range(1).select(F.array_distinct(word_tokens(F.lit(text))).alias("t")).first()
    return list(row["t"] or [])


def _term_frequency(tokens: Column, term: str) -> Column:
    return F.size(F.filter(tokens, lambda x: x == F.lit(term)))


def bm25_top_k(docs: DataFrame, text_col: str, query: str, k: int, key: str = "movie_id",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Top ``k`` documents by BM25 score: ``rank, key, *keep, score``.

    Scores are rounded to 6 decimals before ranking; ties go to the smaller
    key. Only documents holding a query token are scored.
    """
    spark = docs.sparkSession
    terms = query_terms(spark, query)
    tokenized = docs.select(key, *keep, word_tokens(F.col(text_col)).alias("tokens"))
    empty_schema = f"rank int, {key} long, " + "".join(f"{c} string, " for c in keep) + "score double"
    if not terms or k <= 0:
        return spark.createDataFrame([], empty_schema)
    stats = tokenized.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.size("tokens")).alias("avgdl"),
        *[F.count(F.when(F.array_contains("tokens", t), 1)).alias(f"df{i}") for i, t in enumerate(terms)],
    ).first()
    n, avgdl = stats["n"], stats["avgdl"]
    if not n:
        return spark.createDataFrame([], empty_schema)
    dl = F.size("tokens").cast("double")
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * dl / F.lit(avgdl))
    score = F.lit(0.0)
    any_match = F.lit(False)
    for i, t in enumerate(terms):
        df_t = stats[f"df{i}"]
        idf = F.log(F.lit(1.0) + (F.lit(n) - F.lit(df_t) + 0.5) / (F.lit(df_t) + 0.5))
        tf = _term_frequency(F.col("tokens"), t).cast("double")
        score = score + idf * tf * F.lit(K1 + 1) / (tf + norm)
        any_match = any_match | F.array_contains("tokens", t)
    scored = tokenized.where(any_match).select(key, *keep, F.round(score, 6).alias("score"))
    top = scored.orderBy(F.col("score").desc(), F.col(key).asc()).limit(k)
    # The window sorts only the k rows left after the limit.
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), F.col(key).asc()))
    return top.select(rank.alias("rank"), key, *keep, "score")


def search_titles(items: DataFrame, query: str = "garden", k: int = 3) -> DataFrame:
    """Top item titles by BM25: ``rank, movie_id, title, score``."""
    docs = items.where(F.col("title").isNotNull()).select("movie_id", "title")
    return bm25_top_k(docs, "title", query, k, keep=("title",))


def all_fields_text(items: DataFrame) -> Column:
    """Title, genre labels, year and external id joined by spaces, nulls skipped."""
    return F.concat_ws(
        " ", F.col("title"), F.col("genres"), F.col("release_year").cast("string"), F.col("external_id")
    )


def search_all_fields(items: DataFrame, query: str = "golden river drama 2012", k: int = 1) -> DataFrame:
    """Top items by BM25 over all metadata fields: ``rank, movie_id, title, score``."""
    docs = items.select("movie_id", "title", all_fields_text(items).alias("doc"))
    return bm25_top_k(docs, "doc", query, k, keep=("title",))


def word_index(docs: DataFrame, text_col: str, key: str = "movie_id") -> DataFrame:
    """``word, key, weight`` for every distinct word of every document: what the word adds to its BM25 score."""
    tokenized = docs.select(key, word_tokens(F.col(text_col)).alias("tokens"), F.size(word_tokens(F.col(text_col))).alias("dl"))
    corpus = tokenized.agg(F.count("*").alias("n"), F.avg("dl").alias("avgdl"))
    found = tokenized.select(key, "dl", F.explode("tokens").alias("word")).groupBy("word", key, "dl").agg(F.count("*").alias("tf"))
    spread = found.groupBy("word").agg(F.count("*").alias("df"))
    idf = F.log(1 + (F.col("n") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = K1 * (1 - B + B * F.col("dl") / F.col("avgdl"))
    # The corpus statistics are one row.
    return found.join(spread, "word").crossJoin(F.broadcast(corpus)).select(
        "word", key, (idf * F.col("tf") * (K1 + 1) / (F.col("tf") + norm)).alias("weight")
    )


def best_documents(searches: pd.DataFrame, docs: pd.DataFrame, k: int) -> pd.DataFrame:
    """The top ``k`` of some documents (``cid, words, weights``) for each search (``qid, words``): ``qid, cid, score``."""
    docs = docs.sort_values("cid", kind="stable").reset_index(drop=True)
    found: list[tuple[np.ndarray, ...]] = [(np.array([], np.int64), np.array([], np.int64), np.array([], np.float64))]
    if len(docs):
        owner = np.repeat(np.arange(len(docs)), docs["words"].str.len().to_numpy(np.int64))
        weight = np.concatenate(docs["weights"].to_list())
        words = pd.Series(np.concatenate(docs["words"].to_list()))
        index = {word: (owner[at], weight[at]) for word, at in words.groupby(words, sort=False).indices.items()}
        ids, total = docs["cid"].to_numpy(np.int64), np.zeros(len(docs))
        for qid, words in zip(searches["qid"], searches["words"], strict=True):
            lists = [index[word] for word in words if word in index]
            if not lists:
                continue
            for at, weights in lists:
                total[at] += weights
            touched = np.concatenate([at for at, _ in lists])
            scores, most = total[touched], k * len(lists)
            total[touched] = 0
            if most < len(touched):
                # A document comes once for each of its words. Rounding may still lift one to the last place.
                near = scores >= np.partition(scores, len(scores) - most)[len(scores) - most] - 1e-6
                touched, scores = touched[near], scores[near]
            touched, first = np.unique(touched, return_index=True)
            scores = np.round(scores[first], 6)
            best = np.argsort(-scores, kind="stable")[:k]
            found.append((np.full(len(best), qid), ids[touched[best]], scores[best]))
    return pd.DataFrame(dict(zip(("qid", "cid", "score"), (np.concatenate(x) for x in zip(*found, strict=True)), strict=True)))


def search_log(docs: DataFrame, searches: DataFrame, k: int = 3, text_col: str = "title", key: str = "movie_id") -> DataFrame:
    """The top ``k`` documents for every search of a table (``request_id``, ``text``): ``request_id, rank, key, score``.

    Each search gets the rows of :func:`bm25_top_k`. Searches with the same words, whatever their case, order
    or repeats, are answered once. Those without a word get no rows, and repeated rows of ``searches`` change nothing.
    A task adds up the scores of some documents for one search after the other and returns only the best, so
    matches of common words are never stored.
    """
    ensure_package_on_workers(docs.sparkSession)
    entry = F.collect_list(F.struct("word", "weight")).alias("entry")
    index = word_index(docs, text_col, key).groupBy(F.col(key).alias("cid")).agg(entry)
    index = index.select("cid", F.col("entry.word").alias("words"), F.col("entry.weight").alias("weights")).checkpoint()
    asked = searches.select("request_id", F.array_sort(F.array_distinct(word_tokens(F.col("text")))).alias("words")).distinct()
    asked = asked.where(F.size("words") > 0).checkpoint()
    # Stored, so that the numbers stay the same when a task is run again.
    texts = asked.select("words").distinct().withColumn("qid", F.monotonically_increasing_id()).checkpoint()

    def answer(some: pd.DataFrame, among: pd.DataFrame) -> pd.DataFrame:
        return best_documents(some, among, k)

    scores = meet(texts, index, WORD_DOCS).applyInPandas(answer, "qid long, cid long, score double")
    rank = F.row_number().over(Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("cid").asc()))
    top = scores.withColumn("rank", rank).where(F.col("rank") <= k)
    return asked.join(texts, "words").join(top, "qid").select("request_id", "rank", F.col("cid").alias(key), "score")
