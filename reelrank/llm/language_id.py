"""Language identification by averaged subword embeddings and a linear softmax.

Character sequences of one to three letters are hashed into buckets; a text is
the mean of its buckets' embedding vectors, and a linear layer with softmax
gives the languages' probabilities. Embeddings and layer are trained together
by stochastic gradient descent in numpy on a bounded, language-balanced sample;
a held-back fifth of it calibrates the probabilities' temperature and the
probability below which a document is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_package_on_workers
from .tables import saved, small_side

UNDETERMINED = "und"
BUCKETS = 1 << 14
DIMENSIONS = 16
SAMPLE_ROWS = 2000  # most labelled documents that training reads
EPOCHS = 12
BATCH = 16
RATE = 30.0  # steps are this long because a mean spreads its gradient over hundreds of buckets
LOST_CLEAN = 0.001  # share of rightly labelled calibration documents that rejection may cost

_CHARS_AT_ONCE = 1 << 18


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket occurs among the text's sequences of one to three characters."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), _CHARS_AT_ONCE):
        part = text[max(0, at - 2) : at + _CHARS_AT_ONCE].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), "<u4").astype(np.uint32)
        rolling = np.zeros(len(codes), np.uint32)
        for size in (1, 2, 3):
            rolling = rolling[: len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1 :] + np.uint32(size)
            counts += np.bincount((rolling * np.uint32(0x9E3779B1)) >> np.uint32(18), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Per-bucket language scores (embeddings times layer), and what calibration found."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    least_confidence: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, probability and whether the document is accepted."""
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        counts = subword_counts(text)
        logits = (counts @ self.scores / counts.sum() + self.bias) / self.temperature
        shares = _softmax(logits[None])[0]
        best = int(shares.argmax())
        return self.languages[best], float(shares[best]), bool(shares[best] >= self.least_confidence)


def _softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def fit(features: list[tuple[np.ndarray, np.ndarray]], labels: list[str], seed: int = 7) -> LanguageModel:
    """Train on texts given as (bucket numbers, shares summing to 1) and their labels."""
    languages = sorted(set(labels))
    truth = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    calibration = order[: len(order) // 5]
    training = order[len(order) // 5 :]
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(languages)))
    bias = np.zeros(len(languages))
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for rows in np.split(rng.permutation(training), range(BATCH, len(training), BATCH)):
            means = np.stack([features[i][1] @ vectors[features[i][0]] for i in rows])
            error = _softmax(means @ layer + bias)
            error[np.arange(len(rows)), truth[rows]] -= 1
            back = error @ layer.T / len(rows)
            layer -= rate / RATE * means.T @ error / len(rows)
            bias -= 0.1 * rate / RATE * error.mean(axis=0)
            for i, step in zip(rows, back):
                buckets, shares = features[i]
                vectors[buckets] -= rate * np.outer(shares, step)
    scores = vectors @ layer
    if not len(calibration):
        return LanguageModel(languages, scores, bias, 1.0, 0.0)
    logits = np.stack([features[i][1] @ scores[features[i][0]] for i in calibration]) + bias
    right = truth[calibration]
    surprise = lambda t: -np.log(_softmax(logits / t)[np.arange(len(right)), right] + 1e-12).mean()
    temperature = float(min(np.geomspace(0.1, 10, 41), key=surprise))
    shares = _softmax(logits / temperature)
    clean = shares.max(axis=1)[shares.argmax(axis=1) == right]
    # No more than an even share between two languages is ever asked for.
    least = min(0.5, float(np.quantile(clean, LOST_CLEAN))) if len(clean) else 0.0
    return LanguageModel(languages, scores, bias, temperature, least)


def _features(text: pd.Series) -> pd.DataFrame:
    rows = []
    for counts in map(subword_counts, text):
        found = np.flatnonzero(counts)
        rows.append((found.astype(np.int32), (counts[found] / max(1, counts.sum())).astype(np.float32)))
    return pd.DataFrame(rows, columns=["buckets", "shares"])


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit a model on at most ``sample_rows`` documents with text and ``lang``; None if there are none.

    The sample takes documents in the order of a hash of ``doc_id`` and text, the first of
    every language, then the second of each, and so on. Only subword shares, whose
    number the buckets bound, reach the Spark driver.
    """
    ensure_package_on_workers(docs.sparkSession)
    labelled = docs.where("lang is not null and text rlike '\\\\p{L}'").select(
        "text", "lang", F.xxhash64(docs["doc_id"].cast("string"), "text").alias("draw")
    )
    # Only documents with low hashes are ranked: far more than can be drawn of a language, and no more in a large corpus.
    share = (2 * sample_rows + 100) / F.col("number")
    numbers = saved(labelled.groupBy("lang").agg(F.count("*").alias("number")), "languages")
    low = labelled.join(small_side(numbers), "lang").where(F.col("draw").cast("double") / 2.0**64 + 0.5 <= share).drop("number")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = low.withColumn("turn", turn).where(F.col("turn") <= sample_rows).orderBy("turn", "draw").limit(sample_rows)
    features = F.pandas_udf(_features, "buckets array<int>, shares array<float>")
    rows = sample.select("lang", features("text").alias("f")).select("lang", "f.buckets", "f.shares").toArrow()
    if not rows.num_rows:
        return None
    shares = [(np.asarray(b.values), np.asarray(s.values, np.float64)) for b, s in zip(rows["buckets"], rows["shares"])]
    return fit(shares, rows["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted`` after its own columns.

    Texts that are null, empty or without a letter are ``und`` with score 0 and are not
    accepted. Without a model every document is ``und`` and accepted: nothing can be said
    against it.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "accepted": F.lit(True)})
    ensure_package_on_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for text in parts:
            yield pd.DataFrame([shared.value.predict(t) for t in text], columns=["lang_pred", "score", "accepted"])

    found = docs.withColumn("_found", predict(docs["text"]))
    return found.withColumns({c: F.col("_found")[c] for c in ("lang_pred", "score", "accepted")}).drop("_found")
