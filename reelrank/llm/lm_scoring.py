"""Language-model scores by deleted interpolation of bigram, unigram and uniform estimates.

The model mixes maximum-likelihood estimates with weights that depend on how
often a token's context was seen, in buckets by powers of two. The weights are learned
by expectation-maximisation on held-out counts: every training document
is predicted from counts that its own tokens are deleted from.

Counts stay distributed. Documents are hashed into blocks; each block sends its
distinct n-grams, as sorted arrays of hashes cut by hash range, to the tasks that add
them up, and gets the totals back in the same order. A frequent n-gram is one
entry for each block, whatever its count, so no task gets more than its range's share.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_package_on_workers
from .tables import saved

BLOCK_BYTES = 6_000_000  # text whose n-grams are looked up together
RANGE_BYTES = 12_000_000  # text whose n-grams in all make up one range of hashes
EM_ROUNDS = 60
_END = np.uint64(xxhash.xxh64_intdigest(b"", 1))
_BUCKETS = 64
_STEPS = 4  # the weights are learned on estimates rounded to this part of a power of two


def token_hashes(text: str) -> np.ndarray:
    """Hashes of a text's words, A-Z lower-cased and cut at ASCII white space, and of its end."""
    words = text.encode("utf-8", "replace").lower().split()
    hashes = np.empty(len(words) + 1, np.uint64)
    hashes[:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    hashes[-1] = _END
    return hashes


class Block:
    """The tokens of a block's documents with their distinct unigrams and bigrams."""

    def __init__(self, docs: pd.DataFrame):
        hashes = [token_hashes(t) for t in docs["text"]]
        self.lengths = np.array([len(h) for h in hashes], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]]).astype(np.int64)
        tokens = np.concatenate(hashes)
        before = np.concatenate([[_END], tokens[:-1]]).astype(np.uint64)  # an end stands before a text's first word
        pairs = (before * np.uint64(0x9E3779B97F4A7C15)) ^ (tokens + np.uint64(0x632BE59BD9B4E019))
        pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        self.trains = np.repeat(docs["trains"].to_numpy(bool), self.lengths)
        self.keys, self.places = zip(*(np.unique(x, return_inverse=True) for x in (tokens, pairs)))

    def counts(self, order: int) -> np.ndarray:
        """Occurrences of each distinct n-gram in training documents."""
        return np.bincount(self.places[order][self.trains], minlength=len(self.keys[order]))


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers byte by byte of equal weight, which compresses sorted and small ones."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _send(ranges: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def send(docs: pd.DataFrame) -> pd.DataFrame:
        block, rows = Block(docs), []
        for order, keys in enumerate(block.keys):
            counts, cuts = block.counts(order), [0, *np.searchsorted(keys, edges), len(keys)]
            for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    rows.append((docs["block"].iloc[0], order, number, _packed(keys[a:b]), _packed(counts[a:b])))
        return pd.DataFrame(rows, columns=["block", "grams", "range", "keys", "counts"])

    return send


def _add_up(parts: pd.DataFrame) -> pd.DataFrame:
    """Total counts for each block's keys, and in a row of block -1 the distinct and all trained n-grams."""
    keys = [_unpacked(k) for k in parts["keys"]]
    found, places = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(found), np.int64)
    np.add.at(totals, places, np.concatenate([_unpacked(c) for c in parts["counts"]]).astype(np.int64))
    answers = np.split(totals[places], np.cumsum([len(k) for k in keys])[:-1])
    out = parts[["block", "grams", "range"]].assign(totals=[_packed(a) for a in answers])
    known = np.array([(totals > 0).sum(), totals.sum()])
    return pd.concat([out, out.head(1).assign(block=-1, totals=[_packed(known)])])


class Totals:
    """The corpus counts of every token of a block: its own, its context's and the pair's."""

    def __init__(self, block: Block, answers: pd.DataFrame):
        tokens, pairs = (
            np.concatenate([_unpacked(t) for t in own["totals"]]).astype(np.int64)[block.places[order]]
            for order, own in answers.sort_values(["grams", "range"]).groupby("grams")
        )
        self.token, self.pair = tokens, pairs
        self.context = np.concatenate([tokens[-1:], tokens[:-1]])  # the last token of all is an end


def _estimates(pair: np.ndarray, context: np.ndarray, token: np.ndarray, tokens: np.ndarray | int) -> tuple:
    """Context bucket, bigram and unigram estimate."""
    bucket = np.ceil(np.log2(np.maximum(context, 0) + 1)).astype(np.int64)
    return bucket, pair / np.maximum(context, 1), token / np.maximum(tokens, 1)


def _held_out(size: int, tokens: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def count(_key: tuple, docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(docs)
        all_of = Totals(block, answers)
        owner = np.repeat(np.arange(len(block.lengths)), block.lengths)

        def own(places: np.ndarray) -> np.ndarray:
            _, at, number = np.unique(owner * (places.max() + 1) + places, return_inverse=True, return_counts=True)
            return number[at]

        token = own(block.places[0])
        context = np.concatenate([token[-1:], token[:-1]])
        context[block.starts] = 1  # the end before a text: one start is its own
        bucket, two, one = _estimates(
            all_of.pair - own(block.places[1]), all_of.context - context, all_of.token - token, tokens - block.lengths[owner]
        )
        steps = [
            np.where(x > 0, np.round(np.log2(np.maximum(x, 1e-300) * (size + 1)) * _STEPS), -9999).astype(int)
            for x in (two, one)
        ]
        seen = pd.DataFrame({"bucket": bucket, "two": steps[0], "one": steps[1]})[block.trains]
        return seen.value_counts().rename("number").reset_index()

    return count


def learn_weights(seen: pd.DataFrame) -> np.ndarray:
    """Weights of the bigram, unigram and uniform estimate for each context bucket.

    ``seen`` counts held-out tokens by bucket and by their two estimates over the uniform one, as
    rounded logarithms. A bucket without tokens takes the weights learned over all.
    """
    over = lambda x: np.where(x > -9999, np.exp2(np.clip(x, -4000, 4000) / _STEPS), 0.0)
    ratios = np.stack([over(seen["two"]), over(seen["one"]), np.ones(len(seen))], axis=1)
    number, bucket = seen["number"].to_numpy(float), seen["bucket"].to_numpy()

    def learned(rows: np.ndarray) -> np.ndarray:
        weights = np.full(3, 1 / 3)
        for _ in range(EM_ROUNDS):
            shares = ratios[rows] * weights
            weights = number[rows] @ (shares / shares.sum(axis=1, keepdims=True)) / number[rows].sum()
        return weights

    if not number.sum():
        return np.tile([0.0, 0.0, 1.0], (_BUCKETS, 1))
    overall = learned(np.ones(len(seen), bool))
    return np.stack([learned(bucket == b) if (bucket == b).any() else overall for b in range(_BUCKETS)])


def _score(size: int, tokens: int, weights: np.ndarray) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def score(_key: tuple, docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(docs)
        found = Totals(block, answers)
        bucket, two, one = _estimates(found.pair, found.context, found.token, tokens)
        mixed = (weights[bucket] * np.stack([two, one, np.full(len(one), 1 / (size + 1))], axis=1)).sum(axis=1)
        add = lambda values: np.add.reduceat(values, block.starts)
        return pd.DataFrame(
            {
                "doc_id": docs["doc_id"].to_numpy(),
                "trains": docs["trains"].to_numpy(),
                "n_tokens": block.lengths,
                "n_known": add((found.token > 0).astype(np.int64)),
                "base_score": add(np.log10((found.token + 1) / (tokens + size + 1))),
                "score": add(np.log10(mixed)),
            }
        )

    return score


def score_documents(docs: DataFrame, trains: Column) -> DataFrame:
    """Score every document with a model learned from those where ``trains`` holds.

    Columns: ``doc_id``, ``trains``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (add-one unigram) and ``score``, both log10
    probabilities of the whole text. A null text is an empty one and a null ``trains`` is
    false; repeated rows count and are scored each. Without training documents every
    token has probability 1: nothing is known to tell tokens apart.
    """
    spark = docs.sparkSession
    ensure_package_on_workers(spark)
    rows = docs.select("doc_id", F.coalesce(docs["text"], F.lit("")).alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    volume = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks, ranges = (max(1, math.ceil(volume / size)) for size in (BLOCK_BYTES, RANGE_BYTES))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    sent = rows.groupBy("block").applyInPandas(
        _send(ranges), "block bigint, grams int, range int, keys binary, counts binary"
    )
    answers = saved(
        sent.groupBy("grams", "range").applyInPandas(_add_up, "block bigint, grams int, range int, totals binary"), "counts"
    )
    size, tokens = 0, 0
    for row in answers.where("block = -1 and grams = 0").select("totals").toLocalIterator():
        distinct, number = _unpacked(row["totals"]).tolist()
        size, tokens = size + distinct, tokens + number
    answers = answers.where("block >= 0")
    seen = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        _held_out(size, tokens), "bucket int, two int, one int, number bigint"
    )
    weights = learn_weights(seen.groupBy("bucket", "two", "one").agg(F.sum("number").alias("number")).toPandas())
    scored = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        _score(size, tokens, weights),
        "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, base_score double, score double",
    )
    return scored.withColumn("train_tokens", F.lit(tokens).cast("bigint"))
