"""Language-model scores and held-out counts against plain counting, on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import lm_scoring


@pytest.mark.parametrize("block_bytes, range_bytes", [(10**9, 10**9), (400, 700)])
def test_scores_match_plain_counting(documents, monkeypatch, block_bytes, range_bytes):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices(["the", "The", "film", "is", "good", "bad", f"w{i}"], k=rng.randint(0, 40)))) for i in range(80)]
    rows += [(90, None), (91, ""), (92, "film " * 3000)]
    trains = lambda doc_id: doc_id % 4 != 1
    held_out, weights = {}, np.random.default_rng(1).dirichlet([1, 1, 1], 64)

    def learn(seen):
        held_out.update({(int(r.bucket), int(r.two), int(r.one)): int(r.number) for r in seen.itertuples()})
        return weights

    monkeypatch.setattr(lm_scoring, "learn_weights", learn)
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lm_scoring, "RANGE_BYTES", range_bytes)
    got = {r.doc_id: r.score for r in lm_scoring.score_documents(documents(rows), F.col("doc_id") % 4 != 1).collect()}

    tokens = {d: (t or "").lower().split() + [None] for d, t in rows}  # None is the end, also before the first word
    pairs = {d: list(zip([None, *own], own)) for d, own in tokens.items()}
    learned = [d for d in tokens if trains(d)]
    token = Counter(w for d in learned for w in tokens[d])
    pair = Counter(p for d in learned for p in pairs[d])
    total, size = sum(token.values()), len(token)
    bucket = lambda context: math.ceil(math.log2(context + 1))

    def mixed(before, word):
        two, one = pair[before, word] / max(1, token[before]), token[word] / total
        return weights[bucket(token[before])] @ [two, one, 1 / (size + 1)]

    for d in tokens:
        assert got[d] == pytest.approx(sum(math.log10(mixed(*p)) for p in pairs[d]))

    step = lambda x: round(math.log2(x * (size + 1)) * 4) if x > 0 else -9999
    want = Counter()
    for d in learned:
        own_token, own_pair = Counter(tokens[d]), Counter(pairs[d])
        for before, word in pairs[d]:
            context = token[before] - own_token[before]
            two = (pair[before, word] - own_pair[before, word]) / max(1, context)
            one = (token[word] - own_token[word]) / (total - len(tokens[d]))
            want[bucket(context), step(two), step(one)] += 1
    assert held_out == want
