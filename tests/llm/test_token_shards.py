"""Token shards against the tokenizer library and plain lists of ids."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from reelrank.llm import token_shards


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> str:
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def test_word_ids_match_the_tokenizer(vocabulary, monkeypatch):
    words, rng = token_shards.WordIds(vocabulary), random.Random(1)
    pieces = [" ", "  ", "\n", "\t", "\x85", "\xa0", "　", "\x1c", "a", "Bc", "é", "12", "'s", "'", ".", "!?", "漢", "😀", "​",
              "<|endoftext|>", "x y", "word, ", "\r\n", "\n\n"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 12)))
        monkeypatch.setattr(token_shards, "_CHARS_AT_ONCE", rng.choice([1, 5, 1 << 20]))
        found = np.frombuffer(b"".join(words.of(text)), "<u4").tolist()
        assert found == words.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_plain_words_skip_the_whole_tokenizer(vocabulary):
    """Words at a line's start and words before marks go to the vocabulary's model."""
    words = token_shards.WordIds(vocabulary)
    tokenizer, whole = words.tokenizer, []

    class Counted:
        model = tokenizer.model

        def encode(self, text, **options):
            whole.append(text)
            return tokenizer.encode(text, **options)

    words.tokenizer = Counted()
    text = "Première ligne***\nZweite Zeile,%%%\nthird***"
    found = np.frombuffer(b"".join(words.of(text)), "<u4").tolist()
    assert found == tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(whole) == ["\n", "***", ",%%%"]


def test_wavelet_matrix_matches_a_list():
    rng = random.Random(2)
    for length in (0, 1, 511, 512, 513, 3000):
        ids = [rng.choice([0, 1, 5, 5, 5, 300, 65535]) for _ in range(length)]
        planes = token_shards.WaveletMatrix.planes_of(np.array(ids, np.uint32), 16)
        matrix = token_shards.WaveletMatrix(planes, length)
        assert matrix.ids().tolist() == ids
        assert [matrix.at(i) for i in range(0, length, 41)] == ids[::41]
        for token in (0, 5, 7, 65535, 1 << 20):
            places = [i for i, x in enumerate(ids) if x == token]
            assert matrix.count(token) == len(places)
            assert matrix.count(token, length // 3, length // 2) == ids[length // 3 : length // 2].count(token)
            assert [matrix.find(token, i) for i in range(len(places))] == places


@pytest.mark.parametrize("shard_tokens", [1, 500, 1 << 22])
def test_shards_give_back_every_document(documents, vocabulary, scratch, shard_tokens):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["the", "Film", "naïve", "end.\n"]) for _ in range(rng.randint(0, 60))) for _ in range(60)]
    rows = list(enumerate(texts)) + [(70, None), (71, ""), (72, "same"), (72, "same"), (72, "other"), (None, "no id"), (80, "long text " * 20_000)]
    rng.shuffle(rows)
    shards = token_shards.write_shards(documents(rows), vocabulary, f"{scratch}/shards", shard_tokens=shard_tokens)
    encode = token_shards.WordIds(vocabulary).tokenizer.encode
    start, want = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = encode(text or "", add_special_tokens=False).ids + [token_shards.END_ID]
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    got = token_shards.read_documents(shards).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    all_ids = Counter(i for *_, ids in want for i in ids)
    tokens = [token_shards.END_ID, want[-1][3][0], 50_000]
    assert {r.token: r.n for r in token_shards.count_tokens(shards, tokens).collect()} == {t: all_ids[t] for t in tokens}
    token = encode("Film", add_special_tokens=False).ids[0]
    places = Counter((doc_id, i) for doc_id, _, _, ids in want for i, x in enumerate(ids) if x == token)
    assert Counter(tuple(r) for r in token_shards.find_token(shards, token).collect()) == places


def test_no_documents_give_no_shards(documents, vocabulary, scratch):
    shards = token_shards.write_shards(documents([]), vocabulary, f"{scratch}/none")
    assert not shards.count() and not token_shards.read_documents(shards).count()
