"""Spelling variants against a brute-force search over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from reelrank.llm import spelling

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(texts, least_letters, least_count):
    counts = Counter(w.translate(LOWER) for t in texts for w in WORD.findall(t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= least_letters and c >= least_count}
    form, near = {}, {}
    for w in n:
        near[w] = [v for v in n if one_edit(w, v)]
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return rows


def test_variants_match_a_search_over_all_pairs(spark, documents):
    rng = random.Random(5)
    # Words of few letters, so that many are one edit apart, with counts that form chains and ties.
    words = ["".join(rng.choice("abÉ") for _ in range(rng.randint(4, 7))) for _ in range(120)]
    counted = [w for w in words for _ in range(rng.choice([1, 2, 2, 12, 60, 310]))]
    rng.shuffle(counted)
    texts = [" ".join(counted[i::20]) for i in range(20)]
    texts += [None, "", " \n", "garden Garden GARDEN", "gardén " * 3, "漢字 42 !?", "x" * 50_000, texts[0]]
    got = spelling.spelling_variants(documents(list(enumerate(texts))), least_letters=4, least_count=2)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = expected(texts, 4, 2)
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)
    assert any(form and root != form for _, form, root, *_ in want)


def test_no_texts_give_no_words(documents):
    assert not spelling.spelling_variants(documents([])).count()
    assert not spelling.spelling_variants(documents([(1, None), (2, "short words")])).count()


def test_words_one_edit_apart_share_signatures():
    rng = random.Random(6)
    for _ in range(2000):
        word = "".join(rng.choice("aabcdeéxyz") for _ in range(rng.randint(2, 12)))
        at, letter = rng.randrange(len(word)), rng.choice("aqz")
        for other in (word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]):
            if other == word:
                continue
            (letters_a, halves_a), (letters_b, halves_b) = spelling.signatures(word), spelling.signatures(other)
            assert any(x == y for x, y in zip(letters_a, letters_b))
            assert set(halves_a[:2]) & set(halves_b)
