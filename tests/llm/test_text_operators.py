"""The text operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import bisect
import collections
import math
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelrank.llm import (
    components,
    decontamination,
    language_id,
    license_scan,
    line_dedup,
    lm_scoring,
    packing,
    paragraph_sketch,
    simhash,
    token_counts,
    url_filter,
)

ODD = [(90, None), (91, ""), (92, " \n\t "), (93, "x"), (93, "x"), (94, "word " * 30000)]


def _words(rng, n, letters="abcdefgh"):
    return [rng.choice(letters) + rng.choice(letters) + rng.choice(letters) for _ in range(n)]


def _roots(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_components_match_union_find(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(rng.randint(100, 160), rng.randint(100, 160)) for _ in range(40)]
    edges += [(500, x) for x in range(501, 600)] + [(7, 7), (None, 3)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = _roots([e for e in edges if e[0] is not None and e[0] != e[1]])
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
    assert not components.connected_components(spark.createDataFrame([], "a long, b long")).count()


def _fingerprint(text):
    words = [w for w in re.split("[ \t\n\r\x0b\x0c]+", (text or "").translate({65 + i: 97 + i for i in range(26)})) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(documents):
    rng = random.Random(2)
    rows = list(ODD)
    for i in range(40):
        words = _words(rng, 120)
        for copy in range(3):
            rows.append((10 * i + 1000 + copy, " ".join(words).title()))
            words[rng.randrange(120)] = "NEW"
    prints = {(d, t): _fingerprint(t) for d, t in rows}
    pairs = [(a[0], b[0]) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = _roots(pairs)
    got = simhash.near_duplicate_groups(documents(rows)).collect()
    assert sorted((r.doc_id, r.fingerprint & (1 << 64) - 1) for r in got) == sorted((d, prints[d, t]) for d, t in rows)
    assert {r.doc_id: r.component_id for r in got} == want
    assert len({r for r in want.values()}) < len(want)
    assert not simhash.near_duplicate_groups(documents([])).count()


def test_wide_signature_groups_lose_no_pair(spark, monkeypatch):
    rng = random.Random(3)
    base = rng.getrandbits(62)
    prints = {base ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for _ in range(120)}
    monkeypatch.setattr(simhash, "WIDE_GROUP", 4)
    found = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long")).distinct().collect()
    want = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}
    assert {(r.a, r.b) for r in found} == want


def test_token_counts_match_the_library(documents, tokenizer_dir, monkeypatch):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    rng = random.Random(4)
    signs = [*" \n\t'strvmdl.,!?éñ中字😀 　\x1c0123٣ABC_-", "'s", "'re", "<|endoftext|>", "\n\n", "the", "ing"]
    rows = [*ODD, *((i, "".join(rng.choices(signs, k=rng.randrange(40)))) for i in range(600))]
    got = token_counts.count_tokens(documents(rows), path).collect()
    want = sorted((d, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for d, t in rows)
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)
    # Chunks of a few characters compose to the same counts.
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 5)
    counter = token_counts.TokenCounter(path)
    assert [counter.count(t or "") for _, t in rows] == [len(library.encode(t or "", add_special_tokens=False)) for _, t in rows]


def _best_fit(lengths, size):
    rest, used = [], 0
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(rest, length)
        left = (rest.pop(i) if i < len(rest) else size) - length
        used += i == len(rest) and left == size - length and not (i < len(rest))
        bisect.insort(rest, left)
    return len(rest)


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_uses_as_many_sequences_as_best_fit(seed):
    rng = random.Random(seed)
    size = rng.choice([10, 64, 100])
    lengths = [rng.randint(1, size) for _ in range(rng.choice([1, 50, 3000]))]
    steps = packing.plan_packing(dict(collections.Counter(lengths)), size)
    ordered, filled = sorted(lengths, reverse=True), collections.defaultdict(list)
    for number, length in enumerate(ordered):
        start, first, each, offset, own = steps[np.searchsorted(steps[:, 0], number, "right") - 1]
        assert own == length
        filled[first + (number - start) // each].append((offset + (number - start) % each * length, length))
    for places in filled.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
        assert places[-1][0] + places[-1][1] <= size
    assert len(filled) == _best_fit(lengths, size)


@pytest.mark.parametrize("keep_words", [False, True])
def test_packed_ids_are_those_of_the_library(documents, tokenizer_dir, keep_words):
    import zlib

    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    rows = [*ODD[:3], ODD[3], ODD[5], (1, "It's a Test, isn't it? Ünï, <|endoftext|> École 2,5.\x01 ." * 9)]
    got = packing.pack_documents(documents(rows), path, size=64, keep_words=keep_words).collect()
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in got if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [(p.start, p.length) for p in pieces] == [(i, min(64, len(ids) - i)) for i in range(0, len(ids), 64)]
        assert [p.ids_crc32 for p in pieces] == [zlib.crc32(np.array(ids[i : i + 64], "<u4").tobytes()) for i in range(0, len(ids), 64)]
    assert not packing.pack_documents(documents([]), path).count()


def test_known_words_outlast_a_task(tokenizer_dir, monkeypatch):
    file = f"{tokenizer_dir}/word_bpe_49k.json"
    first = b"".join(packing.word_ids(file).of("one two"))
    monkeypatch.setattr(packing.WordIds, "_learn", lambda self, words: pytest.fail(f"learned again: {words}"))
    assert b"".join(packing.word_ids(file).of("two one")) == first[4:] + first[:4]


def test_language_model_counts_and_scores(documents):
    rng = random.Random(5)
    rows = [*ODD, *((i, " ".join(_words(rng, 30, "abc"))) for i in range(60))]
    docs = documents(rows)
    got = lm_scoring.score_documents(docs, F.col("doc_id") % 3 != 0).collect()
    tokens = lambda t: (t or "").lower().split() + [None]
    seen = collections.Counter(w for d, t in rows if d % 3 for w in tokens(t))
    total, size = sum(seen.values()), len(seen)
    assert {r.train_tokens for r in got} == {total} and len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(own), sum(seen[w] > 0 for w in own))
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + size + 1)) for w in own))
        assert r.score <= 1e-9
    assert lm_scoring.score_documents(documents([]), F.lit(True)).count() == 0
    nothing = lm_scoring.score_documents(docs, F.lit(False)).collect()
    assert all(r.base_score == 0 and r.score == 0 and r.n_known == 0 for r in nothing)


def test_language_model_probabilities_sum_to_one(documents):
    corpus = [(i, "a b a c" if i % 2 else "b a") for i in range(20)]
    words = ["a", "b", "c", "unseen"]
    # Texts of one word each: the score is the word's after a start, times the end's after the word.
    rows = corpus + [(100 + i, w) for i, w in enumerate(words)] + [(200, "")]
    got = {r.doc_id: r for r in lm_scoring.score_documents(documents(rows), F.col("doc_id") < 100).collect()}
    assert got[201 - 1].score < 0
    assert sum(10 ** got[100 + i].score for i in range(4)) + 10 ** got[200].score <= 1 + 1e-9


def test_language_is_learned_and_told(documents, spark):
    rng = random.Random(6)
    letters = {"xx": "abcdef", "yy": "ghijkl", "zz": "éèüøåß"}
    rows = [(i, " ".join(_words(rng, 25, letters[lang])), lang) for i, lang in enumerate(rng.choices(list(letters), k=300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 200"))
    found = language_id.identify(docs.where("doc_id >= 200"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert sum(r.accepted for r in found) >= 0.97 * len(found) and all(0 <= r.score <= 1 for r in found)
    odd = language_id.identify(documents([(1, None), (2, ""), (3, "12 + 3"), (4, "abc")]), model).collect()
    assert [r.lang_pred for r in odd][:3] == ["und"] * 3 and odd[3].lang_pred == "xx"
    assert language_id.train(docs.where("lang is null")) is None
    assert all(r.accepted for r in language_id.identify(docs, None).collect())


def test_benchmark_copies_with_edits_are_found(documents, spark):
    rng = random.Random(7)
    passages = [" ".join(_words(rng, 40, "abcdefghijklmnop")) for _ in range(12)]
    benchmark = spark.createDataFrame([*enumerate(passages), (50, None), (51, ""), (52, "short")], "item_id long, text string")
    rows, want = list(ODD), set()
    for i, passage in enumerate(passages):
        copy = list(passage)
        for _ in range(i % 9):  # up to 8 edits; 7 are within the budget of 5% of 159 characters
            place = rng.randrange(len(copy))
            copy[place : place + rng.randint(0, 1)] = rng.choice(["", "z", "Q"])
        around = " ".join(_words(rng, 60, "abcdefghijklmnop"))
        rows.append((i, f"{around}\n{''.join(copy).upper()} {around}"))
        if i % 9 <= 7:
            want.add((i, i))
        rows.append((100 + i, around + passage[:60]))
    got = decontamination.find_passages(documents(rows), benchmark).collect()
    assert want <= {(r.doc_id, r.item_id) for r in got} <= {(i, i) for i in range(12)}
    exact = next(r for r in got if r.doc_id == 0)
    assert exact.edits == 0 and dict(rows)[0][exact.start : exact.end].lower() == passages[0]
    parts = decontamination.find_passages(documents(rows), benchmark, part_chars=400).collect()
    assert sorted(parts) == sorted(got)
    assert not decontamination.find_passages(documents(rows), benchmark.where("item_id > 49")).count()


def test_edit_distance_matches_levenshtein(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(800):
        a = rng.choices("abñ", k=rng.randrange(18))
        b = list(a)
        for _ in range(rng.randrange(5)):
            place = rng.randrange(len(b) + 1)
            b[place : place + rng.randint(0, 1)] = rng.choice(["", "a", "ñ"])
        rows.append(("".join(a), "".join(b)))
    pairs = spark.createDataFrame(rows, "a string, b string")
    signs = lambda c: F.expr(f"if({c} = '', array(), split({c}, ''))")
    pairs = pairs.withColumn("signs_a", signs("a")).withColumn("signs_b", signs("b"))
    for most in (0, 1, 2, 15):
        near = F.expr(line_dedup.edit_distance_within("signs_a", "signs_b", most))
        assert not pairs.where(~near.eqNullSafe(F.levenshtein("a", "b") <= most)).count()


def test_repeated_lines_match_all_pairs(documents):
    rng = random.Random(9)
    lines = [" ".join(_words(rng, 14)) for _ in range(30)]
    rows = [*ODD, (None, lines[0])]
    for i in range(60):
        own = []
        for _ in range(3):
            line = list(rng.choice(lines))
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                place = rng.randrange(len(line))
                line[place : place + rng.randint(0, 1)] = rng.choice(["", "z"])
            own.append("".join(line))
        short = "".join(rng.choices("abc", k=rng.randrange(1, 8)))
        rows.append((i, "\n".join([*own, "short", "a heading of mine" if i % 2 else "x", short, f"a heading, of mine{'!' * (i % 5)}"])))
    places = {(d, n, s.strip(" ")) for d, t in rows if d is not None for n, s in enumerate((t or "").split("\n"))}

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return row[-1]

    filled = {p[2] for p in places if p[2].strip() and len(p[2]) < 1000}
    alike = [(a, b) for a in filled for b in filled if a < b and abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2]

    def expected(least_chars, near_chars):
        compared = {p for p in places if len(p[2]) >= least_chars and p[2].strip()}
        texts = sorted({p[2] for p in compared})
        close = [(a, b) for a, b in alike if min(len(a), len(b)) >= near_chars]
        root = _roots([*close, *((t, t) for t in texts)])
        links = collections.Counter(t for pair in close for t in pair)
        members = collections.defaultdict(list)
        for d, n, t in compared:
            members[root[t]].append((d, n))
        return {(d, n, len(members[root[t]]), links[t], min(members[root[t]]) == (d, n)) for d, n, t in compared if len(members[root[t]]) > 1}

    got = line_dedup.repeated_lines(documents(rows)).collect()
    assert {(r.doc_id, r.line_no, r.occurrences, r.links, r["first"]) for r in got} == expected(1, 1)
    want = expected(line_dedup.LEAST_CHARS, line_dedup.NEAR_CHARS)
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(rows)).collect()}
    later = {(d, n) for d, n, *_, first in want if not first}
    for doc_id, text in rows:
        if doc_id is None:
            continue
        kept = [s for n, s in enumerate((text or "").split("\n")) if (doc_id, n) not in later]
        if any((doc_id, n) in later for n in range(9)):
            assert left.get(doc_id) == ("\n".join(kept) if "".join(kept).strip() else None)
        else:
            assert left[doc_id] == text


def test_sketches_recover_all_differences(spark):
    rng = random.Random(10)
    rows = []
    for _ in range(150):
        digests = [rng.getrandbits(63) - 2**62 for _ in range(rng.choice([0, 1, 6, 40, 200]))]
        rows.append(([d for d in digests if rng.random() < 0.9], [d for d in digests if rng.random() < rng.choice([0.1, 0.9, 1])]))
    pairs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "pair int, a array<long>, b array<long>")
    sides = "inline(array(struct(1L as sign, a as digests), struct(-1L as sign, b as digests)))"
    for slots in (16384, 64):
        signed = pairs.selectExpr("pair", "0 as sketch", f"{slots}L as slots", sides)
        cells = paragraph_sketch.peel(paragraph_sketch.cells_of(signed, ["pair"]), ["pair"])
        got = {r.pair: r for r in cells.groupBy("pair").agg(F.expr("sum(if(table = -1, n, 0)) as n"), F.expr("count_if(table >= 0) as left")).collect()}
        full = [i for i, r in got.items() if r.left]
        assert bool(full) == (slots == 64)  # a small sketch says that it is too full
        for i, (a, b) in enumerate(rows):
            if i not in full:
                assert (got[i].n if i in got else 0) == len(set(a) ^ set(b))


def _paragraphs(text):
    """Distinct lines and sentences that are not blank."""
    ends = r"""\n| (?<=[.!?…] )| (?<=[.!?…]["')\]»”’] )|(?<=[。！？])"""
    return {p for p in re.split(ends, text) if p.strip(" ")}


@pytest.mark.parametrize("room", [paragraph_sketch.ROOM, 1])
def test_edited_texts_and_next_documents(documents, monkeypatch, room):
    import hashlib

    monkeypatch.setattr(paragraph_sketch, "ROOM", max(room, 2))
    monkeypatch.setattr(paragraph_sketch, "PEELED", 4 if room > 1 else 2)  # so few rounds that some comparisons are made again
    rng = random.Random(11)
    rows = [(7, None), (-3, ""), (9, "Äpfel. Birnen."), (2**60, "one line\nanother line\nthird")]
    rows += [(i * 3 + 100, "\n".join(" ".join(_words(rng, 5)) for _ in range(8))) for i in range(40)]
    # On one line, with sentences that end in all kinds of signs.
    for i, end in enumerate(["n.", "z!", "K?", "7.", "é.", "a.", 'o."', "y!)", "。"]):
        rows.append((i + 1000, (end + " ").join(" ".join(_words(rng, 5)) for _ in range(8)) + end))
    got = {r.doc_id: r for r in paragraph_sketch.compare_with_edits(documents(rows)).collect()}
    ordered = sorted(rows)
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[: len(text) - half] + (following or "")[:half]
        r = got[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited) or text != edited
        own, other, after = map(_paragraphs, (text, edited, following or ""))
        assert r.near_edited == pytest.approx(1 - len(own ^ other) / max(1, len(own) + len(other)))
        assert r.near_next == pytest.approx(1 - len(own ^ after) / max(1, len(own) + len(after)))
    assert all(got[d].near_edited > got[d].near_next for d, _ in rows[4:])
    assert paragraph_sketch.compare_with_edits(documents([])).count() == 0
    assert paragraph_sketch.compare_with_edits(documents([(None, "a"), (1, "b"), (1, "b")])).count() == 3


def test_urls_take_the_longest_rule_or_their_aliases_verdict(spark):
    canonical = '<html><link href="https://bad.example/x" rel="canonical"></html>'
    pages = spark.createDataFrame(
        [
            (1, "https://Sub.Bad.example/x/y?q#f", ""), (2, "http://mirror.test/a", canonical), (3, "http://mirror.test/a#part", None),
            (4, "https://good.test/ok", canonical), (5, None, None), (6, "no address", ""), (7, "http://far.test", ""), (8, "https://notbad.example/x", ""),
            (9, "https://bad.example/open/1", ""), (9, "https://bad.example/open/1", ""),
        ],
        "page_id long, url string, html string",
    )
    rules = spark.createDataFrame(
        [("bad.example", "/", "block"), ("bad.example", "/open/", "allow"), ("good.test", "/", "allow")], "host string, path string, verdict string"
    )
    redirects = spark.createDataFrame([("http://far.test", "http://hop.test/"), ("http://hop.test/", "http://mirror.test/a")], "source string, target string")
    rows = url_filter.judge_pages(pages, rules, redirects).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == 10
    assert got == {
        1: ("sub.bad.example", "/x/y", "bad.example/", "block"),
        2: ("mirror.test", "/a", None, "block"),
        3: ("mirror.test", "/a", None, "block"),
        4: ("good.test", "/ok", "good.test/", "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("far.test", "", None, "block"),
        8: ("notbad.example", "/x", None, "allow"),
        9: ("bad.example", "/open/1", "bad.example/open/", "allow"),
    }


def test_licences_are_matched_and_inherited(spark):
    files = spark.createDataFrame(
        [
            ("a/LICENSE", "Released under the MIT license"), ("a/b/c/x.txt", "no word of it"), ("a/b/y.txt", "# Licensed under the Apache License, Version 2.0\ncode"),
            ("a/d/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("a/d/e/z.txt", None), ("z.txt", ""),
            (None, "Released under the MIT License."), ("ab/q.txt", "I lost my driving licence in the rain on a long day"),
        ],
        "path string, text string",
    )
    got = {r.path: (r.license, r.origin, r.from_path) for r in license_scan.scan_licenses(files, license_scan.templates_table(spark)).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "own", "a/LICENSE"),
        "a/b/c/x.txt": ("MIT", "inherited", "a/LICENSE"),
        "a/b/y.txt": ("Apache-2.0", "own", "a/b/y.txt"),
        "a/d/COPYING": ("GPL-3.0", "own", "a/d/COPYING"),
        "a/d/e/z.txt": ("GPL-3.0", "inherited", "a/d/COPYING"),
        "z.txt": (None, "none", None),
        None: (None, "none", None),
        "ab/q.txt": (None, "none", None),
    }


def test_full_licence_texts_and_headers_are_matched(spark):
    texts = {name: wordings[-1] for name, wordings in license_scan.standard_templates().items()}
    bsd = texts["BSD-3-Clause"][texts["BSD-3-Clause"].index("Redistribution") :]
    mit = texts["MIT"][texts["MIT"].index("Permission") :]
    # Made-up holders and files.
    held = "Copyright (c) 2020, Jane Doe."
    commented = "\n".join(f" * {line}".rstrip() for line in f"{held}\n\n{mit}".split("\n"))
    rows = {
        "a/LICENSE": (f"{held}\nAll rights reserved.\n\n{bsd}", "BSD-3-Clause"),
        "a/b.c": ("int x;", "BSD-3-Clause"),
        "b/LICENSE": (f"{held} All rights reserved.\n\n{bsd}", "BSD-3-Clause"),
        "c/x.c": (f"/*\n{commented}\n */\n\nint main() {{ return 0; }}", "MIT"),
        "c/y.py": ("# SPDX-License-Identifier: MIT\nx = 1", "MIT"),
        "c/z.py": ("# SPDX-License-Identifier: Apache-2.0\nx = 1", "Apache-2.0"),
        "c/g.py": ("# SPDX-License-Identifier: GPL-2.0-only\nx = 1", "GPL-2.0"),
        "c/r.py": (f"# {held}\n# All rights reserved.\nx = 1", "All rights reserved"),
        "d/COPYING": (texts["LGPL-3.0"], "LGPL-3.0"),
        "e/COPYING": (texts["GPL-3.0"], "GPL-3.0"),
        "f/LICENSE": (mit, "MIT"),
    }
    files = spark.createDataFrame([(path, text) for path, (text, _) in rows.items()], "path string, text string")
    got = {r.path: r.license for r in license_scan.scan_licenses(files, license_scan.templates_table(spark)).collect()}
    assert got == {path: name for path, (_, name) in rows.items()}
