"""Generated inputs checked against plain-Python statements of the same rules."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.functions.text import title_and_year, word_tokens
from reelrank.functions.vectors import decode_factor_text

PIECES = ["Alpha", " ", "  ", "(", ")", "(1999)", "(20", "07)", "(2007-)", "2001:", "Été", "Мост", "x(1984)", "-", ","]


def python_title(title):
    if title is None:
        return None, 1970
    m = re.search(r"\(([0-9]{4})\)", title)
    if not m:
        return title, 1970
    if m.start() == 0:
        return title[m.end():].lstrip(" "), int(m.group(1))
    return title[: m.start()].rstrip(" "), int(m.group(1))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=6).map("".join), min_size=60, max_size=60))
def test_title_rule(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles] + [(None,)], "title string")
    clean, year = title_and_year(F.col("title"))
    got = [(r[0], r[1]) for r in df.select(clean, year).collect()]
    assert got == [python_title(t) for t in titles + [None]]


def python_tokens(text):
    if text is None:
        return None
    out, cur = [], ""
    for ch in text:
        if ch.isalpha() or ch.isnumeric():
            cur += ch
        else:
            if cur:
                out.append(cur.lower())
            cur = ""
    if cur:
        out.append(cur.lower())
    return out


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(["Garden", "-", " ", "Glass", "2001", "ÉTÉ", "l'été", "Мост", "_", "a1b2"]),
                         max_size=6).map("".join), min_size=40, max_size=40))
def test_token_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(word_tokens(F.col("t"))).collect()]
    assert got == [python_tokens(t) for t in texts]


VALUES = ["0.5", "-2", "1e-05", "1.0E-5", "nan", "NaN", "+3.", ".25", "x", "", "1|2", "0x1p3", "inf"]


def python_decode(text, rank):
    if text is None:
        return False, None
    values = []
    for tok in text.split(" "):
        if "|" not in tok:
            return False, None
        v = tok.split("|", 1)[1]
        if not re.fullmatch(r"(?i)[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan", v):
            return False, None
        values.append(float(v))
    if len(values) != rank:
        return False, None
    return True, values


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.tuples(st.integers(0, 3), st.sampled_from(VALUES)), min_size=0, max_size=4).map(
    lambda pairs: " ".join(f"{i}|{v}" for i, v in pairs)), min_size=50, max_size=50))
def test_factor_decode_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts] + [(None,), ("0|1  1|2",)], "t string")
    valid, factor = decode_factor_text(F.col("t"), rank=3)
    got = df.select(valid, factor).collect()
    for (ok, vec), text in zip(got, texts + [None, "0|1  1|2"]):
        want_ok, want_vec = python_decode(text, 3)
        assert ok == want_ok, text
        if ok:
            assert all((math.isnan(a) and math.isnan(b)) or a == b for a, b in zip(vec, want_vec))
        else:
            assert vec is None
