"""Spelling variants: words one edit apart, grouped under the spelling that is by far the most frequent.

Similar words are found by partition-and-enumerate signatures. A word's letters are a binary
vector with one place for each letter and occurrence ("the second e"). One edit changes at most
two places, so of ``PARTS`` parts that the places are dealt to, two words one edit apart have
all but two in common. Each choice of that many parts is a signature; an equality join finds the words
that share one, and the edit distance verifies them.

Such words also share their first or their second half, as the edit stands in one of them.
Every signature is therefore kept once with either half, which divides the large groups
of words from the same letters and loses no pair.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_package_on_workers
from .tables import ascii_lower, saved

NO_WORD = "[^A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 6
LEAST_COUNT = 5
# A spelling belongs to one that occurs at least so many times as often.
DOMINANCE = 5
PARTS = 4
_CHANGED = 2  # places of a letter vector that one edit can change
_CHOICES = list(itertools.combinations(range(PARTS), PARTS - _CHANGED))


def signatures(word: str) -> tuple[list[int], list[int]]:
    """Hashes of the word's common letters, one for each choice of parts, and of its halves.

    Words one edit apart share one of each. Halves are cut as for the shorter word of a pair: the first two for
    pairs with an equally long or a longer word, the last two for pairs with a shorter one.
    """
    parts, before, seen = [""] * PARTS, "", 0
    for letter in sorted(word):
        seen = seen + 1 if letter == before else 0
        before = letter
        # Neighbours in the alphabet, which differ in frequency, share a part.
        parts[(ord(letter) // 4 + seen) % PARTS] += f"{letter}{seen}"
    letters = [xxhash.xxh64_intdigest("|".join([str(c), *(parts[i] for i in c)])) for c in _CHOICES]
    halves = []
    for shorter in (len(word), len(word) - 1):
        half = shorter // 2
        for end in (f"{shorter}<{word[:half]}", f"{shorter}>{word[len(word) - shorter + half:]}"):
            halves.append(xxhash.xxh64_intdigest(end, 1))
    return letters, halves


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for every word of the texts: runs of Latin letters, A-Z lower-cased."""
    runs = docs.select(F.explode(F.split(F.regexp_replace("text", NO_WORD, " "), " ")).alias("run")).where("run <> ''")
    # The few distinct spellings are lower-cased, not the texts.
    spelled = runs.groupBy("run").agg(F.count("*").alias("n"))
    return spelled.groupBy(ascii_lower("run").alias("word")).agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words of ``words`` (distinct ``word``, ``n``) that are one edit apart.

    An edit inserts, deletes or replaces one code point. Each pair comes in both directions. Words need
    at least two code points.
    """
    ensure_package_on_workers(words.sparkSession)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            letters, halves = (np.array(x, np.uint64) for x in zip(*map(signatures, batch["word"])))
            keys = letters[:, :, None] ^ halves[:, None, :]
            each = keys[0].size
            own = np.tile([True, True, False, False], keys.size // 4)
            yield batch.loc[batch.index.repeat(each)].assign(key=keys.ravel().view(np.int64), own=own)

    keyed = saved(words.select("word", "n").mapInPandas(sign, "word string, n bigint, key bigint, own boolean"), "word-signatures")
    left = keyed.where("own").select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    right = keyed.select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    pairs = left.join(right, "key").where("a <> b and levenshtein(a, b, 1) = 1")
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.explode(both).alias("p")).select("p.*").distinct()


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``, the last form that its chain of at most ``steps`` forms leads to.

    Every round doubles how far each word has followed its chain.
    """
    ends = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        ahead = ends.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        ends = saved(ends.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root")), "word-roots")
    return ends


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Every frequent word with the spelling it is a variant of.

    Words have ``least_letters`` code points and ``least_count`` occurrences (``n``) in all ``text`` together.
    ``form`` is the most frequent word one edit away (ties: the first in code-point order) if it occurs
    ``DOMINANCE`` times as often, else null; ``form_n`` is its count. ``root`` is where forms of forms end, the
    word itself if it has none. ``n_near`` counts the words one edit away. Null and empty texts have no words, repeated
    rows count each, and other columns are not read. No texts give no rows.
    """
    counted = count_words(docs).where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count))
    words = saved(counted, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left")
    dominant = -F.col("best.less") >= DOMINANCE * F.col("n")
    found = saved(
        joined.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(dominant, F.col("best.near")).alias("form"),
            F.when(dominant, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    # Counts grow by the factor at every step of a chain, which bounds its length.
    most = found.agg(F.max("n")).first()[0] or 1
    roots = _roots(found.where("form is not null"), int(math.log(most, DOMINANCE)) + 1)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
