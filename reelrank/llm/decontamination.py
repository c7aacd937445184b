"""Benchmark passages in documents, found by the q-gram lemma and banded alignment.

A passage of m characters that is copied with at most k edits keeps at least
m + 1 - q - k q of its q-grams, and these lie within k + 1 neighbouring diagonals
(position in the document less position in the passage). So shared q-grams are
counted in overlapping bands of diagonals, bands with enough of them are kept, and a
banded alignment tells the edits and where the copy ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_package_on_workers

GRAM = 10
ERROR_SHARE = 0.05
# Benchmark characters that are searched for at once; a larger benchmark is searched for in parts.
PART_CHARS = 4_000_000
_CHARS_AT_ONCE = 1 << 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22


def code_points(text: str) -> np.ndarray:
    """One number for each character, in lower case where that is one character, white space alike."""
    plain = text.lower()
    if len(plain) != len(text):
        plain = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(plain.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    return np.where((codes >= 9) & (codes <= 13), np.uint64(32), codes)


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    if len(codes) < size:
        return np.empty(0, np.uint64)
    rolling = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        rolling = rolling * np.uint64(0x100000001B3) + codes[i : i + len(rolling)]
    return (rolling ^ (rolling >> np.uint64(31))) * _SPREAD


def banded_alignment(passage: np.ndarray, region: np.ndarray, band: int) -> tuple[int, int, int]:
    """Fewest edits that turn the passage into a part of the region: edits, start and end in the region.

    The part may start and end anywhere, and the path stays on diagonals 0 to ``band``.
    """
    far = len(passage) + band + 1
    width = np.arange(band + 1)
    padded = np.concatenate([region, np.full(max(0, len(passage) + band + 1 - len(region)), 0xFFFFFFFF, np.uint64)])
    cost, start = np.zeros(band + 1, np.int64), width.copy()
    for i, sign in enumerate(passage):
        # Diagonal d pairs passage position i with region position i + d.
        best, origin = cost + (padded[i : i + band + 1] != sign), start
        dropped = np.append(cost[1:] + 1, far)
        take = dropped < best
        best, origin = np.where(take, dropped, best), np.where(take, np.append(start[1:], 0), origin)
        # Characters put in between: a step along the row costs one, so the least of cost - d counts.
        lowest = np.minimum.accumulate(best - width)
        source = np.maximum.accumulate(np.where(best - width == lowest, width, 0))
        cost, start = lowest + width, origin[source]
    last = int(cost.argmin())
    return int(cost[last]), int(start[last]), min(len(passage) + last, len(region))


class PassageIndex:
    """Sorted q-grams of the passages, behind a bit table that most of a text's q-grams fail."""

    def __init__(self, passages: list[tuple[int, str]], gram: int, error_share: float):
        self.gram = gram
        self.items = [item for item, _ in passages]
        self.codes = [code_points(text) for _, text in passages]
        sizes = np.array([len(c) for c in self.codes], np.int64)
        self.edits = (sizes * error_share).astype(np.int64)
        self.least = np.maximum(1, sizes + 1 - gram - self.edits * gram)
        hashes = [gram_hashes(c, gram) for c in self.codes]
        grams = np.concatenate([*hashes, np.empty(0, np.uint64)])
        order = np.argsort(grams, kind="stable")
        owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        place = np.concatenate([*map(np.arange, map(len, hashes)), np.empty(0, np.int64)]).astype(np.int64)
        self.owner, self.place = owner[order], place[order]
        self.grams, self.first = np.unique(grams[order], return_index=True)
        self.number = np.diff(np.append(self.first, len(grams)))
        self.table = np.zeros(1 << _FILTER_BITS, bool)
        self.table[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def _hits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passage number and diagonal of every q-gram that the text shares with a passage."""
        owners, diagonals = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for at in range(0, len(codes), _CHARS_AT_ONCE):
            hashes = gram_hashes(codes[at : at + _CHARS_AT_ONCE + self.gram - 1], self.gram)
            maybe = np.flatnonzero(self.table[hashes >> np.uint64(64 - _FILTER_BITS)])
            found = np.minimum(np.searchsorted(self.grams, hashes[maybe]), len(self.grams) - 1)
            real = self.grams[found] == hashes[maybe]
            maybe, found = maybe[real], found[real]
            number = self.number[found]
            along = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
            entry = np.repeat(self.first[found], number) + along
            owners.append(self.owner[entry])
            diagonals.append(np.repeat(maybe + at, number) - self.place[entry])
        return np.concatenate(owners), np.concatenate(diagonals)

    def search(self, text: str) -> list[tuple[int, int, int, int]]:
        """Item, start, end and edits of every copy within the edit budget."""
        if not len(self.grams):
            return []
        codes = code_points(text)
        owner, diagonal = self._hits(codes)
        enough = np.bincount(owner, minlength=len(self.items))[owner] >= self.least[owner]
        owner, diagonal = owner[enough], diagonal[enough]
        found = []
        for item in np.unique(owner):
            edits, own = int(self.edits[item]), np.sort(diagonal[owner == item])
            # Bands of 2 (k + 1) diagonals, each k + 1 further than the last: k + 1 neighbours share one.
            half = np.floor_divide(own, edits + 1)
            bands, number = np.unique(np.concatenate([half - 1, half]), return_counts=True)
            bands = bands[number >= self.least[item]]
            for run in np.split(bands, np.flatnonzero(np.diff(bands) > 1) + 1) if len(bands) else []:
                found += self._aligned(codes, int(item), int(run[0]), int(run[-1]) + 2, edits)
        return found

    def _aligned(self, codes: np.ndarray, item: int, low: int, high: int, edits: int) -> Iterator[tuple]:
        """Align a run of bands piecewise, so that copies on neighbouring bands are all found."""
        passage, last = self.codes[item], -1
        for half in range(low, high - 1):
            start, width = half * (edits + 1), 2 * (edits + 1) - 1
            skipped = max(0, -start)
            region = codes[start + skipped : start + width + len(passage)]
            padded = np.concatenate([np.full(skipped, 0xFFFFFFFE, np.uint64), region])
            cost, begin, end = banded_alignment(passage, padded, width)
            begin, end = max(0, start + begin), start + end
            if cost <= edits and begin >= last:
                yield self.items[item], begin, end, cost
                last = end


def find_passages(
    docs: DataFrame, benchmark: DataFrame, gram: int = GRAM, error_share: float = ERROR_SHARE, part_chars: int = PART_CHARS
) -> DataFrame:
    """Copies of benchmark texts in documents: ``doc_id``, ``item_id``, ``start``, ``end``, ``edits``.

    A copy may have one edit for each ``1 / error_share`` characters; upper case and the kind
    of white space do not matter. ``start`` and ``end`` count characters, from 0, end excluded.
    Null and empty texts hold nothing and are found nowhere, and so do passages shorter than
    ``gram`` characters. Repeated rows of either table are each reported.
    """
    ensure_package_on_workers(docs.sparkSession)
    items = benchmark.where(F.length("text") >= gram).select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = math.ceil(chars / part_chars)
    empty = docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, start int, end int, edits int")
    found = empty
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = found.union(_search(docs, PassageIndex([tuple(r) for r in own], gram, error_share)))
    return found


def _search(docs: DataFrame, index: PassageIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("array<struct<item_id: bigint, start: int, end: int, edits: int>>")
    def copies(text: pd.Series) -> pd.Series:
        names = ("item_id", "start", "end", "edits")
        return pd.Series([[dict(zip(names, c)) for c in shared.value.search(t)] for t in text], dtype=object)

    rows = docs.where("text <> ''").select(F.col("doc_id").cast("bigint").alias("doc_id"), copies("text").alias("copies"))
    return rows.select("doc_id", F.inline("copies"))
