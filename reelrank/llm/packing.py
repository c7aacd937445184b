"""Best-fit-decreasing packing of tokenised documents into fixed-size sequences.

Where a document goes depends only on how many documents of each length there
are, so the packing is planned on the length histogram, which has at most as
many rows as a sequence has tokens. The plan places the lengths from the longest
down, each document in the tightest open sequence, which a segment tree over
the remaining capacities finds in logarithmic time; equal documents that meet
equal sequences are placed in one step. Spark then numbers the documents
of each length and looks up their places.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_package_on_workers
from .tables import parts_for, saved, texts
from .token_counts import byte_letters

SEQUENCE_TOKENS = 4096
END_ID = 1
_BYTES_AT_ONCE = 1 << 22
_KNOWN_WORDS = 1_000_000
_LONG_WORD = 100  # bytes; longer ones, such as texts without white space, are not remembered
# Words of these letters alone are a single run for the tokenizer, which lower-cases them.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# A full stop or comma after a letter is a token of its own: without it the word is known sooner.
_CLOSING = re.compile(rb"(?<=[a-zA-Z])(?=[.,](?:[ \t\n\r\x0b\x0c]|$))")
_ROWS_PER_PART = 1_000_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordIds:
    """Token ids of words without white space, as little-endian bytes; forgets all when full."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Letters go to the vocabulary's model straight away, other words through the whole tokenizer."""
        others, model = [], self.tokenizer.model
        for word in words:
            text = word.decode()
            if _LETTERS.fullmatch(text):
                own = text.lower().encode().decode("latin-1").translate(self.letters)
                self.known[word] = array("I", [t.id for t in model.tokenize(own)]).tobytes()
            else:
                others.append(text)
        for text, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[text.encode()] = array("I", found.ids).tobytes()

    def of(self, text: str) -> Iterator[bytes]:
        """Ids of the whole text, in parts. White space separates the tokens and yields none."""
        data = text.encode("utf-8", "replace")
        at = 0
        while at < len(data):
            end = at + _BYTES_AT_ONCE
            while end < len(data) and data[end] not in b" \t\n\r\x0b\x0c":
                end += 1
            words = _CLOSING.sub(b" ", data[at:end]).split()
            found = list(map(self.known.get, words))
            if None in found:
                new = {word for word, ids in zip(words, found) if ids is None}
                if len(self.known) + len(new) > _KNOWN_WORDS:
                    self.known.clear()
                    new = set(words)
                self._learn(list(new))
                found = list(map(self.known.__getitem__, words))
                for word in new:
                    if len(word) > _LONG_WORD:
                        del self.known[word]
            yield b"".join(found)
            at = end


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """The words that this worker knows; they outlast a task."""
    return WordIds(tokenizer_file)


def cut_documents(
    docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, keep_words: bool = False
) -> DataFrame:
    """One row per piece of at most ``size`` tokens, with the CRC-32 of its ids.

    Every document ends with ``end_id``, so a null or empty text is one piece of one token.
    The tokenizer must be one that drops white space. Only documents longer than ``size``
    have more than one piece. With ``keep_words`` workers remember the words' ids for later tasks: tokenising is
    faster, but the memory stays in use after the job.
    """
    ensure_package_on_workers(docs.sparkSession)

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = (word_ids if keep_words else WordIds)(tokenizer_file)
        for part in parts:
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                ids = b"".join(known.of(text)) + np.array([end_id], "<u4").tobytes()
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[at : at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return texts(docs).select(F.col("doc_id").cast("bigint"), "text").mapInPandas(cut, PIECES)


class OpenSequences:
    """Ranges of equally filled sequences by remaining capacity, under a segment tree."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.tree = [0] * (2 * self.leaves)  # ranges below each node
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]

    def _count(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.tree[node] += by
            node >>= 1

    def add(self, capacity: int, first: int, number: int) -> None:
        if capacity and number:
            self.ranges[capacity].append((first, number))
            self._count(capacity, 1)

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        """Take a range of the smallest capacity of at least ``length``: capacity, first sequence, number."""
        node = length + self.leaves
        while not self.tree[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of this level
                return None
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return capacity, *self.ranges[capacity].pop()


def plan_packing(numbers: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places for ``numbers[length]`` pieces of each length, longest first.

    Rows: first piece of the run (counted over all lengths from the longest down), first
    sequence, pieces for each sequence, offset of the first of them, length. The pieces of a run fill
    one sequence after the other.
    """
    open_ones, steps, placed, used = OpenSequences(size), [], 0, 0
    for length in sorted(numbers, reverse=True):
        left = numbers[length]
        while left:
            found = open_ones.tightest(length)
            if found is None:
                number = -(-left // (size // length))
                found = size, used, number
                used += number
            capacity, first, number = found
            # The next equal piece fits the sequence just used most tightly, as long as it fits.
            each = min(capacity // length, left)
            filled = min(number, left // each)
            steps.append((placed, first, each, size - capacity, length))
            open_ones.add(capacity - each * length, first, filled)
            open_ones.add(capacity, first + filled, number - filled)
            placed += filled * each
            left -= filled * each
    return np.array(steps, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every sequence is gapless from 0.

    ``pieces`` is a stored table with ``doc_id``, ``piece`` and ``length`` (1 to ``size``); equal
    rows get places of their own. No pieces give no sequences.
    """
    spark = pieces.sparkSession
    numbers = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    steps = plan_packing(numbers, size)
    # Pieces of one length may be most of the table: they are numbered in parts, by a hash.
    parts = parts_for(spark, sum(numbers.values()), _ROWS_PER_PART)
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    longest_first = sorted(numbers, reverse=True)
    longer = accumulate((numbers[length] for length in longest_first), initial=0)
    # One row for each length, of which there are at most as many as a sequence has tokens.
    offsets = spark.createDataFrame(list(zip(longest_first, longer)), "length bigint, _longer bigint")
    order = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("length", "_part").count().join(F.broadcast(offsets), "length").select(
        "length", "_part", (F.col("_longer") + F.coalesce(F.sum("count").over(order), F.lit(0))).alias("_before")
    )
    own = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32"))
    numbered = dealt.withColumn("_own", own).join(before, ["length", "_part"])
    numbered = numbered.select(*pieces.columns, (F.col("_before") + F.col("_own") - 1).alias("_number"))
    plan = spark.sparkContext.broadcast(steps)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(number: pd.Series) -> pd.DataFrame:
        start, first, each, offset, length = plan.value[np.searchsorted(plan.value[:, 0], number, "right") - 1].T
        along = number.to_numpy() - start
        return pd.DataFrame({"sequence_id": first + along // each, "offset": offset + along % each * length})

    placed = numbered.withColumn("_place", place("_number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, keep_words: bool = False
) -> DataFrame:
    """Tokenise, cut and pack all documents: the pieces with their sequences and offsets."""
    return pack(saved(cut_documents(docs, tokenizer_file, size, end_id, keep_words), "pieces"), size)
