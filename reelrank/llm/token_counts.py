"""Token counts of byte-level BPE by a compiled finite-state transducer.

A transducer reads a word byte by byte. Its state holds the last tokens of the
encodings of the prefixes that a longer token could still reach back to; each
transition is annotated with the change of the token count, so the annotations
along a word add up to its tokens. States are compiled when first reached, and all are
dropped when there are too many.

Texts are read in chunks. What a chunk does to the state it is entered with is
its state map: the bytes up to its first word boundary act on that state, the rest does
not depend on it. Maps compose associatively, and a text's count is the composition
of its chunks' maps, built pairwise as in a parallel prefix scan.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_package_on_workers
from .tables import texts

CHUNK_CHARS = 1 << 16
TOKEN_LIMIT = 512
_MOST_STATES = 200_000
_MOST_WORDS = 300_000
_MOST_PAIRS = 1_000_000
# How byte-level BPE cuts a text into words: English contractions, then runs of letters,
# numbers or other signs with one space before them, then white space.
_WORDS = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Where a word surely ends: after a sign that white space follows.
_BOUNDARY = regex.compile(r"\S(?=\s)")
_BOUNDARY_FROM_END = regex.compile(r"(?r)\S(?=\s)")


def byte_letters() -> dict[str, int]:
    """The printable letters that stand for the 256 bytes in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class CountingTransducer:
    """Counts the tokens of single words; transitions are compiled on first use."""

    START = 0

    def __init__(self, vocabulary: dict[str, int], merges: list):
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.rank = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in reversed(list(enumerate(pairs)))}
        tokens = {as_bytes(t) for t in vocabulary if all(c in letters for c in t)}
        self.tokens = {t for t in tokens if self.merged(t) == [t]}
        self.starts = {t[:i] for t in self.tokens for i in range(len(t))}
        self.beside: dict[tuple[bytes, bytes], bool] = {}
        self.forget()

    def forget(self) -> None:
        """Drop all compiled states but the start."""
        # A state: the longest suffix that begins a token, the last token at each of its
        # positions (None at the word's start), and the counts there less the newest count.
        self.states = [(b"", (None,), (0,))]
        self.numbers = {self.states[0]: 0}
        self.next: list[dict[int, tuple[int, int]]] = [{}]

    def merged(self, word: bytes) -> list[bytes]:
        """Byte-pair encoding by its definition: the earliest-ranked pair merges first."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            ranks = [self.rank.get(p, len(self.rank)) for p in zip(parts, parts[1:])]
            if (least := min(ranks)) == len(self.rank):
                break
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, last: bytes | None, token: bytes) -> bool:
        if last is None:
            return True
        if (known := self.beside.get((last, token))) is None:
            if len(self.beside) > _MOST_PAIRS:
                self.beside.clear()
            known = self.beside[last, token] = self.merged(last + token) == [last, token]
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        suffix, lasts, counts = self.states[state]
        suffix += bytes([byte])
        # A word's encoding is the one sequence of tokens whose neighbours may all stand side by side.
        at = next(i for i in range(len(suffix)) if suffix[i:] in self.tokens and self._may_follow(lasts[i], suffix[i:]))
        change = counts[at] + 1
        lasts, counts = (*lasts, suffix[at:]), (*(c - change for c in counts), 0)
        keep = next(i for i in range(len(suffix) + 1) if suffix[i:] in self.starts)
        target = suffix[keep:], lasts[keep:], counts[keep:]
        if target not in self.numbers:
            self.numbers[target] = len(self.states)
            self.states.append(target)
            self.next.append({})
        found = self.next[state][byte] = self.numbers[target], change
        return found

    def count(self, word: bytes) -> int:
        """Number of tokens of one word."""
        if len(self.states) > _MOST_STATES:
            self.forget()
        state = total = 0
        for byte in word:
            step = self.next[state].get(byte) or self._compile(state, byte)
            state = step[0]
            total += step[1]
        return total


@dataclass(frozen=True)
class StateMap:
    """What a chunk does to the state it is entered in.

    ``head`` runs on that state up to a word boundary; ``count`` tokens follow whatever
    it was, and ``tail`` runs from the start state. A chunk without a boundary is all head.
    """

    head: str
    count: int = 0
    tail: str | None = None


class TokenCounter(dict):
    """Counts the tokens of whole texts for a byte-level BPE vocabulary file; remembers frequent words."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            content = json.load(f)
        cutter = content["pre_tokenizer"]
        if content["normalizer"] or cutter["type"] != "ByteLevel" or cutter["add_prefix_space"] or not cutter["use_regex"]:
            raise ValueError("the transducer counts plain byte-level BPE")
        self.transducer = CountingTransducer(content["model"]["vocab"], content["model"]["merges"])
        added = sorted((t["content"] for t in content["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added)) or r"(?!)")

    def __missing__(self, word: str) -> int:
        if len(self) > _MOST_WORDS:
            self.clear()
        found = self[word] = self.transducer.count(word.encode("utf-8", "replace"))
        return found

    def _run(self, text: str) -> int:
        return sum(map(self.__getitem__, _WORDS.findall(text)))

    def state_map(self, chunk: str) -> StateMap:
        """A word never runs on from a sign into white space: there the state is the start again."""
        first = _BOUNDARY.search(chunk)
        if not first:
            return StateMap(chunk)
        last = _BOUNDARY_FROM_END.search(chunk)
        return StateMap(chunk[: first.end()], self._run(chunk[first.end() : last.end()]), chunk[last.end() :])

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        """The map of two neighbouring chunks; associative."""
        if a.tail is None:
            return StateMap(a.head + b.head, b.count, b.tail)
        if b.tail is None:
            return StateMap(a.head, a.count, a.tail + b.head)
        return StateMap(a.head, a.count + self._run(a.tail + b.head) + b.count, b.tail)

    def _plain(self, text: str) -> int:
        if len(text) <= CHUNK_CHARS:
            return self._run(text)
        maps = [self.state_map(text[i : i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[len(pairs) * 2 :]
        return self._run(maps[0].head) + maps[0].count + self._run(maps[0].tail or "")

    def count(self, text: str) -> int:
        """Tokens of a text; every added token's string in it counts as that one token."""
        parts = self.added.split(text)
        return len(parts) - 1 + sum(map(self._plain, parts))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and whether they are over ``limit``, for every document.

    Counts are those of the tokenizers library without added begin or end tokens. A null text
    counts as an empty one: no bytes, no tokens.
    """
    ensure_package_on_workers(docs.sparkSession)

    @F.pandas_udf("long")
    def tokens(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(tokenizer_file)
        for part in parts:
            yield pd.Series([counter.count(t) for t in part], dtype="int64")

    return texts(docs).select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), tokens("text").alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
