"""Token ids of a corpus as wavelet matrices, one for each shard, in a Parquet table.

A wavelet matrix keeps a sequence of ids as one plane of bits for each binary digit, from the highest:
each plane holds its digit of all ids in the order that the planes above sorted them into, zeros before ones. With the number of ones up
to any place (rank) and the place of any one (select), the planes give the id at a place, count an
id's occurrences in a range and find each of them, all in as many steps as an id has digits, without
decoding the rest.

A row of the table is a shard: whole documents in the order of their ids, the ends of their tokens and the planes. Spark writes and reads
it like any table, so an interrupted task leaves no partial shard and any shared storage will do.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_package_on_workers
from .tables import small_side, texts
from .token_counts import byte_letters

END_ID = 2
SHARD_TOKENS = 1 << 22  # a shard ends with the document that reaches so many
SHARD = "doc_ids array<bigint>, ends array<bigint>, planes array<binary>"
DOCUMENT = "shard bigint, doc_id bigint, place bigint, n_tokens bigint, ids binary"

_WHITE = "\t-\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# White space other than a single blank between words.
_GAP = re.compile(f"([{_WHITE}]{{2,}}|(?! )[{_WHITE}])")
_CUT = re.compile(f"(?<=[^{_WHITE}]) (?=[^{_WHITE}])")
# A word of letters, at a line's start or not, and marks after it; an apostrophe could belong to the word.
_PLAIN = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_CHARS_AT_ONCE = 1 << 20
_KNOWN_CHARS = 1 << 23
_LONG_WORD = 64
_BLOCK = 64  # bytes of a plane for each stored rank


class WordIds(dict):
    """Byte-level BPE ids of words, learned as they are met; forgets all when full.

    The tokenizer never joins a word, which includes the blank before it, with what stands around it, and
    of longer white space it keeps the last sign apart. Words are keys as they are; whatever has no
    blank before it, white space among it, has a line feed in front.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(special)})") if special else None
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.chars = 0

    def __missing__(self, word: str) -> bytes:
        """Letters go to the vocabulary's model straight away, and so do marks after them; other words through the whole tokenizer."""
        plain = _PLAIN.fullmatch(word)
        if plain and plain[3]:
            ids = self[plain[1] + plain[2]] + self["\n" + plain[3]]
        elif plain:
            own = plain[2] if word.isascii() else plain[2].encode().decode("latin-1").translate(self.letters)
            own = own if plain[1] else self.letters[32] + own
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(own)]).tobytes()
        else:
            unit = word[1:] if word[:1] == "\n" else f" {word}"
            ids = array("I", self.tokenizer.encode(unit, add_special_tokens=False).ids).tobytes()
        if len(word) <= _LONG_WORD:
            if self.chars > _KNOWN_CHARS:
                self.clear()
                self.chars = 0
            self.chars += len(word)
            self[word] = ids
        return ids

    def of(self, text: str) -> Iterator[bytes]:
        """The text's ids as 32-bit numbers, in parts. Special tokens divide it."""
        for part in self.special.split(text) if self.special else [text]:
            at = 0
            while at < len(part):
                cut = _CUT.search(part, at + _CHARS_AT_ONCE)
                end = cut.start() if cut else len(part)
                yield b"".join(map(self.__getitem__, _words(part[at:end])))
                at = end


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """The words that this worker knows; they outlast a task."""
    return WordIds(tokenizer_file)


def _words(text: str) -> list[str]:
    """The text as keys of :class:`WordIds`."""
    words = []
    if " ".join(text.split()) == text.replace("\n", " "):  # most texts: single blanks and line feeds
        for line in text.split("\n"):
            own = line.split(" ")
            words += ["\n\n", "\n" + own[0], *own[1:]]
        return words[1:]
    parts, gap = _GAP.split(text), ""
    for i in range(0, len(parts), 2):
        own = parts[i].split(" ")
        if i and i == len(parts) - 1 and not parts[i]:
            words.append("\n" + gap)  # at the end white space stays together
            break
        if len(gap) > 1:
            words.append("\n" + gap[:-1])
        if gap[-1:] != " ":
            own = ["\n" + gap[-1:]] * bool(gap) + ["\n" + own[0], *own[1:]]
        words += own
        gap = parts[i + 1] if i + 1 < len(parts) else ""
    return words


class WaveletMatrix:
    """A sequence of ids under its bit planes, highest digit first."""

    def __init__(self, planes: list[bytes], length: int):
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.length = length
        ones = [np.bitwise_count(np.pad(p, (0, -len(p) % _BLOCK))).reshape(-1, _BLOCK).sum(1, dtype=np.int64) for p in self.planes]
        self.before = [np.concatenate([[0], np.cumsum(o)]) for o in ones]  # ones before each block
        self.zeros = [length - int(b[-1]) for b in self.before]

    @staticmethod
    def planes_of(ids: np.ndarray, digits: int) -> list[bytes]:
        planes = []
        for digit in range(digits - 1, -1, -1):
            ones = (ids & (1 << digit)).astype(bool)
            planes.append(np.packbits(ones).tobytes())
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
        return planes

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | ids.dtype.type(1 << digit)
            ids = above
        return ids

    def _rank(self, level: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        block, rest = divmod(place, 8 * _BLOCK)
        part = self.planes[level][block * _BLOCK : block * _BLOCK + (rest + 7) // 8]
        return int(self.before[level][block]) + int(np.unpackbits(part, count=rest).sum())

    def _select(self, level: int, one: bool, number: int) -> int:
        """Place of a plane's one or zero with ``number`` like it before."""
        before = self.before[level] if one else np.arange(len(self.before[level])) * 8 * _BLOCK - self.before[level]
        block = int(np.searchsorted(before, number, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * _BLOCK : (block + 1) * _BLOCK])
        return block * 8 * _BLOCK + int(np.flatnonzero(bits == one)[number - int(before[block])])

    def at(self, place: int) -> int:
        """The id at ``place``."""
        found = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, place)
            one = self._rank(level, place + 1) - ones
            found = 2 * found + one
            place = zeros + ones if one else place - ones
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in a range stand below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            one = token >> (len(self.planes) - 1 - level) & 1
            start, end = ((zeros + r if one else p - r) for p, r in ((p, self._rank(level, p)) for p in (start, end)))
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``token`` from ``start`` to before ``end``."""
        first, last = self._range(token, start, self.length if end is None else end)
        return last - first

    def find(self, token: int, number: int) -> int:
        """Place of the occurrence of ``token`` that has ``number`` before it."""
        place = self._range(token, 0, self.length)[0] + number
        for level in range(len(self.planes) - 1, -1, -1):
            one = bool(token >> (len(self.planes) - 1 - level) & 1)
            place = self._select(level, one, place - self.zeros[level] if one else place)
        return place


def write_shards(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Tokenise ``docs``, write them as shards to the new ``folder`` and return the stored table.

    ``tokenizer_file`` is a byte-level BPE vocabulary. Documents are stored by ``doc_id`` (nulls first; equal ones by text), each
    followed by ``end_id``, so a null or empty text is one token. ``shard`` numbers ascend with the documents; a shard has
    more than ``shard_tokens`` only by the rest of its last document. No documents give no shards.
    """
    ensure_package_on_workers(docs.sparkSession)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_file)
        digits = max(words.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        end = np.array([end_id], "<u4").tobytes()
        doc_ids, ends, parts, length = [], [], [], 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            planes = WaveletMatrix.planes_of(ids.astype(np.uint16) if digits <= 16 else ids, digits)
            columns = [pa.array([doc_ids], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())), pa.array([planes], pa.list_(pa.binary()))]
            return pa.RecordBatch.from_arrays(columns, ["doc_ids", "ends", "planes"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = [*words.of(text.as_py()), end]
                parts += own
                length += sum(map(len, own)) // 4
                doc_ids.append(doc_id)
                ends.append(length)
                if length >= shard_tokens:
                    yield shard()
                    doc_ids, ends, parts, length = [], [], [], 0
        if doc_ids:
            yield shard()

    ordered = texts(docs).select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(build, SHARD).select(F.monotonically_increasing_id().alias("shard"), "*")
    shards.write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(shards.schema).parquet(folder)


def _opened(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, list, np.ndarray, WaveletMatrix]]:
    for batch in batches:
        for shard, doc_ids, ends, planes in zip(*(batch[c] for c in ("shard", "doc_ids", "ends", "planes"))):
            yield shard, list(doc_ids), np.asarray(ends, np.int64), WaveletMatrix(list(planes), int(ends[-1]))


def read_documents(shards: DataFrame) -> DataFrame:
    """The documents of stored ``shards``: ``doc_id``, ``start`` (tokens of all documents before), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian 32-bit numbers, the end id included.
    """
    ensure_package_on_workers(shards.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, doc_ids, ends, planes = (batch.column(i)[row].as_py() for i in range(4))
                data = WaveletMatrix(planes, ends[-1]).ids().astype("<u4").tobytes()
                starts = [0, *ends[:-1]]
                for at in range(0, len(ends), 1000):
                    own = slice(at, at + 1000)
                    spans = list(zip(starts[own], ends[own]))
                    columns = [[shard] * len(spans), doc_ids[own], starts[own], [b - a for a, b in spans], [data[4 * a : 4 * b] for a, b in spans]]
                    types = [pa.int64()] * 4 + [pa.binary()]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["shard", "doc_id", "place", "n_tokens", "ids"])

    # A few bytes for each shard: their running total is the only step over the whole corpus.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = shards.select("shard", F.element_at("ends", -1).alias("total"))
    starts = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    found = shards.select("shard", "doc_ids", "ends", "planes").mapInArrow(read, DOCUMENT)
    return found.join(small_side(starts), "shard").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")


def count_tokens(shards: DataFrame, tokens: list[int]) -> DataFrame:
    """``token`` and ``n``, its occurrences in all ``shards``, for each of ``tokens``; nothing is decoded."""
    ensure_package_on_workers(shards.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, _, _, matrix in _opened(batches):
            yield pd.DataFrame({"token": tokens, "n": [matrix.count(t) for t in tokens]})

    return shards.mapInPandas(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """``doc_id`` and ``place`` in the document of every occurrence of ``token``."""
    ensure_package_on_workers(shards.sparkSession)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, doc_ids, ends, matrix in _opened(batches):
            places = np.array([matrix.find(token, i) for i in range(matrix.count(token))], np.int64)
            own = np.searchsorted(ends, places, "right")
            starts = np.concatenate([[0], ends[:-1]])[own] if len(own) else places
            yield pd.DataFrame({"doc_id": pd.array([doc_ids[i] for i in own], "Int64"), "place": places - starts})

    return shards.mapInPandas(find, "doc_id bigint, place bigint")
