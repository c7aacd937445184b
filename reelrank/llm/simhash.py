"""SimHash near-duplicate groups by deletion-variant signatures.

A fingerprint is cut into so few segments that two fingerprints within the
distance differ by at most one bit in one of them: for three bits, two segments
of 32. Each segment is indexed once for every bit left out, so that such a pair
shares a signature; an equality join finds it and the bit distance verifies it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_package_on_workers
from .components import connected_components
from .tables import saved, texts

SHINGLE_WORDS = 3
MAX_BITS = 3
# Larger signature groups are split by the bytes of the other segment before they are joined.
WIDE_GROUP = 64
_WORDS_AT_ONCE = 1 << 16


def fingerprint_of(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority vote, bit by bit, of the XXH64 hashes of a text's word shingles."""
    words = text.encode("utf-8", "replace").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, total, _WORDS_AT_ONCE):
        span = range(at, min(total, at + _WORDS_AT_ONCE))
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in span), np.dtype("<u8"), len(span)
        )
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total, bitorder="little").tobytes(), "little")


def _fingerprint_column(shingle_words: int) -> Callable[..., Column]:
    @F.pandas_udf("long")
    def fingerprint(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in text], dtype="uint64").astype("int64")

    return fingerprint


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``-``b`` of the distinct 64-bit values ``print`` that differ in at most ``max_bits`` (up to 3) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments cover distances of up to 3 bits")
    segment = F.expr("shiftright(print, 32 * (variant div 32)) & 4294967295L")
    variants = (
        prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("variant"))
        .withColumn("segment", segment)
        .select("print", F.expr("(cast(variant as bigint) << 32) | (segment & ~(1L << (variant % 32)))").alias("signature"))
        .withColumn("sharing", F.count("*").over(Window.partitionBy("signature")))
        .where("sharing > 1")
    )
    # At most three bits differ in the other segment, so one of its four bytes is equal.
    other = "shiftright(print, 32 * (1 - ((signature >> 32) div 32)) + 8 * i)"
    keyed = variants.select(
        "print",
        "signature",
        F.explode(
            F.when(F.col("sharing") <= WIDE_GROUP, F.array(F.lit(-1))).otherwise(
                F.expr(f"transform(sequence(0, 3), i -> cast((i << 8) | ({other} & 255) as int))")
            )
        ).alias("part"),
    )
    left, right = keyed.withColumnRenamed("print", "a"), keyed.withColumnRenamed("print", "b")
    # An equal segment shares all its 32 signatures; the first one is enough.
    segments_differ = "(shiftright(a ^ b, 32 * ((signature >> 32) div 32)) & 4294967295L) <> 0"
    return (
        left.join(right, ["signature", "part"])
        .where(f"a < b and bit_count(a ^ b) <= {max_bits} and ((signature >> 32) % 32 = 0 or {segments_differ})")
        .select("a", "b")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (64-bit integer) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach. Equal fingerprints are
    collapsed before the search, so copies cost no pairs. Null and empty texts, and
    texts of white space, have fingerprint zero and are linked like any other. A null
    ``doc_id`` keeps its row and never names a group unless no other is there.
    """
    ensure_package_on_workers(docs.sparkSession)
    rows = saved(texts(docs).select("doc_id", _fingerprint_column(shingle_words)("text").alias("print")), "fingerprints")
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    first = lambda name: prints.select(F.col("print").alias(name), F.col("first_id").alias(f"{name}_id"))
    pairs = near_fingerprints(prints.select("print"), max_bits).join(first("a"), "a").join(first("b"), "b")
    groups = connected_components(pairs.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    named = prints.join(groups, prints["first_id"] == groups["node"], "left").select(
        "print", F.coalesce("component", "first_id").alias("component_id")
    )
    return rows.join(named, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")
