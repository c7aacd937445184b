"""Factor-vector functions: the index text codec and pairwise scores.

Published factors are stored as text of space-separated ``index|value``
pairs (the search-index payload format). Decoding and encoding are built-in
array expressions, so whole factor tables convert without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import FLOAT_TEXT

# Length of every published factor vector.
RANK = 20


def _value_text(token: Column) -> Column:
    """Text after a token's first '|' (null when the token has none)."""
    bar = F.instr(token, "|")
    return F.when(bar > 0, F.substr(token, bar + 1))


def decode_factor_text(text: Column, rank: int = RANK) -> tuple[Column, Column]:
    """Decode ``index|value`` text into ``(valid, factor)``.

    The text is split on single spaces; each value is the text after the
    token's first '|', read as a double (plain, exponent or NaN spelling in
    any case). The index is ignored and values keep token order. ``valid``
    is true when the text is non-null, every token holds a readable value
    and there are exactly ``rank`` of them; ``factor`` is null otherwise.
    """
    tokens = F.split(text, " ", -1)
    readable = F.forall(tokens, lambda t: F.coalesce(_value_text(t).rlike(FLOAT_TEXT), F.lit(False)))
    valid = F.coalesce(text.isNotNull() & (F.size(tokens) == rank) & readable, F.lit(False))
    values = F.transform(tokens, lambda t: _value_text(t).try_cast("double"))
    return valid, F.when(valid, values)


def encode_factor_text(vec: Column) -> Column:
    """Encode a vector as ``index|value`` text with zero-based indexes.

    Values are written in Java's shortest round-trip form (``1.0E-5``), which
    reads back as the same double; NaN is written ``nan``.
    """
    pairs = F.transform(
        vec,
        lambda x, i: F.concat(
            i.cast("string"), F.lit("|"), F.when(F.isnan(x), F.lit("nan")).otherwise(x.cast("string"))
        ),
    )
    return F.array_join(pairs, " ")


def dot(a: Column, b: Column, rank: int = RANK) -> Column:
    """Dot product of two ``rank``-long arrays, unrolled into one sum.

    The unrolled sum is several times faster than ``aggregate(zip_with(...))``
    and stays in generated code.
    """
    total = a[0] * b[0]
    for i in range(1, rank):
        total = total + a[i] * b[i]
    return total
