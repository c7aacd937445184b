"""Strict text-to-value parsers as Column expressions.

All parsers first strip leading and trailing ASCII spaces (``trim`` removes
only U+0020), then test the text against a regular expression before casting
with ``try_cast``. The pattern test matters: Spark's own string-to-double
cast also accepts Java spellings such as ``0x1p3`` or ``1.0d`` that are not
decimal numbers. The patterns end in ``\\z``: ``$`` would also match before a
final newline. Every expression is JVM-side and stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 integer with an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A decimal number or a NaN spelling, in any case.
FLOAT_TEXT = r"^(?i)([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan)\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Whole seconds from the epoch that a microsecond timestamp can hold.
EPOCH_SECONDS_MIN = -9223372022400
EPOCH_SECONDS_MAX = 9223372036854

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing ASCII spaces only (not tabs or newlines)."""
    return F.trim(c)


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def parse_int32(text: Column) -> Column:
    """Signed 32-bit integer from text as BIGINT; null when it does not parse."""
    s = strip_spaces(text)
    v = _try_cast(s, "bigint")
    ok = s.rlike(INTEGER_TEXT) & v.between(INT32_MIN, INT32_MAX)
    return F.when(ok, v)


def parse_finite_double(text: Column) -> Column:
    """Finite decimal number from text; null for NaN, infinities, words, ''."""
    s = strip_spaces(text)
    v = _try_cast(s, "double")
    ok = s.rlike(DECIMAL_TEXT) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(ok, v)


def parse_epoch_seconds(text: Column) -> Column:
    """Whole epoch seconds from text as BIGINT; null when not an in-range integer."""
    s = strip_spaces(text)
    v = _try_cast(s, "bigint")
    ok = s.rlike(INTEGER_TEXT) & v.between(EPOCH_SECONDS_MIN, EPOCH_SECONDS_MAX)
    return F.when(ok, v)


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """1970-01-01 00:00:00 plus ``seconds``, as a zone-free TIMESTAMP_NTZ.

    Adding a day-time interval to a TIMESTAMP_NTZ literal never consults the
    session time zone, unlike ``from_unixtime`` or ``timestamp_seconds``, so the result is the
    UTC wall-clock time in every session. No factor of 1000 is applied. The
    interval is split into whole days and the remaining seconds, since one
    seconds field cannot hold far-future values.
    """
    rest = F.pmod(seconds, F.lit(86400))
    days = ((seconds - rest) / 86400).cast("int")
    return F.expr(EPOCH_NTZ) + F.make_dt_interval(days, F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))


def ntz_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a whole-second TIMESTAMP_NTZ.

    Casting a TIMESTAMP_NTZ to text is zone-free; ``date_format`` would first
    convert through the session zone. Years past 9999 give null.
    """
    return F.when(F.year(ts) <= 9999, ts.cast("string"))


def parse_float_text(text: Column) -> Column:
    """A double from a decimal or NaN spelling (no stripping); null otherwise."""
    return F.when(text.rlike(FLOAT_TEXT), _try_cast(text, "double"))
