"""Catalogue text functions: title and year, genre lists, word tokens.

These replace per-row Python parsers with built-in expressions, so the
catalogue is cleaned inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# '(' then four ASCII digits then ')': the release-year marker in a title.
YEAR_MARKER = r"\(([0-9]{4})\)"
# A word token: a maximal run of Unicode letters and digits.
TOKEN = r"[\p{L}\p{N}]+"
# Year given to titles without a year marker.
DEFAULT_YEAR = 1970


def _rtrim_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r" +\z", "")


def _ltrim_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"^ +", "")


def title_and_year(title: Column, default_year: int = DEFAULT_YEAR) -> tuple[Column, Column]:
    """Split a title at its first ``(dddd)`` marker.

    Returns ``(clean_title, release_year)``. With a marker after the start,
    the clean title is the text before it without trailing spaces and the
    text after it is dropped. With a marker at the very start, the clean
    title is the text after it without leading spaces. Without a marker the
    title is unchanged and the year is ``default_year``; a null title stays
    null with ``default_year``.
    """
    digits = F.regexp_extract(title, YEAR_MARKER, 1)
    found = title.isNotNull() & (digits != "")
    # The first occurrence of the exact marker text is the first regex match.
    pos = F.position(F.concat(F.lit("("), digits, F.lit(")")), title)
    head = _rtrim_spaces(F.substr(title, F.lit(1), pos - 1))
    tail = _ltrim_spaces(F.substr(title, pos + 6))
    clean = F.when(~found, title).when(pos == 1, tail).otherwise(head)
    year = F.when(found, digits.cast("int")).otherwise(F.lit(default_year))
    return clean, year


def genre_list(genres: Column) -> Column:
    """Lower-case the genre text and split it on every '|', keeping empties."""
    return F.split(F.lower(genres), r"\|", -1)


def word_tokens(text: Column) -> Column:
    """Lower-cased maximal runs of letters and digits; null for null text."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN), 0), F.lower)
