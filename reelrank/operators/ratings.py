"""Rating-log ingest: typing, quarantine, event time, range counts.

The raw log is all text and dirty. Every row is parsed field by field and
tagged with the first field that fails; the typed table keeps the rows with
no failing field and the quarantine keeps the others, so together they
account for every input row exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (
    epoch_seconds_to_ntz,
    ntz_text,
    parse_epoch_seconds,
    parse_finite_double,
    parse_int32,
)

RAW_FIELDS = ("user_id", "movie_id", "rating", "timestamp")
LAST_MONTH = 999912
MONTH_FILES = 8
TYPED_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")


def _parsed_fields() -> tuple[dict[str, Column], Column]:
    """The typed value of every field and the first failing field (null if none)."""
    values = {
        "user_id": parse_int32(F.col("user_id")),
        "movie_id": parse_int32(F.col("movie_id")),
        "rating": parse_finite_double(F.col("rating")),
        "epoch_s": parse_epoch_seconds(F.col("timestamp")),
    }
    reason = F.lit(None).cast("string")
    for raw_name, typed in reversed(list(zip(RAW_FIELDS, values))):
        reason = F.when(F.col(raw_name).isNotNull() & values[typed].isNull(), F.lit(raw_name)).otherwise(reason)
    return values, reason


def _keep_when(raw: DataFrame, cond: Column, row: Column) -> DataFrame:
    """Rows of ``row`` (a struct) where ``cond`` holds, in one pass over ``raw``.

    Exploding a zero-or-one-element array filters and projects in the same
    operator. A ``where`` on the parsed values would be pushed below the
    projection (and below any rebalance of the scan) with the parse inlined
    into the condition, so every field would be parsed twice, the first time
    before the rows are spread across tasks.
    """
    return raw.select(F.explode(F.when(cond, F.array(row))).alias("r")).select("r.*")


def conform_ratings(raw: DataFrame) -> DataFrame:
    """Typed ratings: ``user_id``, ``movie_id`` (bigint), ``rating`` (double), ``rated_at``.

    Rows whose non-null fields all parse; repeats and repeated pairs stay.
    """
    values, reason = _parsed_fields()
    typed = F.struct(
        values["user_id"].alias("user_id"),
        values["movie_id"].alias("movie_id"),
        values["rating"].alias("rating"),
        epoch_seconds_to_ntz(values["epoch_s"]).alias("rated_at"),
    )
    return _keep_when(raw, reason.isNull(), typed)


def rejected_ratings(raw: DataFrame) -> DataFrame:
    """The quarantine: raw fields of rows that fail typing, with ``reason``."""
    _, reason = _parsed_fields()
    row = F.struct(*[F.col(c).alias(c) for c in RAW_FIELDS], reason.alias("reason"))
    return _keep_when(raw, reason.isNotNull(), row)


def ratings_event_time(raw: DataFrame) -> DataFrame:
    """Raw epoch text with its UTC wall-clock time and that time's text form."""
    rated_at = epoch_seconds_to_ntz(parse_epoch_seconds(F.col("timestamp")))
    return raw.select(
        "timestamp",
        rated_at.alias("rated_at"),
        ntz_text(rated_at).alias("rated_at_text"),
    )


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-free TIMESTAMP_NTZ literal for a naive datetime."""
    return F.expr(f"TIMESTAMP_NTZ'{value:%Y-%m-%d %H:%M:%S}'")


def in_time_range(ts: Column, lo: dt.datetime, hi: dt.datetime) -> Column:
    """Half-open range test ``lo <= ts < hi``; a null time is never inside."""
    return (ts >= ntz_literal(lo)) & (ts < ntz_literal(hi))


def month_number(ts: Column) -> Column:
    """Calendar month as a number such as 202401; all times past year 9999 share one."""
    return F.least(F.year(ts) * 100 + F.month(ts), F.lit(LAST_MONTH))


def by_month(ratings: DataFrame) -> DataFrame:
    """Typed ratings with their ``month``, dealt so that each month is written as a few files.

    Users divide a month among up to ``MONTH_FILES`` tasks, so a busy month is no hot key.
    """
    part = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(MONTH_FILES))
    return ratings.withColumn("month", month_number(F.col("rated_at"))).repartition("month", part)


def count_in_range(ratings: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """One row ``(lo, hi, n)``: typed ratings with ``lo <= rated_at < hi``.

    Of ratings stored by ``month`` only the months of the range are read.
    """
    if "month" in ratings.columns:
        last = hi - dt.timedelta(microseconds=1)
        ratings = ratings.where(F.col("month").between(lo.year * 100 + lo.month, last.year * 100 + last.month))
    return (
        ratings.where(in_time_range(F.col("rated_at"), lo, hi))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(ntz_literal(lo).alias("lo"), ntz_literal(hi).alias("hi"), "n")
    )


def preview(ratings: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` rows of a table, in no stated order (a spot check)."""
    return ratings.limit(n)


def ratings_by_month(ratings: DataFrame) -> DataFrame:
    """Per calendar month of ``rated_at`` (UTC wall clock): rating count, distinct users, mean rating.

    Rows with no event time are left out. The distinct-user count is exact;
    Spark plans it as an aggregate by (month, user) before the count, so a
    month with one very active user is reduced before the shuffle.
    """
    dated = ratings.where(F.col("rated_at").isNotNull()).select(
        F.year("rated_at").alias("year"), F.month("rated_at").alias("month"), "user_id", "rating"
    )
    return dated.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )
