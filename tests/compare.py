"""Row comparison between Spark results and DuckDB reference queries."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("rating_log", "movie_catalog", "movie_links", "posters", "movie_factors", "user_factors", "rec_requests")


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def canon(v, digits: int = 6):
    """A hashable, rounding-tolerant form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, str):
        return v[1:] if v[:1] == "+" and v[1:2].isdigit() and "-" in v else v
    if isinstance(v, dict):
        return tuple(canon(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    return v


def _ts_as_text(dtype: T.DataType, col):
    """Cast timestamps (also inside structs) to text, since Python cannot hold years past 9999."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return col.cast("string")
    if isinstance(dtype, T.StructType):
        inner = F.struct(*[_ts_as_text(f.dataType, col[f.name]).alias(f.name) for f in dtype.fields])
        return F.when(col.isNotNull(), inner)
    return col


def spark_rows(df: DataFrame, digits: int = 6) -> Counter:
    cols = [_ts_as_text(f.dataType, F.col(f.name)).alias(f.name) for f in df.schema.fields]
    return Counter(tuple(canon(v, digits) for v in row) for row in df.select(*cols).collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> Counter:
    rows = con.execute(sql).fetchall()
    return Counter(tuple(canon(v, digits) for v in row) for row in rows)


def assert_same_rows(actual: Counter, expected: Counter, limit: int = 5) -> None:
    missing = expected - actual
    extra = actual - expected
    if missing or extra:
        raise AssertionError(
            f"{sum(missing.values())} rows missing, {sum(extra.values())} rows extra\n"
            f"missing: {list(missing)[:limit]}\nextra: {list(extra)[:limit]}"
        )
