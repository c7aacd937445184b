"""Keyed writes, the snapshot store, the factor codec round trip and ALS laws."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.functions.vectors import decode_factor_text
from reelrank.operators import models as model_ops
from reelrank.plans import models as model_plans
from reelrank.sources.store import TableStore
from reelrank.streaming import jobs as streaming

MODEL = "struct<factor:array<double>,version:string,trained_at:timestamp_ntz>"
T0 = dt.datetime(2025, 1, 1)


def _models(spark, rows, key):
    return spark.createDataFrame(
        [(k, (f, v, T0)) for k, f, v in rows], f"{key} long, model {MODEL}"
    )


def test_keyed_update_and_upsert(spark):
    items = spark.createDataFrame(
        [(1, "one", None), (2, "two", ([1.0], "old", T0))], f"movie_id long, title string, model {MODEL}"
    )
    new = _models(spark, [(2, [2.0], "new"), (3, [3.0], "new")], "movie_id")
    updated, orphans = model_ops.update_models(items, new)
    rows = {r.movie_id: r for r in updated.collect()}
    assert set(rows) == {1, 2}
    assert rows[1].model is None and rows[2].model.version == "new" and rows[2].title == "two"
    assert [r.movie_id for r in orphans.collect()] == [3]
    twice, _ = model_ops.update_models(updated, new)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, updated.collect()))

    old_users = _models(spark, [(1, [1.0], "old"), (2, [2.0], "old")], "user_id")
    new_users = _models(spark, [(2, [9.0], "new"), (3, [3.0], "new")], "user_id")
    up = {r.user_id: r.model for r in model_ops.upsert_rows(old_users, new_users, "user_id").collect()}
    assert set(up) == {1, 2, 3} and up[2].factor == [9.0] and up[1].version == "old"
    again = model_ops.upsert_rows(model_ops.upsert_rows(old_users, new_users, "user_id"), new_users, "user_id")
    assert sorted(map(str, again.collect())) == sorted(map(str, model_ops.upsert_rows(old_users, new_users, "user_id").collect()))


def test_store_commits_tables_together(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"))
    assert store.current() == {}
    store.publish({"a": spark.range(3), "b": spark.range(5)})
    first = store.current()
    store.publish({"a": spark.range(7)})
    second = store.current()
    assert second["b"] == first["b"] and second["a"] != first["a"]
    assert store.read("a").count() == 7 and store.read("b").count() == 5
    store.ensure_tables({"c": "x long"})
    assert store.read("c").count() == 0 and store.read("a").count() == 7


def test_export_round_trip(spark, sf001):
    exported = model_plans.export_factors(spark, sf001)
    valid, factor = decode_factor_text(F.col("factor_text"))
    back = {(r.kind, r.id): r.factor for r in exported.select("kind", "id", valid.alias("valid"), factor.alias("factor")).collect()}
    current = {(r.kind, r.id): r.factor for r in model_plans.stamp_models(spark, sf001).select(
        "kind", "id", F.col("model.factor").alias("factor")).collect()}
    assert back.keys() == current.keys()
    for key, vec in current.items():
        assert np.array_equal(np.array(back[key]), np.array(vec), equal_nan=True)


def test_stream_ingest_restarts_without_repeats(spark, sf0001, scratch):
    warehouse = os.path.join(scratch, "stream")
    streaming.ingest_ratings(spark, sf0001, warehouse)
    first = streaming.read_batched(spark, f"{warehouse}/ratings", "x long").count()
    streaming.ingest_ratings(spark, sf0001, warehouse)
    again = streaming.read_batched(spark, f"{warehouse}/ratings", "x long").count()
    rejected = streaming.read_batched(spark, f"{warehouse}/rejected_ratings", "x long").count()
    total = spark.read.parquet(os.path.join(sf0001, "rating_log.parquet")).count()
    assert first == again and first + rejected == total


def test_commit_after_a_writer_died_within_one(spark, scratch):
    import os

    from reelrank.sources.store import TableStore

    TableStore(spark, scratch).publish({"t": spark.range(1)})
    os.makedirs(f"{scratch}/_log/commit=1")
    TableStore(spark, scratch).publish({"t": spark.range(5)})
    assert TableStore(spark, scratch).read("t").count() == 5
