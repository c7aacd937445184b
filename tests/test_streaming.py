"""Streaming jobs over several micro-batches, with redeliveries and restarts."""

from __future__ import annotations

import os
import shutil
import time
from collections import Counter

from reelrank.plans import serving
from reelrank.streaming import jobs as streaming

STATIC = ("movie_catalog", "movie_links", "posters", "movie_factors", "user_factors", "rating_log")


def _split_table(spark, src_dir, dst_dir, name, parts, extra=None):
    """Write table ``name`` as a folder of ``parts`` files, in arrival order."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    rows = df.collect()
    size = (len(rows) + parts - 1) // parts
    folder = os.path.join(dst_dir, f"{name}.parquet")
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if i == parts - 1 and extra:
            chunk = chunk + extra
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def _flatten_parts(folder):
    # File streams read files directly under the folder; move each part file up one level.
    for sub in sorted(os.listdir(folder)):
        path = os.path.join(folder, sub)
        if os.path.isdir(path):
            for f in os.listdir(path):
                if f.endswith(".parquet"):
                    shutil.copy(os.path.join(path, f), os.path.join(folder, f"{sub}-{f}"))


def _arrive(src, dst, order):
    """Copy a file and stamp its arrival: the file source reads files in modification-time order."""
    shutil.copy(src, dst)
    stamp = time.time() - 1000 + order
    os.utime(dst, (stamp, stamp))


def test_request_answers_once_over_batches(spark, sf0001, scratch):
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    for name in STATIC:
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(data, f"{name}.parquet"))
    first = spark.read.parquet(os.path.join(sf0001, "rec_requests.parquet")).limit(2).collect()
    folder = _split_table(spark, sf0001, os.path.join(scratch, "staging"), "rec_requests", 3, extra=first)
    target = os.path.join(data, "rec_requests.parquet")
    os.makedirs(target)
    _flatten_parts(folder)
    for order, f in enumerate(sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))):
        _arrive(os.path.join(folder, f), os.path.join(target, f), order)

    warehouse = os.path.join(scratch, "wh")
    streaming.answer_requests(spark, data, warehouse, max_files=1)
    got = streaming.read_batched(spark, f"{warehouse}/answers", streaming.ANSWER_SCHEMA)
    batches = spark.read.parquet(f"{warehouse}/answers").select("batch").distinct().count()
    assert batches >= 2
    expected = serving.answer_request_log(spark, data, warehouse=os.path.join(scratch, "batch"))
    cols = ["request_id", "kind", "section", "rank", "movie_id", "score"]
    want = Counter(map(tuple, expected.select(*cols).collect()))
    have = Counter(map(tuple, got.select(*cols).collect()))
    assert have == want, (list((want - have).items())[:5], list((have - want).items())[:5])

    streaming.answer_requests(spark, data, warehouse, max_files=1)
    again = streaming.read_batched(spark, f"{warehouse}/answers", streaming.ANSWER_SCHEMA)
    assert Counter(map(tuple, again.select(*cols).collect())) == want


def test_rating_ingest_resumes_after_new_files(spark, sf0001, scratch):
    staging = _split_table(spark, sf0001, os.path.join(scratch, "staging"), "rating_log", 3)
    _flatten_parts(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    data = os.path.join(scratch, "data")
    target = os.path.join(data, "rating_log.parquet")
    os.makedirs(target)
    for order, f in enumerate(files[:2]):
        _arrive(os.path.join(staging, f), os.path.join(target, f), order)
    warehouse = os.path.join(scratch, "wh")
    streaming.ingest_ratings(spark, data, warehouse, max_files=1)
    _arrive(os.path.join(staging, files[2]), os.path.join(target, files[2]), 2)
    streaming.ingest_ratings(spark, data, warehouse, max_files=1)
    typed = streaming.read_batched(spark, f"{warehouse}/ratings", "x long")
    rejected = streaming.read_batched(spark, f"{warehouse}/rejected_ratings", "x long")
    total = spark.read.parquet(os.path.join(sf0001, "rating_log.parquet"))
    assert typed.count() + rejected.count() == total.count()
    assert spark.read.parquet(f"{warehouse}/ratings").select("batch").distinct().count() == 3
