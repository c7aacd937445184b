"""Structured Streaming jobs: rating-log ingest and request answering.

Both jobs use ``foreachBatch`` with idempotent per-batch output: micro-batch
``n`` is written to ``<table>/batch=<n>`` with mode ``overwrite``. The
streaming checkpoint records which input files each batch consumed, so after
a stop and restart the next run resumes after the last committed batch, and
a batch that is replayed (because it failed before its commit was recorded)
rewrites the same folder instead of appending twice. Readers read the table
folder as a whole; Spark's job commit makes each batch folder appear
complete or not at all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators import ratings as rating_ops
from ..plans import serving
from ..plans.inputs import Inputs
from ..session import fresh_folder
from ..sources.tables import REC_REQUESTS, RATING_LOG, table_path

# Most files that one micro-batch reads: the first batch is not the whole backlog.
FILES_PER_BATCH = 1000


def stream_source(spark: SparkSession, data_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over table ``name``.

    A table is normally a folder of files, and new files arriving in it are
    new input. A table kept as one local file is streamed by watching its
    folder for that file name only.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")


def read_batched(spark: SparkSession, table_dir: str, schema: str, before: int | None = None) -> DataFrame:
    """The batches of a batch-partitioned table, all or those ``before`` one (empty before the first)."""
    try:
        rows = spark.read.parquet(table_dir)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


def ingest_ratings(spark: SparkSession, data_dir: str, warehouse: str, max_files: int = FILES_PER_BATCH) -> None:
    """Run the rating-log ingest until all available input is processed.

    Rows that parse go to ``<warehouse>/ratings``; the others go with their
    reason to ``<warehouse>/rejected_ratings``. No watermark: late rows are
    kept whatever their time, and exact repeats stay repeats.
    """
    ratings_dir = f"{warehouse}/ratings"
    rejected_dir = f"{warehouse}/rejected_ratings"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(rating_ops.conform_ratings(batch), ratings_dir, batch_id)
        _write_batch(rating_ops.rejected_ratings(batch), rejected_dir, batch_id)

    query = (
        stream_source(spark, data_dir, "rating_log", RATING_LOG, max_files)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{warehouse}/_checkpoints/ratings_ingest")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_ratings_ingest(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stream the rating log into the typed ratings table; return that table."""
    warehouse = warehouse or fresh_folder(spark, "stream-warehouse")
    ingest_ratings(spark, data_dir, warehouse)
    return read_batched(spark, f"{warehouse}/ratings", "user_id long, movie_id long, rating double, rated_at timestamp_ntz")


def answer_requests(spark: SparkSession, data_dir: str, warehouse: str, max_files: int = FILES_PER_BATCH) -> None:
    """Answer requests as they arrive, each distinct request exactly once.

    A request is new unless an earlier batch answered it or recorded it as unanswered, so no
    request is dropped for coming late. Items, vectors and posters are prepared once, and the
    ratings are stored by user before the stream starts.
    """
    inp = Inputs(spark, data_dir)
    inp.store_by_user()
    results_dir = f"{warehouse}/answers"
    unanswered_dir = f"{warehouse}/unanswered_requests"

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = [read_batched(spark, d, "request_id long", batch_id).select("request_id") for d in (results_dir, unanswered_dir)]
        new = batch.dropDuplicates(["request_id"]).join(done[0].union(done[1]), "request_id", "left_anti")
        requests = new.select(*batch.columns).checkpoint()
        _write_batch(serving.answer_rows(inp, requests, serving.item_ops.POSTER_PREFIX), results_dir, batch_id)
        answers = spark.read.parquet(f"{results_dir}/batch={batch_id}")
        _write_batch(serving.unanswered_reasons(inp, requests, answers), unanswered_dir, batch_id)

    query = (
        stream_source(spark, data_dir, "rec_requests", REC_REQUESTS, max_files)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{warehouse}/_checkpoints/request_answers")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


ANSWER_SCHEMA = (
    "request_id long, kind string, section string, rank int, movie_id long, title string, "
    "poster_url string, score double"
)


def stream_request_answers(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Answer the request log as a stream; return the results table."""
    warehouse = warehouse or fresh_folder(spark, "stream-warehouse")
    answer_requests(spark, data_dir, warehouse)
    return read_batched(spark, f"{warehouse}/answers", ANSWER_SCHEMA)
