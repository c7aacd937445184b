"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import datetime as dt
import io
from contextlib import redirect_stdout

from reelrank.operators import ratings as rating_ops
from reelrank.plans import batch, catalog, serving
from reelrank.plans.inputs import Inputs


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_no_row_at_a_time_python(spark, sf0001):
    inp = Inputs(spark, sf0001)
    frames = [
        inp.ratings,
        inp.items,
        serving.similar_movies(spark, sf0001),
        serving.user_recs_report(spark, sf0001),
        batch.user_top_rated_all(spark, sf0001),
        catalog.poster_urls(spark, sf0001),
    ]
    for df in frames:
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_rating_log_is_parsed_once(spark, sf0001):
    text = plan_text(rating_ops.conform_ratings(Inputs(spark, sf0001).raw.rating_log))
    assert "Generate" in text
    filters = [line for line in text.splitlines() if line.startswith("Condition") and "RLIKE" in line]
    assert not filters


def test_history_limit_runs_before_the_shuffle(spark, sf0001):
    lines = plan_text(batch.user_top_rated_all(spark, sf0001), "simple").splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(user_id" in line]
    assert partial and exchange and min(partial) > min(exchange), "per-user limit must run below the shuffle"


def test_request_scan_is_pruned_and_filtered(spark, sf0001):
    text = plan_text(catalog.lookup_by_id(spark, sf0001))
    scans = [block for block in text.split("\n\n") if "Scan parquet" in block and "rec_requests" in block]
    assert scans
    block = scans[0]
    assert "EqualTo(kind,similar)" in block
    assert "ReadSchema: struct<kind:string,movie_id:bigint>" in block


def _partitions_read(df) -> int:
    """Folders that the executed plan's only file scan read."""
    plan = df._jdf.queryExecution().executedPlan()
    node = plan.finalPhysicalPlan() if "AdaptiveSparkPlan" in plan.nodeName() else plan
    while "Scan" not in node.nodeName():
        node = node.plan() if "QueryStage" in node.nodeName() else node.children().head()
    return node.metrics().apply("numPartitions").value()
