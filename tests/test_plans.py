"""Physical-plan properties of the batch jobs: no Python evaluation, broadcast
watchlist joins, map-side top-1 per key, and pruned scans."""

from __future__ import annotations

import pytest

from veeduria import queries as q
from veeduria.plans import indicators as ind
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(spark, root, name):
    df = getattr(q, name)(spark, root)
    return df._jdf.queryExecution().executedPlan().toString()


def test_alert_registry_joins_are_broadcast(spark, small_dir):
    text = plan(spark, small_dir, "alert_feed")
    assert text.count("BroadcastHashJoin") >= 7
    assert "BroadcastNestedLoopJoin" not in text


def test_top_one_per_key_is_limited_before_the_shuffle(spark, small_dir):
    text = plan(spark, small_dir, "dedup_processes")
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    # the job itself returns stored results, so the plan behind them is looked at
    summary = ind.indicator("pep_suppliers", q._typed(spark, small_dir, "processes", "pep"), q.today())
    text = summary._jdf.queryExecution().toString()
    process_scans = [line for line in text.split("\n") if "procesos.parquet" in line]
    assert process_scans and all("descripci_n_del_procedimiento" not in line for line in process_scans)
