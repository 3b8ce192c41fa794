"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

from table_checks import data_root
from quarry.plans import access_log as al
from quarry.plans import  tracks, traffic

ROOT = data_root("sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_scan_reads_only_the_line_text(spark):
    plan = _plan(traffic.log_methods(spark, ROOT))
    assert "ReadSchema: struct<value:string>" in plan


def test_no_python_in_the_parse(spark):
    plan = _plan(al.log_parse(spark, ROOT))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_does_not_sort_globally(spark):
    for df in (traffic.log_top_ips(spark, ROOT), tracks.tracks_top_songs(spark, ROOT)):
        assert "TakeOrderedAndProject" in _plan(df)


def test_top_k_per_day_limits_before_the_shuffle(spark):
    plan = _plan(traffic.log_top_urls_daily(spark, ROOT))
    assert "WindowGroupLimit" in plan


def test_grouped_counts_aggregate_partially(spark):
    plan = _plan(traffic.log_top_ips(spark, ROOT))
    assert "partial_count" in plan


def test_unused_fields_are_not_computed(spark):
    plan = _optimized(traffic.log_methods(spark, ROOT))
    assert "user_agent" not in plan and "referer" not in plan


def test_sample_is_taken_before_the_parse(spark):
    plan = _optimized(traffic.log_sample_lines(spark, ROOT))
    assert plan.index("CollectMetrics") < plan.index("rand(")
