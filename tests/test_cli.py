"""The command-line entry runs the jobs with the active session."""

from __future__ import annotations

import os

from table_checks import data_root
from quarry.__main__ import run
from quarry.sources.tables import read_access_log


def test_query_command_writes_parquet(spark, scratch_dir):
    out = os.path.join(scratch_dir, "top_ips")
    rows = run(["query", "log_top_ips", "--root", data_root("sf0.001"), "--out", out], spark).collect()
    assert 0 < len(rows) <= 10 and os.path.isdir(out)


def test_incremental_and_strict_commands(spark, scratch_dir):
    root = data_root("sf0.001")
    out = os.path.join(scratch_dir, "inc")
    first = run(["incremental-load", "--root", root, "--out", out], spark).first()["appended_rows"]
    again = run(["incremental-load", "--root", root, "--out", out], spark).first()["appended_rows"]
    assert first > 0 and again == 0
    strict = {r["output"]: r["row_count"] for r in run(["strict-ingest", "--root", root, "--out", os.path.join(scratch_dir, "s")], spark).collect()}
    assert strict["valid_requests"] > 0


def test_traffic_report_from_text_files(spark, scratch_dir):
    text_dir = os.path.join(scratch_dir, "logs")
    read_access_log(spark, data_root("sf0.001")).select("value").write.text(text_dir)
    out = os.path.join(scratch_dir, "reports")
    got = {r["report"]: r["row_count"] for r in run(["traffic-report", "--lines", text_dir, "--out", out], spark).collect()}
    assert got["log_analysis_top_10_ip_addresses"] == 10
    assert sorted(os.listdir(out)) == sorted(got)
