"""Staged tables go when they are dropped, and all of them before the session stops."""

from __future__ import annotations

import os
import subprocess
import sys

from quarry.operators.components import connected_components
from quarry.staging import drop_staged, stage

STOPPED_SESSION = """
import os, sys
from pyspark.sql import SparkSession
from quarry.staging import stage
shared = sys.argv[1]
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", shared).getOrCreate())
stage(spark.range(3), "kept")
assert len(os.listdir(os.path.join(shared, "runs"))) == 1
spark.stop()
assert os.listdir(os.path.join(shared, "runs")) == []
"""


def test_a_dropped_table_leaves_no_files(spark):
    table = stage(spark.range(5), "dropped")
    folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
    assert table.count() == 5 and os.path.isdir(folder)
    drop_staged(table)
    assert not os.path.exists(folder)
    drop_staged(spark.range(5))


def test_nothing_staged_outlives_the_session(scratch_dir):
    repository = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", STOPPED_SESSION, scratch_dir], check=True, cwd=repository, timeout=300)


def test_components_of_named_nodes(spark):
    links = spark.createDataFrame([("b", "c"), ("d", "c"), ("é", "z"), ("x", "x")], "a string, b string")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {"b": "b", "c": "b", "d": "b", "z": "z", "é": "z"}
