"""Shared-folder resolution for checkpoints and job outputs."""

from __future__ import annotations

from quarry.config import job_dir, run_dir, shared_dir


def test_shared_folder_comes_from_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured
    assert spark.sparkContext.getCheckpointDir() is not None


def test_job_folders_are_stable_and_run_folders_fresh(spark):
    assert job_dir(spark, "report", "/data/a") == job_dir(spark, "report", "/data/a")
    assert job_dir(spark, "report", "/data/a") != job_dir(spark, "report", "/data/b")
    assert job_dir(spark, "report", "/data/a").startswith(shared_dir(spark))
    assert run_dir(spark, "load") != run_dir(spark, "load")
