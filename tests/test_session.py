"""Shared folder helpers: the cluster's checkpoint folder, job folders per input, fresh run folders."""

from __future__ import annotations

from saleslift.session import output_dir, run_dir, shared_dir


def test_shared_dir_is_the_session_checkpoint_folder(spark):
    assert shared_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_job_folders_are_keyed_by_job_and_input(spark):
    a = output_dir(spark, "job", "/data/a")
    assert a == output_dir(spark, "job", "/data/a")
    assert a != output_dir(spark, "job", "/data/b")
    assert a != output_dir(spark, "other", "/data/a")
    assert a.startswith(shared_dir(spark).rstrip("/"))


def test_run_folders_are_new_each_time(spark):
    first, second = run_dir(spark, "job", "/data/a"), run_dir(spark, "job", "/data/a")
    assert first != second
    assert first.startswith(output_dir(spark, "job", "/data/a") + "/run=")
