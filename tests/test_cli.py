"""The command line lists every job and runs one over a folder of tables."""

from __future__ import annotations

import os

from saleslift.__main__ import main


def test_run_one_job_and_write_it(spark, data_dir, tmp_path, capsys):
    out = str(tmp_path / "totals")
    assert main(["run", "sales_totals", "--tables", os.path.join(data_dir, "sf0.001"), "--write", out]) == 0
    assert "total_sales" in capsys.readouterr().out
    assert spark.read.parquet(out).count() == 1


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", "--tables", "/nowhere"]) == 2
