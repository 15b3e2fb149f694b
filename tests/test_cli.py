"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os

from wellpanel.__main__ import main


def test_list_and_run(spark, sf_small, tmp_dir, capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "multi_year_averages" in names and "rebuild_models" in names
    out = os.path.join(tmp_dir, "profiles")
    assert main(["multi_year_averages", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
