"""The command line lists and runs analyses."""

from __future__ import annotations

from cadenza.__main__ import _job_names, main


def test_lists_every_analysis(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "top_tracks" in listed and "analysis_batch" in listed and listed == _job_names()


def test_runs_one_analysis_to_parquet(spark, data_dir, scratch):
    out = scratch / "top_tracks"
    assert main(["run", "top_tracks", str(data_dir / "sf0.001"), str(out), "--as-of", "2022-01-01"]) == 0
    assert spark.read.parquet(str(out)).count() == 5
