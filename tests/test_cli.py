"""Tests for the command-line interface."""

import pytest

from kinfold import cli


def test_runs_job_with_options_and_writes_result(spark, odd_dir, out, capsys):
    cli.main(
        [
            "random_weight_search",
            "--data-dir",
            odd_dir,
            "--draws",
            "50",
            "--output-dir",
            out,
        ]
    )
    assert spark.read.parquet(f"{out}/result").count() == 5
    assert "boost_c" in capsys.readouterr().out


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())
