"""Tests that the CLI exposes every job and its parameters."""

import pytest

from afterward import cli
from afterward.sources.csv_files import read_csv
from afterward.sources.store import Outputs


def test_options_use_job_parameter_types_and_defaults():
    parse = cli.build_parser().parse_args
    assert (
        parse(["clean_lab_results", "--data-dir", "in", "--ignore-case"]).ignore_case
        is True
    )
    assert (
        parse(
            ["stratified_split", "--data-dir", "in", "--test-share", "0.3"]
        ).test_share
        == 0.3
    )
    options = parse(
        [
            "tree_random_search",
            "--data-dir",
            "in",
            "--grids",
            '{"random_forest": {"trees": [5]}}',
        ]
    )
    assert (options.grids, options.draws) == ({"random_forest": {"trees": [5]}}, 50)
    with pytest.raises(SystemExit):
        parse(["query_reports", "--data-dir", "in"])


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_job_writes_and_prints_result(spark, small_dir, tmp_path, capsys):
    path_args = [
        "--data-dir",
        small_dir,
        "--output-dir",
        str(tmp_path),
        "--csv",
        str(tmp_path / "report"),
    ]
    cli.main(["calibration_curve", *path_args, "--bins", "1"])
    assert read_csv(spark, str(tmp_path / "report"), {}).select(
        "bin"
    ).distinct().collect() == [(0,)]
    assert "observed_rate" in capsys.readouterr().out
    assert {
        row.bin
        for row in Outputs(spark, str(tmp_path))
        .table("calibration_curve")
        .read()
        .collect()
    } == {0}
