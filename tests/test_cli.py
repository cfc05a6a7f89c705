"""Test that the CLI exposes every job and its parameters."""

import json

import pytest

from shelftag import cli
from shelftag.schemas import TAGS
from shelftag.sources.csv_files import read_csv


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_help_shows_job_docstring(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert cli.discover_jobs()[name].__doc__.split()[0] in capsys.readouterr().out


def test_options_are_parsed_as_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse("sample_support_set --source s --shots 3 4".split()).shots == [3, 4]
    assert parse("vote_three_models --source s --cutoff 1.25".split()).cutoff == 1.25
    assert parse("clear_serving_table --database url --drop".split()).drop is True
    columns = {"sim": ["a", "b"]}
    assert (
        parse(
            ["vote_two_models", "--source", "s", "--score-columns", json.dumps(columns)]
        ).score_columns
        == columns
    )


def test_job_writes_output_and_saves_result(spark, small, tmp_path, capsys):
    cli.main(
        [
            "vote_two_models",
            "--source",
            small,
            "--output",
            f"{tmp_path}/out",
            "--save-to",
            f"{tmp_path}/saved",
        ]
    )
    assert "pred_plant" in capsys.readouterr().out
    output_df = read_csv(spark, f"{tmp_path}/out/vote", TAGS)
    assert output_df.count() == spark.read.parquet(f"{tmp_path}/saved").count() > 0
