"""Tests for the command-line interface."""

import pytest

from faultloom import cli
from faultloom.plans.evaluation import cost_savings
from faultloom.settings import ErrorCosts
from tests.comparing import assert_tables_equal


def test_runs_job_with_options_and_writes_result(
    spark, plant_dir, output, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    cli.main(
        [
            "cost_savings",
            plant_dir,
            "--output",
            output.path,
            "--set",
            'costs={"false_alarm": 2}',
        ]
    )
    assert_tables_equal(
        output.table("cost_savings").read(),
        cost_savings(spark, plant_dir, ErrorCosts(2, 500)),
    )
    assert "savings_pct" in capsys.readouterr().out


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in cli.jobs())


def test_reports_unknown_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["roc_auc", "somewhere", "--set", "bins=3"])
    assert "roc_auc has no option 'bins'" in capsys.readouterr().err
