"""Test running jobs from the command line."""

import shlex

import pytest

from leafleague import cli
from leafleague.plans.reports.publishing import HEADER_LINES_TABLE
from leafleague.sources.store import Store
from tests.support import write_input_files, lot, collect_sorted


@pytest.fixture
def run(spark, tmp_path):
    lots = [
        lot("A", 600, 1200, 2023, sale_no=2),
        lot("B", 1, 1, fin_year="FY25"),
        lot("C", 1, 1),
    ]
    data_dir = write_input_files(tmp_path, sale_transactions=lots)
    return lambda command: cli.main([*shlex.split(command), "--data", data_dir])


@pytest.mark.parametrize("job", [[], *([name] for name in cli.JOBS)], ids=" ".join)
def test_help_prints_usage_for_every_job(capsys, job):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*job, "--help"])
    assert "usage: leafleague" in capsys.readouterr().out


def test_custom_report_accepts_filter_season_week_and_cutoff_options(
    spark, run, output, tmp_path
):
    exit_code = run(
        f"""custom_report --name Winter --areas AS DO --centres KOL --categories CTC --est-blfs EST
            --cur-season 2023 --prev-season 2022 --from-week 50 --to-week 55 --cutoff 500
            --output '{output}' --save '{tmp_path}/result'"""
    )
    assert exit_code == 0
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted(result_df, "garden", "cur_rank") == [
        ("A", 1),
        ("Grand Total", None),
    ]
    header = collect_sorted(
        Store(spark, f"{output}/segment=Winter").read(HEADER_LINES_TABLE), "line"
    )
    assert {("To Sale No: 2",), ("Cut Off Qty: 500",)} <= set(header)


@pytest.mark.parametrize("job", ["segment_standings", "stream_garden_totals"])
def test_prints_result_to_stdout(run, capsys, job):
    assert run(job) == 0
    assert "AS EST" in capsys.readouterr().out


def test_strict_validation_failure_prints_reason_and_exits_nonzero(run, capsys):
    assert run("report_as_est --strict") == 1
    assert "unreadable fin_year" in capsys.readouterr().err
