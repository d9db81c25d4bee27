import uuid

import pytest

from cardledger import cli
from cardledger.jobs.reports import top_months
from tests.support import collect_multiset


def test_every_job_has_a_command_with_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


def test_prints_result_to_stdout(spark, small_bank, capsys):
    cli.main(["totals_for_type", "--data-dir", small_bank, "--transaction-type", "gas"])
    assert "|Gas" in capsys.readouterr().out


def test_writes_result_to_parquet(spark, small_bank, tmp_path):
    output = str(tmp_path / "result")
    cli.main(
        [
            "top_months",
            "--data-dir",
            small_bank,
            "--k",
            "2",
            "--by-value",
            "--output",
            output,
        ]
    )
    assert collect_multiset(spark.read.parquet(output)) == collect_multiset(
        top_months(spark, small_bank, k=2, by_value=True)
    )


def test_malformed_parameter_exits_with_usage_error(spark, small_bank, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            ["totals_by_branch_state", "--data-dir", small_bank, "--state", "New York"]
        )
    assert exc_info.value.code == 2 and "the state must be" in capsys.readouterr().err
