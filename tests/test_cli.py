import re
from pathlib import Path

import pytest

from branchlens import cli
from branchlens.catalog import JOBS
from tests.support import ts


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(JOBS)


def test_job_applies_options_and_exports_results(spark, dealer, tmp_path):
    client = dealer.client(dealer.branch(), jurisdiction="QC")
    expected_trade = dealer.trade(client, trade_date=ts("2020-01-01"))
    dealer.trade(client)
    dealer.tables["code_labels"][0]["mnemonic"] = "PUR"
    options = [
        "--as-of",
        "2020-06-30",
        "--threshold",
        "50",
        "--excluded-jurisdictions",
        "ON",
    ]

    assert (
        cli.main(
            [
                "large_trades",
                "--source",
                dealer.write(),
                *options,
                "--export",
                f"{tmp_path}/export",
            ]
        )
        == 0
    )
    assert [
        row.trade_id
        for row in spark.read.csv(f"{tmp_path}/export", header=True).collect()
    ] == [str(expected_trade["trade_id"])]


def test_invalid_request_exits_with_error_message(spark, dealer, capsys):
    assert (
        cli.main(
            [
                "trade_population",
                "--source",
                dealer.write(),
                "--branches",
                "NONESUCH",
                "--as-of",
                "now",
            ]
        )
        == 1
    )
    assert "Error 50001 for 'NONESUCH'" in capsys.readouterr().err


@pytest.mark.parametrize("job", ["trade_sample", "trade_population"])
def test_as_of_option_is_required(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--source", "anywhere"])
    assert "required: --as-of" in capsys.readouterr().err


def test_read_command_shows_all_columns_of_saved_report(spark, dealer, output, capsys):
    for branch_code in ("NORTH", "SOUTH"):
        dealer.trade(dealer.client(dealer.branch(branch_code)))
    assert (
        cli.main(
            [
                "trade_blotter",
                "--source",
                dealer.write(),
                "--output",
                output,
                "--as-of",
                "2026-10-01",
            ]
        )
        == 0
    )
    assert "net_worth" not in capsys.readouterr().out

    assert cli.main(["read", f"{output}/trade_blotter", "--parts", "NORTH"]) == 0
    stdout = capsys.readouterr().out
    assert "net_worth" in stdout and "NORTH" in stdout and "SOUTH" not in stdout
