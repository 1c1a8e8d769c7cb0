"""End-to-end tests for the CLI, from file ingestion to reporting."""

from __future__ import annotations

import csv
import shlex

import pytest

from tests.samples import CSV_HEADER, make_csv_line
from txnrisk.cli import JOBS, REPORTS, main


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str) -> str:
        main(shlex.split(command_line))
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", ["", *JOBS, *REPORTS])
def test_every_command_prints_help(run, capsys, command):
    with pytest.raises(SystemExit, match="0"):
        run(f"{command} --help")
    assert f"usage: txnrisk {command}" in capsys.readouterr().out


def test_invalid_argument_exits_with_usage_error(run, capsys, empty_dir):
    with pytest.raises(SystemExit, match="2"):
        run(f"query no_such_query {empty_dir}")
    assert "overview_kpis" in capsys.readouterr().err


def test_end_to_end_from_ingestion_to_reports(spark, run, tmp_path):
    lines = [
        make_csv_line(
            trans_num=f"t{n}", amt=900 if n % 5 == 0 else 9, is_fraud=int(n % 5 == 0)
        )
        for n in range(100)
    ]
    (tmp_path / "delivery.csv").write_text("\n".join([CSV_HEADER, *lines]))
    root = tmp_path

    run(f"ingest {root}/delivery.csv {root}/history")
    run(f"train {root}/history {root}/models --names RF")
    run(f"publish {root}/history {root}/topic")
    run(
        f"score-topic {root}/topic {root}/models {root}/store {root}/alerts {root}/rejects {root}/done --names RF --full-features"
    )

    run(f"kpis {root}/store --output {root}/kpis.csv")
    (part_file,) = (root / "kpis.csv").glob("*.csv")
    (kpis,) = csv.DictReader(part_file.read_text().splitlines())
    assert (kpis["total_transactions"], kpis["fraud_transactions"]) == ("100", "20")
    assert (
        run(
            f"search {root}/store --merchant 'test m' --amount-min 500 --limit 3"
        ).count("FRAUD")
        == 3
    )
    assert "FRAUD" not in run(f"feed {root}/store --model GBT")
    assert "FRAUD" not in run(f"feed {root}/store --days 2024-01-02 2024-12-31")
    assert (
        run(f"recent-alerts {root}/alerts {root}/store").count("SUSPECTED_FRAUD") == 10
    )
    assert "VALID" not in run(
        f"drill-down {root}/store --months 1 --filters status=FRAUD"
    )
    assert "18000.0" in run(f"weekly-quality {root}/store {root}/history")
    assert spark.read.parquet(run(f"compact {root}/store").strip()).count() == 100
