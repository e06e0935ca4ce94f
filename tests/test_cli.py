import csv
import json
import re

import pytest

from plantledger.catalog import QUERIES
from plantledger.cli import main
from plantledger.streaming.feed import StuckMessages
from tests.support import (
    ledger_row,
    message,
    collect_sorted_tuples,
    write_table,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_load_query_and_expired_commands_end_to_end(tmp_path, capsys):
    source = write_tables(
        tmp_path / "in", txn_messages=[message(2)], txn_ledger=[ledger_row(1)]
    )
    target = f"{tmp_path}/target"
    main(
        [
            "load",
            f"--source={source}",
            f"--target={target}",
            "--run-time=2025-10-02T02:00",
        ]
    )
    assert json.loads(capsys.readouterr().out)["inserted"] == 1

    output_args = [f"--output={tmp_path}/report", "--format=csv"]
    main(
        [
            "query",
            "kpi_cost_per_unit",
            f"--source={source}",
            f"--ledger={target}/ledger",
            *output_args,
        ]
    )
    [report] = (tmp_path / "report").glob("*.csv")
    months = {row["month"] for row in csv.DictReader(report.read_text().splitlines())}
    assert months == {"2025-05-01", "2025-07-01"}

    for run_time, expected_count in (
        ("2025-10-02T05:59", 0),
        ("2025-10-02T08:00+02:00", 8),
    ):
        main(["expired", f"--target={target}", f"--run-time={run_time}"])
        assert len(capsys.readouterr().out.splitlines()) == expected_count


def test_query_reads_date_parameters_from_command_line(spark, tmp_path):
    source = write_tables(tmp_path / "in", txn_ledger=[ledger_row(1)])
    command = [
        "query",
        "stock_aging",
        f"--source={source}",
        f"--output={tmp_path}/aged",
    ]
    with pytest.raises(SystemExit, match="as_of"):
        main([*command, "--set=day=2026-01-01"])
    main([*command, "--set=as_of=2026-01-01"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/aged"), "min_age_days"
    ) == [(180,)]


def test_stream_processes_available_files(spark, tmp_path):
    write_table(
        tmp_path / "feed" / "0.parquet", "txn_messages", [message(1, status="NEW")]
    )
    path_args = [f"--{name}={tmp_path / name}" for name in ("feed", "source", "target")]
    main(["stream", "stuck-messages", *path_args])
    assert collect_sorted_tuples(
        StuckMessages(spark, f"{tmp_path}/target").result(), "id"
    ) == [(1,)]
