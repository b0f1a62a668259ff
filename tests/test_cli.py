"""Tests for the CLI, including month-end runs on the golden ledger written as extract files."""

import shutil

import pyarrow.parquet as pq
import pytest

from ledgerspark import cli
from ledgerspark.schemas import FORM_101, FORM_101_COPY, POSTINGS, TURNOVER_MART
from ledgerspark.streaming.marts import LIVE_TURNOVER
from tests.support import golden
from tests.support.frames import assert_same_rows, create_df, jan


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for spec, rows in golden.TABLES.items():
        records = [map(str.upper, spec.columns), *rows, rows[0]]
        lines = (
            ";".join("" if cell is None else str(cell) for cell in cells)
            for cells in records
        )
        (inbox_dir / f"{spec.name}.csv").write_bytes(
            "\r\n".join(lines).encode("cp1251")
        )
    (inbox_dir / "md_currency_d.csv").write_text("")
    return inbox_dir


def test_failed_stage_skips_downstream_stages(warehouse, tmp_path):
    with pytest.raises(ExceptionGroup, match="6 of 6 jobs failed"):
        cli.main(
            [
                "month-end",
                "--warehouse",
                warehouse.root,
                "--inbox",
                str(tmp_path / "missing"),
            ]
            + ["--report-date", "2018-02-01", "--file", str(tmp_path / "form_101.csv")]
        )
    assert not warehouse.table(TURNOVER_MART).partitions()
    assert_same_rows(warehouse.log.runs().select("status").distinct(), [("Error",)])


def test_month_end_without_postings_fails_before_building_marts(
    spark, warehouse, inbox, capsys
):
    warehouse.table(POSTINGS).replace(create_df(spark, POSTINGS, golden.POSTINGS))
    incomplete_inbox = inbox.with_name("without_postings")
    shutil.copytree(
        inbox, incomplete_inbox, ignore=shutil.ignore_patterns(f"{POSTINGS.name}*")
    )
    export_path = inbox.with_name("form_101.csv")
    command = [
        "month-end",
        "--warehouse",
        warehouse.root,
        "--inbox",
        str(incomplete_inbox),
        "--seed",
    ]
    assert (
        cli.main([*command, "--report-date", "2018-02-01", "--file", str(export_path)])
        == 1
    )
    assert "no sound ft_posting_f file" in capsys.readouterr().err
    assert not warehouse.table(TURNOVER_MART).partitions() and not export_path.exists()
    statuses_df = warehouse.log.runs("load_ft_posting_f", "check_delivery").select(
        "status"
    )
    assert_same_rows(statuses_df, [("Error",)] * 2)


def test_lists_superseded_directories(spark, warehouse, capsys):
    for rows in (golden.POSTINGS[:1], golden.POSTINGS):
        warehouse.table(POSTINGS).replace(create_df(spark, POSTINGS, rows))
    assert cli.main(["superseded", "--warehouse", warehouse.root]) == 0
    (partition_dir,) = capsys.readouterr().out.splitlines()
    assert (
        partition_dir.endswith("oper_date=2018-01-09")
        and spark.read.parquet(partition_dir).count() == 1
    )


def test_load_supports_custom_csv_dialect(warehouse, tmp_path):
    text = "oper_date,credit_amount,debet_amount\n" + "1/9/18,-1,5\n" * 25_000
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    (inbox_dir / "ft_posting_f.csv").write_text(text)
    command = [
        "load",
        "--warehouse",
        warehouse.root,
        "--inbox",
        str(inbox_dir),
        "--keep-repeats",
    ]
    command += ["--separator", ",", "--date-formats", "M/d/yy", "--null-words", "-1"]
    assert cli.main(command) == 0
    assert_same_rows(
        warehouse.table(POSTINGS).read(), [(jan(9), None, None, None, 5)] * 25_000
    )
    assert_same_rows(warehouse.log.runs().select("row_count"), [(25_000,)] * 2)


def test_failed_precondition_is_reported_on_stderr(warehouse, capsys):
    assert (
        cli.main(
            ["report", "--warehouse", warehouse.root, "--report-date", "2018-02-01"]
        )
        == 1
    )
    assert "has not been filled for 2017-12-31" in capsys.readouterr().err


def test_lists_every_query_with_description(capsys):
    assert cli.main(["queries"]) == 0
    listing = capsys.readouterr().out.splitlines()
    assert listing and all(line.endswith(".") for line in listing)


def test_runs_query_by_name(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "runs")
    assert (
        cli.main(["query", "run_history", "--data", data_dir, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() > 0
