"""End-to-end CLI tests, from a settings file and source files to printed or persisted output."""

import re
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from entrymart.cli import main
from entrymart.maintenance.airports import AirportTable
from entrymart.maintenance.current_fact import CurrentFact
from entrymart.queries import named_queries
from entrymart.reports import REPORTS, run_report
from entrymart.session import run_concurrently
from entrymart.settings import Settings
from entrymart.sources.inputs import DeliveredInputs
from entrymart.streaming.live_tables import RejectMonitor
from entrymart.warehouse.store import StarStore
from tests.compare import assert_rows
from tests.samples import CODE_LIST


@pytest.fixture
def run(spark, settings_file, capsys):
    """Provide a helper that runs a CLI command, asserts its exit status and returns stdout and stderr."""

    def run_command(*args, status=0):
        assert main(["--settings", settings_file, *map(str, args)]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_build_and_query_commands(spark, run, settings_file, tmp_path):
    run("daily", "--day", "2017-01-02")
    run("check")
    assert "|BBB      |BIRCH    |NY        |1       |1.0  |" in run(
        "report", "top_ports", "--where", "entry_month = 5"
    )
    assert "takes no condition" in run(
        "report", "quality_gate", "--where", "entry_month = 5", status=1
    )
    run("sql", "SELECT cicid FROM fact_immigration", "--output", tmp_path / "answer")
    assert_rows(spark.read.parquet(str(tmp_path / "answer")), [(1,), (2,)])

    settings = Settings.from_file(settings_file)
    store = StarStore(spark, settings.star)
    inputs = DeliveredInputs(spark, settings.inputs)
    assert REPORTS.keys() <= named_queries().keys()
    reports = run_concurrently(
        spark,
        [
            partial(run_report, name, store, inputs, date(2017, 1, 1))
            for name in REPORTS
        ],
    )
    assert all(report.columns for report in reports)


def test_maintenance_commands(spark, run, tmp_path):
    run("build")
    run("conform", tmp_path / "conformed")
    assert_rows(
        spark.read.parquet(str(tmp_path / "conformed/fact_immigration")).select(
            "cicid"
        ),
        [("1",), ("2",)],
    )
    run("quarantine-records")
    run("quarantine-lines", tmp_path / "cities.csv", tmp_path / "airports.csv")
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/star/faulty_lines")).select("line"),
        [("a broken line",)],
    )

    (tmp_path / "revised.sas").write_text(
        CODE_LIST.replace("'NOT REPORTED'", "'YEW, NY'")
    )
    assert "YEW, NY" in run("diff-codes", tmp_path / "revised.sas")
    assert "released" in run("revise-codes", tmp_path / "revised.sas")
    run("reload-month", 2016, 4)
    assert "XXX" in run("reload-late", "2016-04-01")
    run("compact")
    assert "3 rows" in run(
        "sql", "SELECT count(*) || ' rows' AS size FROM fact_immigration"
    )

    run("merge-filings", tmp_path / "records", tmp_path / "current")
    assert CurrentFact(spark, str(tmp_path / "current")).read().count() == 3
    run("merge-airports", tmp_path / "airports.csv", tmp_path / "merged")
    assert_rows(
        AirportTable(spark, str(tmp_path / "merged")).read().select("outcome"),
        [("updated",)],
    )
    run(
        "stream",
        "--job",
        "rejects",
        tmp_path / "records",
        tmp_path / "rejects",
        tmp_path / "checkpoint",
    )
    monitor = RejectMonitor(
        spark,
        str(tmp_path / "rejects"),
        StarStore(spark, str(tmp_path / "out/star")).dims(),
    )
    assert_rows(monitor.read().select("records", "rejected"), [(4, 0)])


def test_query_command_reads_tables_from_folder(run, data_root):
    assert "mode_name" in run("query", "dim_travel_mode", data_root / "sf0.001")


def test_missing_star_schema_error_includes_path(run):
    assert "out/star" in run("check", status=1)


def test_invalid_setting_error_includes_key(run, settings_file):
    Path(settings_file).write_text(
        Path(settings_file).read_text().replace("code_list", "codelist")
    )
    assert "codelist" in run("build", status=1)


def test_example_settings_are_complete():
    settings = Settings.from_file(
        str(Path(__file__).parents[1] / "entrymart.example.ini")
    )
    assert (
        settings.inputs.city_separator,
        settings.retries,
        settings.retry_delay_seconds,
    ) == (";", 3, 300)


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", job_docs, re.MULTILINE)) == set(
        named_queries()
    )
