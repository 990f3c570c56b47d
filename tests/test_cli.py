"""End-to-end CLI tests, from argument parsing to output files."""

import subprocess
import sys
from pathlib import Path

import pytest

from tailgauge.cli import main
from tailgauge.plans.corrections import HourlyReport, RequestStore
from tailgauge.plans.ingest import LineStore
from tailgauge.plans.reporting import read_published
from tailgauge.plans.summaries import latency_summaries
from tailgauge.sources.published import get_current_run_dir
from tailgauge.streaming.metrics import HourlyMetricsStream
from tests.support import (
    request,
    read_table_rows,
    collect_tuples,
    valid_rows,
    write_parquet,
)


@pytest.fixture
def run(spark, small_tables, tmp_path):
    """Run a command with ``{data}`` set to the input directory and return its output directory."""

    def run_command(command: str) -> str:
        output = str(tmp_path / "output")
        assert (
            main([*command.format(data=small_tables).split(), "--output", output]) == 0
        )
        return output

    return run_command


def test_report_publishes_and_prints_dashboard(spark, small_tables, run, capsys):
    output = run("report --requests {data}/requests.parquet")

    count_df = read_published(spark, output)["valid_record_count"]
    assert collect_tuples(count_df) == [(len(valid_rows(small_tables)),)]
    assert "failure_rates_by_endpoint" in capsys.readouterr().out


def test_load_test_accepts_records_and_seed(spark, run):
    output = run("load-test --catalogues {data} --records 1000 --seed 7")

    assert collect_tuples(read_published(spark, output)["valid_record_count"]) == [
        (1000,)
    ]


def test_load_test_with_too_few_records_exits_with_status_1(tmp_path):
    args = f"-m tailgauge load-test --records 999 --catalogues . --output {tmp_path}".split()

    result = subprocess.run(
        [sys.executable, *args],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
    )

    assert result.returncode == 1
    assert "at least 1,000 records" in result.stderr


def test_generate_writes_request_log(spark, run):
    output = run(
        "generate --catalogues {data} --records 50 --end 2030-01-01T01:00 --hours 1"
    )

    timestamps = collect_tuples(spark.read.parquet(output), "timestamp")
    assert [f"{ts:%F %H}" for (ts,) in timestamps] == ["2030-01-01 00"] * 50


def test_generate_works_without_catalogues(spark, run):
    log = spark.read.parquet(run("generate --records 20000"))

    assert log.count() == 20_000
    assert (
        log.select("service_name", "endpoint", "region").distinct().count()
        == 10 * 3 * 5
    )


def test_validate_routes_every_row_to_valid_or_quarantine(spark, small_tables, run):
    run("validate --requests {data}/requests.parquet")
    output = get_current_run_dir(
        spark, run("validate --requests {data}/requests.parquet")
    )

    counts = [
        spark.read.parquet(f"{output}/{name}").count()
        for name in ("valid", "quarantine")
    ]
    assert sum(counts) == len(read_table_rows(small_tables, "requests")) and all(counts)


def test_ingest_stores_every_line(spark, small_tables, run):
    output = run("ingest --request-lines {data}/request_lines.parquet")

    lines = read_table_rows(small_tables, "request_lines")
    assert LineStore(spark, output).outcomes().count() == len(lines)


def test_correct_maintains_request_log_and_hourly_report(spark, run):
    command = "correct --request-changes {data}/request_changes.parquet"

    run(command + " --requests {data}/requests.parquet")
    output = run(command)

    store = RequestStore(spark, f"{output}/log")
    assert store.table.version() == 2
    assert not HourlyReport(spark, f"{output}/hourly", store).read().isEmpty()


def test_backfill_accepts_date_range(run, capsys):
    run(
        "backfill --requests {data}/requests.parquet --first-day 2025-02-04 --last-day 2025-02-05"
    )

    assert capsys.readouterr().out == "days built: 2025-02-04, 2025-02-05\n"


def test_summarize_is_idempotent(spark, small_tables, run):
    run("summarize --requests {data}/requests.parquet")
    output = run("summarize --requests {data}/requests.parquet")

    total_df = (
        latency_summaries(spark, f"{output}/latency").report().filter("grain = 'total'")
    )
    timestamped_rows = [row for row in valid_rows(small_tables) if row["timestamp"]]
    assert collect_tuples(total_df, "record_count") == [(len(timestamped_rows),)]


def test_stream_processes_existing_files(spark, run, tmp_path):
    write_parquet(tmp_path / "landing" / "first.parquet", [request()] * 3)

    output = run(f"stream hourly-metrics --requests {tmp_path}/landing")

    assert collect_tuples(
        HourlyMetricsStream(spark, output).read(), "request_count"
    ) == [(3,)]


def test_named_queries_can_be_listed_and_run(spark, run, capsys):
    assert main(["list"]) == 0
    assert "quality_audit" in capsys.readouterr().out
    assert spark.read.parquet(run("query quality_audit --data {data}")).count() == 10
    assert main(["query", "nonsense", "--data", "."]) == 1


def test_query_accepts_reference_time_only_when_supported(spark, run):
    output = run("query timestamp_spread --data {data} --moment 2031-06-15")

    assert {
        ts.year for (ts,) in collect_tuples(spark.read.parquet(output), "drawn_at")
    } == {2031}
    assert (
        main(["query", "quality_audit", "--data", ".", "--moment", "2031-06-15"]) == 1
    )
