"""Tests for batch job output, idempotency and recovery from interrupted runs."""

from datetime import date
from math import nan
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tailgauge.catalog import load_reference_sql
from tailgauge.plans import queries, reporting, summaries
from tailgauge.plans.backfill import DailyReportStore
from tailgauge.plans.corrections import HourlyReport, RequestStore
from tailgauge.plans.ingest import LineStore, quarantine_invalid
from tailgauge.reports.bundle import BUNDLE
from tailgauge.sources.published import get_current_run_dir
from tailgauge.sources.stored import NULL_PARTITION
from tailgauge.sources.tables import read_requests, read_table, read_valid_requests
from tailgauge.synthetic.traffic import TrafficPlan
from tests.support import (
    after,
    assert_same_rows,
    assert_proportion,
    failure,
    create_dataframe,
    group_rows,
    request,
    collect_rows,
    query_duckdb_rows,
    stopped_at_commit,
    read_table_rows,
    collect_tuples,
)


def run_sql_definition(data_dir: str, query) -> list[dict]:
    return query_duckdb_rows(data_dir, load_reference_sql(query))


def change(change_id: int, is_deleted: bool = False, **fields) -> dict:
    values = fields if is_deleted else request(**fields)
    return {
        "change_id": change_id,
        "changed_at": after(days=1),
        "is_deleted": is_deleted,
    } | values


def test_published_reports_preserve_row_and_column_order(spark, small_tables, tmp_path):
    reporting.publish_reports(read_requests(spark, small_tables), str(tmp_path))

    run_dir = Path(get_current_run_dir(spark, str(tmp_path)))
    for report in BUNDLE:
        files = sorted((run_dir / report.name).glob("*.parquet"))
        written_rows = [
            row
            for file in files
            for row in collect_tuples(spark.read.parquet(str(file)))
        ]
        assert written_rows == collect_tuples(
            report.of(read_valid_requests(spark, small_tables))
        )
        assert pq.read_schema(files[0]).names == [*report.keys, *report.measures]


def test_rerun_replaces_reports_only_on_success(spark, tmp_path):
    def publish(*requests):
        reporting.publish_reports(create_dataframe(spark, requests), str(tmp_path))

    def read_current_report():
        return collect_tuples(
            reporting.read_published(spark, str(tmp_path))["failure_rates_by_service"]
        )

    publish(request(), request(latency_ms=nan))
    with stopped_at_commit(1):
        publish(failure(), failure())
    assert read_current_report() == [("maps", 1, 0, 0.0)]

    publish(failure(service_name="mail"))
    assert read_current_report() == [("mail", 1, 1, 100.0)]


def test_load_test_reports_have_consistent_totals(spark, medium_tables):
    reports = group_rows(
        collect_rows(queries.load_test_run(spark, medium_tables)), "report"
    )
    record_count = len(read_table_rows(medium_tables, "requests"))

    assert set(reports) == {report.name for report in BUNDLE}
    assert len(reports["hourly_metrics"]) == 168
    for name in set(reports) - {"relevance_by_service"}:
        assert sum(row["row_count"] for row in reports[name]) == record_count
    failure_totals = {
        sum(row["failed_requests"] for row in reports[f"failure_rates_by_{key}"])
        for key in ("service", "endpoint")
    }
    assert len(failure_totals) == 1
    assert_proportion(failure_totals.pop(), record_count, 0.07)


def test_load_test_rejects_too_few_records(spark, small_tables, tmp_path):
    with pytest.raises(ValueError, match="1,000"):
        reporting.run_load_test(
            TrafficPlan.read(spark, small_tables), str(tmp_path), 999
        )


def test_quarantine_lists_all_failed_validation_rules(spark, tmp_path):
    requests = [
        request(request_id="fine", relevance_score=1.0, status_code=999),
        request(request_id="one", latency_ms=nan),
        request(
            request_id="all", latency_ms=None, relevance_score=1.1, status_code=None
        ),
    ]

    valid_df = quarantine_invalid(create_dataframe(spark, requests), str(tmp_path))

    quarantine_df = spark.read.parquet(
        f"{get_current_run_dir(spark, str(tmp_path))}/quarantine"
    )
    assert collect_tuples(valid_df, "request_id") == [("fine",)]
    assert dict(collect_tuples(quarantine_df, "request_id", "broken_rules")) == {
        "one": ["bad_latency"],
        "all": ["bad_latency", "bad_relevance", "missing_status"],
    }


def test_quarantined_lines_include_rejection_reason(spark, tmp_path):
    # Synthetic payloads; the first is deliberately truncated.
    payloads = [
        '{"latency_ms":1',
        '{"latency_ms":1}',
        '{"relevance_score":1,"status_code":200}',
    ]
    lines = [
        {"line_id": index, "payload": payload} for index, payload in enumerate(payloads)
    ]
    store = LineStore(spark, str(tmp_path))

    store.load(create_dataframe(spark, lines, "request_lines"))

    assert dict(collect_tuples(store.quarantine(), "line_id", "reason")) == {
        0: "malformed",
        1: "bad_relevance,missing_status",
        2: "bad_latency",
    }


def test_interrupted_and_overlapping_loads_are_idempotent(
    spark, awkward_tables, tmp_path
):
    lines_df = read_table(spark, awkward_tables, "request_lines")
    store = LineStore(spark, str(tmp_path))

    store.load(lines_df.filter("line_id < 500"))
    with stopped_at_commit(1):
        store.load(lines_df)
    for batch_df in (lines_df.filter("line_id >= 300"), lines_df, lines_df.limit(0)):
        store.load(batch_df)

    expected = run_sql_definition(awkward_tables, queries.ingest_request_lines)
    payloads = dict(collect_tuples(lines_df, "line_id", "payload"))
    rejected = [row for row in expected if row["outcome"] != "loaded"]
    assert_same_rows(collect_rows(store.outcomes()), expected)
    assert store.requests().count() == len(expected) - len(rejected)
    assert sorted(
        collect_tuples(store.quarantine(), "line_id", "payload", "outcome")
    ) == sorted(
        (row["line_id"], payloads[row["line_id"]], row["outcome"]) for row in rejected
    )
    assert {"2025-02-06", NULL_PARTITION, "quarantine"} <= set(store.table.partitions())


def open_request_store(
    spark, location: Path, requests_df, copy_source: bool
) -> RequestStore:
    store = RequestStore(
        spark, str(location), over=None if copy_source else requests_df
    )
    if copy_source:
        store.create(requests_df)
    return store


@pytest.mark.parametrize("copied", [True, False])
def test_corrections_handle_out_of_order_replayed_and_interrupted_batches(
    spark, awkward_tables, tmp_path, copied
):
    changes = read_table_rows(awkward_tables, "request_changes")
    Random(4).shuffle(changes)
    first_df, second_df, third_df = (
        create_dataframe(spark, changes[n::3], "request_changes") for n in range(3)
    )
    requests_df = read_requests(spark, awkward_tables)
    store = open_request_store(spark, tmp_path / "log", requests_df, copied)
    report = HourlyReport(spark, str(tmp_path / "report"), store)

    def apply_batches(*batches):
        open_request_store(spark, tmp_path / "log", requests_df, copied)
        for batch_df in batches:
            store.apply(batch_df)
            report.refresh()

    apply_batches(first_df)
    for commit in (1, 2):
        with stopped_at_commit(commit):
            apply_batches(second_df)
    apply_batches(third_df)
    version = store.table.version()
    apply_batches(second_df, first_df)

    assert store.table.version() == version
    assert_same_rows(
        collect_rows(store.read()),
        run_sql_definition(awkward_tables, queries.merge_request_changes),
    )
    assert_same_rows(
        collect_rows(report.read()),
        run_sql_definition(awkward_tables, queries.hourly_metrics_refresh),
    )


@pytest.mark.parametrize("copied", [True, False])
def test_corrections_rewrite_only_affected_partitions(spark, tmp_path, copied):
    hours = {"moved": 1, "withdrawn": 2, "same-day": 3, "other-day": 100}
    requests = [
        request(request_id=name, timestamp=after(hours=h)) for name, h in hours.items()
    ]
    store = open_request_store(
        spark, tmp_path / "log", create_dataframe(spark, requests), copied
    )
    report = HourlyReport(spark, str(tmp_path / "report"), store)
    report.refresh()
    unaffected_dirs = store.table.live_folders(["2025-02-07"])
    report_files = set((tmp_path / "report").rglob("*.parquet"))

    update = change(1, request_id="moved", timestamp=after(hours=5))
    store.apply(
        create_dataframe(
            spark, [update, change(9, True, request_id="withdrawn")], "request_changes"
        )
    )
    store.apply(
        create_dataframe(spark, [change(8, request_id="withdrawn")], "request_changes")
    )
    report.refresh()

    new_files = map(str, set((tmp_path / "report").rglob("*.parquet")) - report_files)
    assert sorted(collect_tuples(spark.read.parquet(*new_files), "hour")) == [
        (after(hours=hour),) for hour in (1, 2, 5)
    ]
    assert collect_tuples(report.read(), "hour") == [
        (after(hours=hour),) for hour in (3, 5, 100)
    ]
    assert store.table.live_folders(["2025-02-07"]) == unaffected_dirs


def test_deleting_source_row_preserves_earlier_corrections_in_same_hour(
    spark, tmp_path
):
    store = RequestStore(
        spark, str(tmp_path / "log"), over=create_dataframe(spark, [request()])
    )
    report = HourlyReport(spark, str(tmp_path / "report"), store)

    for change_row in (change(1, request_id="late"), change(2, True, request_id="r")):
        store.apply(create_dataframe(spark, [change_row], "request_changes"))
        report.refresh()

    assert collect_tuples(report.read(), "hour", "request_count") == [(after(), 1)]


def test_deleting_unknown_request_leaves_report_unchanged(spark, tmp_path):
    store = RequestStore(
        spark, str(tmp_path / "log"), over=create_dataframe(spark, [request()])
    )
    report = HourlyReport(spark, str(tmp_path / "report"), store)
    report.refresh()

    store.apply(
        create_dataframe(
            spark, [change(1, True, request_id="unknown")], "request_changes"
        )
    )
    report.refresh()

    assert collect_tuples(report.read(), "hour", "request_count") == [(after(), 1)]


def test_backfill_resumes_after_interruption(spark, small_tables, tmp_path):
    requests_df = read_requests(spark, small_tables)
    store = DailyReportStore(spark, str(tmp_path))

    with stopped_at_commit(2):
        store.backfill(requests_df, days_per_commit=3)
    committed_days = store.complete_days()
    resumed_days = store.backfill(requests_df, days_per_commit=3)

    assert (
        len(committed_days) == 3
        and committed_days + resumed_days == store.complete_days()
    )
    assert store.backfill(requests_df) == []
    assert_same_rows(
        collect_rows(store.read()),
        run_sql_definition(small_tables, queries.daily_report_backfill),
    )


def test_rebuild_leaves_partitions_outside_date_range_unchanged(spark, tmp_path):
    store = DailyReportStore(spark, str(tmp_path))
    store.backfill(
        create_dataframe(
            spark, [request(timestamp=after(days=day)) for day in range(4)]
        )
    )
    unaffected_dirs = store.table.live_folders(["2025-02-03", "2025-02-06"])
    corrected_df = create_dataframe(
        spark, [failure(timestamp=after(days=day)) for day in (0, 1, 3)]
    )

    store.backfill(corrected_df, date(2025, 2, 4), date(2025, 2, 5), rebuild=True)

    assert sorted(collect_tuples(store.read(), "utc_day", "failed_requests")) == [
        (date(2025, 2, 3), 0),
        (date(2025, 2, 4), 1),
        (date(2025, 2, 6), 0),
    ]
    assert store.table.live_folders(["2025-02-03", "2025-02-06"]) == unaffected_dirs


@pytest.mark.parametrize(
    "open_store", [summaries.user_summaries, summaries.latency_summaries]
)
def test_incremental_summaries_match_full_load(
    spark, small_tables, tmp_path, open_store
):
    requests_df = read_valid_requests(spark, small_tables)
    full_store = open_store(spark, str(tmp_path / "a"))
    incremental_store = open_store(spark, str(tmp_path / "b"))
    is_fast = F.col("latency_ms") < 30

    full_store.add(requests_df, "all")
    for batch_id, condition in (
        ("fast", is_fast),
        ("slow", ~is_fast),
        ("fast", is_fast),
    ):
        incremental_store.add(requests_df.filter(condition), batch_id)

    assert_same_rows(
        collect_rows(incremental_store.report()), collect_rows(full_store.report())
    )
