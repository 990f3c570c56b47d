"""End-to-end runs of the batch jobs over a directory of tables.

Each job writes to a new scratch directory and returns its stored output.
"""

from pyspark.sql import DataFrame, SparkSession

from tailgauge.periods import EXPIRY_CUTOFFS
from tailgauge.plans import (
    backfill,
    consolidation,
    corrections,
    ingest,
    reporting,
    retention,
    summaries,
)
from tailgauge.reports.bundle import union_reports
from tailgauge.sources.files import create_scratch_dir
from tailgauge.sources.replay import split_into_time_ranges
from tailgauge.sources.tables import read_requests, read_table, read_valid_requests
from tailgauge.synthetic.traffic import TrafficPlan


def all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reporting job and return the valid row count and all seven reports in one table."""
    output_dir = create_scratch_dir(spark, "reports")
    return union_reports(
        reporting.publish_reports(read_requests(spark, data_dir), output_dir)
    )


def load_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reporting job on a synthetic log sized to match the real one."""
    num_records = max(read_requests(spark, data_dir).count(), reporting.MIN_RECORDS)
    plan = TrafficPlan.read(spark, data_dir)
    output_dir = create_scratch_dir(spark, "load-test")
    return union_reports(reporting.run_load_test(plan, output_dir, num_records))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid requests and return the valid ones."""
    output_dir = create_scratch_dir(spark, "validation")
    return ingest.quarantine_invalid(read_requests(spark, data_dir), output_dir)


def ingest_request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw JSON lines and return each with its outcome: loaded, invalid or malformed."""
    store = ingest.LineStore(spark, create_scratch_dir(spark, "lines"))
    store.load(read_table(spark, data_dir, "request_lines"))
    return store.outcomes()


def merge_request_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving requests, updates and deletes into the stored log and return it."""
    store = corrections.RequestStore(spark, create_scratch_dir(spark, "log"))
    store.create(read_requests(spark, data_dir))
    store.apply(read_table(spark, data_dir, "request_changes"))
    return store.read()


def hourly_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored hourly report after each of two change batches and return it."""
    requests = read_requests(spark, data_dir)
    store = corrections.RequestStore(
        spark, create_scratch_dir(spark, "corrections"), over=requests
    )
    report = corrections.HourlyReport(spark, create_scratch_dir(spark, "hourly"), store)
    report.refresh()
    for changes in split_into_time_ranges(
        read_table(spark, data_dir, "request_changes"), "changed_at", 2
    ):
        store.apply(changes)
        report.refresh()
    return report.read()


def consolidate_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log, raw lines, changes and proxy log into one row per request, with its source."""
    table_names = ("requests", "request_lines", "request_changes", "proxy_log")
    sources = (read_table(spark, data_dir, name) for name in table_names)
    return consolidation.consolidate(
        *sources, create_scratch_dir(spark, "consolidated")
    )


def expire_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace expired partitions with summaries and return all-time metrics per service."""
    log = retention.ExpiringLog(spark, create_scratch_dir(spark, "expiring"))
    log.create(read_requests(spark, data_dir))
    for cutoff in EXPIRY_CUTOFFS:
        log.expire(cutoff.date())
    return log.report()


def daily_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the per-service reports for every day in the log."""
    store = backfill.DailyReportStore(spark, create_scratch_dir(spark, "daily"))
    store.backfill(read_requests(spark, data_dir))
    return store.read()


def distinct_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored daily sketches into approximate distinct users by service and day."""
    store = summaries.user_summaries(spark, create_scratch_dir(spark, "user-summaries"))
    store.add(read_requests(spark, data_dir), delivery="history")
    return store.report()


def latency_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored hourly histograms into daily and overall latency percentiles."""
    store = summaries.latency_summaries(
        spark, create_scratch_dir(spark, "latency-summaries")
    )
    store.add(read_valid_requests(spark, data_dir), delivery="history")
    return store.report()
