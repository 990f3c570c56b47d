"""Reporting job for real or synthetic logs. A rerun replaces all reports atomically."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tailgauge.functions.draws import DEFAULT_SEED
from tailgauge.functions.validity import is_valid
from tailgauge.periods import WEEK_END
from tailgauge.reports.bundle import BUNDLE, build_reports, build_dashboard_extract
from tailgauge.reports.standard import Report
from tailgauge.sources.published import get_current_run_dir, publish
from tailgauge.synthetic.traffic import TrafficPlan, generate_requests

DASHBOARD = "dashboard"

DEFAULT_RECORDS = 1_000_000
MIN_RECORDS = 1_000


def publish_reports(requests: DataFrame, output_dir: str) -> dict[Report, DataFrame]:
    """Validate a log, then publish its valid count, the seven reports and the dashboard extract."""
    reports = build_reports(requests.filter(is_valid()))
    tables = {report.name: df for report, df in reports.items()}
    tables[DASHBOARD] = build_dashboard_extract(reports)
    published_tables = publish(requests.sparkSession, output_dir, tables)
    return {report: published_tables[report.name] for report in reports}


def run_load_test(
    plan: TrafficPlan,
    output_dir: str,
    num_records: int = DEFAULT_RECORDS,
    seed: int = DEFAULT_SEED,
    end: datetime = WEEK_END,
) -> dict[Report, DataFrame]:
    """Generate a synthetic log for the week before ``end`` and publish its reports."""
    if num_records < MIN_RECORDS:
        raise ValueError(
            f"a load test needs at least {MIN_RECORDS:,} records, not {num_records:,}"
        )
    return publish_reports(
        generate_requests(plan, num_records, end, seed=seed), output_dir
    )


def read_published(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read the current run's sorted reports and its dashboard extract, keyed by name."""
    run_dir = get_current_run_dir(spark, output_dir)
    tables = {
        r.name: r.arrange(spark.read.parquet(f"{run_dir}/{r.name}")) for r in BUNDLE
    }
    return tables | {DASHBOARD: spark.read.parquet(f"{run_dir}/{DASHBOARD}")}
