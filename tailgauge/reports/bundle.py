"""Build several reports from the same requests and combine them for a dashboard."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.clock import utc_hour
from tailgauge.operators.summary import Keys, Measures, summarize_groupings
from tailgauge.reports import standard
from tailgauge.reports.standard import COUNT_COLUMNS, MEASURES, Report, get_measures

BUNDLE = (
    standard.VALID_RECORD_COUNT,
    standard.OVERALL_LATENCY,
    standard.PER_SERVICE_LATENCY,
    standard.FAILURE_RATES_BY_SERVICE,
    standard.FAILURE_RATES_BY_ENDPOINT,
    standard.RELEVANCE_BY_SERVICE,
    standard.HOURLY_METRICS,
    standard.REGION_METRICS,
)

_LEADING_COLUMNS = ("report", "service_name", "endpoint", "region", "hour", "row_count")


def build_reports(
    requests: DataFrame, reports: Sequence[Report] = BUNDLE
) -> dict[Report, DataFrame]:
    """Eagerly compute the given reports from two shared scans.

    The raw log is neither cached nor shuffled: the scans read only the required columns, and only
    aggregates are retained.
    """
    groupings: dict[Keys, Measures] = defaultdict(dict)
    for report in reports:
        groupings[report.keys] |= get_measures(report.measures)
    summaries = summarize_groupings(requests.withColumn("hour", utc_hour()), groupings)
    return {report: report.arrange(summaries[report.keys]) for report in reports}


def union_reports(reports: Mapping[Report, DataFrame]) -> DataFrame:
    """Union all reports into one DataFrame, with ``report`` identifying the source of each row.

    Each report's request count column is renamed to ``row_count``. Columns missing from a report
    are null.
    """
    labelled_dfs = [
        df.withColumnsRenamed(dict.fromkeys(COUNT_COLUMNS, "row_count")).withColumn(
            "report", F.lit(report.name)
        )
        for report, df in reports.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
    known_columns = [
        name for name in (*_LEADING_COLUMNS, *MEASURES) if name in combined.columns
    ]
    return combined.select(*dict.fromkeys([*known_columns, *combined.columns]))


def build_dashboard_extract(reports: Mapping[Report, DataFrame]) -> DataFrame:
    """Combine the top rows of each report, with their rank within the report in ``place``."""
    top_rows = union_reports(
        {r: r.arrange(df).limit(r.dashboard_rows) for r, df in reports.items()}
    )
    sort_keys = [
        key
        for report in reports
        for key in report.order(F.col("report") == report.name)
    ]
    rank = F.row_number().over(
        Window.partitionBy("report").orderBy("report", *sort_keys)
    )
    return top_rows.select(
        "report", rank.alias("place"), *top_rows.drop("report").columns
    )
