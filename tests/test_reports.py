"""Tests for the standard reports, using a small log with hand-computed expected results."""

import pytest

from tailgauge.reports import bundle, rollups, standard
from tailgauge.sources.tables import read_valid_requests
from tests.support import (
    after,
    assert_same_rows,
    assert_proportion,
    failure,
    create_dataframe,
    group_rows,
    request,
    collect_rows,
    collect_tuples,
    valid_rows,
)

# Eight requests as (hour, service, endpoint, latency, status, relevance, region).
SAMPLE_REQUESTS = [
    (0, "svc-a", "/api", 10.0, 200, 0.8, "us-east-1"),
    (0, "svc-a", "/api", 20.0, 200, 0.6, "us-east-1"),
    (0, "svc-a", "/api", 30.0, 500, 0.4, "us-east-1"),
    (1, "svc-a", "/health", 5.0, 200, 0.9, "us-west-2"),
    (1, "svc-b", "/data", 100.0, 200, 0.7, "us-west-2"),
    (1, "svc-b", "/data", 200.0, 502, 0.3, "eu-west-1"),
    (2, "svc-b", "/data", 150.0, 200, 0.5, "eu-west-1"),
    (2, "svc-b", "/status", 50.0, 404, 0.2, "ap-south-1"),
]

EXPECTED_RESULTS = {
    standard.VALID_RECORD_COUNT: [(8,)],
    standard.OVERALL_LATENCY: [(8, 70.63, 30.0, 200.0, 200.0, 5.0, 200.0)],
    standard.PER_SERVICE_LATENCY: [
        ("svc-a", 4, 16.25, 10.0, 30.0, 30.0),
        ("svc-b", 4, 125.0, 100.0, 200.0, 200.0),
    ],
    standard.FAILURE_RATES_BY_SERVICE: [("svc-b", 4, 2, 50.0), ("svc-a", 4, 1, 25.0)],
    standard.FAILURE_RATES_BY_ENDPOINT: [
        ("svc-a", "/api", 3, 1, 33.33),
        ("svc-a", "/health", 1, 0, 0.0),
        ("svc-b", "/data", 3, 1, 33.33),
        ("svc-b", "/status", 1, 1, 100.0),
    ],
    standard.RELEVANCE_BY_SERVICE: [
        ("svc-a", 0.675, 0.6, 0.2217, 0.4, 0.9),
        ("svc-b", 0.425, 0.3, 0.2217, 0.2, 0.7),
    ],
    standard.HOURLY_METRICS: [
        (after(hours=0), 3, 20.0, 30.0, 33.33, 0.6),
        (after(hours=1), 3, 101.67, 200.0, 33.33, 0.6333),
        (after(hours=2), 2, 100.0, 150.0, 50.0, 0.35),
    ],
    standard.REGION_METRICS: [
        ("ap-south-1", 1, 50.0, 50.0, 50.0, 100.0),
        ("eu-west-1", 2, 175.0, 200.0, 200.0, 50.0),
        ("us-east-1", 3, 20.0, 30.0, 30.0, 33.33),
        ("us-west-2", 2, 52.5, 100.0, 100.0, 0.0),
    ],
    standard.STATUS_CLASS_BREAKDOWN: [
        ("svc-a", 4, 0, 1, 0.0, 25.0),
        ("svc-b", 4, 1, 1, 25.0, 25.0),
    ],
}


@pytest.fixture(scope="module")
def known(spark):
    columns = (
        "service_name",
        "endpoint",
        "latency_ms",
        "status_code",
        "relevance_score",
        "region",
    )
    rows = [
        request(timestamp=after(hours=hour), **dict(zip(columns, values)))
        for hour, *values in SAMPLE_REQUESTS
    ]
    return create_dataframe(
        spark, [row | {"is_success": row["status_code"] < 400} for row in rows]
    )


@pytest.mark.parametrize("report", EXPECTED_RESULTS, ids=lambda report: report.name)
def test_report_returns_expected_rows_in_order(known, report):
    assert collect_tuples(report.of(known)) == EXPECTED_RESULTS[report]


def test_bundle_matches_individual_reports(known):
    reports = bundle.build_reports(known)

    assert {
        report: collect_tuples(report_df) for report, report_df in reports.items()
    } == {report: EXPECTED_RESULTS[report] for report in bundle.BUNDLE}


def test_bundle_returns_only_global_aggregates_for_empty_log(spark):
    union_df = bundle.union_reports(bundle.build_reports(create_dataframe(spark, [])))

    assert collect_tuples(union_df, "report", "row_count", "p50_latency_ms") == [
        ("valid_record_count", 0, None),
        ("overall_latency", 0, None),
    ]


def test_unioned_report_counts_sum_to_valid_row_count(spark, awkward_tables):
    union_df = bundle.union_reports(
        bundle.build_reports(read_valid_requests(spark, awkward_tables))
    )
    reports = group_rows(collect_rows(union_df), "report")
    del reports["relevance_by_service"]

    totals = [sum(row["row_count"] for row in rows) for rows in reports.values()]
    assert totals == [len(valid_rows(awkward_tables))] * 7


def test_dashboard_extract_contains_top_rows_of_each_report(spark, medium_tables):
    reports = bundle.build_reports(read_valid_requests(spark, medium_tables))
    dashboard = group_rows(
        collect_rows(bundle.build_dashboard_extract(reports).orderBy("place")), "report"
    )

    assert [len(dashboard[report.name]) for report in reports] == [
        1,
        1,
        20,
        20,
        50,
        20,
        24,
        15,
    ]
    for report, report_df in reports.items():
        actual_keys = [
            tuple(row[key] for key in report.keys) for row in dashboard[report.name]
        ]
        assert (
            actual_keys
            == [row[: len(report.keys)] for row in collect_tuples(report_df)][
                : len(actual_keys)
            ]
        )


def test_failure_rates_span_0_to_100_and_ties_sort_by_name(spark):
    rows = [
        request(service_name="fine"),
        request(service_name="unflagged", is_success=None, status_code=500),
        failure(service_name="down"),
        failure(service_name=None),
    ]

    assert collect_tuples(
        standard.FAILURE_RATES_BY_SERVICE.of(create_dataframe(spark, rows))
    ) == [
        (None, 1, 1, 100.0),
        ("down", 1, 1, 100.0),
        ("fine", 1, 0, 0.0),
        ("unflagged", 1, 0, 0.0),
    ]


def test_means_round_half_up(spark):
    rows = [
        request(service_name=f"{hundredths:05}", latency_ms=(hundredths + offset) / 100)
        for hundredths in range(1000, 1400)
        for offset in (0, 1)
    ]

    means = collect_tuples(
        standard.PER_SERVICE_LATENCY.of(create_dataframe(spark, rows)),
        "mean_latency_ms",
    )
    assert means == [((hundredths + 1) / 100,) for hundredths in range(1000, 1400)]


def test_sample_keeps_failed_slow_and_null_id_requests_and_downsamples_rest(
    spark, medium_tables
):
    def is_always_retained(row):
        return (
            row["is_success"] is False
            or row["latency_ms"] >= 1000
            or row["request_id"] is None
        )

    rows = valid_rows(medium_tables)
    requests_df = read_valid_requests(spark, medium_tables)
    sample = collect_rows(rollups.failure_keeping_sample(requests_df))
    sampled_ids = {row["request_id"] for row in sample if row["sample_weight"] == 20}

    expected = [
        row | {"sample_weight": 1 if is_always_retained(row) else 20}
        for row in rows
        if is_always_retained(row) or row["request_id"] in sampled_ids
    ]
    assert_same_rows(sample, expected)
    assert_same_rows(
        collect_rows(rollups.failure_keeping_sample(requests_df.repartition(5))),
        expected,
    )
    assert_proportion(
        len(sampled_ids),
        len({row["request_id"] for row in rows if not is_always_retained(row)}),
        0.05,
    )
