"""Tests for the analyses, using small synthetic logs with hand-computed expected results."""

from math import sqrt

import pytest

from tailgauge.latency.distribution import apdex
from tailgauge.latency.tail import detect_timeouts
from tailgauge.quality.delivery import find_collector_stalls, profile_payload_keys
from tailgauge.quality.restatement import compute_correction_impact
from tailgauge.reliability import queries
from tailgauge.reliability.capacity import compute_latency_under_load
from tailgauge.reliability.outages import compute_availability
from tailgauge.reliability.targets import find_burn_rate_alerts
from tailgauge.users.flow import failure_abandonment, service_flow
from tests.support import (
    after,
    failure,
    create_dataframe,
    request,
    collect_tuples,
    write_tables,
)


def test_apdex_scores_tolerating_requests_as_half_and_failures_as_zero(spark):
    rows = [request(latency_ms=ms) for ms in (1.0, 100.0, 100.5, 400.0, 400.5)] + [
        failure()
    ] * 3

    assert collect_tuples(apdex(create_dataframe(spark, rows))) == [
        ("maps", after().date(), 8, 2, 2, 3 / 8)
    ]


def test_traffic_gap_counts_as_outage_only_for_high_traffic_services(spark):
    def make_requests(name: str, minutes, row_factory=request) -> list[dict]:
        return [
            row_factory(service_name=name, timestamp=after(minutes=minute))
            for minute in minutes
        ]

    rows = make_requests("dies", range(720)) + make_requests(
        "quiet", range(0, 1440, 300)
    )
    rows += make_requests("flaky", [*range(60), *range(90, 600), *range(735, 1440)])
    rows += make_requests("flaky", [*range(60, 90), *range(720, 735)], failure)
    rows += make_requests(
        "flaky", [-29_000_000]
    )  # A bad 1969 timestamp adds only one 15-minute bucket.

    assert sorted(
        collect_tuples(compute_availability(create_dataframe(spark, rows)))
    ) == [
        ("dies", 1440, 50, 1, 720, 720, 720),
        ("flaky", 1455, pytest.approx(100 * 1290 / 1455), 2, 135, 82.5, 645),
        ("quiet", 1440, 100, 0, None, None, None),
    ]


def test_four_hour_traffic_gap_in_large_log_counts_as_outage(spark, large_tables):
    availability_df = queries.service_availability(spark, large_tables)

    longest_outages = dict(
        collect_tuples(availability_df, "service_name", "longest_outage_minutes")
    )

    assert 225 <= longest_outages["parcel-tracer"] <= 270


def test_burn_rate_alert_fires_only_when_six_hour_window_also_breaches(spark):
    hourly_failures = [0, 0, 0, 0, 0, 5, 0, 0, 0, 0, 0, 6, 6, 3, 1]
    rows = [
        (failure if i < failure_count else request)(timestamp=after(hours=hour))
        for hour, failure_count in enumerate(hourly_failures)
        for i in range(10)
    ]
    target = {
        "target_id": 1,
        "service_name": "maps",
        "valid_from": after(),
        "max_failure_pct": 10,
    }

    alerts_df = find_burn_rate_alerts(
        create_dataframe(spark, rows),
        create_dataframe(spark, [target], "service_targets"),
    )

    assert collect_tuples(alerts_df) == [
        ("maps", after(hours=12), after(hours=14), 20, 6, 2.5)
    ]


def test_growth_factor_is_sqrt_two_when_latency_scales_with_sqrt_of_load(spark):
    rows = [
        request(service_name=name, timestamp=after(hours=hour), latency_ms=latency)
        for hour, volume in enumerate([5, 10, 20] * 4)
        for name, latency in [("tight", sqrt(volume)), ("roomy", 7.0)] * volume
    ]

    assert sorted(
        collect_tuples(compute_latency_under_load(create_dataframe(spark, rows)))
    ) == [
        ("roomy", 12, 5, 20, pytest.approx(1)),
        ("tight", 12, 5, 20, pytest.approx(sqrt(2))),
    ]


def test_misspelled_or_blank_region_is_not_a_failover_target(spark, tmp_path):
    calls = (
        [("north", 0)] * 4
        + [("NORTH ", 0)] * 2
        + [("south", 0)] * 2
        + [("south", 20)] * 4
    )
    rows = [
        request(region=name, timestamp=after(minutes=m))
        for name, m in [*calls, ("", 0)]
    ]
    data_dir = write_tables(
        tmp_path, requests=rows, deploy_regions=[{"region": "north"}]
    )

    assert sorted(
        collect_tuples(queries.region_failover_headroom(spark, data_dir))
    ) == [
        ("maps", "north", 6, 8, 4, 2),
        ("maps", "south", 4, 8, 6, 8 / 6),
    ]


@pytest.fixture(scope="module")
def visits(spark):
    """Return requests from six maps users: four succeed (one drops off), two fail (both drop off)."""
    rows = [request(user_id=user, timestamp=after(minutes=25)) for user in "aabcd"]
    rows += [failure(user_id=user, timestamp=after(minutes=25)) for user in "ef"]
    for user, minute in {"a": 26, "b": 33, "c": 55, "e": 56}.items():
        rows.append(
            request(user_id=user, service_name="pay", timestamp=after(minutes=minute))
        )
    return create_dataframe(spark, rows)


def test_transitions_cross_time_blocks_but_not_session_gaps(visits):
    assert set(collect_tuples(service_flow(visits))) == {
        ("maps", False, "pay", 3, 13 * 60, 0.75),
        ("maps", False, None, 1, None, 0.25),
        ("maps", True, None, 2, None, 1),
        ("pay", False, None, 4, None, 1),
    }


def test_lost_visits_count_exits_above_baseline_rate(visits):
    assert sorted(collect_tuples(failure_abandonment(visits))) == [
        ("maps", 2, 100, 25, 1.5),
        ("pay", 0, None, 100, 0),
    ]


def test_payload_profile_reports_renamed_keys_and_unparseable_values(spark):
    payloads = [
        '{"latency_ms": 5}',
        '{"latency_ms": "slow"}',
        '{"took": 5}',
        '{"cut": ',
    ]
    lines = [
        {"received_at": after(hours=n), "payload": text}
        for n, text in enumerate(payloads)
    ]

    assert sorted(
        collect_tuples(
            profile_payload_keys(create_dataframe(spark, lines, "request_lines"))
        )
    ) == [
        ("latency_ms", True, 2, 1, after(), after(hours=1)),
        ("took", False, 1, 0, after(hours=2), after(hours=2)),
    ]


def test_detects_timeout_only_when_failures_cluster_at_one_latency(spark):
    latencies = [3000.0] * 4 + [2900.0] + [20.0] * 3 + [21.0, 22.0, 23.0] + [500.0] * 2
    rows = [failure(latency_ms=ms) for ms in latencies] + [request(latency_ms=64.0)] * 9

    assert collect_tuples(detect_timeouts(create_dataframe(spark, rows))) == [
        ("maps", 3000, 4, 4 / 13)
    ]


def test_detects_stalls_when_collectors_pause_start_late_or_stop(spark):
    hours = {
        "steady": range(25),
        "dies": range(7),
        "late": range(3, 25),
        "pauses": [0, 1, 23, 24],
    }
    lines = [
        {"collector": c, "received_at": after(hours=h)} for c in hours for h in hours[c]
    ]

    assert sorted(
        collect_tuples(
            find_collector_stalls(create_dataframe(spark, lines, "request_lines"))
        )
    ) == [
        ("dies", after(hours=6), after(hours=24), 18 * 3600),
        ("late", after(), after(hours=3), 3 * 3600),
        ("pauses", after(hours=1), after(hours=23), 22 * 3600),
    ]


def test_correction_impact_of_delete_and_cross_day_update(spark):
    rows = [failure(request_id="gone", latency_ms=40.0), request(request_id="moved")]
    rows += [
        request(request_id=None),
        request(request_id="far", timestamp=after(days=3)),
    ]
    changes = [
        {"change_id": 1, "is_deleted": False} | request(request_id="gone"),
        {"change_id": 2, "is_deleted": True, "request_id": "gone"},
        {"change_id": 3, "is_deleted": False}
        | failure(request_id="moved", timestamp=after(days=1)),
    ]

    impact_df = compute_correction_impact(
        create_dataframe(spark, rows),
        create_dataframe(spark, changes, "request_changes"),
    )

    assert sorted(collect_tuples(impact_df)) == [
        ("maps", after().date(), 2, 0, 3, 100 / 3, 20, 1, 0, 10),
        ("maps", after(days=1).date(), 0, 1, 0, None, None, 1, 100, 10),
    ]
