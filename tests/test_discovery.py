"""Tests for root cause analysis and route template learning on logs with known ground truth."""

from random import Random
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from tailgauge.functions.text import route_of
from tailgauge.models.templates import learn_templates, build_template_report
from tailgauge.reliability.root_causes import find_root_causes
from tailgauge.sources.tables import read_valid_requests
from tests.support import (
    after,
    create_dataframe,
    group_rows,
    request,
    collect_rows,
    collect_tuples,
)

ROOT_CAUSE_COLUMNS = ("dimensions", "service_name", "route", "region", "user_id")


def generate_baseline_traffic(rng: Random) -> list[dict]:
    """Generate three days of incident-free requests; one route has a high baseline failure rate."""
    requests = []
    for minute in range(3 * 24 * 60):
        for _ in range(10):
            endpoint = rng.choice(["/list", f"/item/{rng.randrange(999)}", "/flaky"])
            requests.append(
                request(
                    timestamp=after(minutes=minute),
                    service_name=rng.choice(["maps", "mail", "pay"]),
                    endpoint=endpoint,
                    region=rng.choice(["north", "south", None]),
                    user_id=f"user_{rng.randrange(40)}",
                    is_success=rng.random() > (0.2 if endpoint == "/flaky" else 0.02),
                    latency_ms=rng.lognormvariate(3, 0.4),
                )
            )
    return requests


def test_baseline_traffic_has_no_spikes(spark):
    assert find_root_causes(
        create_dataframe(spark, generate_baseline_traffic(Random(8)))
    ).isEmpty()


def test_finds_root_causes_of_injected_incidents(spark):
    rng = Random(9)
    requests = generate_baseline_traffic(rng)
    for row in requests:
        hour = (row["timestamp"] - after()).total_seconds() // 3600
        is_pay_item = row["service_name"] == "pay" and row["endpoint"].startswith(
            "/item"
        )
        is_mail_north = (row["service_name"], row["region"]) == ("mail", "north")
        if hour in (10, 11) and (is_pay_item or is_mail_north and rng.random() < 0.7):
            row["is_success"] = False
        if hour == 30 and row["region"] is None:
            row["latency_ms"] *= 20
    requests += [
        row | {"timestamp": after(hours=50), "user_id": "crawler", "is_success": False}
        for row in requests[:300]
    ]

    causes_df = find_root_causes(create_dataframe(spark, requests)).orderBy(
        "started_at", "place"
    )

    assert collect_tuples(causes_df, "symptom", "started_at", "ended_at", "place") == [
        ("failures", after(hours=10), after(hours=12), 1),
        ("failures", after(hours=10), after(hours=12), 2),
        ("latency", after(hours=30), after(hours=31), 1),
        ("failures", after(hours=50), after(hours=51), 1),
    ]
    assert collect_tuples(causes_df, *ROOT_CAUSE_COLUMNS) == [
        ("service_name,route", "pay", "/item/{id}", None, None),
        ("service_name,region", "mail", None, "north", None),
        ("region", None, None, None, None),
        ("user_id", None, None, None, "crawler"),
    ]
    assert collect_tuples(causes_df, "request_count", "bad_requests")[-1] == (300, 300)


def test_consecutive_unrelated_outages_are_separate_spikes(spark):
    requests = [
        request(
            timestamp=after(minutes=minute),
            service_name=f"service-{n}",
            region=f"region-{n}",
            user_id=f"user_{minute % 60}",
            is_success=minute // 120 != 10 + n,
        )
        for minute in range(3 * 24 * 60)
        for n in range(5)
    ]

    causes_df = find_root_causes(create_dataframe(spark, requests))

    assert sorted(
        collect_tuples(causes_df, "spike_no", "started_at", "ended_at", "service_name")
    ) == [
        (n + 1, after(hours=20 + 2 * n), after(hours=22 + 2 * n), f"service-{n}")
        for n in range(5)
    ]


def test_reports_all_significant_causes_of_a_spike(spark):
    """For one hour, five of twelve routes fail every request and the others fail once each."""
    requests = [
        request(
            timestamp=after(hours=hour),
            endpoint=f"/route-{chr(97 + route)}",
            user_id=f"user_{call}_{route}",
            is_success=hour != 30 or not (route < 5 or call == 0),
        )
        for hour in range(48)
        for route in range(12)
        for call in range(10)
    ]
    requests += [
        request(
            timestamp=after(hours=hour), user_id=f"user_{call}", is_success=call >= 30
        )
        for hour in range(48)
        for call in range(600)
    ]

    causes = collect_rows(find_root_causes(create_dataframe(spark, requests)))

    assert sorted(cause["route"] for cause in causes) == [
        f"/route-{letter}" for letter in "abcde"
    ]
    assert sum(cause["explained_share"] for cause in causes) == pytest.approx(
        0.89, abs=0.02
    )


def test_reports_fourth_service_of_recorded_incident(spark, large_tables):
    causes = collect_rows(find_root_causes(read_valid_requests(spark, large_tables)))

    assert "wish-locker" in {cause["service_name"] for cause in causes}
    for spike_causes in group_rows(causes, "spike_no").values():
        assert 0 < sum(cause["explained_share"] for cause in spike_causes) <= 1 + 1e-9


@pytest.mark.parametrize("strays", [4, 400])
def test_rare_paths_are_parameterized_without_merging_frequent_routes(spark, strays):
    rng = Random(11)
    words = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(12 + strays)]
    requests = [request(endpoint=f"/{word}") for word in words[:12] * 500 + words[12:]]

    report_df = build_template_report(create_dataframe(spark, requests))

    assert dict(collect_tuples(report_df, "route_template", "request_count")) == {
        "/{param}": strays,
        **{f"/{word}": 500 for word in words[:12]},
    }


def test_templates_parameterize_ids_and_preserve_static_segments(spark):
    rng = Random(10)

    def generate_username() -> str:
        return "".join(rng.choices("abcdefghé", k=8))

    paths_by_template = {
        "/": ["/", "", "?x=1"] * 20,
        "/users": ["/users", "/USERS/", "//users?page=2"] * 300,
        "/users/me": ["/users/me"] * 200,
        "/users/{param}": [f"/users/{generate_username()}" for _ in range(300)],
        "/v2/orders/recent": ["/v2/orders/recent"] * 3,
        "/v2/orders/{param}": [
            f"/v2/orders/{int(10 ** rng.uniform(0, 6))}" for _ in range(900)
        ],
        "/v2/files/{param}/parts/{param}": [
            f"/v2/files/{UUID(int=rng.getrandbits(128))}/parts/{rng.randrange(500)}"
            for _ in range(50)
        ],
        "/v2/admin/keys/rotate/now": ["/v2/admin/keys/rotate/now"],
        "/deep" * 3000: ["/deep" * 3000] * 2,
        **{f"/page{n}": [f"/page{n}"] * 30 for n in range(30)},
    }
    requests = [
        request(endpoint=path) for paths in paths_by_template.values() for path in paths
    ]

    report_df = build_template_report(create_dataframe(spark, requests))

    assert dict(collect_tuples(report_df, "route_template", "request_count")) == {
        template: len(paths) for template, paths in paths_by_template.items()
    }


def test_learned_templates_match_rule_based_routes(spark, large_tables):
    paths_df = learn_templates(read_valid_requests(spark, large_tables))
    rule_template = F.replace(route_of("path"), F.lit("{id}"), F.lit("{param}"))
    matched_count = F.when(
        F.col("route_template") == rule_template, F.col("request_count")
    )

    match_rates_df = paths_df.groupBy(rule_template.contains("{param}")).agg(
        (F.sum(matched_count) / F.sum("request_count")).alias("share")
    )

    assert [row["share"] > 0.98 for row in collect_rows(match_rates_df)] == [True, True]
