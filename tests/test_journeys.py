"""Tests for frequent journey mining against a brute-force reference implementation."""

from itertools import combinations, pairwise, permutations
from random import Random

from tailgauge.functions.clock import MINUTE
from tailgauge.operators import partitions
from tailgauge.users import paths
from tailgauge.users.paths import mine_frequent_journeys
from tests.support import (
    after,
    create_dataframe,
    group_rows,
    measured,
    request,
    collect_tuples,
)


def matches_journey(visit: list[dict], journey: tuple) -> bool:
    matched_ts = after(days=-1)
    for service in journey:
        timestamps = (
            row["timestamp"] for row in visit if row["service_name"] == service
        )
        if not (
            matched_ts := min(
                (ts for ts in timestamps if ts > matched_ts), default=None
            )
        ):
            return False
    return True


def count_matching_visits(visits: list[list[dict]], journey: tuple) -> int:
    return sum(matches_journey(visit, journey) for visit in visits)


def test_journeys_of_any_length_are_counted_once_per_visit(spark):
    rng = Random(1)
    requests = [
        request(
            user_id=f"user_{rng.randrange(30)}" if rng.random() < 0.7 else "bot",
            timestamp=after(minutes=5 * rng.randrange(100)),
            service_name=rng.choice("aaabbcd"),
            is_success=rng.choice([True, True, None, False]),
        )
        for _ in range(1200)
    ]
    visits = []
    for rows in group_rows(
        sorted(requests, key=lambda row: row["timestamp"]), "user_id"
    ).values():
        visits.append(rows[:1])
        for previous, row in pairwise(rows):
            if row["timestamp"] - previous["timestamp"] > 30 * MINUTE:
                visits.append([])
            visits[-1].append(row)
    without_failures = [
        [row for row in visit if row["is_success"] is not False] for visit in visits
    ]
    journey_counts = [
        (
            " > ".join(journey),
            size,
            count_matching_visits(visits, journey),
            count_matching_visits(without_failures, journey),
        )
        for size in (2, 3, 4)
        for journey in permutations("abcd", size)
    ]

    actual = set(
        collect_tuples(mine_frequent_journeys(create_dataframe(spark, requests)))
    )

    assert actual == {row for row in journey_counts if row[2] >= 10}
    assert {row[1] for row in actual} == {2, 3, 4} and len(actual) < len(journey_counts)


def test_sharding_visits_preserves_journey_counts(spark, monkeypatch):
    monkeypatch.setattr(paths, "LANE_CALLS", 5)
    rng = Random(2)
    visits = [
        [
            request(
                user_id=f"user_{size}",
                timestamp=after(minutes=20 + rng.randrange(20)),
                service_name=rng.choice("aaabbc"),
                is_success=rng.choice([True, None, False, False]),
            )
            for _ in range(size)
        ]
        for size in range(1, 50)
    ]
    without_failures = [
        [row for row in visit if row["is_success"] is not False] for visit in visits
    ]

    journeys_df = mine_frequent_journeys(
        create_dataframe(spark, (row for visit in visits for row in visit))
    )

    assert sorted(collect_tuples(journeys_df)) == sorted(
        (
            " > ".join(journey),
            size,
            count_matching_visits(visits, journey),
            count_matching_visits(without_failures, journey),
        )
        for size in (2, 3)
        for journey in permutations("abc", size)
    )


def test_task_size_is_bounded_with_skewed_visit_lengths(spark, monkeypatch):
    monkeypatch.setattr(partitions, "TASK_ROWS", 1000)
    requests = [
        request(
            user_id=f"user_{user}", timestamp=after(minutes=step), service_name=service
        )
        for user in range(4000)
        for step, service in enumerate("abc")
    ]
    requests += [
        request(
            user_id="bot",
            timestamp=after(minutes=step),
            service_name="abc"[step // 2000],
        )
        for step in range(6000)
    ]

    with measured(spark) as metrics:
        actual = collect_tuples(
            mine_frequent_journeys(create_dataframe(spark, requests))
        )

    assert sorted(actual) == sorted(
        (" > ".join(journey), size, 4001, 4001)
        for size in (2, 3)
        for journey in combinations("abc", size)
    )
    assert 0 < metrics.largest_task < 2500
