"""Test that seeded samples follow their distributions and depend only on the seed and key."""

import re
from collections import Counter
from itertools import combinations
from math import sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailgauge.functions import draws
from tailgauge.functions.clock import HOUR
from tailgauge.periods import WEEK_END, WEEK_START
from tailgauge.schema import REQUEST_SCHEMA
from tailgauge.synthetic import queries
from tailgauge.synthetic.catalogues import sample_from_catalogue
from tailgauge.synthetic.traffic import (
    STATUS_PERCENTAGES,
    TrafficPlan,
    generate_requests,
)
from tests.support import (
    assert_proportion,
    group_rows,
    collect_rows,
    read_table_rows,
    collect_tuples,
    valid_rows,
    write_tables,
)

RECORD_COUNT = 60_000
PER_REQUEST_QUERIES = [
    queries.weighted_choice,
    queries.uniform_choice,
    queries.dependent_choice,
    queries.lognormal_by_key,
    queries.beta_score,
    queries.timestamp_spread,
]


@pytest.fixture(scope="module")
def plan(spark, awkward_tables):
    return TrafficPlan.read(spark, awkward_tables)


@pytest.fixture(scope="module")
def log(plan):
    return collect_rows(generate_requests(plan, RECORD_COUNT, WEEK_END))


def assert_distribution(values, weights: dict) -> None:
    counts = Counter(values)
    assert set(counts) == set(weights)
    for value, weight in weights.items():
        assert_proportion(counts[value], counts.total(), weight / sum(weights.values()))


def test_generated_requests_match_schema_and_have_valid_values(plan, log):
    assert (
        generate_requests(plan, 1, WEEK_END).schema.simpleString()
        == REQUEST_SCHEMA.simpleString()
    )
    assert len({row["request_id"] for row in log}) == len(log) == RECORD_COUNT
    for row in log:
        assert None not in row.values()
        assert re.fullmatch(
            r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", row["request_id"]
        )
        assert re.fullmatch(r"user_(0|[1-9]\d*)", row["user_id"])
        assert row["is_success"] == (row["status_code"] < 400)
        assert row["latency_ms"] == round(row["latency_ms"], 2) > 0
        assert row["relevance_score"] == round(row["relevance_score"], 4)
        assert (
            WEEK_START
            <= row["timestamp"]
            == row["timestamp"].replace(microsecond=0)
            < WEEK_END
        )


def test_category_frequencies_match_weights(log):
    rows_by_service = group_rows(log, "service_name")

    assert_distribution(
        (row["service_name"] for row in log), {"maps": 5, "mail": 3, "pay": 2}
    )
    assert_distribution((row["status_code"] for row in log), STATUS_PERCENTAGES)
    assert_distribution(
        (row["region"] for row in log), Counter(["north", "south", "east", "west"])
    )
    assert_distribution(
        (row["endpoint"] for row in rows_by_service["maps"]),
        {"/a": 1, "/A/{id}/b/{id}": 1},
    )
    assert_distribution(
        (row["endpoint"] for row in rows_by_service["pay"]), {"/unknown": 1}
    )
    assert_distribution((row["timestamp"].hour for row in log), Counter(range(24)))
    assert_distribution((row["timestamp"].weekday() for row in log), Counter(range(7)))
    assert_distribution(
        (int(row["user_id"][5:]) * 10 // 2**31 for row in log), Counter(range(10))
    )


@pytest.mark.parametrize(
    "service, mu, sigma", [("maps", 3.0, 0.5), ("mail", 3.5, 0.8), ("pay", 3.5, 0.8)]
)
def test_latency_is_lognormal_with_profile_or_default_parameters(
    log, service, mu, sigma
):
    z = (
        np.log([row["latency_ms"] for row in log if row["service_name"] == service])
        - mu
    ) / sigma

    assert abs(z.mean()) < 5 / sqrt(len(z))
    assert abs(z.std() - 1) < 5 / sqrt(2 * len(z))
    assert_proportion((z > 2).sum(), len(z), 0.02275)


def test_relevance_follows_beta_2_5(log):
    scores = np.array([row["relevance_score"] for row in log])

    assert abs(scores.mean() - 2 / 7) < 5 * sqrt(5 / 196 / RECORD_COUNT)
    for x in (0.1, 0.25, 0.5, 0.75):
        assert_proportion(
            (scores < x).sum(), RECORD_COUNT, 1 - (1 - x) ** 6 - 6 * x * (1 - x) ** 5
        )


def test_columns_are_sampled_independently(log):
    maps_rows = group_rows(log, "service_name")["maps"]
    columns = set(REQUEST_SCHEMA.names) - {"service_name", "is_success"}
    ranks = [
        np.unique([row[col] for row in maps_rows], return_inverse=True)[1]
        for col in columns
    ]

    for left, right in combinations(ranks, 2):
        assert abs(np.corrcoef(left, right)[0, 1]) < 5 / sqrt(len(maps_rows))


def test_seed_determines_rows_regardless_of_partition_count(plan):
    def generate(**options):
        return set(
            collect_tuples(generate_requests(plan, 1000, WEEK_END, HOUR, **options))
        )

    assert generate(seed=99, partitions=1) == generate(seed=99, partitions=7)
    assert not generate(seed=99) & generate(seed=100)


@pytest.mark.parametrize("query", PER_REQUEST_QUERIES)
def test_sampling_is_deterministic_per_request_id(
    spark, awkward_tables, tmp_path, query
):
    table_names = (
        "requests",
        "service_profiles",
        "service_endpoints",
        "deploy_regions",
    )
    tables = {name: read_table_rows(awkward_tables, name)[::-1] for name in table_names}
    subset_dir = write_tables(
        tmp_path, **tables | {"requests": tables["requests"][::3]}
    )

    sampled_rows = collect_tuples(query(spark, awkward_tables))

    assert len(sampled_rows) == len(tables["requests"])
    assert all(row[-1] is not None for row in sampled_rows)
    assert len(set(sampled_rows)) == len({row[:-1] for row in sampled_rows})
    assert set(collect_tuples(query(spark, subset_dir))) <= set(sampled_rows)


def test_generated_ids_are_unique_per_user_and_line(spark, awkward_tables):
    user_ids = {
        row["user_id"] for row in read_table_rows(awkward_tables, "requests")
    } - {None}
    hashed_ids = dict(collect_tuples(queries.hashed_id(spark, awkward_tables)))
    uuids = dict(collect_tuples(queries.row_uuid(spark, awkward_tables)))

    assert set(hashed_ids) == user_ids and len(set(hashed_ids.values())) == len(
        user_ids
    )
    assert len(set(uuids.values())) == len(
        read_table_rows(awkward_tables, "request_lines")
    )


def test_uniform_and_weighted_choice_from_literals(spark):
    sampled_df = spark.range(RECORD_COUNT).select(
        draws.uniform_choice("id", ["a", "b", "c"], seed=1).alias("even"),
        draws.weighted_choice(
            "id", {"no": 0, "a": 3, "b": 1, "never": 0}, seed=1
        ).alias("biased"),
    )
    uniform, weighted = zip(*collect_tuples(sampled_df))

    assert_distribution(uniform, Counter("abc"))
    assert_distribution(weighted, {"a": 3, "b": 1})
    with pytest.raises(ValueError):
        draws.weighted_choice("id", {"a": -1, "b": 2}, seed=1)


def test_fidelity_matches_reference_traffic_shares_and_ks_statistics(
    spark, awkward_tables
):
    logs = [
        valid_rows(awkward_tables),
        collect_rows(queries.synthetic_table(spark, awkward_tables)),
    ]

    actual = collect_tuples(queries.load_test_fidelity(spark, awkward_tables))

    assert {row[0] for row in actual} == {
        row["service_name"] for log in logs for row in log
    }
    for service, *metrics in actual:
        samples = [
            sorted(row["latency_ms"] for row in log if row["service_name"] == service)
            for log in logs
        ]
        expected = [len(sample) / len(log) for sample, log in zip(samples, logs)] + [
            None,
            None,
        ]
        if all(samples):
            points = np.concatenate(samples)
            real_cdf, synth_cdf = (
                np.searchsorted(s, points, "right") / len(s) for s in samples
            )
            expected[2:] = max(real_cdf - synth_cdf), max(synth_cdf - real_cdf)
        assert metrics == pytest.approx(expected)


def test_sample_from_catalogue_supports_100k_values(spark):
    catalogue_df = spark.range(100_000).toDF("value")
    input_df = spark.range(0, 100_000, 997)
    quantile = (F.col("id") + 0.5) / 100_000

    sampled_df = sample_from_catalogue(
        input_df, catalogue_df, "value", quantile, "pick"
    )

    assert sorted(collect_tuples(sampled_df)) == [
        (n, n) for n in range(0, 100_000, 997)
    ]
