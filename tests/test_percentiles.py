"""Tests for percentiles and approximate aggregates, checked against exact results."""

from collections import Counter
from fractions import Fraction
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from tailgauge.catalog import ESTIMATES, get_named_queries, load_reference_sql
from tailgauge.operators.mergeable import count, merge_partials, of_rows
from tailgauge.operators.quantiles import exact_quantiles
from tailgauge.operators.summary import (
    Percentile,
    get_partial_aggregates,
    summarize_groupings,
    finalize_measures,
)
from tailgauge.sources.tables import read_valid_requests
from tailgauge.users.load import find_heavy_hitters
from tests.support import (
    assert_same_rows,
    create_dataframe,
    group_rows,
    request,
    collect_rows,
    query_duckdb_rows,
    collect_tuples,
    valid_rows,
)

QUANTILES = {
    "p07": 0.07,
    "p50": 0.5,
    "p95": 0.95,
    "p99": 0.99,
    "p999": 0.999,
    "top": 1.0,
}


def rank(fraction: float, row_count: int) -> int:
    return ceil(Fraction(str(fraction)) * row_count)


def test_exact_quantiles_match_nearest_rank_across_distributions(spark):
    rng = Random(1)
    groups = {
        "one": [5.0],
        "hundred": [float(n) for n in range(1, 101)],
        "ties": [15000.0] * 900 + [rng.uniform(1, 20000) for _ in range(100)],
        "crowded": [100 + rng.random() * 1e-9 for _ in range(2000)],
        "vast": [10 ** rng.uniform(-300, 300) for _ in range(1000)],
        "signed": [0.0] * 50 + [rng.gauss(0, 5) for _ in range(1000)],
        None: [rng.lognormvariate(3, 1) for _ in range(5000)],
    }
    rows = [
        request(service_name=k, latency_ms=v)
        for k, vs in groups.items()
        for v in [*vs, None]
    ]

    quantiles_df = exact_quantiles(
        create_dataframe(spark, rows), ["service_name"], "latency_ms", QUANTILES
    )

    assert set(collect_tuples(quantiles_df)) == {
        (
            name,
            len(values),
            *(sorted(values)[rank(p, len(values)) - 1] for p in QUANTILES.values()),
        )
        for name, values in groups.items()
    }


@pytest.mark.parametrize("partitions", [1, 64])
def test_percentiles_match_nearest_rank_for_every_grouping(
    spark, large_tables, partitions
):
    requests_df = read_valid_requests(spark, large_tables).repartition(partitions)
    latency = {name: Percentile("latency_ms", p) for name, p in QUANTILES.items()}
    relevance = {"median": Percentile("relevance_score", 0.5)}
    groupings = {
        ("is_success",): latency | relevance,
        ("region",): relevance,
        (): latency,
    }
    rows = valid_rows(large_tables)

    for keys, summary_df in summarize_groupings(requests_df, groupings).items():
        expected = []
        for group_key, group in (
            group_rows(rows, *keys) if keys else {None: rows}
        ).items():
            percentiles = {
                measure: sorted(r[p.column] for r in group)[
                    rank(p.fraction, len(group)) - 1
                ]
                for measure, p in groupings[keys].items()
            }
            expected.append(dict.fromkeys(keys, group_key) | percentiles)
        assert_same_rows(collect_rows(summary_df), expected)


def test_grouping_key_can_be_aggregated_in_another_grouping(spark):
    df = create_dataframe(
        spark, [request(status_code=code, latency_ms=None) for code in (200, 200, 404)]
    )
    is_ok = F.col("status_code") == 200
    measures = {"ok": count("ok", is_ok), "p50": Percentile("latency_ms", 0.5)}

    summaries = summarize_groupings(
        df, {("region",): measures, ("status_code",): {"rows": count()}}
    )

    assert [
        sorted(collect_tuples(summary_df)) for summary_df in summaries.values()
    ] == [
        [("north", 2, None)],
        [(200, 2), (404, 1)],
    ]


def test_streaming_percentile_sketches_stay_accurate_after_many_merges(spark):
    num_rows = 4_000_000
    permuted_df = spark.range(num_rows, numPartitions=100).select(
        (F.col("id") * 2_654_435_761 % num_rows + 1).alias("rank"),
        F.spark_partition_id().alias("task"),
    )
    fractions = [percent / 100 for percent in range(5, 100, 5)]
    measures = {
        str(n): Percentile("rank", p).sketched() for n, p in enumerate(fractions)
    }

    partials_df = permuted_df.groupBy(F.col("task") % 10).agg(
        *of_rows(get_partial_aggregates(measures))
    )
    [actual] = (
        partials_df.agg(*merge_partials(get_partial_aggregates(measures)))
        .select(*finalize_measures(measures))
        .collect()
    )

    assert list(actual) == pytest.approx(
        [rank(p, num_rows) for p in fractions], abs=num_rows / 10_000
    )


@pytest.mark.parametrize(
    "name, tolerance",
    [
        ("rolling_service_metrics", 0.008),
        ("latency_summary_rollup", 0.008),
        ("distinct_users_rollup", 0.04),
    ],
)
def test_rollup_estimates_are_within_tolerance_on_large_log(
    spark, large_tables, name, tolerance
):
    query = get_named_queries()[name]
    expected = query_duckdb_rows(large_tables, load_reference_sql(query))

    assert_same_rows(
        collect_rows(query(spark, large_tables)), expected, ESTIMATES[name], tolerance
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, partitions
):
    num_rows = 400_000
    expected_counts = Counter(bot=130_000, borderline=1600, modest=1199, late=1600)
    row_id = F.col("id")
    user_id = (
        F.when(row_id % 250 == 0, "borderline")
        .when((row_id % 250 == 1) & (row_id < 1199 * 250), "modest")
        .when((row_id % 250).between(2, 101) & (row_id < 1300 * 250), "bot")
        .when((row_id % 250).between(2, 101) & (row_id >= num_rows - 16 * 250), "late")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(num_rows, numPartitions=partitions).select(
        user_id.alias("user_id")
    )

    heavy_hitters = collect_tuples(find_heavy_hitters(df))

    assert {name for name, _, _ in heavy_hitters} == {"bot", "borderline", "late"}
    for name, estimate, total_requests in heavy_hitters:
        assert abs(estimate - expected_counts[name]) <= num_rows / 1000
        assert total_requests == num_rows
