"""Tests for the physical plan properties that determine performance at scale."""

import re
from hashlib import sha256

import pytest

from tailgauge.catalog import get_named_queries, load_reference_sql
from tailgauge.operators import joins, partitions
from tailgauge.quality import delivery
from tailgauge.users.flow import service_flow
from tests.support import (
    after,
    assert_same_rows,
    create_dataframe,
    measured,
    get_physical_plan,
    request,
    collect_rows,
    query_duckdb_rows,
    collect_tuples,
    write_parquet,
    write_tables,
)

QUERIES = get_named_queries()
DENSE_ROWS = 60_000


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    plan = get_physical_plan(QUERIES["failure_rates_by_service"](spark, small_tables))

    [schema] = re.findall("ReadSchema: (.*)", plan)
    [filters] = re.findall("PushedFilters: (.*)", plan)
    columns = re.findall(r"(\w+):", schema)
    assert columns == [
        "service_name",
        "latency_ms",
        "status_code",
        "is_success",
        "relevance_score",
    ]
    assert (
        "GreaterThan(latency_ms,0.0)" in filters and "IsNotNull(status_code)" in filters
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("request_log", 0),
        ("success_flag", 0),
        ("failure_keeping_sample", 0),
        ("beta_score", 0),
        ("quality_audit", 1),
        ("distinct_profile", 1),
        ("top_failing_services", 1),
        ("rolling_service_metrics", 2),
        ("relevance_drift", 2),
        ("user_sessions", 2),
        ("peak_concurrency", 3),
    ],
)
def test_query_has_single_scan_bounded_shuffles_and_no_python_udfs(
    spark, small_tables, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, small_tables))

    assert plan.count("ReadSchema") == 1
    assert len(re.findall(r"\) Exchange\n", plan)) <= shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_synthetic_table_does_not_shuffle_generated_rows(spark, small_tables):
    plan = get_physical_plan(QUERIES["synthetic_table"](spark, small_tables))

    assert len(re.findall(r"\) BroadcastHashJoin\n", plan)) == 4
    assert not re.search("SortMergeJoin|ShuffledHashJoin", plan)
    assert all(
        "_choice" in window for window in re.findall("windowspecdefinition.*", plan)
    )


@pytest.fixture(scope="module")
def dense_tables(tmp_path_factory) -> str:
    """Write tables with far more requests than groups, as at scale, and changes to 1% of requests."""
    requests = [
        request(
            request_id=str(n) if n % 3 else None,
            timestamp=after(milliseconds=100 * n),
            latency_ms=1.01 ** (n % 500),
            relevance_score=n % 199 / 200,
            user_id=f"user_{n % 50}",
        )
        for n in range(DENSE_ROWS)
    ]
    changes = [
        row | {"change_id": n, "changed_at": row["timestamp"], "is_deleted": False}
        for n, row in enumerate(requests[1::100])
    ]
    line = {"received_at": after(), "payload": '{"timestamp": "2025-02-03T00:00:00Z"}'}
    data_dir = tmp_path_factory.mktemp("dense")
    return write_tables(
        data_dir, requests=requests, request_changes=changes, request_lines=[line]
    )


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("overall_latency", 2, 0),
        ("hourly_metrics", 2, 0),
        ("all_metrics", 2, 0),
        ("service_flow", 1, 1),
    ],
)
def test_request_log_scan_and_shuffle_counts(
    spark, dense_tables, name, scans, shuffles
):
    with measured(spark) as metrics:
        QUERIES[name](spark, dense_tables).collect()

    assert metrics.read / DENSE_ROWS == pytest.approx(scans, abs=0.2)
    assert metrics.shuffled / DENSE_ROWS == pytest.approx(shuffles, abs=0.2)


def test_task_size_stays_bounded_as_input_grows(spark, tmp_path, monkeypatch):
    name = "failure_abandonment"
    monkeypatch.setattr(partitions, "TASK_ROWS", 1000)
    for num_rows in (8_000, 24_000):
        requests = [
            request(
                request_id=sha256(str(n).encode()).hexdigest()[:36],
                timestamp=after(seconds=n),
                service_name=f"service_{n % 7}",
                is_success=n % 11 > 0,
                user_id=f"user_{n % 1000}",
            )
            for n in range(num_rows)
        ]
        data_dir = write_tables(tmp_path / f"{num_rows} rows", requests=requests)

        with measured(spark) as metrics:
            actual = collect_rows(QUERIES[name](spark, data_dir))

        assert_same_rows(
            actual, query_duckdb_rows(data_dir, load_reference_sql(QUERIES[name]))
        )
        assert 0 < metrics.largest_task < 1500


def test_service_flow_splits_skewed_user_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "TASK_ROWS", 1000)
    requests = [
        request(
            request_id=sha256(str(n).encode()).hexdigest()[:36],
            timestamp=after(minutes=n),
            service_name="pay" if n % 2 else "maps",
        )
        for n in range(24_000)
    ]
    data_dir = write_tables(tmp_path, requests=requests)

    with measured(spark) as metrics:
        actual = collect_tuples(QUERIES["service_flow"](spark, data_dir))

    assert set(actual) == {
        ("maps", False, "pay", 12_000, 60, 1),
        ("pay", False, "maps", 11_999, 60, 11_999 / 12_000),
        ("pay", False, None, 1, None, 1 / 12_000),
    }
    assert 0 < metrics.largest_task < 1500


@pytest.fixture(scope="module")
def regular_requests() -> list[dict]:
    """Return highly compressible rows: 1,000 users each sending one request per minute."""
    return [
        request(
            timestamp=after(minutes=n // 1000),
            service_name=f"service_{n % 3}",
            is_success=n % 11 > 0,
            user_id=f"user_{n % 1000}",
        )
        for n in range(DENSE_ROWS)
    ]


def test_task_size_stays_bounded_for_in_memory_input(
    spark, monkeypatch, regular_requests
):
    monkeypatch.setattr(partitions, "TASK_ROWS", 1000)
    requests_df = create_dataframe(spark, regular_requests)

    with measured(spark) as metrics:
        actual = collect_rows(service_flow(requests_df))

    assert sum(row["step_count"] for row in actual) == DENSE_ROWS
    assert 0 < metrics.largest_task < 2000


@pytest.mark.parametrize("size", [0, 5000])
def test_partition_estimate_uses_exact_row_count_without_full_scan(
    spark, tmp_path, monkeypatch, size
):
    monkeypatch.setattr(partitions, "TASK_ROWS", 1)
    spark.range(size, numPartitions=3).write.parquet(
        str(tmp_path / "logs [a] {b} 5%+é")
    )
    parquet_df = spark.read.parquet(str(tmp_path / "logs*"))
    original_conf = spark.conf.getAll

    with measured(spark) as metrics:
        num_partitions = partitions.estimate_partitions_from_files(parquet_df)

    assert num_partitions == max(size, spark.sparkContext.defaultParallelism)
    assert metrics.read <= 3
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "name, instalments", [("merge_request_changes", 1), ("hourly_metrics_refresh", 2)]
)
def test_request_log_is_shuffled_once_per_change_batch(
    without_broadcasts, monkeypatch, dense_tables, name, instalments
):
    """Only the changed IDs exceed the broadcast limit; the few buckets per hour always fit."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 2000)

    with measured(without_broadcasts) as metrics:
        QUERIES[name](without_broadcasts, dense_tables)

    assert metrics.shuffled / DENSE_ROWS == pytest.approx(instalments, abs=0.3)


def test_arrival_lag_materializes_parsed_json_before_aggregating(
    spark, dense_tables, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        delivery,
        "summarize",
        lambda lags_df, *_: plans.append(get_physical_plan(lags_df)),
    )

    QUERIES["arrival_lag"](spark, dense_tables)

    assert ["from_json" in plan for plan in plans] == [False]


def test_skew_join_splits_hot_service_when_targets_cannot_be_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    target = {
        "target_id": 1,
        "service_name": "maps",
        "valid_from": after(),
        "p99_limit_ms": 1.0,
    }
    write_parquet(tmp_path / "service_targets.parquet", [target], "service_targets")
    for part in range(4):
        requests = [request(latency_ms=n + 1.0) for n in range(2000)]
        write_parquet(tmp_path / "requests.parquet" / f"{part}.parquet", requests)

    result_df = QUERIES["sla_compliance"](session, str(tmp_path))

    assert [row["slow_requests"] for row in collect_rows(result_df)] == [4 * 1999]
    assert "skew=true" in get_physical_plan(result_df)
