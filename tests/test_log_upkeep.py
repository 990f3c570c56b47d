"""Tests for request log consolidation and retention."""

import json
from datetime import date
from pathlib import Path

import pytest

from tailgauge.catalog import load_reference_sql
from tailgauge.cli import main
from tailgauge.plans import queries
from tailgauge.plans.retention import ExpiringLog
from tailgauge.quality.queries import request_log
from tailgauge.schema import REQUEST_COLUMNS
from tailgauge.sources.published import get_current_run_dir
from tailgauge.sources.tables import read_requests
from tests.support import (
    after,
    assert_same_rows,
    group_rows,
    request,
    collect_rows,
    query_duckdb_rows,
    stopped_at_commit,
    read_table_rows,
    collect_tuples,
    write_tables,
)


def is_valid(row: dict) -> bool:
    values = row["latency_ms"], row["relevance_score"], row["status_code"]
    return None not in values and 0 < values[0] < float("inf") and 0 <= values[1] <= 1


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_consolidation_deduplicates_by_source_priority_then_record_rank(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sources = {
        "change": read_table_rows(data_dir, "request_changes"),
        "log": read_table_rows(data_dir, "requests"),
        "line": query_duckdb_rows(
            data_dir, load_reference_sql(queries.ingest_request_lines)
        ),
        "proxy": query_duckdb_rows(data_dir, load_reference_sql(request_log)),
    }
    by_source = {name: group_rows(rows, "request_id") for name, rows in sources.items()}
    by_source["change"] = {
        k: [max(v, key=lambda c: c["change_id"])]
        for k, v in by_source["change"].items()
    }
    deleted_ids = {
        key for key, [change] in by_source["change"].items() if change["is_deleted"]
    }

    def get_ranking_key(row: dict) -> tuple:
        return is_valid(row), row["timestamp"] is not None, row["timestamp"] or after()

    def serialize_row(row: dict) -> str:
        return repr([row[name] for name in REQUEST_COLUMNS])

    actual = collect_rows(queries.consolidate_request_log(spark, data_dir))

    assert sorted(row["request_id"] for row in actual) == sorted(
        set().union(*by_source.values()) - deleted_ids - {None}
    )
    for row in actual:
        matching_sources = [
            name for name in by_source if row["request_id"] in by_source[name]
        ]
        candidates = by_source[matching_sources[0]][row["request_id"]]
        assert (row["source"], row["source_count"]) == (
            matching_sources[0],
            len(matching_sources),
        )
        assert serialize_row(row) in map(serialize_row, candidates) and get_ranking_key(
            row
        ) == max(map(get_ranking_key, candidates))
        assert row["is_valid"] == is_valid(row)


def test_consolidation_quarantines_bad_rows_partitions_by_day_and_is_idempotent(
    spark, tmp_path
):
    payloads = ["{cut off", json.dumps({"status_code": 200})]
    data_dir = write_tables(
        tmp_path / "in",
        requests=[
            request(),
            request(request_id="x", timestamp=None),
            request(request_id=None),
        ],
        request_lines=[
            {"line_id": n, "payload": payload} for n, payload in enumerate(payloads)
        ],
    )
    inputs = ("requests", "request_lines", "request_changes", "proxy_log")
    flags = [f"--{name.replace('_', '-')}={data_dir}/{name}.parquet" for name in inputs]

    for _ in range(2):
        assert main(["consolidate", *flags, f"--output={tmp_path}/out"]) == 0

    run_dir = Path(get_current_run_dir(spark, f"{tmp_path}/out"))
    quarantine_df = spark.read.parquet(str(run_dir / "quarantine"))
    assert (run_dir / "requests" / "utc_day=2025-02-03").is_dir()
    assert spark.read.parquet(str(run_dir / "requests")).count() == 2
    assert sorted(collect_tuples(quarantine_df, "source", "reason", "payload")) == [
        ("line", "malformed", payloads[0]),
        ("line", "missing_id", payloads[1]),
        ("log", "missing_id", None),
    ]


def test_expiry_is_resumable_and_report_does_not_need_expired_files(
    spark, small_tables, tmp_path
):
    expected = query_duckdb_rows(
        small_tables, load_reference_sql(queries.expire_request_log)
    )
    store = ExpiringLog(spark, str(tmp_path))
    store.create(read_requests(spark, small_tables))
    retained_dirs = store.requests.live_folders(
        d for d in store.requests.partitions() if d > "2025-02-06"
    )

    for commit in (1, 2):
        with stopped_at_commit(commit):
            store.expire(date(2025, 2, 6))
        assert sum(row["valid_rows"] for row in collect_rows(store.report())) == sum(
            row["valid_rows"] for row in expected
        )
    assert main(["expire", "--before=2025-02-07", f"--output={tmp_path}"]) == 0
    for expired_dir in store.expired_folders():
        for file in Path(expired_dir).glob("*.parquet"):
            file.unlink()

    assert store.expire(date(2025, 2, 7)) == []
    assert sorted(store.requests.live_folders()) == retained_dirs
    assert_same_rows(collect_rows(store.report()), expected, ["p95_latency_ms"], 0.01)
