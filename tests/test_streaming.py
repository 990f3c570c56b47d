"""Tests that streaming tables match batch results despite out-of-order data and restarts."""

import json
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tailgauge.catalog import load_reference_sql
from tailgauge.plans.queries import ingest_request_lines
from tailgauge.sources.replay import read_parquet_stream
from tailgauge.sources.tables import read_table
from tailgauge.streaming import queries
from tailgauge.streaming.feeds import LineIngestStream, ProxyOverheadStream
from tailgauge.streaming.health import EndpointHealthStream
from tailgauge.streaming.live import CheckpointMismatchError
from tailgauge.streaming.metrics import FinalizedHourlyCountsStream, FailureAlertStream
from tests.support import (
    after,
    failure,
    measured,
    request,
    query_duckdb_rows,
    read_table_rows,
    collect_tuples,
    write_parquet,
)


class LandingZone:
    """Input directories for streaming file sources, one per table."""

    def __init__(self, spark, root, *tables):
        self.spark = spark
        self.root = root
        self.tables = tables
        self.deliveries = 0

    def deliver(self, *rows_per_table):
        self.deliveries += 1
        for table, rows in zip(self.tables, rows_per_table):
            write_parquet(self.root / table / f"{self.deliveries}.parquet", rows, table)

    def streams(self):
        return [
            read_parquet_stream(self.spark, str(self.root / t), t, 1)
            for t in self.tables
        ]


def split_into_shuffled_batches(data_dir, tables):
    rows_per_table = [read_table_rows(data_dir, table) for table in tables]
    for rows in rows_per_table:
        Random(11).shuffle(rows)
    return [
        [rows[batch_index::3] for rows in rows_per_table] for batch_index in range(3)
    ]


def remove_last_commit(location):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = location / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in (
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ):
        file.unlink()


def test_rejected_and_late_lines_are_written_to_side_tables(
    spark, awkward_tables, tmp_path
):
    landing = LandingZone(spark, tmp_path, "request_lines")
    for batch in split_into_shuffled_batches(awkward_tables, ["request_lines"]):
        landing.deliver(*batch)
    ingest_stream = LineIngestStream(spark, str(tmp_path / "a"))
    hourly_stream = FinalizedHourlyCountsStream(spark, str(tmp_path / "b"))

    ingest_stream.catch_up(*landing.streams())
    counts_df = hourly_stream.catch_up(*landing.streams())

    expected_lines = query_duckdb_rows(
        awkward_tables, load_reference_sql(ingest_request_lines)
    )
    assert sorted(
        collect_tuples(ingest_stream.store.quarantine(), "line_id", "outcome")
    ) == sorted(
        (line["line_id"], line["outcome"])
        for line in expected_lines
        if line["outcome"] != "loaded"
    )
    assert sorted(
        collect_tuples(hourly_stream.late_lines.read().groupBy("hour").count())
    ) == sorted(
        collect_tuples(counts_df.filter("late_lines > 0"), "hour", "late_lines")
    )


def test_state_partitions_apply_without_changing_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    landing = LandingZone(session, tmp_path, "requests")
    landing.deliver([request()])

    alert_stream = FailureAlertStream(session, str(tmp_path / "live"))
    query = alert_stream.start(*landing.streams(), state_partitions=3)
    query.awaitTermination()

    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert session.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_missing_or_mismatched_checkpoint_raises_instead_of_dropping_batches(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path, "requests")
    health_stream = EndpointHealthStream(spark, tmp_path / "live")
    metadata_path = tmp_path / "live" / "checkpoint" / "metadata"
    landing.deliver([request()])
    health_stream.catch_up(*landing.streams())
    landing.deliver([request()])

    metadata_path.unlink()
    metadata_path.with_name(".metadata.crc").unlink(missing_ok=True)
    with pytest.raises(CheckpointMismatchError):
        health_stream.catch_up(*landing.streams())

    metadata_path.write_text(json.dumps({"id": "00000000-0000-4000-8000-000000000000"}))
    with pytest.raises(StreamingQueryException, match="under another checkpoint"):
        health_stream.catch_up(*landing.streams())


def make_hourly_calls(hour: int) -> dict[str, list[dict]]:
    """Return rows for 20 requests at half past the given hour, keyed by source table."""
    event_time = after(hours=hour, minutes=30)
    request_ids = [f"{hour}-{n}" for n in range(20)]
    requests = [
        request(request_id=request_id, timestamp=event_time)
        for request_id in request_ids
    ]
    proxy_entry = {
        "entry_id": 1,
        "started_ms": int(1000 * event_time.timestamp()),
        "duration_us": "12000",
    }
    return {
        "requests": requests,
        "request_lines": [
            {
                "line_id": 1,
                "payload": json.dumps(row | {"timestamp": event_time.isoformat()}),
            }
            for row in requests
        ],
        "proxy_log": [
            proxy_entry | {"request_ref": request_id} for request_id in request_ids
        ],
    }


@pytest.mark.parametrize(
    "kind, tables",
    [
        (LineIngestStream, ["request_lines"]),
        (ProxyOverheadStream, ["proxy_log", "requests"]),
    ],
)
def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, kind, tables):
    landing = LandingZone(spark, tmp_path, *tables)
    stream = kind(spark, str(tmp_path / "live"))

    def measure_rows_read(hours) -> int:
        landing.deliver(
            *([row for h in hours for row in make_hourly_calls(h)[t]] for t in tables)
        )
        with measured(spark) as metrics:
            stream.catch_up(*landing.streams())
        return metrics.read

    _, short_history_reads, _, long_history_reads = map(
        measure_rows_read, (range(5), [5], range(7, 52), [6])
    )

    assert 0 < long_history_reads <= short_history_reads
    assert stream.read().count() == 52 * 20


def test_batch_rewrites_only_buckets_of_affected_endpoints(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "requests")
    health_stream = EndpointHealthStream(spark, tmp_path / "live")
    tables = (health_stream.status, health_stream.open_failures)
    landing.deliver([failure(endpoint=f"/{n}") for n in range(200)])
    health_stream.catch_up(*landing.streams())
    dirs_before = [set(table.live_folders()) for table in tables]

    landing.deliver([failure(endpoint="/7")])

    assert health_stream.catch_up(*landing.streams()).count() == 200
    assert [
        len(old_dirs - set(table.live_folders()))
        for old_dirs, table in zip(dirs_before, tables)
    ] == [1, 1]


def test_alert_is_retracted_when_late_successes_lower_failure_rate(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "requests")
    alert_stream = FailureAlertStream(spark, str(tmp_path / "a"))

    active_alerts = []
    for rows in ([failure()] * 3 + [request()] * 12, [request()], [failure()]):
        landing.deliver(rows)
        active_alerts.append(
            collect_tuples(alert_stream.catch_up(*landing.streams()), "request_count")
        )

    assert active_alerts == [[(15,)] * 4, [], [(17,)] * 4]


def test_late_success_clears_only_failures_up_to_its_event_time(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "requests")
    health_stream = EndpointHealthStream(spark, str(tmp_path / "h"))

    landing.deliver(
        [failure(timestamp=after(seconds=second)) for second in (1, 2, 3, 3, 4)]
    )
    health_stream.catch_up(*landing.streams())
    landing.deliver([request(timestamp=after(seconds=2)), failure(timestamp=after())])

    assert collect_tuples(health_stream.catch_up(*landing.streams())) == [
        ("maps", "/tiles", 7, after(seconds=4), after(seconds=2), 3, after(seconds=3))
    ]
