"""Tests for raw line parsing, external log mapping and table storage."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from tailgauge.schema import REQUEST_SCHEMA
from tailgauge.sources.files import HadoopDirectory
from tailgauge.sources.json_lines import parse_lines
from tailgauge.sources.mapping import to_request_log
from tailgauge.sources.replay import split_into_time_ranges, replay_table
from tailgauge.sources.stored import MergeOnReadTable, TransactionalTable
from tailgauge.sources.tables import read_table
from tests.support import (
    after,
    create_dataframe,
    request,
    collect_rows,
    stopped_at_commit,
    collect_tuples,
)

# A synthetic log line that the tests deliberately corrupt.
LINE = (
    '{"request_id": "a\\u00e9\\n", "timestamp": "2025-02-03T00:00:00Z", "latency_ms": 12.5, '
    '"status_code": "404", "relevance_score": 1, "region": null, "more": [{"a": true}, -1e3]}'
)


def parse_payloads(spark, payloads) -> list[dict]:
    lines = [
        {"line_id": index, "payload": payload} for index, payload in enumerate(payloads)
    ]
    return collect_rows(
        parse_lines(create_dataframe(spark, lines, "request_lines")).orderBy("line_id")
    )


def is_json_object(payload: str) -> bool:
    try:
        return isinstance(json.loads(payload, parse_constant=int), dict)
    except ValueError:
        return False


def test_line_is_malformed_iff_not_a_single_json_object(spark):
    rng = Random(3)
    payloads = [LINE[:length] for length in range(len(LINE) + 1)]
    payloads += [
        LINE + suffix
        for suffix in (" \n", "}", "]}", "]} ", ",", ",{}", LINE, " x", "//")
    ]
    payloads += [
        "{}",
        "[{}]",
        "1",
        '"text"',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
    ]
    for _ in range(6000):
        position = rng.randrange(len(LINE))
        replacement = rng.choice(["", *'{}[]":,\\ \t0-.ex'])
        payloads.append(
            LINE[:position] + replacement + LINE[position + rng.randrange(3) :]
        )

    misclassified = [
        line["payload"]
        for line in parse_payloads(spark, payloads)
        if (line["outcome"] != "malformed") != is_json_object(line["payload"])
    ]
    assert misclassified == []


def test_fields_are_parsed_independently_by_exact_top_level_key(spark):
    invalid_payload = '{"Region":"x", "is_success":false, "status_code":200, "latency_ms":[1], "endpoint":""}'

    valid_row, invalid_row = parse_payloads(spark, [LINE, invalid_payload])

    non_null_fields = {
        name: value for name, value in valid_row.items() if value is not None
    }
    assert non_null_fields == {
        "line_id": 0,
        "payload": LINE,
        "outcome": "loaded",
        "request_id": "aé\n",
        "timestamp": after(),
        "latency_ms": 12.5,
        "status_code": 404,
        "is_success": False,
        "relevance_score": 1.0,
    }
    columns = ("outcome", "region", "is_success", "latency_ms", "endpoint")
    assert [invalid_row[name] for name in columns] == ["invalid", None, True, None, ""]


def test_maps_external_log_to_request_schema(spark):
    source_df = spark.createDataFrame(
        [(1, "302", 0.5), (2, "reset", 2.0)], ["n", "code", "seconds"]
    )
    mapping = {
        "request_id": "n",
        "status_code": F.col("code"),
        "latency_ms": "seconds * 1000",
    }

    requests_df = to_request_log(source_df, mapping)

    assert requests_df.schema.simpleString() == REQUEST_SCHEMA.simpleString()
    assert collect_tuples(
        requests_df, "request_id", "latency_ms", "is_success", "region"
    ) == [
        ("1", 500.0, True, None),
        ("2", 2000.0, None, None),
    ]
    with pytest.raises(ValueError, match="latency"):
        to_request_log(source_df, {"latency": "seconds"})


def test_commit_is_atomic(spark, tmp_path):
    table = TransactionalTable(
        spark, str(tmp_path), "id long", (F.col("id") % 2).cast("string")
    )
    table.commit(spark.range(4))
    snapshot_df = table.read()

    with stopped_at_commit(1):
        table.commit(spark.range(10, 14), replacing=["0"])
    assert sorted(collect_tuples(table.read())) == [(0,), (1,), (2,), (3,)]

    table.commit(spark.range(20, 22), replacing=["0"], note={"step": 2})
    assert sorted(collect_tuples(table.read())) == [(1,), (3,), (20,), (21,)]
    assert collect_tuples(table.read(["0"])) == [(20,)]
    assert table.note() == {"step": 2}
    assert snapshot_df.count() == 4


def test_second_writer_cannot_overwrite_commit_marker(spark, tmp_path):
    directory = HadoopDirectory(spark, str(tmp_path))
    directory.create_text("marker", "first")

    with pytest.raises(FileExistsError):
        directory.create_text("marker", "second")
    assert directory.read_text("marker") == "first"


def test_merge_on_read_table_keeps_latest_rows_through_compaction(spark, tmp_path):
    schema = "region string, status_code int"
    table = MergeOnReadTable(spark, str(tmp_path), schema, ["region"], compact_every=3)
    updates = [{"a": 1, "b": 1, None: 1}, {"a": 2, "b": 0}, {None: 3}, {"b": 4, "a": 0}]

    expected = {}
    for update in updates:
        update_df = create_dataframe(
            spark, [request(region=key, status_code=n) for key, n in update.items()]
        )
        table.upsert(update_df, remove_if=F.col("status_code") == 0)
        expected = {key: n for key, n in (expected | update).items() if n}
        assert sorted(collect_tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )


def test_time_range_splits_contain_every_row_exactly_once(spark, awkward_tables):
    changes_df = read_table(spark, awkward_tables, "request_changes")

    batches = [
        collect_tuples(batch_df, "change_id")
        for batch_df in split_into_time_ranges(changes_df, "changed_at", 3)
    ]

    assert len(batches) == 3 and all(batches)
    assert sorted(sum(batches, [])) == sorted(collect_tuples(changes_df, "change_id"))


def test_replay_streams_all_rows_in_multiple_micro_batches(
    spark, small_tables, tmp_path
):
    batch_sizes = []

    stream_df = replay_table(spark, small_tables, "requests", copy=True)
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count()))
    writer.start(checkpointLocation=str(tmp_path)).awaitTermination()

    assert len(batch_sizes) >= 3
    assert sum(batch_sizes) == read_table(spark, small_tables, "requests").count()
