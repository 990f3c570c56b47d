"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tailgauge.periods import WEEK_START
from tailgauge.schema import TABLE_SCHEMAS
from tailgauge.sources.files import HadoopDirectory

Rows = list[dict]


def after(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``WEEK_START``."""
    return WEEK_START + timedelta(**offset)


def request(**changes) -> dict:
    """Build a valid, successful request row with optional field overrides."""
    return {
        "request_id": "r",
        "timestamp": WEEK_START,
        "service_name": "maps",
        "endpoint": "/tiles",
        "latency_ms": 10.0,
        "status_code": 200,
        "is_success": True,
        "relevance_score": 0.5,
        "region": "north",
        "user_id": "user_1",
    } | changes


def failure(**changes) -> dict:
    """Build a valid, failed request row with optional field overrides."""
    return request(status_code=500, is_success=False) | changes


def _to_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))


def create_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], table: str = "requests"
) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def write_parquet(path: Path, rows: Iterable[Mapping], table: str = "requests") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_parquet(data_dir / f"{table}.parquet", tables.get(table, []), table)
    return str(data_dir)


def _arrow_to_rows(table: pa.Table) -> Rows:
    return [
        {
            k: v.astimezone(timezone.utc) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        for row in table.to_pylist()
    ]


def collect_rows(df: DataFrame) -> Rows:
    """Collect a DataFrame as dictionaries, preserving row order, with timestamps in UTC."""
    return _arrow_to_rows(df.toArrow())


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [
        tuple(row.values()) for row in collect_rows(df.select(*columns or df.columns))
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@dataclass
class JobMetrics:
    """Counts of rows that the measured jobs read from files or caches and wrote to shuffles.

    ``largest_task`` is the maximum number of shuffle records read by a single task.
    """

    read: int = 0
    shuffled: int = 0
    largest_task: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Collect metrics for all Spark stages that run inside the ``with`` block."""
    context = spark.sparkContext._jsc.sc()
    metrics = JobMetrics()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    quantiles[0] = 1.0
    first_stage_id = run_marker_stage() + 1
    yield metrics
    for stage_id in range(first_stage_id, run_marker_stage()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.read += stage.inputRecords()
            metrics.shuffled += stage.shuffleWriteRecords()
            task_summary = context.statusStore().taskSummary(
                stage_id, stage.attemptId(), quantiles
            )
            if task_summary.isDefined():
                max_shuffle_read = (
                    task_summary.get().shuffleReadMetrics().readRecords().head()
                )
                metrics.largest_task = max(metrics.largest_task, int(max_shuffle_read))


def read_table_rows(data_dir: str, table: str) -> Rows:
    """Read the rows of the named Parquet table in ``data_dir``."""
    return _arrow_to_rows(pq.read_table(f"{data_dir}/{table}.parquet"))


def query_duckdb_table(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            if table in sql:
                conn.read_parquet(f"{data_dir}/{table}.parquet").to_table(table)
        return conn.sql(sql).to_arrow_table()


def query_duckdb_rows(data_dir: str, sql: str) -> Rows:
    return _arrow_to_rows(query_duckdb_table(data_dir, sql))


def valid_rows(data_dir: str) -> Rows:
    """Return the requests in ``data_dir`` that are valid for reporting."""
    return [
        row
        for row in read_table_rows(data_dir, "requests")
        if None not in (row["latency_ms"], row["relevance_score"], row["status_code"])
        and 0 < row["latency_ms"] < math.inf
        and 0 <= row["relevance_score"] <= 1
    ]


def group_rows(rows: Iterable[dict], key: str) -> dict[object, Rows]:
    groups: dict[object, Rows] = {}
    for row in rows:
        groups.setdefault(row[key], []).append(row)
    return groups


def assert_same_rows(
    actual: Rows,
    expected: Rows,
    approx_columns: Sequence[str] = (),
    tolerance: float = 0.0,
) -> None:
    """Assert that rows are equal, ignoring row order and floating-point rounding error.

    Values in ``approx_columns`` are compared using the relative ``tolerance``.
    """

    def sort_key(row: dict) -> tuple:
        values = [value for name, value in row.items() if name not in approx_columns]
        non_floats = [
            repr(value) for value in values if not isinstance(value, float | None)
        ]
        null_mask = [value is None for value in values]
        return (
            null_mask,
            non_floats,
            [f"{value + 0.0:.7e}" for value in values if isinstance(value, float)],
        )

    def values_match(name: str, left, right) -> bool:
        if left == right or None in (left, right):
            return left == right
        if name in approx_columns:
            return math.isclose(left, right, rel_tol=max(tolerance, 1e-9))
        if not isinstance(left, float):
            return False
        return (
            math.isclose(left, right, abs_tol=1e-11)
            or math.isnan(left)
            and math.isnan(right)
        )

    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(row) == list(expected_row)
        assert all(values_match(name, row[name], expected_row[name]) for name in row), (
            row,
            expected_row,
        )


def assert_same_table(
    actual: pa.Table,
    expected: pa.Table,
    approx_columns: Sequence[str] = (),
    tolerance: float = 0.0,
) -> None:
    """Assert that columns, types and rows match. Identical rows are removed first for speed."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    with duckdb.connect() as conn:
        conn.register("actual", actual).register("expected", expected)
        unmatched = [
            _arrow_to_rows(
                conn.sql(f"FROM {left} EXCEPT ALL FROM {right}").to_arrow_table()
            )
            for left, right in (("actual", "expected"), ("expected", "actual"))
        ]
    assert_same_rows(*unmatched, approx_columns, tolerance)


def assert_proportion(successes: int, trials: int, prob: float) -> None:
    """Assert that a binomial count is within five standard errors of its expected value."""
    assert abs(successes - trials * prob) <= 5 * math.sqrt(trials * prob * (1 - prob))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Simulate a crash just before a job's ``number``th commit, after its data is written."""
    create_text = HadoopDirectory.create_text
    call_counter = count(1)

    def create_or_crash(directory: HadoopDirectory, *args: str) -> None:
        if next(call_counter) >= number:
            raise SimulatedCrash("stopped by the test")
        create_text(directory, *args)

    with patch.object(HadoopDirectory, "create_text", create_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield
