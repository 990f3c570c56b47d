"""Registry of named queries: the public functions in each listed package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "reports",
    "quality",
    "latency",
    "reliability",
    "users",
    "models",
    "synthetic",
    "plans",
    "streaming",
)

_LATENCY_PERCENTILES = ("p50_latency_ms", "p95_latency_ms", "p99_latency_ms")

# Approximate columns per query. Their values may differ from the reference SQL.
ESTIMATES = {
    "rolling_service_metrics": ("p95_latency_ms",),
    "distinct_users_rollup": ("distinct_users",),
    "latency_summary_rollup": _LATENCY_PERCENTILES,
    "expire_request_log": ("p95_latency_ms",),
    "stream_hourly_metrics": ("p95_latency_ms",),
}


def get_named_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and a data directory."""
    modules = [import_module(f"tailgauge.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def load_reference_sql(query: Query) -> str | None:
    """Load the equivalent DuckDB SQL over the same tables, or return None if there is none.

    The SQL files are in the ``sql`` directory of each query's package and assume a UTC session.
    """
    package_dir = resources.files(inspect.getmodule(query).__package__)
    sql_file = package_dir / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
