"""Reports, batch loads and streaming tables for service request logs."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from tailgauge.catalog import get_named_queries
from tailgauge.functions.draws import DEFAULT_SEED
from tailgauge.functions.validity import is_valid
from tailgauge.periods import WEEK_END
from tailgauge.plans import reporting
from tailgauge.plans.backfill import DailyReportStore
from tailgauge.plans.consolidation import consolidate
from tailgauge.plans.corrections import HourlyReport, RequestStore
from tailgauge.plans.ingest import LineStore, quarantine_invalid
from tailgauge.plans.retention import ExpiringLog
from tailgauge.plans.summaries import latency_summaries, user_summaries
from tailgauge.reports.standard import Report
from tailgauge.sources.published import get_current_run_dir
from tailgauge.sources.replay import FILES_PER_BATCH, read_parquet_stream
from tailgauge.sources.tables import read_with_schema
from tailgauge.streaming.feeds import (
    LatencyBreachStream,
    LineIngestStream,
    ProxyOverheadStream,
)
from tailgauge.streaming.health import EndpointHealthStream
from tailgauge.streaming.metrics import (
    FinalizedHourlyCountsStream,
    FailureAlertStream,
    HourlyMetricsStream,
)
from tailgauge.synthetic.traffic import TrafficPlan, generate_requests

# Streaming table name -> (stream class, streaming inputs, static inputs).
_STREAMING_TABLES = {
    "lines": (LineIngestStream, ["request_lines"], []),
    "hourly-metrics": (HourlyMetricsStream, ["requests"], []),
    "failure-alerts": (FailureAlertStream, ["requests"], []),
    "closed-hours": (FinalizedHourlyCountsStream, ["request_lines"], []),
    "endpoint-health": (EndpointHealthStream, ["requests"], []),
    "sla-breaches": (LatencyBreachStream, ["requests"], ["service_targets"]),
    "proxy-overhead": (ProxyOverheadStream, ["proxy_log", "requests"], []),
}

_LOG_SOURCES = ("requests", "request_lines", "request_changes", "proxy_log")


class UsageError(Exception):
    """Raised when the arguments parse correctly but request an invalid operation."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except UsageError as error:
        print(f"tailgauge: {error}", file=sys.stderr)
        return 1
    return 0


def _spark() -> SparkSession:
    return SparkSession.builder.appName("tailgauge").getOrCreate()


def _read_table(options: Namespace, table: str) -> DataFrame:
    return read_with_schema(_spark(), getattr(options, table), table)


def _build_traffic_plan(options: Namespace) -> TrafficPlan:
    if options.catalogues:
        return TrafficPlan.read(_spark(), options.catalogues)
    return TrafficPlan.generic(_spark())


def _show_dashboard(reports: dict[Report, DataFrame]) -> None:
    for report, df in reports.items():
        print(report.name)
        report.arrange(df).show(report.dashboard_rows, truncate=60)


def _report(options: Namespace) -> None:
    """Validate a request log and publish the standard reports."""
    requests = _read_table(options, "requests")
    _show_dashboard(reporting.publish_reports(requests, options.output))


def _load_test(options: Namespace) -> None:
    """Publish the standard reports for a synthetic request log."""
    if options.records < reporting.MIN_RECORDS:
        raise UsageError(
            f"a load test needs at least {reporting.MIN_RECORDS:,} records"
        )
    plan = _build_traffic_plan(options)
    _show_dashboard(
        reporting.run_load_test(
            plan, options.output, options.records, options.seed, options.end
        )
    )


def _generate(options: Namespace) -> None:
    """Write a synthetic request log."""
    plan = _build_traffic_plan(options)
    duration = timedelta(hours=options.hours)
    requests = generate_requests(
        plan, options.records, options.end, duration, options.seed
    )
    requests.write.parquet(options.output)


def _validate(options: Namespace) -> None:
    """Split a request log into the published tables "valid" and "quarantine"."""
    quarantine_invalid(
        _read_table(options, "requests"), options.output, copy_valid=True
    )
    print(f"published in {get_current_run_dir(_spark(), options.output)}")


def _ingest(options: Namespace) -> None:
    """Load raw JSON lines into a stored request table."""
    LineStore(_spark(), options.output).load(_read_table(options, "request_lines"))


def _correct(options: Namespace) -> None:
    """Apply changes to a stored request log and refresh its hourly report."""
    store = RequestStore(_spark(), f"{options.output}/log")
    if options.requests:
        store.create(_read_table(options, "requests"))
    elif not store.table.version():
        raise UsageError("the first run needs --requests, the log to start from")
    store.apply(_read_table(options, "request_changes"))
    HourlyReport(_spark(), f"{options.output}/hourly", store).refresh()


def _consolidate(options: Namespace) -> None:
    """Publish one row per request from the log, raw lines, changes and the proxy's log."""
    consolidate(
        *(_read_table(options, table) for table in _LOG_SOURCES), options.output
    )
    print(f"published in {get_current_run_dir(_spark(), options.output)}")


def _expire(options: Namespace) -> None:
    """Replace stored requests before a cutoff date with summaries and list folders to delete."""
    store = ExpiringLog(_spark(), options.output)
    if options.requests:
        store.create(_read_table(options, "requests"))
    elif not store.requests.version():
        raise UsageError("the first run needs --requests, the log to start from")
    store.expire(options.before)
    print(*store.expired_folders(), sep="\n")


def _backfill(options: Namespace) -> None:
    """Build the daily per-service reports that are not complete yet."""
    built_days = DailyReportStore(_spark(), options.output).backfill(
        _read_table(options, "requests"),
        options.first_day,
        options.last_day,
        options.rebuild,
    )
    print(f"days built: {', '.join(built_days) or 'none'}")


def _summarize(options: Namespace) -> None:
    """Add a batch of requests to the stored user and latency summaries."""
    requests = _read_table(options, "requests")
    batch_id = options.delivery or options.requests
    user_summaries(_spark(), f"{options.output}/users").add(requests, batch_id)
    valid_requests = requests.filter(is_valid())
    latency_summaries(_spark(), f"{options.output}/latency").add(
        valid_requests, batch_id
    )


def _stream(options: Namespace) -> None:
    """Update a streaming table as Parquet files arrive in the input folders."""
    stream_cls, streaming_inputs, static_inputs = _STREAMING_TABLES[options.table]
    if missing := [
        _table_to_flag(table)
        for table in streaming_inputs + static_inputs
        if not getattr(options, table)
    ]:
        raise UsageError(f"{options.table} needs {' and '.join(missing)}")
    streaming_table = stream_cls(
        _spark(),
        options.output,
        *(_read_table(options, table) for table in static_inputs),
    )
    streams = [
        read_parquet_stream(
            _spark(), getattr(options, table), table, options.files_per_batch
        )
        for table in streaming_inputs
    ]
    query = streaming_table.start(
        *streams, every=options.every, state_partitions=options.state_partitions
    )
    query.awaitTermination()


def _query(options: Namespace) -> None:
    """Run a named query over a folder of tables."""
    query = get_named_queries().get(options.name)
    if query is None:
        raise UsageError(f'there is no query "{options.name}"; see the command "list"')
    if options.moment and "moment" not in signature(query).parameters:
        raise UsageError(f"{options.name} takes no --moment")
    result = query(
        _spark(), options.data, *([options.moment] if options.moment else [])
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _list(_: Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:<30}{query.__doc__}")


def _table_to_flag(table: str) -> str:
    return "--" + table.replace("_", "-")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tailgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable[[Namespace], None]) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        return sub

    def add_job(
        name: str, command: Callable[[Namespace], None], *tables: str
    ) -> ArgumentParser:
        sub = add_command(name, command)
        for table in tables:
            sub.add_argument(
                _table_to_flag(table),
                required=True,
                metavar="PATH",
                help="Parquet input",
            )
        sub.add_argument(
            "--output", required=True, metavar="PATH", help="folder to write to"
        )
        return sub

    def add_synthetic_job(
        name: str, command: Callable[[Namespace], None]
    ) -> ArgumentParser:
        sub = add_job(name, command)
        sub.add_argument(
            "--catalogues", metavar="DIR", help="tables of the traffic to imitate"
        )
        sub.add_argument("--records", type=int, default=reporting.DEFAULT_RECORDS)
        sub.add_argument("--seed", type=int, default=DEFAULT_SEED)
        sub.add_argument(
            "--end", type=datetime.fromisoformat, default=WEEK_END, metavar="TIME"
        )
        return sub

    add_job("report", _report, "requests")
    add_synthetic_job("load-test", _load_test)
    add_synthetic_job("generate", _generate).add_argument(
        "--hours", type=int, default=168
    )
    add_job("validate", _validate, "requests")
    add_job("ingest", _ingest, "request_lines")
    correct = add_job("correct", _correct, "request_changes")
    correct.add_argument("--requests", metavar="PATH", help="the log to start from")
    add_job("consolidate", _consolidate, *_LOG_SOURCES)

    expire = add_job("expire", _expire)
    expire.add_argument(
        "--before", type=date.fromisoformat, required=True, metavar="DATE"
    )
    expire.add_argument("--requests", metavar="PATH", help="the log to start from")

    backfill = add_job("backfill", _backfill, "requests")
    backfill.add_argument("--first-day", type=date.fromisoformat)
    backfill.add_argument("--last-day", type=date.fromisoformat)
    backfill.add_argument(
        "--rebuild", action="store_true", help="redo complete days as well"
    )

    summarize = add_job("summarize", _summarize, "requests")
    summarize.add_argument(
        "--delivery", help="name that is added only once; by default the path"
    )

    stream = add_job("stream", _stream)
    stream.add_argument("table", choices=_STREAMING_TABLES)
    for table in ("requests", "request_lines", "proxy_log", "service_targets"):
        stream.add_argument(_table_to_flag(table), metavar="PATH")
    stream.add_argument(
        "--every", help='such as "1 minute"; without it, stop when caught up'
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.add_argument(
        "--state-partitions", type=int, help="by default, as many as shuffles have"
    )

    query = add_command("query", _query)
    query.add_argument("name")
    query.add_argument("--data", required=True, metavar="DIR", help="folder of tables")
    query.add_argument(
        "--output", metavar="PATH", help="write Parquet here instead of printing"
    )
    query.add_argument(
        "--moment", type=datetime.fromisoformat, help="for queries that take one"
    )
    query.add_argument("--rows", type=int, default=20, help="rows to print")
    add_command("list", _list)
    return parser
