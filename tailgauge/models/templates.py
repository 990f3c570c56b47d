"""Route template inference from raw paths, without a route catalogue or predefined ID patterns.

A literal segment appears in a significant share of a service's traffic. A path parameter is
detected as a position with many distinct values, each of them rare.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.measures import row_count, sums, traffic_counts
from tailgauge.functions.text import ascii_lower, extract_path
from tailgauge.functions.validity import all_not_null
from tailgauge.operators.joins import materialize_lookup
from tailgauge.operators.lineage import materialize

PARAMETER_PLACEHOLDER = "{param}"

_METRIC_COLUMNS = ["request_count", "failed_requests", "latency_ms"]


@dataclass(frozen=True)
class ParameterThresholds:
    """Thresholds for classifying a path position as a parameter.

    A value is rare if it occurs once, or in less than ``rare_share`` of its service's requests.
    A position with at least ``min_rare_values`` rare values is a parameter if they account for at
    least ``rare_traffic`` of its requests. Even then, a non-rare value with at least ``word_share``
    of those requests stays a literal, as in ``/users/me``. Below ``rare_traffic``, the rare values
    are treated as noise and only they are replaced by the placeholder.
    """

    min_rare_values: int = 4
    rare_share: float = 0.002
    word_share: float = 0.1
    rare_traffic: float = 0.3


def learn_templates(
    requests: DataFrame, thresholds: ParameterThresholds = ParameterThresholds()
) -> DataFrame:
    """Return each service's distinct paths with their traffic and inferred ``route_template``.

    Paths are lowercased and stripped of query strings and redundant slashes. The first pass
    classifies segments among paths of the same depth. The second reclassifies them within each
    draft template, restoring literals of rare routes that only shared a position with a parameter.
    """
    paths = materialize(
        requests.filter(all_not_null("service_name", "endpoint"))
        .groupBy("service_name", extract_path("endpoint").alias("path"))
        .agg(*traffic_counts(), *sums("latency_ms"))
        .groupBy(
            "service_name",
            _join_segments(_split_path(ascii_lower(F.col("path")))).alias("path"),
        )
        .agg(*sums(*_METRIC_COLUMNS))
    )
    service_totals = paths.groupBy("service_name").agg(
        F.sum("request_count").alias("service_requests")
    )
    paths = paths.join(materialize_lookup(service_totals), "service_name")
    drafts = materialize(
        _assign_templates(paths, F.size(_split_path(F.col("path"))), thresholds)
    )
    return _assign_templates(drafts, F.col("route_template"), thresholds).drop(
        "service_requests"
    )


def build_template_report(
    requests: DataFrame, thresholds: ParameterThresholds = ParameterThresholds()
) -> DataFrame:
    """Aggregate traffic by service and template, with a distinct path count and an example path."""
    return (
        learn_templates(requests, thresholds)
        .groupBy("service_name", "route_template")
        .agg(
            row_count().alias("distinct_paths"),
            F.min("path").alias("example_path"),
            *sums("request_count", "failed_requests"),
            (F.sum("latency_ms") / F.sum("request_count")).alias("mean_latency_ms"),
        )
    )


def _split_path(path: Column) -> Column:
    return F.array_remove(F.split(path, "/"), "")


def _join_segments(segments: Column) -> Column:
    return F.concat(F.lit("/"), F.array_join(segments, "/"))


def _assign_templates(
    paths: DataFrame, group_key: Column, thresholds: ParameterThresholds
) -> DataFrame:
    """Set ``route_template``, comparing segments of paths that share a service and ``group_key``."""
    segment = F.col("segment")
    # Classify values with and without letters separately, so numeric IDs do not cause literals in
    # the same position to be treated as parameters.
    position_key = F.xxhash64(
        "family", "position", segment.rlike(r"\p{L}"), segment.rlike("[0-9]")
    )
    # Attach the source row to the first segment only, to keep space linear in the path length.
    source_row = F.struct(*(name for name in paths.columns if name != "route_template"))
    segments = (
        paths.withColumns(
            {"path_id": F.md5("path"), "family": F.xxhash64("service_name", group_key)}
        )
        .select(
            "*",
            F.posexplode_outer(_split_path(F.col("path"))).alias("position", "segment"),
        )
        .withColumns(
            {
                "place": position_key,
                "source": F.when(F.zeroifnull("position") == 0, source_row),
            }
        )
    )
    label = F.when(
        ~F.array_contains("words", segment), PARAMETER_PLACEHOLDER
    ).otherwise(segment)
    labels = F.sort_array(F.collect_list(F.struct("position", label.alias("label"))))[
        "label"
    ]
    return (
        segments.join(_find_parameter_positions(segments, thresholds), "place", "left")
        .groupBy("service_name", "path_id")
        .agg(
            F.first("source", True).alias("source"),
            _join_segments(labels).alias("route_template"),
        )
        .select("source.*", "route_template")
    )


def _find_parameter_positions(
    segments: DataFrame, thresholds: ParameterThresholds
) -> DataFrame:
    """Return the parameter positions, each with the literals to preserve in ``words``."""
    count = F.col("request_count")
    is_rare = (count == 1) | (count < thresholds.rare_share * F.col("service_requests"))
    value_counts = segments.groupBy("place", "service_requests", "segment").agg(
        *sums("request_count")
    )
    # A position has at most 1 / rare_share non-rare values, which bounds the list size.
    common_values = F.collect_list(
        F.when(~is_rare, F.struct("segment", "request_count"))
    )
    rare_counts = [
        F.count_if(is_rare).alias("rare"),
        F.sum(F.when(is_rare, count)).alias("rare_requests"),
    ]
    is_noise = F.col("rare_requests") < thresholds.rare_traffic * count
    min_literal_count = F.when(is_noise, 0).otherwise(thresholds.word_share * count)
    literals = F.filter(
        "common", lambda value: value.request_count >= min_literal_count
    )
    return materialize_lookup(
        value_counts.groupBy("place")
        .agg(*rare_counts, *sums("request_count"), common_values.alias("common"))
        .filter(F.col("rare") >= thresholds.min_rare_values)
        .select("place", literals["segment"].alias("words"))
    )
