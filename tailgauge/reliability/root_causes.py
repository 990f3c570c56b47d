"""Detect failure and latency spikes and find the traffic slices that best explain them."""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, count
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.buckets import log_bucket
from tailgauge.functions.clock import HOUR, shift_timestamp, utc_day, utc_hour
from tailgauge.functions.measures import row_count, sums
from tailgauge.functions.text import extract_path, route_of
from tailgauge.functions.validity import is_failure, all_not_null
from tailgauge.operators.components import label_connected_components
from tailgauge.operators.grains import explode_grains
from tailgauge.operators.joins import materialize_lookup, join_null_safe
from tailgauge.operators.lineage import materialize
from tailgauge.operators.quantiles import histogram_quantiles
from tailgauge.operators.ranking import get_top_n
from tailgauge.operators.running import with_running_totals
from tailgauge.operators.runs import label_runs

_SYMPTOMS = ["failures", "latency"]
_SLICE_KEYS = ["service_name", "route", "region"]
_DIMENSIONS = [*_SLICE_KEYS, "user_id"]
_SPIKE_KEYS = ["spike_no", "symptom", "started_at", "ended_at"]
_CELL_KEYS = ["hour", "symptom", "service_name", "region"]
_COUNT_COLUMNS = ["request_count", "bad_requests", "expected_bad"]

# Prior weight, in requests, used to smooth a slice's baseline rate towards its service's rate.
_PRIOR_REQUESTS = 100


@dataclass(frozen=True)
class AnomalyThresholds:
    """Thresholds for flagging a bad request count as anomalous.

    The count must be at least ``min_lift`` times the expected count, and the log-likelihood ratio
    against the baseline rate must reach ``min_evidence``; a value of 12 occurs by chance about once
    in a million trials. Retries make a single caller's bad requests bursty, so a caller is reported
    as a cause only if it accounts for at least ``min_caller_share`` of a spike's excess.
    """

    min_lift: float = 2.5
    min_evidence: float = 12.0
    min_caller_share: float = 0.05


def find_root_causes(
    requests: DataFrame, thresholds: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Detect spikes and attribute each to a few combinations of service, route, region and user.

    A request is bad if it failed (symptom ``failures``) or was slower than its service's P95
    (``latency``). Expected counts come from the baseline rate for each service, route and region.
    A spike is a run of consecutive anomalous hours in a service or region, merged with any runs
    that share its bad requests. Unrelated incidents are separate spikes even if they overlap in
    time. Spikes are numbered by start time.

    Causes are selected greedily: take the combination with the highest log-likelihood ratio, remove
    its requests, and repeat until no anomaly remains. Each request is therefore attributed to at
    most one cause. ``dimensions`` lists the columns that define a cause; the others are null and
    match any value within the spike. ``explained_share`` is the cause's share of the spike's total
    excess bad requests.
    """
    flagged_requests = _with_symptoms(requests.filter(all_not_null("timestamp")))
    hourly_counts = materialize(_aggregate_hourly_counts(flagged_requests))
    baseline_rates = materialize_lookup(_compute_baseline_rates(hourly_counts))
    spikes = materialize_lookup(
        _detect_spikes(_with_expected_bad(hourly_counts, baseline_rates), thresholds)
    )

    cells = _aggregate_spike_cells(flagged_requests, spikes, thresholds)
    unexplained = (
        _with_expected_bad(cells, baseline_rates)
        .groupBy(*_SPIKE_KEYS, "spike_excess", *_DIMENSIONS, "is_suspect")
        .agg(*sums(*_COUNT_COLUMNS))
    )
    causes = []
    for rank in count(1):
        unexplained = materialize(unexplained)
        best_causes = materialize(_select_best_cause(unexplained, thresholds))
        causes.append(best_causes.withColumn("place", F.lit(rank)))
        if best_causes.isEmpty():
            break
        unexplained = _drop_explained_cells(unexplained, best_causes)

    # The rest of a spike may be below baseline, so its causes' excess can exceed its net excess.
    # Divide by the larger of the two so that the shares sum to at most 1.
    total_excess = F.greatest(
        "spike_excess",
        F.sum(_excess_bad_requests()).over(Window.partitionBy(*_SPIKE_KEYS)),
    )
    explained_share = _excess_bad_requests() / total_excess
    return reduce(DataFrame.unionByName, causes).select(
        *_SPIKE_KEYS,
        "place",
        "dimensions",
        *_DIMENSIONS,
        *_COUNT_COLUMNS,
        "evidence",
        explained_share.alias("explained_share"),
    )


def _with_symptoms(requests: DataFrame) -> DataFrame:
    bucket = log_bucket("latency_ms")
    histograms = requests.groupBy("service_name", bucket.alias("bucket")).count()
    p95_buckets = histogram_quantiles(
        histograms, ["service_name"], "bucket", "count", {"limit": 0.95}
    )
    return join_null_safe(
        requests, materialize_lookup(p95_buckets), ["service_name"]
    ).withColumns(
        {
            "hour": utc_hour(),
            "failures": is_failure(),
            "latency": bucket > F.col("limit"),
        }
    )


def _aggregate_hourly_counts(requests: DataFrame) -> DataFrame:
    """Count total and bad requests per symptom, service, route, region and hour."""
    return (
        requests.groupBy(
            "service_name", "region", "hour", extract_path("endpoint").alias("path")
        )
        .agg(
            row_count().alias("request_count"),
            *(F.count_if(s).alias(s) for s in _SYMPTOMS),
        )
        .groupBy("service_name", "region", "hour", route_of("path").alias("route"))
        .agg(*sums("request_count", *_SYMPTOMS))
        .unpivot(
            [*_SLICE_KEYS, "hour", "request_count"],
            _SYMPTOMS,
            "symptom",
            "bad_requests",
        )
    )


def _aggregate_spike_cells(
    requests: DataFrame, spikes: DataFrame, thresholds: AnomalyThresholds
) -> DataFrame:
    """Count total and bad requests per spike, service, path, region and user.

    Several paths can map to one route, so routes may repeat. ``is_suspect`` marks users with enough
    bad requests to be a cause. All others are pooled, so the search space does not grow with the
    number of users.
    """
    spike_columns = [*_SPIKE_KEYS, "spike_excess"]
    id_columns = ["service_name", "endpoint", "region", "user_id", "hour"]
    spike_requests = join_null_safe(
        requests.unpivot(id_columns, _SYMPTOMS, "symptom", "is_bad"), spikes, _CELL_KEYS
    )
    suspect_users = (
        spike_requests.filter("is_bad")
        .groupBy(*spike_columns, "user_id")
        .count()
        .filter(F.col("count") >= thresholds.min_caller_share * F.col("spike_excess"))
        .select(*_SPIKE_KEYS, "user_id", F.lit(True).alias("is_suspect"))
    )
    return (
        join_null_safe(
            spike_requests,
            materialize_lookup(suspect_users),
            [*_SPIKE_KEYS, "user_id"],
            "left",
        )
        .withColumn("user_id", F.when(F.col("is_suspect"), F.col("user_id")))
        .withColumn("path", extract_path("endpoint"))
        .groupBy(
            *spike_columns, "service_name", "path", "region", "user_id", "is_suspect"
        )
        .agg(
            row_count().alias("request_count"),
            F.count_if("is_bad").alias("bad_requests"),
        )
        .withColumn("route", route_of("path"))
    )


def _compute_baseline_rates(hourly_counts: DataFrame) -> DataFrame:
    bad_count = F.sum("bad_requests")
    request_count = F.sum("request_count")
    service_rates = hourly_counts.groupBy("symptom", "service_name").agg(
        ((bad_count + 1) / (request_count + 2)).alias("service_rate")
    )
    prior_bad_count = _PRIOR_REQUESTS * F.max("service_rate")
    return (
        join_null_safe(hourly_counts, service_rates, ["symptom", "service_name"])
        .groupBy("symptom", *_SLICE_KEYS)
        .agg(
            ((bad_count + prior_bad_count) / (request_count + _PRIOR_REQUESTS)).alias(
                "usual_rate"
            )
        )
    )


def _with_expected_bad(counts: DataFrame, baseline_rates: DataFrame) -> DataFrame:
    return join_null_safe(counts, baseline_rates, ["symptom", *_SLICE_KEYS]).withColumn(
        "expected_bad", F.col("request_count") * F.col("usual_rate")
    )


def _excess_bad_requests() -> Column:
    return F.col("bad_requests") - F.col("expected_bad")


def _log_likelihood_ratio(
    request_count: Column, bad_count: Column, expected_bad: Column
) -> Column:
    """Return the binomial log-likelihood ratio of the observed rate against the expected rate."""

    def term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    return term(bad_count, expected_bad) + term(
        request_count - bad_count, request_count - expected_bad
    )


def _is_anomalous(thresholds: AnomalyThresholds, *partition_keys: str) -> Column:
    """Return whether the bad request count is anomalous, per row or per ``partition_keys`` group."""
    window = Window.partitionBy(*partition_keys)
    request_count, bad_count, expected_bad = (
        F.sum(c).over(window) if partition_keys else F.col(c) for c in _COUNT_COLUMNS
    )
    is_significant = (
        _log_likelihood_ratio(request_count, bad_count, expected_bad)
        >= thresholds.min_evidence
    )
    return (bad_count >= thresholds.min_lift * expected_bad) & is_significant


def _detect_spikes(
    hourly_counts: DataFrame, thresholds: AnomalyThresholds
) -> DataFrame:
    """Return each spike's (hour, symptom, service, region) cells with spike-level metrics."""
    labelled_cells = label_connected_components(
        _build_anomaly_edges(hourly_counts, thresholds), "one_end", "other_end"
    )
    spikes = labelled_cells.groupBy("component").agg(
        F.min(F.struct(*_CELL_KEYS)).alias("first_cell"),
        F.min("hour").alias("started_at"),
        shift_timestamp(F.max("hour"), HOUR).alias("ended_at"),
        F.sum(_excess_bad_requests()).alias("spike_excess"),
        F.lit(1).alias("spikes"),
    )
    numbered_spikes = with_running_totals(
        spikes, [], ["first_cell"], utc_day("started_at"), ["spikes"]
    )
    return labelled_cells.join(numbered_spikes, "component").select(
        *_CELL_KEYS,
        F.col("running_spikes").alias("spike_no"),
        "started_at",
        "ended_at",
        "spike_excess",
    )


def _build_anomaly_edges(
    hourly_counts: DataFrame, thresholds: AnomalyThresholds
) -> DataFrame:
    """Build one graph edge per cell of an anomalous slice, with runs of hours as the vertices.

    A cell belongs to its service's run or its region's run. It connects the two if both are
    anomalous and the cell itself reaches ``min_lift``; otherwise its edge is a self-loop.
    """
    is_service_anomaly = _is_anomalous(thresholds, "hour", "symptom", "service_name")
    is_service_anomaly |= _is_anomalous(thresholds)
    is_region_anomaly = _is_anomalous(thresholds, "hour", "symptom", "region")
    cells = materialize(
        hourly_counts.groupBy(*_CELL_KEYS)
        .agg(*sums(*_COUNT_COLUMNS))
        .withColumns(
            {"in_service_name": is_service_anomaly, "in_region": is_region_anomaly}
        )
        .filter("in_service_name OR in_region")
        .withColumn("cell", F.monotonically_increasing_id())
    )
    for key in ("service_name", "region"):
        run_keys = ["symptom", key, f"in_{key}"]
        run_id = F.min("cell").over(Window.partitionBy(*run_keys, "run_start"))
        cells = label_runs(cells, run_keys, "hour", "hour", HOUR)
        cells = cells.withColumn(f"{key}_run", F.when(F.col(f"in_{key}"), run_id))
    service_run = F.col("service_name_run")
    region_run = -1 - F.col("region_run")
    source_run = F.coalesce(service_run, region_run)
    meets_min_lift = F.col("bad_requests") >= thresholds.min_lift * F.col(
        "expected_bad"
    )
    return cells.select(
        *_CELL_KEYS,
        *_COUNT_COLUMNS,
        source_run.alias("one_end"),
        F.coalesce(F.when(meets_min_lift, region_run), source_run).alias("other_end"),
    )


def _select_best_cause(cells: DataFrame, thresholds: AnomalyThresholds) -> DataFrame:
    """Select the anomalous slice with the highest log-likelihood ratio for each spike.

    Ties favour slices that omit route and user, then those that include service and region, since
    the spike may be limited to that service and region.
    """
    sizes = range(len(_DIMENSIONS), 0, -1)
    grouping_sets = (
        columns for size in sizes for columns in combinations(_DIMENSIONS, size)
    )
    ordered_sets = sorted(
        grouping_sets, key=lambda columns: len({"route", "user_id"} & set(columns))
    )
    grains = {",".join(columns): columns for columns in ordered_sets}
    slices = (
        explode_grains(cells, grains)
        .filter(F.col("is_suspect") | ~F.col("grain").contains("user_id"))
        .groupBy(
            *_SPIKE_KEYS,
            "spike_excess",
            F.col("grain").alias("dimensions"),
            *_DIMENSIONS,
        )
        .agg(*sums(*_COUNT_COLUMNS))
        .filter(_is_anomalous(thresholds))
        .withColumn("evidence", _log_likelihood_ratio(*map(F.col, _COUNT_COLUMNS)))
    )
    tiebreaker = F.array_position(F.lit(list(grains)), F.col("dimensions"))
    return get_top_n(
        slices,
        [F.round("evidence", 3).desc(), tiebreaker, *_DIMENSIONS],
        1,
        _SPIKE_KEYS,
    )


def _drop_explained_cells(cells: DataFrame, causes: DataFrame) -> DataFrame:
    """Drop cells that match their spike's cause, and all cells of spikes that have no cause."""
    spike_causes = causes.select(
        *_SPIKE_KEYS, F.struct("dimensions", *_DIMENSIONS).alias("cause")
    )
    match_conditions = [
        ~F.col("cause.dimensions").contains(name)
        | F.col(name).eqNullSafe(F.col("cause")[name])
        for name in _DIMENSIONS
    ]
    return (
        cells.join(spike_causes, _SPIKE_KEYS)
        .filter(~reduce(and_, match_conditions))
        .drop("cause")
    )
