"""Cluster failure spikes across services, regions and time into incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.clock import QUARTER_HOUR, floor_time, utc_day
from tailgauge.functions.measures import row_count, traffic_counts
from tailgauge.functions.validity import all_not_null
from tailgauge.operators.components import label_connected_components
from tailgauge.operators.lineage import materialize
from tailgauge.operators.running import with_running_totals
from tailgauge.operators.runs import label_runs
from tailgauge.reliability.outages import exceeds_failure_thresholds


def cluster_incidents(
    requests: DataFrame,
    bucket_size: timedelta = QUARTER_HOUR,
    min_failures: int = 3,
    min_failure_rate: float = 0.25,
) -> DataFrame:
    """Assign each (service, region, time bucket) cell meeting the failure thresholds to an incident.

    Cells are linked if they share a service or a region and their buckets are equal or adjacent.
    Each connected component is an incident. Incidents are numbered in order of their first cell.

    To avoid enumerating linked pairs, each cell is modeled as a single edge between two vertices:
    the run of consecutive failing buckets for its service, and the run for its region.
    """
    failing_cells = (
        requests.filter(all_not_null("service_name", "region", "timestamp"))
        .groupBy(
            "service_name",
            "region",
            floor_time("timestamp", bucket_size).alias("slot_start"),
        )
        .agg(*traffic_counts())
        .filter(exceeds_failure_thresholds(min_failures, min_failure_rate))
    )
    edges = materialize(
        failing_cells.withColumn("cell", F.monotonically_increasing_id())
    )
    for key in ("service_name", "region"):
        run_id = F.min("cell").over(Window.partitionBy(key, "run_start"))
        edges = label_runs(edges, [key], "slot_start", "slot_start", bucket_size)
        edges = edges.withColumn(f"{key}_run", run_id)
    labeled_edges = label_connected_components(edges, "service_name_run", "region_run")

    incidents = labeled_edges.groupBy("component").agg(
        F.min(F.struct("slot_start", "service_name", "region")).alias("first_cell"),
        row_count().alias("incident_cells"),
        F.lit(1).alias("incidents"),
    )
    start_day = utc_day("first_cell.slot_start")
    numbered_incidents = with_running_totals(
        incidents, [], ["first_cell"], start_day, ["incidents"]
    )
    return labeled_edges.join(numbered_incidents, "component").select(
        *failing_cells.columns,
        F.col("running_incidents").alias("incident_no"),
        "incident_cells",
    )
