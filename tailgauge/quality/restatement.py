"""Preview the impact of late-arriving requests, updates and deletes on published metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.clock import utc_day
from tailgauge.functions.measures import percentage
from tailgauge.functions.validity import is_failure, is_valid, all_not_null
from tailgauge.operators.joins import join_lookup
from tailgauge.operators.lineage import materialize


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ``change_id`` for each non-null ``request_id``."""
    return (
        changes.filter(all_not_null("request_id"))
        .groupBy("request_id")
        .agg(F.max_by(F.struct(*changes.columns), "change_id").alias("newest"))
        .select("newest.*")
    )


def compute_correction_impact(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare metrics before and after the changes for each affected service and UTC day.

    This is a dry run, so the impact can be reviewed before applying the changes. Both sets of
    metrics count valid requests only, so a change can also move a request into or out of reports.
    """
    latest_changes = materialize(get_latest_changes(changes))
    changed_ids = latest_changes.select("request_id", F.lit(False).alias("is_after"))
    existing = join_lookup(requests, changed_ids, "request_id").withColumn(
        "is_before", F.lit(True)
    )
    combined = existing.unionByName(
        latest_changes.filter("NOT is_deleted"), allowMissingColumns=True
    )
    is_before = F.col("is_before")
    is_after = F.col("is_after")

    def build_metrics(condition: Column, suffix: str) -> list[Column]:
        request_count = F.count_if(condition)
        return [
            request_count.alias(f"requests_{suffix}"),
            percentage(F.count_if(condition & is_failure()), request_count).alias(
                f"failure_pct_{suffix}"
            ),
            F.avg(F.when(condition, F.col("latency_ms"))).alias(
                f"mean_latency_ms_{suffix}"
            ),
        ]

    return (
        combined.filter(is_valid())
        .fillna({"is_before": False, "is_after": True})
        .groupBy("service_name", utc_day().alias("utc_day"))
        .agg(
            F.count_if(~is_after).alias("removed_rows"),
            F.count_if(~is_before).alias("added_rows"),
            *build_metrics(is_before, "before"),
            *build_metrics(is_after, "after"),
        )
        .filter(F.col("removed_rows") + F.col("added_rows") > 0)
    )
