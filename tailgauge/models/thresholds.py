"""Per-request latency thresholds from a quantile model trained on historical requests."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.buckets import DEFAULT_RESOLUTION, bucket_centre, log_bucket
from tailgauge.functions.clock import at
from tailgauge.functions.measures import row_count, sums
from tailgauge.functions.text import extract_path, route_of
from tailgauge.models.additive import AdditiveModel
from tailgauge.operators.lineage import materialize
from tailgauge.operators.quantiles import histogram_quantiles

# Model terms in fitting order, as (grouping keys, prior weight, recent requests only). The prior
# weight is the request count at which a group's effect is shrunk by half.
_TERMS = (
    (["service_name"], 5, False),
    (["service_name", "route"], 50, False),
    (["region"], 50, False),
    (["service_name"], 100, True),
)

# Scores are clamped to within this many buckets of 1 ms, so the latency stays a finite double.
_MAX_SCORE = 700.0 * DEFAULT_RESOLUTION


def fit_latency_quantile(
    requests: DataFrame, recent_from: datetime, quantile: float = 0.95
) -> AdditiveModel:
    """Fit a latency quantile as a product of service, route and region factors.

    Terms are fitted stagewise on the log-bucket scale. Each is based on the quantile of the current
    residuals, which is the step that minimises the pinball loss. A final term uses only requests
    since ``recent_from``, to capture persistent level shifts. The log is scanned once and
    aggregated into histograms.
    """
    bucket_counts = materialize(
        requests.groupBy(
            "service_name",
            extract_path("endpoint").alias("route"),
            "region",
            (F.col("timestamp") >= at(recent_from)).alias("is_recent"),
            log_bucket("latency_ms").alias("bucket"),
        )
        .agg(row_count().alias("requests"))
        .withColumn("route", route_of("route"))
    )

    def compute_residual_quantile(scored: DataFrame, keys: list[str]) -> DataFrame:
        residual = F.rint(F.col("bucket") - F.col("score")).alias("residual")
        histogram = scored.groupBy(*keys, residual).agg(*sums("requests"))
        return histogram_quantiles(
            histogram, keys, "residual", "requests", {"effect": quantile}
        )

    [overall] = compute_residual_quantile(
        AdditiveModel(0.0).score(bucket_counts), []
    ).collect()
    model = AdditiveModel(overall.effect or 0.0)
    for keys, prior_weight, recent_only in _TERMS:
        effects = compute_residual_quantile(
            model.score(
                bucket_counts.filter("is_recent") if recent_only else bucket_counts
            ),
            keys,
        )
        shrinkage_factor = F.col("requests") / (F.col("requests") + prior_weight)
        model = model.plus(
            effects.select(*keys, (shrinkage_factor * F.col("effect")).alias("effect"))
        )
    return model


def with_latency_threshold(
    requests: DataFrame, model: AdditiveModel, output_col: str
) -> DataFrame:
    """Add the latency quantile in milliseconds, predicted from categorical features only."""
    scored = model.score(requests.withColumn("route", route_of("endpoint")))
    score = F.least(F.greatest("score", F.lit(-_MAX_SCORE)), F.lit(_MAX_SCORE))
    return scored.select(*requests.columns, bucket_centre(score).alias(output_col))
