"""User segmentation by request volume and quality of service."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.draws import DEFAULT_SEED
from tailgauge.functions.measures import failure_count, row_count
from tailgauge.functions.validity import all_not_null
from tailgauge.operators.lineage import materialize, run_concurrently

# A feature with a standard deviation below this is constant apart from floating-point noise.
_MIN_STDDEV = 1e-12


def segment_users(
    requests: DataFrame,
    num_segments: int = 4,
    min_requests: int = 10,
    num_runs: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster users by request volume, failure rate, latency and relevance.

    The four features are standardised and clustered by k-means, keeping the lowest-cost model of
    ``num_runs`` runs. Segments are numbered in ascending order of failure rate.
    """
    user_metrics = materialize(
        requests.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            row_count().alias("request_count"),
            (failure_count() / row_count()).alias("failure_share"),
            F.avg(F.log("latency_ms")).alias("mean_log_latency"),
            F.avg("relevance_score").alias("mean_relevance"),
        )
        .filter(F.col("request_count") >= min_requests)
    )
    features = [
        F.col("failure_share"),
        F.col("mean_log_latency"),
        F.col("mean_relevance"),
        F.log("request_count"),
    ]
    [stats] = user_metrics.agg(
        *(F.array(F.avg(c), F.stddev_pop(c)) for c in features)
    ).collect()
    standardised = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev is not None and stddev > _MIN_STDDEV
    ]
    if not standardised:
        return user_metrics.withColumn("segment", F.lit(0))

    features_df = user_metrics.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    models = run_concurrently(
        requests.sparkSession,
        lambda run: KMeans(k=num_segments, seed=seed + run, maxIter=100, tol=0.005).fit(
            features_df
        ),
        range(num_runs),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres = [tuple(centre) for centre in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centres).index(centre) for centre in centres])
    segment = segment_ids[F.col("prediction")].alias("segment")
    return best_model.transform(features_df).select(*user_metrics.columns, segment)
