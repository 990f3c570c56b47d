"""Request failure probability model, trained on historical requests."""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.measures import sums, traffic_counts
from tailgauge.functions.text import extract_path, route_of
from tailgauge.functions.validity import all_not_null
from tailgauge.models.additive import AdditiveModel
from tailgauge.operators.lineage import materialize

# Model terms in fitting order, as (grouping keys, prior weight). The prior weight is the request
# count at which a group's observed rate and the current prediction are weighted equally.
_TERMS = (
    (["service_name"], 50),
    (["service_name", "route"], 100),
    (["region"], 500),
    (["user_id"], 200),
)

# Log odds are clamped to this magnitude, so that a probability is never exactly 0 or 1.
_MAX_LOG_ODDS = 30.0


def fit_failure_risk(requests: DataFrame) -> AdditiveModel:
    """Fit the log odds of failure as a sum of service, route, region and user effects.

    Terms are fitted stagewise. Each moves a group's prediction towards its observed failure rate,
    with less shrinkage for larger groups. This takes one scan of the log and one aggregation per
    term, whereas gradient descent would take dozens.
    """
    counts_by_user = materialize(
        requests.filter(all_not_null("is_success"))
        .groupBy(
            "service_name", extract_path("endpoint").alias("route"), "region", "user_id"
        )
        .agg(*traffic_counts())
        .withColumn("route", route_of("route"))
    )
    count_sums = sums("request_count", "failed_requests")
    counts_by_route = materialize(
        counts_by_user.groupBy("service_name", "route", "region").agg(*count_sums)
    )
    [(total, failed)] = counts_by_route.agg(*count_sums).fillna(0).collect()
    model = AdditiveModel(log((failed + 1) / (total - failed + 1)))

    count = F.sum("request_count")
    predicted_rate = F.sum(F.col("request_count") * _sigmoid(F.col("score"))) / count
    for keys, prior_weight in _TERMS:
        failures = F.sum("failed_requests") + prior_weight * predicted_rate
        successes = (
            count - F.sum("failed_requests") + prior_weight * (1 - predicted_rate)
        )
        effect = F.log(failures / successes) - F.log(
            predicted_rate / (1 - predicted_rate)
        )
        scored = model.score(counts_by_user if "user_id" in keys else counts_by_route)
        model = model.plus(scored.groupBy(*keys).agg(effect.alias("effect")))
    return model


def with_failure_risk(requests: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``failure_risk``, predicted from categorical features only. Supports streaming input."""
    scored = model.score(requests.withColumn("route", route_of("endpoint")))
    return scored.select(
        *requests.columns, _sigmoid(F.col("score")).alias("failure_risk")
    )


def _sigmoid(log_odds: Column) -> Column:
    clamped = F.least(F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS))
    return 1 / (1 + F.exp(-clamped))
