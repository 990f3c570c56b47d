"""Forecast a day's hourly request volume from the preceding days."""

from calendar import SATURDAY
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.clock import (
    DAY,
    HOUR,
    at,
    floor_div,
    to_utc,
    to_micros,
    micros_between,
)
from tailgauge.functions.measures import sums
from tailgauge.functions.validity import all_not_null

_HOURS_PER_DAY = DAY // HOUR

# Prior strengths, in requests, for smoothing a region's traffic profile towards a uniform
# distribution and a (service, region) pair's profile towards its region's.
_REGION_PRIOR = 50
_PAIR_PRIOR = 2000


def forecast_traffic(
    requests: DataFrame, start: datetime, history_days: int = 6
) -> DataFrame:
    """Forecast the 24 hours from ``start`` for every service and region seen in the history.

    Daily volume is estimated from earlier days of the same type (weekend or weekday) and
    distributed by the historical hourly profile. Regions have different time zones, so both
    estimates are smoothed towards the region's for low-traffic services. ``actual_requests`` is
    the count already logged for each hour and is not used in the forecast.
    """
    start = to_utc(start)
    past_days = range(-history_days, 0)
    similar_days = [
        d for d in past_days if _is_weekend(start + d * DAY) == _is_weekend(start)
    ]
    similar_days = similar_days or list(past_days)
    grid = _hourly_grid(requests, start, history_days, similar_days)

    region_window = Window.partitionBy("region")
    region_total = F.sum("history").over(region_window)
    pair_total = F.col("pair_history")

    def estimate_share(
        pair_count: Column, region_count: Column, uniform_share: float
    ) -> Column:
        region_share = (region_count + _REGION_PRIOR * uniform_share) / (
            region_total + _REGION_PRIOR
        )
        return (pair_count + _PAIR_PRIOR * region_share) / (pair_total + _PAIR_PRIOR)

    region_hour_count = F.sum("history").over(Window.partitionBy("region", "step"))
    hour_share = estimate_share(F.col("history"), region_hour_count, 1 / _HOURS_PER_DAY)
    region_similar_count = F.sum("alike").over(region_window) / _HOURS_PER_DAY
    similar_share = estimate_share(
        F.col("alike"), region_similar_count, len(similar_days) / history_days
    )
    return grid.select(
        "service_name",
        "region",
        F.timestamp_micros(
            F.unix_micros(at(start)) + F.col("step") * to_micros(HOUR)
        ).alias("hour"),
        "actual_requests",
        (pair_total * similar_share / len(similar_days) * hour_share).alias(
            "forecast_requests"
        ),
    )


def _is_weekend(timestamp: datetime) -> bool:
    return timestamp.weekday() >= SATURDAY


def _hourly_grid(
    requests: DataFrame, start: datetime, history_days: int, similar_days: list[int]
) -> DataFrame:
    """Return 24 hourly rows per (service, region) pair with history, zero-filling missing hours."""
    timestamp = F.col("timestamp")
    elapsed = micros_between(at(start), "timestamp")
    day = floor_div(elapsed, to_micros(DAY))
    step = F.pmod(floor_div(elapsed, to_micros(HOUR)), _HOURS_PER_DAY)
    by_step = F.map_from_entries(
        F.collect_list(F.struct("step", F.struct("history", "actual")))
    )
    counts = F.col("by_step")[F.col("step")]
    return (
        requests.filter(all_not_null("service_name", "region"))
        .filter(
            (timestamp >= at(start - history_days * DAY))
            & (timestamp < at(start + DAY))
        )
        .groupBy("service_name", "region", step.alias("step"))
        .agg(
            F.count_if(day < 0).alias("history"),
            F.count_if(day.isin(similar_days)).alias("alike"),
            F.count_if(day == 0).alias("actual"),
        )
        .groupBy("service_name", "region")
        .agg(
            F.sum("history").alias("pair_history"),
            *sums("alike"),
            by_step.alias("by_step")
        )
        .filter(F.col("pair_history") > 0)
        .withColumn("step", F.explode(F.lit(list(range(_HOURS_PER_DAY)))))
        .withColumns(
            {"history": counts["history"], "actual_requests": counts["actual"]}
        )
        .fillna(0, ["history", "actual_requests"])
    )
