"""Seeded sampling with values or distribution parameters taken from a catalogue table.

Catalogues are manually maintained lookup tables that do not grow with the log. They are joined
rather than collected, so Spark uses a broadcast join if size allows and a shuffle join otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions import draws
from tailgauge.functions.validity import is_finite

# Defaults for services with no endpoints or no valid latency profile in the catalogues.
UNKNOWN_ENDPOINT = "/unknown"
DEFAULT_LATENCY_MU = 3.5
DEFAULT_LATENCY_SIGMA = 0.8


def sample_from_catalogue(
    df: DataFrame,
    catalogue: DataFrame,
    value_col: str,
    random_value: Column,
    output_col: str,
    weight: str | None = None,
    within: Sequence[str] = (),
    num_bins: int = 128,
) -> DataFrame:
    """Add ``output_col`` by sampling from the catalogue's distinct values.

    ``random_value`` must be uniform in [0, 1). Values are sampled uniformly, or in proportion to
    ``weight`` if given, ignoring entries whose weight is not positive and finite. ``within`` limits
    each row's candidates to entries that match on those columns. Rows with no candidates get null.

    Each value is assigned a subinterval of [0, 1), which is exploded into the equal-width bins it
    overlaps. This turns the range join into an equi-join on the bin.
    """
    overlapping_bins = F.sequence(
        F.floor(F.col("_start") * num_bins), F.floor(F.col("_end") * num_bins)
    )
    intervals_df = (
        _build_sampling_intervals(catalogue, value_col, weight, within)
        .withColumn("_slot", F.explode(overlapping_bins))
        .withColumnsRenamed({key: f"_of_{key}" for key in within})
    )
    join_conditions = [
        *(F.col(key) == F.col(f"_of_{key}") for key in within),
        F.floor(F.col("_chance") * num_bins) == F.col("_slot"),
        F.col("_chance") >= F.col("_start"),
        F.col("_chance") < F.col("_end"),
    ]
    return (
        df.withColumn("_chance", random_value)
        .join(intervals_df, join_conditions, "left")
        .withColumn(output_col, F.col("_choice"))
        .drop("_chance", *intervals_df.columns)
    )


def _build_sampling_intervals(
    catalogue: DataFrame, value_col: str, weight: str | None, within: Sequence[str]
) -> DataFrame:
    """Return the cumulative probability bounds ``_start`` and ``_end`` per sorted ``_choice``."""
    weight_expr = F.lit(1.0) if weight is None else F.col(weight)
    window_spec = Window.partitionBy(*within).orderBy("_choice", "size")

    def sum_weights_through(frame_end: int) -> Column:
        frame = window_spec.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.zeroifnull(F.sum("size").over(frame))

    total_weight = sum_weights_through(Window.unboundedFollowing)
    return (
        catalogue.filter((weight_expr > 0) & is_finite(weight_expr))
        .select(*within, F.col(value_col).alias("_choice"), weight_expr.alias("size"))
        .distinct()
        .withColumns(
            {
                "_start": sum_weights_through(-1) / total_weight,
                "_end": sum_weights_through(0) / total_weight,
            }
        )
        .drop("size")
    )


def sample_service(
    df: DataFrame, profiles: DataFrame, key: str, seed: int, output_col: str
) -> DataFrame:
    """Add a service sampled from the catalogue, weighted by ``traffic_weight``."""
    random_value = draws.uniform(key, seed, "service")
    return sample_from_catalogue(
        df, profiles, "service_name", random_value, output_col, weight="traffic_weight"
    )


def sample_region(
    df: DataFrame, regions: DataFrame, key: str, seed: int, output_col: str
) -> DataFrame:
    """Add a region sampled uniformly from the catalogue."""
    return sample_from_catalogue(
        df, regions, "region", draws.uniform(key, seed, "region"), output_col
    )


def sample_endpoint(
    df: DataFrame, endpoints: DataFrame, key: str, seed: int, output_col: str
) -> DataFrame:
    """Add an endpoint sampled uniformly from those declared for the row's ``service_name``."""
    random_value = draws.uniform(key, seed, "endpoint")
    sampled_df = sample_from_catalogue(
        df, endpoints, "endpoint", random_value, output_col, within=["service_name"]
    )
    return sampled_df.fillna({output_col: UNKNOWN_ENDPOINT})


def sample_latency(
    df: DataFrame, profiles: DataFrame, key: str, seed: int, output_col: str
) -> DataFrame:
    """Add the ``mu`` and ``sigma`` of the row's ``service_name``, and a log-normal latency."""
    mu = F.col("latency_mu")
    sigma = F.col("latency_sigma")
    valid_profiles_df = profiles.filter(
        is_finite(mu) & is_finite(sigma) & (sigma > 0)
    ).select("service_name", mu.alias("mu"), sigma.alias("sigma"))
    latency = draws.lognormal(key, F.col("mu"), F.col("sigma"), seed, "latency")
    return (
        df.join(valid_profiles_df, "service_name", "left")
        .select(*df.columns, "mu", "sigma")
        .fillna({"mu": DEFAULT_LATENCY_MU, "sigma": DEFAULT_LATENCY_SIGMA})
        .withColumn(output_col, draws.fast_round(latency, 2))
    )
