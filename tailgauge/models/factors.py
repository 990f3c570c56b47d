"""Estimate the effects of service, region and hour of day on latency."""

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.clock import hour_of_day
from tailgauge.functions.measures import row_count, sums
from tailgauge.functions.validity import all_not_null
from tailgauge.operators.joins import fits_broadcast, join_null_safe
from tailgauge.operators.lineage import materialize

_FACTORS = ["service", "region", "hour"]

# The ridge penalty keeps all eigenvalues >= 1, so the residual norm bounds each effect's error.
_TOLERANCE = 1e-5


def latency_factor_effects(requests: DataFrame) -> DataFrame:
    """Jointly estimate the effect of each service, region and UTC hour of day on log latency.

    An ``effect`` of 0.1 means about 10 percent slower than the overall average, controlling for
    the other factors. Effects are fitted by ridge regression over all requests, which gives a
    unique solution and shrinks the effects of rare levels.

    The normal equations need only the co-occurrence count of each pair of levels. The solver is
    distributed, with one row per level, so factors can have any cardinality.
    """
    cells = materialize(
        requests.filter(all_not_null("service_name", "region", "timestamp"))
        .groupBy(
            F.col("service_name").alias("service"),
            "region",
            hour_of_day().alias("hour"),
        )
        .agg(
            row_count().alias("request_count"),
            F.sum(F.log("latency_ms")).alias("total"),
        )
        .withColumn("hour", F.col("hour").cast("string"))
    )
    level_cols = [
        F.struct(F.lit(f).alias("factor"), F.col(f).alias("factor_value"))
        for f in _FACTORS
    ]
    global_mean = cells.agg(F.sum("total") / F.sum("request_count")).scalar()
    levels = materialize(
        cells.withColumn(
            "residual", F.col("total") - global_mean * F.col("request_count")
        )
        .withColumn("level", F.explode(F.array(*level_cols)))
        .groupBy("level")
        .agg(*sums("request_count", "residual"))
    )
    pairs = [
        F.struct(a.alias("level"), b.alias("other"))
        for a, b in permutations(level_cols, 2)
    ]
    cooccurrences = materialize(
        cells.select("request_count", F.inline(F.array(*pairs)))
        .groupBy("level", "other")
        .agg(F.sum("request_count").alias("shared"))
    )
    return _solve_effects(levels, cooccurrences).select(
        "level.*", "request_count", "effect"
    )


def _solve_effects(levels: DataFrame, cooccurrences: DataFrame) -> DataFrame:
    """Add ``effect`` using the Jacobi-preconditioned conjugate gradient method.

    Each iteration collects five sums to the driver.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    diagonal = F.col("request_count") + 1
    maybe_broadcast = F.broadcast if fits_broadcast(levels) else lambda df: df
    state = levels.withColumns({"effect": F.lit(0.0), "direction": residual / diagonal})
    state_cols = [name for name in state.columns if name != "level"]
    while True:
        directions = maybe_broadcast(
            state.select(F.col("level").alias("other"), "direction")
        )
        off_diagonal = join_null_safe(cooccurrences, directions, ["other"])
        off_diagonal = off_diagonal.select(
            "level", (F.col("shared") * direction).alias("image")
        )
        state = materialize(
            state.withColumn("image", diagonal * direction)
            .unionByName(off_diagonal, allowMissingColumns=True)
            .groupBy("level")
            .agg(*sums(*state_cols, "image"))
        )
        numerators = (residual * residual, residual * matvec, matvec * matvec)
        products = [
            residual * residual,
            direction * matvec,
            *(p / diagonal for p in numerators),
        ]
        residual_norm_sq, curvature, rho, cross_term, quadratic_term = state.agg(
            *map(F.sum, products)
        ).first()
        if residual_norm_sq is None or residual_norm_sq <= _TOLERANCE**2:
            return state
        alpha = rho / curvature
        beta = (rho - 2 * alpha * cross_term + alpha**2 * quadratic_term) / rho
        state = state.withColumns(
            {
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        ).withColumn("direction", residual / diagonal + beta * direction)
