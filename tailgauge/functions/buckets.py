"""Order-preserving buckets for long-tailed distributions."""

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F

# Buckets per factor of e. Each is 1.6 percent wide, so its centre is within 0.8 percent of every
# value in it. Covering 1 ms to 1 minute takes 705 buckets; all doubles take fewer than 94,000.
DEFAULT_RESOLUTION = 64

_LINEAR_THRESHOLD = 1e-9


def log_bucket(value: Column | str, resolution: int = DEFAULT_RESOLUTION) -> Column:
    """Return a value's log-scale bucket, or null (which sorts first) for values <= 0."""
    return F.floor(F.log(value) * resolution)


def signed_bucket(value: Column | str, resolution: int = DEFAULT_RESOLUTION) -> Column:
    """Bucket any double on a symmetric log scale (linear near 0), preserving Spark's sort order."""
    signed_log = F.signum(value) * F.log(F.abs(value) / _LINEAR_THRESHOLD + 1)
    return F.floor(F.nanvl(signed_log, F.lit(inf)) * resolution)


def bucket_centre(bucket: Column, resolution: int = DEFAULT_RESOLUTION) -> Column:
    """Return a log-scale bucket's representative value: the geometric mean of its edges."""
    return F.exp((bucket + 0.5) / resolution)


def doubling_bucket(value: Column) -> Column:
    """Return the power-of-two bucket ``k`` with ``2^(k-1) <= value < 2^k``, or 0 if value < 1."""
    # log2 is inexact near a power of two, so only use it to pick the edge to compare against.
    exponent = F.rint(F.log2(value))
    bucket = (
        F.when(value < 1, 0)
        .when(value < F.pow(2.0, exponent), exponent)
        .otherwise(exponent + 1)
    )
    return bucket.cast("int")
